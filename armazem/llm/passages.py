"""Removal of byte passages that an earlier document already holds.

A passage is any string of ``MIN_BYTES`` bytes. Every window of that length is
named by the smallest hash among its ``GRAM``-byte strings, so equal windows
have equal names wherever they stand, and neighbouring windows mostly share
one: a *run* of windows with one name is one sampled suffix, about one for
every 18 bytes. Only runs whose name occurs in two places go on. Their text is
sorted suffix by suffix (:mod:`armazem.llm.suffixes`), equal strings meet, and
the smallest document among them is the one that keeps the passage.

Texts travel in packs of a few megabytes, written once to shared storage, so that
work lost with an executor is redone on the same packs. A pack sends a repeated name or suffix once, however many of its documents hold it, so a
passage that a third of all documents share costs one row per pack. Exact
copies of a text never reach the sort: all of their passages are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.llm.suffixes import as_words, deep_shallow_sort
from armazem.llm.words import ODD, whole_groups
from armazem.session import new_run_dir

MIN_BYTES = 50
GRAM = 16
SPAN = MIN_BYTES - GRAM + 1  # hashes in a window, and the most windows in a run
PACK_BYTES = 6 << 20
BLOCK = 1 << 17  # bytes hashed at once, so that the arrays stay in the processor's cache
NO_ID = np.iinfo(np.int64).max  # documents without an id come after all others


def window_names(data: np.ndarray) -> np.ndarray:
    """Name of each MIN_BYTES window: the smallest mixed hash of its GRAM-byte strings."""
    parts = []
    for start in range(0, len(data) - MIN_BYTES + 1, BLOCK):
        hashes = data[start:start + BLOCK + MIN_BYTES - 1].astype(np.uint64) + np.uint64(1)
        factor, width = int(ODD), 1
        while width < GRAM:
            hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
            width, factor = width * 2, factor * factor % 2**64
        hashes ^= hashes >> np.uint64(32)
        hashes *= ODD
        hashes >>= np.uint64(8)  # seven bytes tell names apart and are cheaper to shuffle
        width = 1
        while width * 2 <= SPAN:
            hashes = np.minimum(hashes[:-width], hashes[width:])
            width *= 2
        rest = SPAN - width
        parts.append(np.minimum(hashes[:-rest], hashes[rest:]) if rest else hashes)
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


class Pack:
    """Documents laid end to end, with the runs of equally named windows."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, data: np.ndarray):
        self.ids, self.lengths, self.data = ids, lengths, data
        self.ends = np.cumsum(lengths)
        names = window_names(data)
        fresh = np.ones(len(names), bool)
        fresh[1:] = names[1:] != names[:-1]
        begins = self.ends - lengths
        fresh[begins[begins < len(names)]] = True
        starts = np.flatnonzero(fresh)
        owners = np.searchsorted(self.ends, starts, "right")
        # a run ends where the next begins, or where windows would leave the document
        stops = np.minimum(np.append(starts[1:], len(names)), self.ends[owners] - MIN_BYTES + 1)
        inside = stops > starts
        starts, stops, owners = starts[inside], stops[inside], owners[inside]
        pieces = -(-(stops - starts) // SPAN)  # periodic text: cut long runs
        if len(pieces) and pieces.max() > 1:
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            owners = np.repeat(owners, pieces)
            stops = np.minimum(np.repeat(stops, pieces), np.repeat(starts, pieces) + (nth + 1) * SPAN)
            starts = np.repeat(starts, pieces) + nth * SPAN
        self.starts, self.windows = starts, stops - starts
        self.names, self.owners = names[starts], owners

    def marks(self) -> np.ndarray:
        """A fingerprint of each run's text: equal runs of the pack have equal marks."""
        powers = np.full(len(self.data) + 1, ODD, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
        stops = self.starts + self.windows + MIN_BYTES - 1
        # compare texts at a common power: lift each run to the end of the pack
        return (sums[stops] - sums[self.starts]) * powers[len(self.data) - self.starts]

    @classmethod
    def read(cls, row: dict, copies: np.ndarray) -> "Pack":
        """The pack of a row, without runs of the documents at the places ``copies``."""
        data = np.frombuffer(zstandard.decompress(row["data"]), np.uint8)
        pack = cls(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["lengths"], np.int64), data)
        first = np.ones(len(pack.ids), bool)
        first[copies] = False
        own = first[pack.owners]
        pack.starts, pack.windows, pack.names, pack.owners = (
            x[own] for x in (pack.starts, pack.windows, pack.names, pack.owners))
        return pack


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents to packs of about PACK_BYTES, numbered within the task."""
    pack = TaskContext.get().partitionId() << 32
    for batch in batches:
        texts = batch.column(1).fill_null("").cast(pa.large_binary())
        ids = batch.column(0).cast(pa.int64()).fill_null(NO_ID).to_numpy()
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(ids) + 1]
        data = texts.buffers()[2]
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PACK_BYTES)) - 1)
            last = min(last, len(ids))
            start, stop = int(offsets[first]), int(offsets[last])
            blob = zstandard.compress(memoryview(data)[start:stop] if data is not None else b"", 6)
            yield pa.RecordBatch.from_pydict({
                "pack": [pack], "ids": [ids[first:last].tobytes()],
                "lengths": [np.diff(offsets[first:last + 1]).tobytes()], "data": [blob]})
            pack, first = pack + 1, last


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of every text, with its place."""
    for batch in batches:
        for row in batch.to_pylist():
            data = memoryview(zstandard.decompress(row["data"]))
            lengths = np.frombuffer(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            digests = [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(ends - lengths, ends)]
            yield pa.RecordBatch.from_pydict({
                "digest": digests, "doc_id": np.frombuffer(row["ids"], np.int64),
                "pack": np.full(len(digests), row["pack"]), "copy": np.arange(len(digests))})


def _names(packs: pa.Table, copies: pa.Table) -> pa.Table:
    """Each name once per pack; ``more`` tells that several documents of the pack hold it."""
    parts = []
    for row in packs.to_pylist():
        names, several = _held(Pack.read(row, copies["copy"].to_numpy()))
        parts.append(pa.table({
            "name": names.view(np.int64), "pack": np.full(len(names), row["pack"]), "more": several}))
    return pa.concat_tables(parts) if parts else _nothing({"name": pa.int64(), "pack": pa.int64(), "more": pa.bool_()})


def _nothing(columns: dict[str, pa.DataType]) -> pa.Table:
    return pa.table({name: pa.array([], kind) for name, kind in columns.items()})


def _held(pack: Pack) -> tuple[np.ndarray, np.ndarray]:
    """The distinct names of a pack, and which of them occur in more than one document."""
    order = np.argsort(pack.names, kind="stable")
    names, owners = pack.names[order], pack.owners[order]
    fresh = np.ones(len(names), bool)
    fresh[1:] = names[1:] != names[:-1]
    heads = np.flatnonzero(fresh)
    if not len(heads):
        return names, fresh
    # a stable sort keeps documents in order, so the ends of a group tell whether they differ
    return names[heads], owners[heads] != owners[np.append(heads[1:], len(names)) - 1]


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one partition of names, those that two documents hold."""
    batches = list(batches)
    if not batches:
        return
    held = pa.Table.from_batches(batches)
    names, packs = held["name"].to_numpy(), held["pack"].to_numpy()
    several = held["more"].to_numpy()
    order = np.argsort(names)
    same = names[order][1:] == names[order][:-1]
    shared = several[order]
    shared[1:] |= same
    shared[:-1] |= same
    # one pack may hold a name in several documents while others hold it once: all have a neighbour
    found = order[shared]
    yield pa.RecordBatch.from_pydict({"pack": packs[found], "name": names[found]})


def _suffixes(packs: pa.Table, names: pa.Table) -> pa.Table:
    """The text of each distinct run of a pack whose name is shared, with its first document and whether it has ``more``."""
    parts = []
    copies, names = _split(names)
    wanted = np.sort(names["name"].to_numpy().view(np.uint64))
    for row in packs.to_pylist() if len(wanted) else ():
        pack = Pack.read(row, copies)
        at = np.minimum(np.searchsorted(wanted, pack.names), len(wanted) - 1)
        runs = np.flatnonzero(wanted[at] == pack.names)
        marks, ids = pack.marks()[runs], pack.ids[pack.owners[runs]]
        order = np.argsort(marks, kind="stable")
        heads = np.flatnonzero(np.append(True, marks[order][1:] != marks[order][:-1]))
        first = runs[order][heads]
        starts, sizes = pack.starts[first], pack.windows[first] + MIN_BYTES - 1
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        text = pack.data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
        parts.append(pa.table({
            "name": pack.names[first].view(np.int64), "pack": np.full(len(first), row["pack"]), "run": first,
            "low": np.minimum.reduceat(ids[order], heads),
            "more": np.minimum.reduceat(ids[order], heads) < np.maximum.reduceat(ids[order], heads),
            "text": pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)]).cast(pa.binary())}))
    return pa.concat_tables(parts) if parts else _nothing({
        "name": pa.int64(), "pack": pa.int64(), "run": pa.int64(), "low": pa.int64(), "more": pa.bool_(), "text": pa.binary()})


def _split(table: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """The places of copies in a pack, and the other rows sent to it."""
    is_copy = table["copy"].is_valid()
    return np.array(table["copy"].filter(is_copy).to_pylist(), np.int64), table.filter(pc.invert(is_copy))


def _rows(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Binary values as zero-padded rows, and their lengths."""
    column = texts.combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    sizes = np.diff(offsets)
    rows = np.zeros((len(sizes), width), np.uint8)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    rows[np.arange(width) < sizes[:, None]] = data
    return rows, sizes


def _lowest(words: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort strings; give each its group of equals, each group's smallest id and one member."""
    order, repeats = deep_shallow_sort(words)
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(~repeats) - 1
    heads = np.flatnonzero(~repeats)
    return group, np.minimum.reduceat(ids[order], heads), order[heads]


def _first_holders(table: pa.Table) -> pa.RecordBatch:
    """For suffixes of whole names: the smallest document that holds each of their windows.

    Returned are stretches of windows of a pack's run (``skip``, ``count``), but
    for those that the pack's only document with the run is the first to hold.
    """
    rows, sizes = _rows(table["text"], MIN_BYTES + SPAN)
    rows[:, -1] = sizes  # strings of different length are different
    low, names = table["low"].to_numpy(), table["name"].to_numpy()
    group, lowest, member = _lowest(as_words(rows), low)
    windows = sizes[member] - MIN_BYTES + 1
    # runs that differ under one name may still share some of their windows
    by_name = np.argsort(names[member], kind="stable")
    same = names[member][by_name][1:] == names[member][by_name][:-1]
    mixed = np.zeros(len(member), bool)
    mixed[by_name[1:]] |= same
    mixed[by_name[:-1]] |= same
    split = np.flatnonzero(mixed)
    counts = np.where(mixed, windows, 1)
    base = np.cumsum(counts) - counts
    holders = np.repeat(lowest, counts)
    if len(split):
        of = np.repeat(split, windows[split])
        skip = np.arange(len(of)) - np.repeat(np.cumsum(windows[split]) - windows[split], windows[split])
        strings = np.lib.stride_tricks.sliding_window_view(rows[:, :-1], MIN_BYTES, axis=1)[member[of], skip]
        equal, least, _ = _lowest(as_words(strings), lowest[of])
        holders[base[of] + skip] = least[equal]
    # stretches of equal holders, per distinct run
    owner = np.repeat(np.arange(len(member)), counts)
    fresh = np.append(True, (holders[1:] != holders[:-1]) | (owner[1:] != owner[:-1]))
    heads = np.flatnonzero(fresh)
    length = np.where(mixed[owner[heads]], np.diff(np.append(heads, len(holders))), windows[owner[heads]])
    per_run = np.bincount(owner[heads], minlength=len(member))
    first = np.cumsum(per_run) - per_run
    # back to every pack that sent the run
    sent = np.repeat(np.arange(len(group)), per_run[group])
    part = first[group[sent]] + np.arange(len(sent)) - np.repeat(np.cumsum(per_run[group]) - per_run[group], per_run[group])
    holder = holders[heads[part]]
    told = (holder < low[sent]) | table["more"].to_numpy()[sent]
    sent, part, holder = sent[told], part[told], holder[told]
    return pa.RecordBatch.from_pydict({
        "pack": table["pack"].to_numpy()[sent], "run": table["run"].to_numpy()[sent],
        "skip": heads[part] - base[owner[heads[part]]], "count": length[part], "holder": holder})


def _sorted_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for names in whole_groups(batches):
        yield _first_holders(names)


def _cut(packs: pa.Table, repeats: pa.Table) -> pa.Table:
    """Remove from each document the windows that an earlier one holds."""
    ids, texts, spans = [], [], []
    copies, repeats = _split(repeats)
    for row in packs.to_pylist():
        pack = Pack.read(row, copies)
        gone = np.zeros(len(pack.data) + 1, np.int32)
        if len(repeats):
            run, skip, count, holder = (repeats[k].to_numpy() for k in ("run", "skip", "count", "holder"))
            marks = pack.marks()
            order = np.argsort(marks)
            left = np.searchsorted(marks, marks[run], "left", order)
            equal = np.searchsorted(marks, marks[run], "right", order) - left
            told = np.repeat(np.arange(len(run)), equal)
            runs = order[left[told] + np.arange(len(told)) - np.repeat(np.cumsum(equal) - equal, equal)]
            later = holder[told] < pack.ids[pack.owners[runs]]
            starts = pack.starts[runs[later]] + skip[told[later]]
            np.add.at(gone, starts, 1)
            np.add.at(gone, starts + count[told[later]] + MIN_BYTES - 1, -1)
        begins = pack.ends - pack.lengths
        whole = copies[pack.lengths[copies] >= MIN_BYTES]
        np.add.at(gone, begins[whole], 1)
        np.add.at(gone, pack.ends[whole], -1)
        covered = np.cumsum(gone[:-1]) > 0
        for i, (begin, end) in enumerate(zip(begins.tolist(), pack.ends.tolist())):
            inside = covered[begin:end]
            edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
            ids.append(int(pack.ids[i]) if pack.ids[i] != NO_ID else None)
            texts.append(pack.data[begin:end][~inside].tobytes() if len(edges) else pack.data[begin:end].tobytes())
            spans.append([{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()])
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "kept": pa.array(texts, pa.binary()), "spans": pa.array(spans, _SPANS)})


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the 50-byte strings that a document with a smaller id holds.

    Returns ``doc_id``, the remaining bytes ``kept`` and the removed ``spans``
    (byte offsets, end exclusive). Strings are judged on the given texts, not on
    what is left of them. A null text is empty. Rows that share a doc_id never
    take passages from each other; rows without one come after all others.
    Other columns are ignored; an empty table gives an empty result.
    """
    folder = new_run_dir(docs.sparkSession, "passages")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .mapInArrow(_packed, "pack long, ids binary, lengths binary, data binary").write.parquet(folder))
    packs = docs.sparkSession.read.parquet(folder)
    texts = packs.mapInArrow(_digests, "digest binary, doc_id long, pack long, copy long")
    firsts = texts.groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = texts.join(firsts, "digest").where("doc_id > first").select("pack", "copy")
    by_pack = packs.groupBy("pack")
    shared = (by_pack.cogroup(copies.groupBy("pack")).applyInArrow(_names, "name long, pack long, more boolean")
              .repartition("name").mapInArrow(_shared, "pack long, name long"))
    suffixes = by_pack.cogroup(shared.unionByName(copies, allowMissingColumns=True).groupBy("pack")).applyInArrow(
        _suffixes, "name long, pack long, run long, low long, more boolean, text binary")
    repeats = (suffixes.repartition("name").sortWithinPartitions("name")
               .mapInArrow(_sorted_suffixes, "pack long, run long, skip long, count long, holder long"))
    return by_pack.cogroup(repeats.unionByName(copies, allowMissingColumns=True).groupBy("pack")).applyInArrow(
        _cut, "doc_id long, kept binary, spans array<struct<start: long, stop: long>>")
