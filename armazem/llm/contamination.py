"""Passages of a benchmark inside documents, by one Aho-Corasick automaton.

Patterns are the windows of ten words of every benchmark item, lower-cased and
without punctuation; texts are normalised alike and scanned once. Matches are
mapped back to bytes of the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.llm.words import binary_rows
from armazem.session import new_run_dir

WINDOW = 10
#: Benchmark text in one automaton, which takes some 470 bytes of memory for each of them; a
#: larger benchmark takes several, one after another.
PART_BYTES = 1 << 20
#: Digits, letters and all non-ASCII bytes make words; A-Z become a-z.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


class Matcher:
    """An automaton over the word windows of benchmark items."""

    def __init__(self, items: list[tuple[str, str]]):
        holders: dict[str, set[str]] = defaultdict(set)
        self.sizes: dict[str, int] = {}
        for name, text in items:
            words = text.encode().translate(_WORD_BYTES).split()
            for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
                window = words[i:i + WINDOW]
                pattern = (b" " + b" ".join(window) + b" ").decode("latin-1")
                holders[pattern].add(name)
                self.sizes[pattern] = len(window)
        self.automaton = ahocorasick.Automaton()
        for pattern, names in holders.items():
            self.automaton.add_word(pattern, (self.sizes[pattern], names))
        if holders:
            self.automaton.make_automaton()

    def find(self, text: bytes) -> tuple[int, set[str], list[tuple[int, int]]]:
        """Words of the text, items found, and the byte spans of hit words."""
        plain = text.translate(_WORD_BYTES)
        words = plain.split()
        if not words or not len(self.automaton):
            return len(words), set(), []
        line = b" " + b" ".join(words) + b" "
        found = list(self.automaton.iter(line.decode("latin-1")))
        if not found:
            return len(words), set(), []
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        hit = np.zeros(len(words) + 1, np.int32)
        items: set[str] = set()
        for end, (size, names) in found:
            last = int(np.searchsorted(gaps, end))
            hit[last - size] += 1
            hit[last] -= 1
            items |= names
        inside = np.diff((np.frombuffer(plain, np.uint8) != 32).astype(np.int8), prepend=0, append=0)
        starts, stops = np.flatnonzero(inside == 1), np.flatnonzero(inside == -1)
        covered = np.flatnonzero(np.cumsum(hit[:-1]) > 0)
        return len(words), items, list(zip(starts[covered].tolist(), stops[covered].tolist()))


_FOUND = pa.list_(pa.string())
_HITS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def _scan(items: list[tuple[str, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(items)
        for batch in batches:
            counts, names, spans = [], [], []
            for text, earlier, hits in zip(binary_rows(batch.column(1)), batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                n, found, new = matcher.find(text)
                counts.append(n)
                names.append(sorted(found.union(earlier)))
                spans.append([{"start": a, "stop": b} for a, b in sorted({(h["start"], h["stop"]) for h in hits}.union(new))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(names, _FOUND), pa.array(spans, _HITS)],
                names=["doc_id", "text", "n_words", "items", "hits"])
    return scan


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items whose ten-word windows occur in each document.

    Returns ``doc_id``, ``text``, ``n_words``, the sorted ``items`` (ids as text) and
    ``hits``: the span in bytes of each word inside an occurrence. Items of fewer
    than ten words are one window; items and texts without words match nothing.
    Null texts are empty, an item without id is named by the empty text, and items
    that share an id are one item. Other columns are ignored.

    The benchmark is sent to the executors in parts of PART_BYTES. The hits of each part are
    written before the next is read, so neither a task nor the driver holds two parts.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"),
                             F.coalesce(F.col("text"), F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // PART_BYTES) or 1
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<string>)").alias("items"),
                        F.expr("cast(array() as array<struct<start: bigint, stop: bigint>>)").alias("hits"))
    for part in range(parts):
        rows = items.where(F.expr(f"pmod(xxhash64(name, text), {parts}) = {part}")).collect()
        found = found.mapInArrow(_scan([tuple(row) for row in rows]), found.schema)
        if part < parts - 1:
            path = new_run_dir(docs.sparkSession, "benchmark")
            found.write.parquet(path)
            found = docs.sparkSession.read.schema(found.schema).parquet(path)
    return found
