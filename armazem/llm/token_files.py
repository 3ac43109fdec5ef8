"""Token ids of documents as ORC files, in ascending order of documents.

Each file holds a range of documents. ORC writes the ids with integer run-length
encoding in stripes that tasks read in parallel; row indexes and Bloom filters on
``doc_id`` let a reader of few documents skip the other stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Text bytes per file: most for large tables, least when there are cores to keep busy.
FILE_BYTES, SMALL_BYTES = 256 << 20, 16 << 20
#: Text bytes that a task encodes at once.
SLICE_BYTES = 16 << 20
#: A full stop or comma behind a letter: always a token of its own.
ENDING = r"([A-Za-zÀ-ÖØ-Þà-öø-ÿ])([.,])"
ORC = {"orc.bloom.filter.columns": "doc_id", "orc.row.index.stride": "10000", "orc.create.index": "true", "compression": "zstd"}
#: Words encoded in one call, and a character between them that text hardly holds.
WORDS, GAP = 20_000, "\x00"
SCHEMA = "doc_id bigint, part int, first bigint, n_tokens bigint, ids array<int>"


class Encoder:
    """Encodes texts with a tokenizer that drops white space and lowers case.

    Such a tokenizer joins nothing across white space, so every distinct word of a slice is
    encoded once and its ids are put wherever the word stands.
    """

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.end = Tokenizer.from_str(definition), end_id
        self.tokenizer.encode_special_tokens = True  # their names in a text are text
        self.gap = self._ids(GAP)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words one after the other, and how many each has.

        They are encoded as one text with GAP between them; words that hold GAP, alone.
        """
        plain = pc.invert(pc.match_substring(words, GAP))
        if len(self.gap) != 1 or not pc.all(plain).as_py():
            each = [self._ids(word) for word in words.to_pylist()]
            return np.concatenate(each), np.fromiter(map(len, each), np.int64, len(each))
        ids = self._ids(f" {GAP} ".join(words.to_pylist()))
        gaps = np.flatnonzero(ids == self.gap[0])
        sizes = np.diff(gaps, prepend=-1, append=len(ids)) - 1
        return np.delete(ids, gaps), sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one text after the other, each closed by the end id, and where texts begin and stop."""
        # The first step copies the texts, as ascii_lower misreads slices of an array.
        plain = pc.replace_substring_regex(texts.cast(pa.large_string()), ENDING, r"\1 \2")
        words = pc.ascii_split_whitespace(pc.ascii_lower(plain))
        flat, bounds = words.flatten().dictionary_encode(), words.offsets.to_numpy() - words.offsets[0].as_py()
        del plain, words
        parts = [self._words(flat.dictionary.slice(i, WORDS)) for i in range(0, len(flat.dictionary), WORDS)]
        ids = np.concatenate([part for part, _ in parts] + [np.array([self.end], np.int32)])
        sizes = np.concatenate([part for _, part in parts] + [np.array([1])]).astype(np.int32)
        begins = (np.cumsum(sizes) - sizes).astype(np.int32)
        # The end id is one more word behind each text.
        order = np.insert(flat.indices.to_numpy(), bounds[1:], len(sizes) - 1)
        lengths = sizes[order]
        stops = np.cumsum(lengths, dtype=np.int64)
        places = np.repeat((begins[order] - stops + lengths).astype(np.int32), lengths)
        places += np.arange(len(places), dtype=np.int32)
        return ids[places], np.append(0, stops[bounds[1:] + np.arange(len(bounds) - 1)])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of about SLICE_BYTES of text; a longer text is a slice of its own."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(batch):
        limit = (ends[start - 1] if start else 0) + SLICE_BYTES
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _encode(definition: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = Encoder(definition, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in _slices(batch):
                ids, bounds = encoder.encode(rows.column(1).fill_null(""))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(rows), part, np.int32)), pa.array(first + bounds[:-1]),
                     pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))],
                    names=["doc_id", "part", "first", "n_tokens", "ids"])
                first += int(bounds[-1])
    return encode


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> None:
    """Encode the whole ``text`` of every document and write the ids under ``folder``, a new folder.

    ``end_id`` closes every document. A null text is empty; documents without ``doc_id``
    come first; repeated rows are all written; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    busy = min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SMALL_BYTES))
    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text") \
        .repartitionByRange(max(1, busy, -(-total // FILE_BYTES)), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encode(definition, end_id), SCHEMA).write.options(**ORC).orc(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of written documents."""
    rows = spark.read.schema(SCHEMA).orc(folder)
    # One row per file.
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(starts), "part").select("doc_id", (F.col("_before") + F.col("first")).alias("start"), "n_tokens", "ids")


def ids_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by their number and the CRC-32 of them as little-endian 32-bit integers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            bounds, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b].data) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(np.diff(bounds).astype(np.int64)),
                                              pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "ids").mapInArrow(digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
