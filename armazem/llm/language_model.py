"""Scoring texts with a word model compiled to weighted backoff automatons.

States are words, read as the last word of a history. An arc carries the smoothed
probability of a pair that the corpus holds; where a state has no arc for the next word,
its failure arc leads to the general state at the cost of a backoff weight, and the word is
emitted there with its smoothed frequency. One pass from left to right follows the arcs
and adds up log-probabilities.

The whole model may be larger than any machine, so no machine holds it. Texts are read in
blocks. Each block asks for the corpus's counts of the words and pairs that it holds itself
and compiles its own automaton from them, which is all of the model that its texts can
reach. A word or pair is asked for once per block, however often it occurs there, so a
very common one is no burden to the task that counts it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.llm.words import ODD, binary_rows, words
from armazem.session import new_run_dir

#: Bytes of text that one automaton reads; a longer text is a block of its own.
BLOCK = 8 << 20
#: Words or pairs that are counted together, about.
BUCKET = 4 << 20
#: How many readings of a state its word frequencies are worth beside the pairs seen there.
PRIOR = 100.0
END = b""  # no word is empty; number 0 in every block
LOW = np.uint64(32)


class _Numbers(dict):
    """Numbers for words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _pack(values: np.ndarray) -> bytes:
    """Numbers as planes of their first, second and later bytes, which compress well if most are small."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


BLOCKS = ("block long, doc_ids array<long>, known array<boolean>, lengths array<long>, tokens binary, words binary, "
          "n_tokens long, train_tokens long")


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as numbers of words, with a 64-bit digest of each word."""
    block = TaskContext.get().partitionId() << 32
    rows, size, number = [], 0, _Numbers({END: 0})

    def packed() -> pa.RecordBatch:
        doc_ids, known, tokens = zip(*rows)
        lengths = np.array([len(t) for t in tokens])
        digests = b"".join(blake2b(word, digest_size=8).digest() for word in number)
        return pa.RecordBatch.from_arrays([
            pa.array([block]), pa.array([doc_ids], pa.list_(pa.int64())), pa.array([known], pa.list_(pa.bool_())),
            pa.array([lengths], pa.list_(pa.int64())), pa.array([_pack(np.concatenate(tokens))], pa.binary()),
            pa.array([_pack(np.frombuffer(digests, np.uint64))], pa.binary()), pa.array([int(lengths.sum())]),
            pa.array([int(lengths[list(known)].sum())])],
            names=["block", "doc_ids", "known", "lengths", "tokens", "words", "n_tokens", "train_tokens"])

    for batch in batches:
        for doc_id, known, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), binary_rows(batch.column(2))):
            if rows and size + len(text) > BLOCK:
                yield packed()
                block, rows, size, number = block + 1, [], 0, _Numbers({END: 0})
            found = words(text)
            found.append(END)
            rows.append((doc_id, known, np.fromiter(map(number.__getitem__, found), np.uint32, len(found))))
            size += len(text)
    if rows:
        yield packed()


def _steps(tokens: np.ndarray) -> np.ndarray:
    """Each token with the state in which it is read, in the upper half; a text starts where another ends."""
    steps = tokens.astype(np.uint64)
    steps[1:] |= steps[:-1] << LOW
    return steps


def _pair_digests(pairs: np.ndarray, digests: np.ndarray) -> np.ndarray:
    return digests[pairs >> LOW] * ODD + digests[pairs & np.uint64(0xFFFFFFFF)]


ASKED = "size int, bucket long, block long, digests binary, n binary"


def _ask(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The words (size 1) and pairs (size 2) of each block, with their counts in its known texts."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, known, lengths, tokens, digests in zip(*(batch.column(i) for i in range(5))):
                tokens, digests = _unpack(tokens, np.uint32), _unpack(digests, np.uint64)
                counted = np.repeat(known.values.to_numpy(zero_copy_only=False), lengths.values.to_numpy())
                pairs, place = np.unique(_steps(tokens), return_inverse=True)
                for size, keys, n in ((1, digests, np.bincount(tokens[counted], minlength=len(digests))),
                                      (2, _pair_digests(pairs, digests), np.bincount(place[counted], minlength=len(pairs)))):
                    order = np.argsort(keys)
                    keys, n = keys[order], n[order].astype(np.uint32)
                    bucket = ((keys >> LOW) * np.uint64(buckets) >> LOW).astype(np.int64)
                    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
                    parts = list(zip(starts, [*starts[1:], len(keys)]))
                    yield pa.RecordBatch.from_pydict({
                        "size": pa.array([size] * len(parts), pa.int32()), "bucket": bucket[starts],
                        "block": pa.array([block.as_py()] * len(parts), pa.int64()),
                        "digests": pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
                        "n": pa.array([_pack(n[a:b]) for a, b in parts], pa.binary())})
    return ask


ANSWERED = "size int, bucket long, block long, n binary, distinct long"


def _count(asked: pa.Table) -> pa.Table:
    """Each block's words or pairs of a bucket, in its order, with their counts in the whole corpus."""
    digests = [np.cumsum(_unpack(x, np.uint64)) for x in asked["digests"]]
    _, place = np.unique(np.concatenate(digests), return_inverse=True)
    n = np.bincount(place, np.concatenate([_unpack(x, np.uint32) for x in asked["n"]])).astype(np.uint64)
    answers = np.split(n[place], np.cumsum([len(x) for x in digests])[:-1])
    distinct = np.zeros(len(answers), np.int64)
    distinct[0] = np.count_nonzero(n)  # once for the bucket
    return pa.table({"size": asked["size"], "bucket": asked["bucket"], "block": asked["block"],
                     "n": pa.array(map(_pack, answers), pa.binary()), "distinct": distinct})


class Automaton:
    """States, arcs and failure weights; all probabilities are log10.

    ``frequencies`` are those of words by number, ``pairs`` sorted steps from a word (upper
    half) to the next. A state shares its probability between the pairs seen there and the
    frequencies of all words, which count as much as PRIOR readings.
    """

    def __init__(self, frequencies: np.ndarray, total: int, distinct: int, pairs: np.ndarray, counts: np.ndarray):
        self.words = np.log10((frequencies + 0.5) / (total + 0.5 * (distinct + 1)))
        self.failure = np.log10(PRIOR / (frequencies + PRIOR))
        self.arcs, counts = pairs[counts > 0], counts[counts > 0]
        first, second = self.arcs >> LOW, self.arcs & np.uint64(0xFFFFFFFF)
        self.weights = np.log10((counts + PRIOR * 10 ** self.words[second]) / (frequencies[first] + PRIOR))

    def read(self, steps: np.ndarray) -> np.ndarray:
        """The log-probability that each step adds, by an arc or by a failure."""
        backoff = self.failure[steps >> LOW] + self.words[steps & np.uint64(0xFFFFFFFF)]
        if not len(self.arcs):
            return backoff
        at = np.minimum(np.searchsorted(self.arcs, steps), len(self.arcs) - 1)
        return np.where(self.arcs[at] == steps, self.weights[at], backoff)


SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _score(total: int, distinct: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        doc_ids, lengths, tokens, digests = (blocks[c][0] for c in ("doc_ids", "lengths", "tokens", "words"))
        tokens, digests, lengths = _unpack(tokens, np.uint32), _unpack(digests, np.uint64), lengths.values.to_numpy()
        steps = _steps(tokens)
        pairs = np.unique(steps)
        answers, counts = answers.sort_by([("size", "ascending"), ("bucket", "ascending")]), []
        n = np.concatenate([_unpack(x, np.uint64) for x in answers["n"]]).astype(float)
        for keys, found in ((digests, n[:len(digests)]), (_pair_digests(pairs, digests), n[len(digests):])):
            counts.append(np.empty(len(keys)))
            counts[-1][np.argsort(keys)] = found
        automaton = Automaton(counts[0], total, distinct, pairs, counts[1])
        starts = np.cumsum(lengths) - lengths
        add = lambda values: np.add.reduceat(values, starts)
        return pa.table({"doc_id": doc_ids.values, "n_tokens": lengths, "n_known": add((counts[0] > 0)[tokens].astype(np.int64)),
                         "train_tokens": np.full(len(lengths), total, np.int64), "base_score": add(automaton.words[tokens]),
                         "score": add(automaton.read(steps))})
    return score


def score_texts(docs: DataFrame, known: Column) -> DataFrame:
    """Log10 probabilities of all texts under a model of those that are ``known``.

    Tokens are the lower-cased words of a text and its end. Returned are ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens that the known texts have), ``train_tokens``,
    ``base_score`` (by word frequencies alone) and ``score`` (by the automaton), one row for
    each row of ``docs``. A null or empty text is its end alone. Without known texts no
    token is known, and all are equally unlikely. Words and pairs are told apart by 64-bit
    digests.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "language-model")
    docs.select("doc_id", F.coalesce(known, F.lit(False)).alias("known"), "text").mapInArrow(_encode, BLOCKS).write.option(
        "compression", "zstd").parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    tokens, total = (x or 0 for x in blocks.agg(F.sum("n_tokens"), F.sum("train_tokens")).first())
    blocks.select("block", "known", "lengths", "tokens", "words").mapInArrow(_ask(tokens // BUCKET + 1), ASKED).groupBy(
        "size", "bucket").applyInArrow(_count, ANSWERED).write.option("compression", "zstd").parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    distinct = counts.where("size = 1").agg(F.sum("distinct")).first()[0] or 0
    return blocks.select("block", "doc_ids", "lengths", "tokens", "words").groupBy("block").cogroup(
        counts.drop("distinct").groupBy("block")).applyInArrow(_score(total, distinct), SCORES)
