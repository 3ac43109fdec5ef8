"""Near-duplicate documents by circulant MinHash.

Two permutations make all signature coordinates: the first scatters a shingle
over 32-bit space, the second orders that space, and coordinate k uses the second
shifted circularly by k steps. Bands of four coordinates are bucket keys. In a
bucket every text is compared with the smallest document of the bucket, on full
shingle sets. Pairs that this leaves open (two texts of one bucket in different
components) are compared next, in blocks of bounded size, unless they are already
excluded: by their distances to the bucket's first document (Jaccard distance obeys
the triangle inequality) or by signatures that agree in under 74 of 128 places. A
bucket of many copies so costs one comparison a text.

A pair at similarity 0.75 shares no bucket once in 190,000 times, and its
signatures agree too rarely about as seldom.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.llm.words import ODD, binary_rows, shingles, whole_groups
from armazem.operators.components import connected_components
from armazem.session import new_run_dir

BANDS, ROWS = 32, 4
PERCENT = 75
AGREEING = 74  # places in which signatures agree: 4.5 standard errors below the limit
BLOCK_TEXTS = 2000
_SHIFTS = (np.arange(BANDS * ROWS, dtype=np.uint32) * np.uint32(0x9E3779B1))[:, None]
_BLOCK = 512


def signature(hashes: np.ndarray) -> np.ndarray:
    """Circulant MinHash coordinates of a set of 64-bit hashes."""
    scattered = (hashes * ODD >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for start in range(0, len(scattered), _BLOCK):
        order = scattered[start:start + _BLOCK] + _SHIFTS
        order ^= order >> np.uint32(16)  # an invertible mix: one fixed permutation
        order *= np.uint32(0x85EBCA6B)
        order ^= order >> np.uint32(13)
        order *= np.uint32(0xC2B2AE35)
        order ^= order >> np.uint32(16)
        np.minimum(least, order.min(axis=1), out=least)
    return least


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for text in binary_rows(batch.column(1)):
            found = shingles(text)
            sizes.append(len(found))
            digests.append(hashlib.blake2b(found.data, digest_size=16).digest() if len(found) else None)
            signatures.append(signature(found).tobytes() if len(found) else None)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()), "signature": pa.array(signatures, pa.binary())})


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each later text of a bucket with the bucket's first; batches are sorted."""
    bucket = first = None
    for batch in batches:
        buckets, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        heads = np.flatnonzero(np.append(bucket is None or buckets[0] != bucket, buckets[1:] != buckets[:-1]))
        group = np.searchsorted(heads, np.arange(len(buckets)), "right")
        firsts = np.append(first or 0, nodes[heads])[group]
        later = firsts != nodes
        bucket, first = buckets[-1], firsts[-1]
        yield pa.RecordBatch.from_pydict({
            "bucket": buckets[later], "first": firsts[later], "node": nodes[later], "band": batch.column(2).to_numpy()[later]})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingles(text) for text in binary_rows(batch.column(1))]
        yield pa.RecordBatch.from_pydict({
            "node": batch.column(0), "shingles": [x.tobytes() for x in found],
            "signature": [signature(x).tobytes() for x in found]})


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        common, union = [], []
        for one, other in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            common.append(len(np.intersect1d(one, other, assume_unique=True)))
            union.append(len(one) + len(other) - common[-1])
        yield pa.RecordBatch.from_pydict({
            "a": batch.column(0), "b": batch.column(1), "common": pa.array(common, pa.int64()), "union": pa.array(union, pa.int64())})


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Sizes of the intersection and union of the full shingle sets of pairs (a, b)."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    return (pairs.join(one, "a").join(other, "b").select("a", "b", "of_a", "of_b")
            .mapInArrow(_compared, "a long, b long, common long, union long"))


def _open_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between different components within the blocks of a bucket."""
    for table in whole_groups(batches):
        parts = table["part"].to_numpy()
        cuts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
        for start, stop in zip(cuts.tolist(), [*cuts[1:].tolist(), len(parts)]):
            found = _links_between(table.slice(start, stop - start).sort_by("distance"))
            if found:
                yield pa.RecordBatch.from_pydict({"a": [a for a, _ in found], "b": [b for _, b in found]})


def _links_between(table: pa.Table) -> list[tuple[int, int]]:
    nodes, components, distances, blocks = (
        table[name].to_numpy().copy() for name in ("node", "component", "distance", "block"))
    if components.min() == components.max():
        return []
    band, two_blocks = table["band"][0].as_py(), blocks.min() != blocks.max()
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, BANDS, ROWS)
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    sizes = np.array(list(map(len, sets)))
    near = np.searchsorted(distances, distances + 1 - PERCENT / 100 + 1e-9, "right")
    links = []
    for i in range(len(nodes) - 1):
        others = np.arange(i + 1, near[i])
        others = others[components[others] != components[i]]
        if two_blocks:
            others = others[blocks[others] != blocks[i]]
        others = others[100 * np.minimum(sizes[others], sizes[i]) >= PERCENT * np.maximum(sizes[others], sizes[i])]
        equal = signatures[others] == signatures[i]
        # a pair that meets in several buckets is compared in the first
        others = others[(equal.sum(axis=(1, 2)) >= AGREEING) & (equal.all(axis=2).argmax(axis=1) == band)]
        for j in others.tolist():
            if components[i] == components[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= PERCENT * (sizes[i] + sizes[j] - common):
                links.append((int(nodes[i]), int(nodes[j])))
                components[components == components[j]] = components[i]
    return links


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document with its class of near-duplicates.

    Texts are linked when their sets of five-word shingles overlap by 75% or more;
    ``component_id`` is the smallest doc_id reachable over links, and ``kept``
    marks that document. Returned are ``doc_id``, ``n_shingles``, ``component_id``
    and ``kept``, one row for each row of ``docs``. Texts without words, and null
    texts, are linked with nothing. A row without doc_id is never linked: its
    component is null and it is kept. Rows that share a doc_id are one document as
    far as links go. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(
        _signatures, "doc_id long, n_shingles long, digest binary, signature binary"), "signatures")
    # equal sets are one node; the first of their documents stands for them
    firsts = (signed.where("digest is not null and doc_id is not null").groupBy("digest")
              .agg(F.min(F.struct("doc_id", "signature")).alias("first")))
    bands = F.array(*[F.substring("first.signature", 4 * ROWS * i + 1, 4 * ROWS) for i in range(BANDS)])
    buckets = (firsts.select(F.col("first.doc_id").alias("node"), F.posexplode(bands))
               .select(F.xxhash64("pos", "col").alias("bucket"), "node", F.col("pos").alias("band")))
    members = stored(buckets.repartition("bucket").sortWithinPartitions("bucket", "node")
                     .mapInArrow(_stars, "bucket long, first long, node long, band int"), "members")
    pairs = members.select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    involved = members.select(F.explode(F.array("first", "node")).alias("doc_id")).distinct()
    sets = stored(texts.join(involved, "doc_id", "left_semi").mapInArrow(_sets, "node long, shingles binary, signature binary")
                  .dropDuplicates(["node"]), "sets")
    linked = F.expr(f"100 * common >= {PERCENT} * union")
    stars = stored(_compare(pairs, sets), "stars")
    components = connected_components(stars.where(linked).select("a", "b"))

    placed = (members.join(stars.select(F.col("a").alias("first"), F.col("b").alias("node"),
                                        (1 - F.col("common") / F.col("union")).alias("distance")), ["first", "node"])
              .join(components, "node", "left").withColumn("component", F.coalesce("component", "node")))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                          F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
             .where("least != most").select("bucket", "blocks"))
    # every two blocks of a bucket meet in one part
    parts = (placed.join(mixed, "bucket").withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .withColumn("part", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))))
    more = (parts.join(sets, "node").select("part", "node", "component", "distance", "block", "band", "shingles", "signature")
            .repartition("part").sortWithinPartitions("part").mapInArrow(_open_links, "a long, b long"))
    components = connected_components(
        components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    nodes = firsts.select("digest", F.col("first.doc_id").alias("node")).join(components, "node", "left")
    own = signed.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("digest")).alias("digest"))
    found = F.coalesce("component", "node", "doc_id")
    return own.join(nodes, "digest", "left").select(
        "doc_id", "n_shingles", found.alias("component_id"),
        F.coalesce(F.col("doc_id") == found, F.lit(True)).alias("kept"))
