"""A Merkle manifest of a dataset: a digest for every row, and the proof that ties it to one root.

Rows are leaves, ordered within groups. Up to ``ARITY`` neighbours make a node, until one
is left per group; the groups' nodes then make the root in the same way. The trees are
worked on in superblocks of ARITY**HEIGHT neighbouring nodes. On the way up, each superblock
is reduced to one node of the next layer. On the way down, a layer's nodes are cogrouped by
superblock with the outer nodes that their proofs need; each task finishes the reduction
within its superblocks, joins the proofs and folds them. No task sees more than a
superblock, however many rows one group has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armazem.operators.keys import number_by_batch
from armazem.session import new_run_dir

ARITY, HEIGHT = 3, 8

#: ``before`` and ``after``: per level, the digests of a node's neighbours in its run.
PATH = "before array<string>, after array<string>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 of values as text, each with its length in bytes; null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _levels(digests: list[str], size: int, height: int) -> Iterator[list[str]]:
    """The levels of a superblock from its nodes up to one; ``size`` is the whole layer's width in its tree."""
    yield digests
    for _ in range(height):
        if size == 1:
            return
        digests = [digest("".join(digests[i:i + ARITY])) for i in range(0, len(digests), ARITY)]
        size = -(-size // ARITY)
        yield digests


def _top(nodes: pd.DataFrame, height: int) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    *_, (top,) = _levels(nodes["hash"].tolist(), int(nodes["size"].iloc[0]), height)
    return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "block": nodes["block"].iloc[:1], "hash": top})


def _proofs(nodes: pd.DataFrame, height: int) -> tuple[list[list[str]], list[list[str]]]:
    """For each node, in order of place, the neighbours on its way up to the superblock's top."""
    befores, afters = [[] for _ in range(len(nodes))], [[] for _ in range(len(nodes))]
    span = 1
    for level in list(_levels(nodes["hash"].tolist(), int(nodes["size"].iloc[0]), height))[:-1]:
        for node in range(len(nodes)):
            place = node // span
            run = place - place % ARITY
            befores[node].append("".join(level[run:place]))
            afters[node].append("".join(level[place + 1:run + ARITY]))
        span *= ARITY
    return befores, afters


def _fold(hash_: str, before: list[str], after: list[str]) -> str:
    for left, right in zip(before, after):
        hash_ = digest(left + hash_ + right)
    return hash_


def _join_outer(nodes: pd.DataFrame, outer: pd.DataFrame, height: int) -> pd.DataFrame:
    if nodes.empty or outer.empty:
        return pd.DataFrame(columns=["tree", "place", "before", "after", "subroot", "root"])
    nodes, above = nodes.sort_values("place"), outer.iloc[0]
    befores, afters = _proofs(nodes, height)
    return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"], "before": [own + list(above["before"]) for own in befores],
                         "after": [own + list(above["after"]) for own in afters], "subroot": above["subroot"], "root": above["root"]})


def _finish(leaves: pd.DataFrame, outer: pd.DataFrame, height: int) -> pd.DataFrame:
    """Proof and folded root of each leaf of a superblock."""
    columns = ["tree", "place", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
    if leaves.empty or outer.empty:
        return pd.DataFrame(columns=columns)
    leaves = leaves.sort_values("place")
    joined = _join_outer(leaves, outer, height)
    proofs = list(zip(joined["before"], joined["after"]))
    joined["leaf"] = leaves["hash"]
    joined["proof_sha256"] = [digest("".join(left + right for left, right in zip(*proof))) for proof in proofs]
    joined["folded_root"] = [_fold(found, *proof) for found, proof in zip(leaves["found"], proofs)]
    return joined[columns]


class _Tree:
    """Layers of nodes of many trees, each stored under ``folder``; the first is given."""

    def __init__(self, nodes: DataFrame, largest: int, height: int, store: Callable[[DataFrame], DataFrame]):
        self.layers, self.height, block = [nodes], height, ARITY**height
        while True:
            tops = self.blocks(self.layers[-1]).groupBy("tree", "block") \
                .applyInPandas(lambda nodes: _top(nodes, height), "tree bigint, block bigint, hash string")
            sizes = self.layers[-1].select("tree", "size").distinct()
            size = F.ceil(F.col("size") / block).cast("bigint")
            self.layers.append(store(tops.join(sizes, "tree").select("tree", F.col("block").alias("place"), "hash", size.alias("size"))))
            largest = -(-largest // block)
            if largest == 1:
                return

    def blocks(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("block", F.floor(F.col("place") / ARITY**self.height))

    def paths(self, layer: int, outer: DataFrame, finish: Callable = _join_outer, schema: str = "") -> DataFrame:
        """Cogroup a layer's nodes with the outer nodes of their superblocks (``tree``, ``place`` of the layer above)."""
        nodes, above, height = self.blocks(self.layers[layer]), outer.withColumnRenamed("place", "block"), self.height
        schema = schema or f"tree bigint, place bigint, {PATH}, subroot string, root string"
        return nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))\
            .applyInPandas(lambda own, other: finish(own, other, height), schema)


def prove(rows: DataFrame, group: str, order: str, leaf: Column, found: Column, keep: tuple[str, ...] = (),
          height: int = HEIGHT) -> DataFrame:
    """The manifest of ``rows``: per row, its leaf, subroot, root, proof and the root that ``found`` folds to.

    ``leaf`` is the digest recorded for a row and ``found`` the digest of what was read
    later; where both agree, ``folded_root`` equals ``root``. Groups are ordered with null
    first, rows within them by the integer ``order`` (rows without one come first; rows that
    share one are neighbours in an order that may vary between runs). An empty table has no
    rows in its manifest. Returns ``order`` and ``keep`` beside the digests.
    """
    spark = rows.sparkSession
    folder, parts = new_run_dir(spark, "manifest"), iter(range(1_000_000))

    def store(frame: DataFrame) -> DataFrame:
        path = f"{folder}/{next(parts)}"
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)

    named = list(dict.fromkeys((order, *keep)))
    leaves = store(rows.select(F.col(group).alias("_group"), F.struct(*named).alias("row"),
                               F.coalesce(F.col(order).cast("bigint"), F.lit(-2**63)).alias("_order"), leaf.alias("hash"), found.alias("found")))
    # One row per group.
    groups = store(leaves.groupBy(F.col("_group").alias("_name")).agg(F.count("*").alias("size"))
                   .withColumn("tree", F.row_number().over(Window.orderBy(F.col("_name").asc_nulls_first())).cast("bigint") - 1))
    total = groups.agg(F.count("*"), F.max("size")).first()
    schema = "tree bigint, place bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    digests = [F.col(name) for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root")]
    if not total[0]:
        return leaves.select("row.*", *[F.lit("").alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")])
    known = leaves.join(F.broadcast(groups), F.col("_group").eqNullSafe(F.col("_name"))).drop("_group", "_name")
    first = groups.select("tree", (F.sum("size").over(Window.orderBy("tree")) - F.col("size")).alias("_first"))
    placed = number_by_batch(known, "tree", "_order", "place", -1).join(F.broadcast(first), "tree") \
        .withColumn("place", F.col("place") - F.col("_first")).drop("_first", "_order")
    placed = store(placed)
    trees = _Tree(placed.drop("row"), total[1], height, store)
    tops = trees.layers[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), "hash",
                                   F.lit(total[0]).cast("bigint").alias("size"))
    crown = _Tree(tops, total[0], height, store)
    none = F.expr("cast(array() as array<string>)")
    outer = crown.layers[-1].select("tree", "place", none.alias("before"), none.alias("after"), F.lit("").alias("subroot"), F.col("hash").alias("root"))
    for layer in reversed(range(len(crown.layers) - 1)):
        outer = store(crown.paths(layer, outer))
    outer = outer.drop("subroot").join(tops.select("place", F.col("hash").alias("subroot")), "place") \
        .select(F.col("place").alias("tree"), F.lit(0).cast("bigint").alias("place"), "before", "after", "subroot", "root")
    for layer in reversed(range(1, len(trees.layers) - 1)):
        outer = store(trees.paths(layer, outer))
    proved = trees.paths(0, outer, _finish, schema)
    return placed.select("tree", "place", "row").join(proved, ["tree", "place"]).select("row.*", *digests)
