"""Placement of documents on a tree of regions, racks and shards.

A document descends the tree. At each level every child draws an exponential
number from a hash of the document and the child, divided by the child's weight,
and the smallest draw wins: a child wins in proportion to its weight, and a changed
weight moves documents only into or out of that child. Shards added later compete
at the top with their own weight, wherever they stand, so they take documents only
into themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.llm.numbering import numbered

#: Weights of the shards, by region and rack: 3 regions of 2 racks of 4 shards.
TREE = (((1, 1, 1, 1), (1, 1, 1, 1)),) * 3


def _winner(key: str, children: list[tuple[str, float, Column]]) -> Column:
    """What stands under the child (name, weight, value) with the smallest draw."""
    if len(children) == 1:
        return children[0][2]
    draws = []
    for i, (name, weight, _) in enumerate(children):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11).cast("double") + 0.5) / 2.0**53
        draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(i).alias("child")))
    winner = F.array_min(F.array(*draws))["child"]
    return F.element_at(F.array(*[value for _, _, value in children]), winner + 1)


def shard_of(key: str, tree: tuple = TREE, added: tuple[float, ...] = ()) -> Column:
    """The shard of a document: numbered through the tree, then ``added`` shards by weight."""
    regions, shard = [], 0
    for r, region in enumerate(tree):
        racks = []
        for k, rack in enumerate(region):
            shards = [(f"shard {r}.{k}.{s}", weight, F.lit(shard + s)) for s, weight in enumerate(rack)]
            shard += len(rack)
            racks.append((f"rack {r}.{k}", sum(rack), _winner(key, shards)))
        regions.append((f"region {r}", sum(map(sum, region)), _winner(key, racks)))
    regions += [(f"added {i}", weight, F.lit(shard + i)) for i, weight in enumerate(added)]
    return _winner(key, regions)


def shard_documents(docs: DataFrame, tree: tuple = TREE) -> DataFrame:
    """The shard of each document, its slot there, and its shard once one more is added.

    Returns each row of ``docs`` as the struct ``row``, with ``shard``, ``slot`` (0, 1,
    2, ... within the shard) and ``grown_shard``. The doc_id alone decides; rows
    without one go by a checksum of their text. Equal rows get slots of their own.
    """
    placed = (docs.select(F.struct("*").alias("row"))
              .withColumn("id", F.coalesce(F.col("row.doc_id").cast("long"), F.crc32("row.text"), F.lit(-1)))
              .withColumn("shard", shard_of("id", tree)).withColumn("grown_shard", shard_of("id", tree, (1,))))
    return numbered(placed, "shard", ["id"], docs.count(), "slot").select("row", "shard", "slot", "grown_shard")
