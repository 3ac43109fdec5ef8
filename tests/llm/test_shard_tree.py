"""Placement on the shard tree: gapless slots, balance and confined movement."""

from collections import Counter

from pyspark.sql import functions as F

from armazem.llm.shard_tree import TREE, shard_documents, shard_of


def test_slots_balance_and_growth(spark):
    docs = spark.range(24000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit(3).alias("shard"))
    docs = docs.unionByName(spark.createDataFrame([(None, None, 1), (None, "x", 1), (5, "t", 3)], "doc_id long, text string, shard int"))
    rows = shard_documents(docs).collect()
    assert len(rows) == 24003
    for shard, n in Counter(r.shard for r in rows).items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
        assert 850 < n < 1150
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {24} and 800 < len(moved) < 1120
    assert shard_documents(docs.limit(0)).count() == 0


def test_heavier_shard_moves_rows_only_within_and_into_its_subtrees(spark):
    heavier = (((1, 1, 1, 1), (1, 1, 3, 1)), *TREE[1:])
    keys = spark.range(20000).select(shard_of("id").alias("old"), shard_of("id", heavier).alias("new"))
    moves = keys.where("old != new").groupBy("old", "new").count().collect()
    assert moves and all(r.new < 8 for r in moves)  # only into region 0
    assert all(r.new == 6 for r in moves if 4 <= r.old < 8)  # within the rack: only into the shard
