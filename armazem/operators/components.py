"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.session import new_run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, named by its smallest node.

    ``edges`` holds two columns of one ordered type. Large-star and small-star
    steps alternate: neighbours above a node, then those below it, are linked to
    the smallest node near it, until every node points at its component's
    smallest. Each step is a grouped minimum and a join, so a node with very many
    edges costs no more than those edges, and long chains halve with every round.
    Rounds are written to shared storage, which cuts the lineage. Returns
    ``node`` and ``component``; edges from a node to itself count as an edge.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    loops = edges.where(F.col(a) == F.col(b)).select(F.col(a).alias("node"), F.col(a).alias("component"))
    current = (edges.where(F.col(a) != F.col(b))
               .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    folder, rounds, before = new_run_dir(spark, "components"), 0, None
    while True:
        current.write.parquet(f"{folder}/{rounds}")
        current = spark.read.parquet(f"{folder}/{rounds}")
        state = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
        if state == before or not state[0]:
            break
        before, rounds = state, rounds + 1
        both = current.unionByName(current.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        large = (both.where("low > high").join(nearest, "high")
                 .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(lowest, "high").where("low != least")
                 .select(F.col("low").alias("high"), F.col("least").alias("low")))
        current = small.unionByName(lowest.withColumnRenamed("least", "low")).distinct()
    found = current.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return found.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))
