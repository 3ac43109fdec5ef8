"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 200_000


def numbered(rows: DataFrame, group: str, order: list[str], total: int, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group`` (which is never null).

    A group is dealt over parts by a hash of its ``order`` columns; parts are
    numbered by themselves and shifted by the rows of the parts before. With
    ``total`` rows in all, a part has about PART_ROWS of them, even when one group
    holds most rows.
    """
    parts = -(-total // PART_ROWS) or 1
    dealt = rows.withColumn("_part", F.expr(f"pmod(xxhash64({', '.join(order)}), {parts})"))
    counts = dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_in")).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("_group").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("_group", "_in", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return (dealt.withColumn(name, own).join(shifts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_in")))
            .withColumn(name, (F.col(name) - 1 + F.col("_shift")).cast("long"))
            .drop("_part", "_group", "_in", "_shift"))
