"""Dense surrogate keys continuing after the current maximum.

``row_number()`` over a global order runs in a single task. Instead the rows
are bucketed by ranges of the ordering key, each bucket is counted (a small
table: one row per bucket), a running sum over those counts gives each
bucket's offset, and ``row_number()`` runs inside each bucket. The result is
``start_after + rank`` in ascending key order, the same as the global
``row_number()``, and it does not depend on how the input is partitioned.

The bucket limits are approximate quantiles of the keys themselves, so every
bucket holds about ``rows_per_bucket`` rows however the keys are spread.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1_000_000


def assign_keys(df: DataFrame, order_by: str, key_name: str, start_after: int,
                tiebreak: Sequence[str] = (), rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                stats: tuple[int, int | None, int | None] | None = None) -> tuple[DataFrame, int]:
    """Add ``key_name`` = ``start_after`` + rank of ``order_by`` (1, 2, ...).

    ``order_by`` must be an integer column; ties are ordered by ``tiebreak``.
    Returns the keyed frame and its row count (the last key is
    ``start_after + count``). ``stats`` = (count, min, max) of ``order_by``
    when the caller already knows them; otherwise one aggregate finds them.
    """
    if stats is None:
        row = df.agg(F.count(F.lit(1)).alias("n"), F.min(order_by).alias("lo"),
                     F.max(order_by).alias("hi")).first()
        stats = (row["n"], row["lo"], row["hi"])
    n, lo, hi = stats
    if n == 0:
        return df.withColumn(key_name, F.lit(None).cast("bigint")), 0
    buckets = min(MOST_BUCKETS, math.ceil(n / rows_per_bucket))
    bucket = F.lit(0)
    if buckets > 1 and lo is not None:
        shares = [i / buckets for i in range(1, buckets)]
        cuts = df.agg(F.percentile_approx(order_by, shares, 10_000)).first()[0]
        bucket = _bucket(F.coalesce(F.col(order_by), F.lit(lo)), sorted(set(cuts)))
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket, so this unpartitioned running sum is small by design.
    running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0))
                            .alias("_offset"))
    ranked = with_bucket.join(F.broadcast(offsets), "_bucket")
    within = Window.partitionBy("_bucket").orderBy(F.col(order_by).asc_nulls_first(),
                                                   *[F.col(c) for c in tiebreak])
    key = F.lit(start_after) + F.col("_offset") + F.row_number().over(within)
    return ranked.withColumn(key_name, key.cast("bigint")).drop("_bucket", "_offset"), int(n)


def number_by_batch(df: DataFrame, batch: str, order_by: str, key_name: str, start_after: int,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``key_name`` = ``start_after`` + rank of (``batch``, ``order_by``), both integers.

    Gives the keys that numbering one batch after the other would give. ``df`` should be a
    written table: one aggregate finds how many rows there are and where to cut each
    batch into buckets of about ``rows_per_bucket`` rows, so no task ranks a whole batch.
    """
    n = df.count()
    parts = min(MOST_BUCKETS, math.ceil(n / rows_per_bucket))
    bucket = F.lit(0)
    if parts > 1:
        cuts = df.agg(F.percentile_approx(order_by, [i / parts for i in range(1, parts)], 10_000)).first()[0]
        bucket = _bucket(F.col(order_by), sorted(set(cuts)))
    dealt = df.withColumn("_bucket", bucket)
    counts = dealt.groupBy(F.col(batch).alias("_batch"), F.col("_bucket").alias("_in")).agg(F.count("*").alias("_n"))
    # One row per bucket, so this unpartitioned running sum is small by design.
    running = Window.orderBy("_batch", "_in").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_batch", "_in", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    own = F.row_number().over(Window.partitionBy(batch, "_bucket").orderBy(order_by))
    return (dealt.withColumn("_own", own)
            .join(F.broadcast(offsets), (F.col(batch) == F.col("_batch")) & (F.col("_bucket") == F.col("_in")))
            .withColumn(key_name, (F.lit(start_after) + F.col("_offset") + F.col("_own")).cast("bigint"))
            .drop("_bucket", "_own", "_batch", "_in", "_offset"))


#: With this many cut points, finding a value's bucket stays one short expression.
MOST_BUCKETS = 256


def _bucket(value: Column, cuts: list[int], first: int = 0) -> Column:
    """How many of the ascending ``cuts`` are at or below ``value``, by halving."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    return F.when(value < F.lit(cuts[middle]), _bucket(value, cuts[:middle], first)) \
        .otherwise(_bucket(value, cuts[middle + 1:], first + middle + 1))


def max_key(df: DataFrame, column: str) -> int:
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


SINGLE_TASK_ROWS = 1_000_000


def assign_keys_after(df: DataFrame, order_by: str, key_name: str, current_max: DataFrame,
                      rows: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Keys after the largest key of a one-row frame ``current_max`` (column ``_max``).

    Stays lazy (no job runs until the result is used). Up to
    ``SINGLE_TASK_ROWS`` rows are ranked in one ordered window; the caller
    passes ``rows`` (the row count) so larger inputs can take the bucketed path
    of :func:`assign_keys` instead.
    """
    if rows > SINGLE_TASK_ROWS:
        raise ValueError("too many rows for a single ranked task; use assign_keys")
    order = Window.orderBy(F.col(order_by).asc_nulls_first(), *[F.col(c) for c in tiebreak])
    ranked = df.withColumn("_rank", F.row_number().over(order))
    base = F.broadcast(current_max.select(F.coalesce(F.col("_max"), F.lit(0)).alias("_base")))
    return ranked.crossJoin(base).withColumn(
        key_name, (F.col("_base") + F.col("_rank")).cast("bigint")).drop("_rank", "_base")
