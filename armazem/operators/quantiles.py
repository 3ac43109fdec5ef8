"""Exact and approximate quantiles of one numeric column.

Exact quantiles use linear interpolation at position ``p * (n - 1)`` of the
sorted non-NULL values (the rule of pandas and of Spark's ``percentile``).

Spark's ``percentile`` keeps a value -> count map and merges it in one task, so
its memory grows with the number of distinct values. :func:`exact_quantiles`
uses it only while the input is at most ``exact_limit`` rows. Above that it
narrows the wanted ranks to brackets of values with ``percentile_approx``
(rank error ``n / accuracy``), counts exactly how many values lie below each
bracket, and repeats inside the brackets until each holds at most ``exact_limit``
rows; the values in the final brackets are counted per distinct value and the
wanted ranks read off running sums. Every pass is a distributed aggregate that
serves all ranks, so more cut points need no more passes; only a few scalars per
quantile reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_EXACT_LIMIT = 2_000_000
DEFAULT_ACCURACY = 10_000


def _interpolate(position: float, lower_value: float, upper_value: float) -> float:
    lower = math.floor(position)
    upper = math.ceil(position)
    if upper == lower or lower_value == upper_value:
        return float(lower_value)
    return (upper - position) * lower_value + (position - lower) * upper_value


@dataclass(frozen=True)
class _Bracket:
    """Values from ``lo`` to ``hi``; ``below`` and ``upto`` rows are less, and at most ``hi``."""

    lo: float
    hi: float
    below: int
    upto: int
    ranks: tuple[int, ...]

    @property
    def size(self) -> int:
        return self.upto - self.below

    def holds(self) -> Column:
        return (F.col("v") >= self.lo) & (F.col("v") <= self.hi)


def _narrowed(values: DataFrame, wide: list[_Bracket], accuracy: int) -> list[_Bracket]:
    """A closer bracket for every rank of ``wide``, found in two passes over the values."""
    sketches = []
    for b in wide:
        error = 2 * (b.size // accuracy + 1)
        around = [min(max(r - b.below + side, 0) / (b.size - 1), 1.0) for r in b.ranks for side in (-error, error)]
        sketches.append(F.percentile_approx(F.when(b.holds(), F.col("v")), around, accuracy))
    found = values.agg(*[s.alias(str(i)) for i, s in enumerate(sketches)]).first()
    asked = [(b, r, found[i][2 * j], found[i][2 * j + 1]) for i, b in enumerate(wide) for j, r in enumerate(b.ranks)]
    counts = values.agg(*[F.count_if(F.col("v") < lo).alias(f"below{i}") for i, (_, _, lo, _) in enumerate(asked)],
                        *[F.count_if(F.col("v") <= hi).alias(f"upto{i}") for i, (_, _, _, hi) in enumerate(asked)]).first()
    closer: dict[tuple, list[int]] = {}
    for i, (b, rank, lo, hi) in enumerate(asked):
        below, upto = counts[f"below{i}"], counts[f"upto{i}"]
        if below > rank:  # the sketch missed the rank on this side
            lo, below = b.lo, b.below
        if upto <= rank:
            hi, upto = b.hi, b.upto
        closer.setdefault((lo, hi, below, upto), []).append(rank)
    return [_Bracket(*limits, tuple(ranks)) for limits, ranks in closer.items()]


def _values_at_ranks(values: DataFrame, n: int, ranks: list[int], exact_limit: int, accuracy: int) -> dict[int, float]:
    """The values at 0-based ``ranks`` of the sorted column ``v`` of ``values``."""
    ends = values.agg(F.min("v"), F.max("v")).first()
    wide, final = [_Bracket(ends[0], ends[1], 0, n, tuple(ranks))], []
    while wide:
        largest = max(b.size for b in wide)
        closer = _narrowed(values, wide, accuracy)
        # A run of one repeated value doesn't shrink, but has few distinct values to count.
        done = [b for b in closer if b.lo == b.hi or b.size <= exact_limit or b.size >= largest]
        final += done
        wide = [b for b in closer if b not in done]
    at = {r: b.lo for b in final if b.lo == b.hi for r in b.ranks}
    rest = [b for b in final if b.lo != b.hi]
    if rest:
        inside = F.array_compact(F.array(*[F.when(b.holds(), F.lit(i)) for i, b in enumerate(rest)]))
        counted = values.select("v", F.explode(inside).alias("b")).groupBy("b", "v").agg(F.count("*").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
        wanted = F.array(*[F.array(*[F.lit(r - b.below).cast("bigint") for r in b.ranks]) for b in rest])
        hit = F.filter(F.get(wanted, "b"), lambda r: (r < F.col("upto")) & (r >= F.col("upto") - F.col("n")))
        for row in counted.withColumn("upto", upto).select("b", "v", F.explode(hit).alias("r")).collect():
            at[row["r"] + rest[row["b"]].below] = row["v"]
    return at


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float], *,
                    exact_limit: int = DEFAULT_EXACT_LIMIT,
                    accuracy: int = DEFAULT_ACCURACY, n: int | None = None
                    ) -> list[float | None]:
    """Exact interpolated quantiles of ``column`` at each of ``probs``.

    NULLs are ignored; an empty input gives ``None`` for every quantile.
    Values are compared as doubles. ``n``, the count of non-NULL values, may be
    passed when already known.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    if n is None:
        n = values.count()
    if n == 0:
        return [None for _ in probs]
    if n <= exact_limit:
        row = values.agg(F.percentile("v", F.array(*[F.lit(float(p)) for p in probs]))).first()
        return [float(x) for x in row[0]]
    positions = [p * (n - 1) for p in probs]
    ranks = {r for pos in positions for r in (math.floor(pos), math.ceil(pos))}
    at = _values_at_ranks(values, n, sorted(ranks), exact_limit, accuracy)
    return [_interpolate(pos, at[math.floor(pos)], at[math.ceil(pos)]) for pos in positions]


def rounded_cut(value: float | None, scale: int = 4) -> Decimal | None:
    """A cut point rounded half up to ``scale`` places, as an exact decimal.

    Rounds the shortest decimal text of the double, as Spark's ``round`` does.
    """
    if value is None:
        return None
    return Decimal(repr(value)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def exact_cuts(df: DataFrame, column: str, probs: Sequence[float], **options):
    """Quantiles rounded to four places (decimals), the cut points of the labels."""
    return [rounded_cut(v) for v in exact_quantiles(df, column, probs, **options)]


def small_exact_quantiles(df: DataFrame, series: dict[str, Sequence[float]]
                          ) -> dict[str, list[float | None]]:
    """Exact quantiles of several columns of one frame in a single aggregate.

    Only for columns known to hold at most ``DEFAULT_EXACT_LIMIT`` values each
    (Spark's ``percentile`` keeps every distinct value of a column).
    """
    aggs = [F.percentile(F.col(c).cast("double"), F.array(*[F.lit(float(p)) for p in probs]))
            .alias(c) for c, probs in series.items()]
    row = df.agg(*aggs).first()
    return {c: ([None] * len(probs) if row[c] is None else [float(x) for x in row[c]])
            for c, probs in series.items()}


def lower_rank_quantiles(df: DataFrame, column: str, probs: Sequence[float],
                         relative_error: float = 0.001) -> list[float | None]:
    """Approximate quantiles with rank error at most ``relative_error * n``.

    Uses Spark's Greenwald-Khanna sketch (``percentile_approx``): one
    distributed pass with mergeable per-partition summaries, constant memory.
    Each result is a value present in the column.
    """
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    row = df.agg(F.percentile_approx(F.col(column).cast("double"),
                                     [float(p) for p in probs], accuracy)).first()
    if row[0] is None:
        return [None for _ in probs]
    return [float(x) for x in row[0]]
