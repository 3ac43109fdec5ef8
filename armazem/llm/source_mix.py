"""Mixing sources to target weights by entropy balancing.

Each source gets a target in words. Among all document rates between 0 and
``MOST_COPIES`` that meet the target, entropy balancing takes those closest to
the base rate 1 (least relative entropy): the odds of a rate are tilted by
``exp(lambda * size)``, with one multiplier for each source. The multiplier solves
a convex dual. The duals of the sources are independent, so Newton's method runs
for all of them at once, each on its source's table of distinct sizes (a source of
N words has fewer than ``sqrt(2 N)`` of them).

Rates become copies by systematic rounding along the documents sorted by size:
running totals of copies and of rates never part by a whole copy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armazem.llm.numbering import numbered
from armazem.session import new_run_dir

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
_OFFSETS = (np.arange(256) + 0.5) / 256


def balanced_rates(sizes: np.ndarray, counts: np.ndarray, target: float) -> np.ndarray:
    """Rate for each size such that ``counts * sizes * rates`` adds up to ``target``."""
    words = float((sizes * counts).sum())
    if target >= MOST_COPIES * words * (1 - 1e-12):
        return np.full(len(sizes), float(MOST_COPIES))
    scaled = sizes / (words / counts.sum())
    low, high, at = -np.inf, np.inf, 0.0
    for _ in range(200):
        rates = MOST_COPIES / (1 + np.exp(-np.clip(at * scaled, -700, 700)))
        excess = float((counts * sizes * rates).sum()) - target
        if abs(excess) <= 1e-9 * words:
            break
        low, high = (low, at) if excess > 0 else (at, high)
        slope = float((counts * sizes * scaled * rates * (1 - rates / MOST_COPIES)).sum())
        step = at - excess / slope if slope else np.nan
        if not low < step < high:  # outside what is known to hold the root
            step = (low + high) / 2 if np.isfinite(low + high) else 2 * at + (1 if excess < 0 else -1)
        at = step
    return rates


def _rounded(cells: pd.DataFrame) -> pd.DataFrame:
    """Rates of a source's sizes, and where each size begins on the running total."""
    cells = cells.sort_values("size", ignore_index=True)
    sizes, counts, target = cells["size"].to_numpy(float), cells["docs"].to_numpy(float), cells["target"].iloc[0]
    rates = balanced_rates(sizes, counts, target)
    begins = np.concatenate(([0.0], np.cumsum(counts * rates)[:-1]))
    errors = []
    for offset in _OFFSETS:  # the start of the rounding grid that lands nearest to the target
        copies = np.floor(begins + counts * rates + offset) - np.floor(begins + offset)
        errors.append(abs(float((copies * sizes).sum()) - target))
    return cells[["source_no", "size"]].assign(rate=rates, begin=begins + _OFFSETS[int(np.argmin(errors))])


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``source_no`` and ``target`` to one row for each ``source`` with its ``source_size``.

    Sources in code-point order, null last, weigh WEIGHTS in turn and share SHARE of
    all words. No target exceeds MOST_COPIES times its source; the excess goes to
    the others by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    weights = F.array(*map(F.lit, WEIGHTS))
    weighed = (sources.withColumn("source_no", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
               .withColumn("weight", F.get(weights, F.col("source_no") % len(WEIGHTS)).cast("double"))
               .withColumn("most", MOST_COPIES * F.col("source_size").cast("double")))
    # the level at which water stands when vessels of size `most` fill up in this order
    rising = everything.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    level = ((SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    open_level = F.max(F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))).over(everything)
    return (weighed.withColumn("level", level).withColumn("open", open_level)
            .select("source", "source_size", "source_no",
                    F.least("most", F.coalesce(F.col("open") * F.col("weight"), "most")).alias("target")))


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """How often the mix takes each document.

    Returns one row for each row of ``docs``, kept whole in the struct ``row``, with
    its ``size`` in words, its source's ``source_size`` and ``target``, and
    ``copies`` (0 to MOST_COPIES). ``size`` may be given instead of ``text``. Null texts have size 0, null sources are one
    source, and rows alike in id and size may be told apart by nothing, which changes
    no result. Reruns give the same copies.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "source-mix")
    size = word_count("text") if size is None else size
    docs.select(F.struct("*").alias("row"), size.alias("size")).write.parquet(folder)
    sized = spark.read.parquet(folder)
    cells = sized.groupBy(F.col("row.source").alias("source"), "size").agg(F.count("*").alias("docs"))
    targets = source_targets(cells.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size")))
    rates = (cells.join(targets, cells["source"].eqNullSafe(targets["source"])).select("source_no", "size", "docs", "target")
             .groupBy("source_no").applyInPandas(_rounded, "source_no int, size long, rate double, begin double"))
    placed = (sized.join(targets, F.col("row.source").eqNullSafe(F.col("source")))
              .withColumn("id", F.col("row.doc_id")).withColumn("cell", F.xxhash64("source_no", "size")))
    ranked = numbered(placed, "cell", ["id"], sized.count(), "place")
    end = F.floor(F.col("begin") + (F.col("place") + 1) * F.col("rate"))
    start = F.floor(F.col("begin") + F.col("place") * F.col("rate"))
    return ranked.join(rates, ["source_no", "size"]).select(
        "row", "size", "source_size", "target", F.least(end - start, F.lit(MOST_COPIES)).cast("int").alias("copies"))
