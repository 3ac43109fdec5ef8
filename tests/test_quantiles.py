"""Exact quantiles: the bracketed large-input path equals the direct one."""

from __future__ import annotations

import numpy as np
import pytest

from armazem.operators.keys import assign_keys
from armazem.operators.quantiles import exact_quantiles, lower_rank_quantiles, rounded_cut

PROBS = (0.0, 0.2, 0.25, 0.33, 0.5, 0.66, 0.75, 0.8, 1.0)


@pytest.mark.parametrize("kind", ["spread", "ties", "skewed"])
def test_bracketed_path_matches_numpy(spark, kind):
    rng = np.random.default_rng(11)
    if kind == "spread":
        values = rng.integers(-5000, 500000, 20000) / 100
    elif kind == "ties":
        values = rng.integers(0, 12, 20000).astype(float)
    else:  # a third of all rows on one value
        values = np.concatenate([np.full(7000, 50.0), rng.exponential(300, 13000).round(2)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(7)
    small = exact_quantiles(df, "v", PROBS, exact_limit=500, accuracy=100)
    direct = exact_quantiles(df, "v", PROBS)
    want = np.quantile(values, PROBS, method="linear")
    assert np.allclose(small, want, rtol=0, atol=1e-9)
    assert np.allclose(direct, want, rtol=0, atol=1e-9)


def test_seed_quartiles_interpolate(spark):
    df = spark.createDataFrame([(2500.0,), (100.0,), (150.0,), (50.0,)], "v double")
    assert exact_quantiles(df, "v", (0.25, 0.5, 0.75)) == [87.5, 125.0, 737.5]
    assert exact_quantiles(df.where("v < 0"), "v", (0.5,)) == [None]
    assert str(rounded_cut(0.33 * 3 + 87.49995)) == "88.4900"


def test_sketch_rank_error(spark):
    rng = np.random.default_rng(3)
    values = np.sort(rng.integers(0, 10**6, 30000) / 100)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for p, got in zip((0.25, 0.5, 0.75), lower_rank_quantiles(df, "v", (0.25, 0.5, 0.75), 0.0005)):
        lo = np.searchsorted(values, got, "left")
        hi = np.searchsorted(values, got, "right")
        assert lo - 0.001 * len(values) <= p * len(values) <= hi + 0.001 * len(values)
        assert got in set(values)


def test_keys_are_dense_and_partition_free(spark):
    keys = list(range(5, 3000, 7)) + [10**12, 10**12 + 3]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    for parts, per_bucket in ((1, 10**6), (9, 50)):
        out, n = assign_keys(df.repartition(parts), "k", "sk", 100, rows_per_bucket=per_bucket)
        got = sorted((r["k"], r["sk"]) for r in out.collect())
        assert n == len(keys)
        assert got == [(k, 100 + i + 1) for i, k in enumerate(sorted(keys))]


def test_more_cut_points_need_no_more_passes(spark):
    df = spark.range(30000).selectExpr("cast(id * 7919 % 30011 as double) AS v")
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for probs in ((0.5,), PROBS):
        group = f"quantiles-{len(probs)}"
        spark.sparkContext.setJobGroup(group, group)
        found = exact_quantiles(df, "v", probs, exact_limit=300, accuracy=100)
        jobs.append(len(tracker.getJobIdsForGroup(group)))
        assert np.allclose(found, np.quantile(np.arange(30000) * 7919 % 30011, probs))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0] + 2
