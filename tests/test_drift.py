"""The drift profile against a plain count."""

from __future__ import annotations

import pytest

from armazem.operators.drift import drift_profile


@pytest.mark.parametrize("table", ["feed_produto", "feed_vendedor"])
def test_profile_matches_a_plain_count(spark, odd, table):
    feed = spark.read.parquet(f"{odd}/{table}.parquet")
    rows, columns = feed.collect(), [c for c in feed.columns if c not in ("dt_carga", "source_file")]
    files = {}
    for r in rows:
        files.setdefault(r.source_file, []).append(r)
    order = sorted(files, key=lambda f: (min(r.dt_carga for r in files[f]), f is None, f or ""))
    want = set()
    for c in columns:
        known, lines, gaps = set(), 0, 0
        for f in order:
            values = [r[c] for r in files[f]]
            own, n, nulls = set(values) - {None}, len(values), values.count(None)
            want.add((table, f, c, n, nulls, nulls / n, gaps / lines if lines else None, len(own), len(own - known)))
            known, lines, gaps = known | own, lines + n, gaps + nulls
    assert {tuple(r) for r in drift_profile(table, feed).collect()} == want
