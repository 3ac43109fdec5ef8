"""Streaming sales jobs: restarts, replays and micro-batch splits change nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal

from armazem.model import SALES_FEED_SCHEMA
from armazem.streaming import sales_stream as S
from seed import empty_warehouse


def _land(spark, folder, name, rows, when):
    df = spark.createDataFrame(rows, SALES_FEED_SCHEMA).coalesce(1)
    tmp = tempfile.mkdtemp(prefix="land-")
    df.write.mode("overwrite").parquet(tmp + "/f")
    part = [p for p in os.listdir(tmp + "/f") if p.endswith(".parquet")][0]
    target = os.path.join(folder, name)
    os.link(os.path.join(tmp, "f", part), target)
    os.utime(target, (when, when))


def _rows(day, sale_rows, rerun=False):
    hour = 14 if rerun else 2
    t = dt.datetime(day.year, day.month, day.day, hour)
    name = f"vendas_{day:%Y%m%d}{'_r2' if rerun else ''}.csv"
    return [(v, c, p, s, d, q, Decimal(u) if u is not None else None, t, name)
            for v, c, p, s, d, q, u in sale_rows]


D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)
# Made-up sales: a late copy of sale 1 with another quantity, a NULL price,
# an exact copy within a file, and sale 5 first sent without a price.
FILES = [
    ("a.parquet", _rows(D1, [(1, 1, 1, 1, D1, 2, "10.00"), (2, 2, 1, 1, D1, 1, "5.00"),
                             (2, 2, 1, 1, D1, 1, "5.00"), (5, 1, 1, 1, D1, 1, None)])),
    ("b.parquet", _rows(D2, [(1, 1, 1, 1, D1, 3, "10.00"), (3, 1, 1, 1, D2, 4, "2.50"),
                             (5, 1, 1, 1, D1, 2, "7.00")])),
    ("c.parquet", _rows(D3, [(4, 2, 1, 1, D3, 1, "1.00"), (3, 1, 1, 1, D2, 9, "9.99")])),
]
EXPECTED = {D1: (3, Decimal("39.00"), 5), D2: (1, Decimal("10.00"), 4), D3: (1, Decimal("1.00"), 1)}


def _landing(spark, files):
    folder = tempfile.mkdtemp(prefix="landing-")
    base = time.time() - 100
    for i, (name, rows) in enumerate(files):
        _land(spark, folder, name, rows, base + i)
    return folder


def _revenue(spark, out):
    return {r["dt_venda"]: (r["vendas"], r["receita"], r["unidades"])
            for r in S.daily_revenue(spark, out).collect()}


def test_revenue_counts_each_sale_once(spark):
    landing = _landing(spark, FILES)
    run = tempfile.mkdtemp(prefix="rev-")
    out = S.RevenueStream(run + "/chosen", run + "/ckpt")
    S.start_revenue_stream(spark, landing, out).awaitTermination()
    assert _revenue(spark, out) == EXPECTED


def test_revenue_restart_and_split_give_the_same(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    run = tempfile.mkdtemp(prefix="rev-")
    out = S.RevenueStream(run + "/chosen", run + "/ckpt")
    base = time.time() - 100
    _land(spark, folder, FILES[0][0], FILES[0][1], base)
    S.start_revenue_stream(spark, folder, out).awaitTermination()
    for i, (name, rows) in enumerate(FILES[1:], start=1):
        _land(spark, folder, name, rows, base + i)
    S.start_revenue_stream(spark, folder, out).awaitTermination()
    assert _revenue(spark, out) == EXPECTED
    # Replaying a micro-batch adds nothing.
    batch = spark.createDataFrame(FILES[1][1], SALES_FEED_SCHEMA)
    S.revenue_batch(spark, batch, out, 99)
    assert _revenue(spark, out) == EXPECTED
    # All files in one micro-batch give the same result.
    run2 = tempfile.mkdtemp(prefix="rev-")
    out2 = S.RevenueStream(run2 + "/chosen", run2 + "/ckpt")
    S.start_revenue_stream(spark, _landing(spark, FILES), out2, files_per_batch=None) \
        .awaitTermination()
    assert _revenue(spark, out2) == EXPECTED


def _seeded_dims(spark):
    from armazem.plans.loads import daily_load
    from armazem.sources.store import SnapshotStore
    from seed import seed_feeds
    result = daily_load(spark, seed_feeds(spark), empty_warehouse(spark),
                        SnapshotStore(spark, tempfile.mkdtemp(prefix="seed-")))
    return result.warehouse


def test_fact_stream_appends_each_sale_once(spark):
    w = _seeded_dims(spark)
    results = []
    for per_batch in (1, None):
        run = tempfile.mkdtemp(prefix="fact-")
        out = S.FactStream(run + "/fact", run + "/unmatched", run + "/ckpt")
        S.start_fact_stream(spark, _landing(spark, FILES), w.fact, w.dims, out,
                            files_per_batch=per_batch).awaitTermination()
        S.fact_batch(spark, spark.createDataFrame(FILES[2][1], SALES_FEED_SCHEMA),
                     w.fact, w.dims, out, 99)
        rows = S.appended_stream_facts(spark, out).collect()
        results.append(sorted((r["cod_venda_origem"], r["qtde"], r["valor_unitario"])
                              for r in rows))
        ids = [r["fato_id"] for r in rows]
        assert len(ids) == len(set(ids)) and min(ids) > 4
    # Sales 1 to 4 were loaded by the seed load, so only sale 5 is new here.
    assert results[0] == results[1] == [(5, 2, Decimal("7.00"))]
