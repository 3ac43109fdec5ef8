"""Versions in one spelling against a plain merge, and loads that continue from them."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from itertools import groupby

from armazem.functions.spelling import standard_spelling
from armazem.model import ENTITIES, FACT, FACT_COLUMNS, FACT_ENTITIES, FEED_SCHEMAS, SELLER
from armazem.operators.history import latest
from armazem.plans.aftercare import loaded_period
from armazem.plans.catchup import load_histories
from armazem.plans.standardise import standardise
from armazem.sources.store import SnapshotStore
from seed import D1, empty_warehouse, seed_feeds, stamp


def store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="spelling-"))


def test_one_spelling():
    assert standard_spelling("  José \t da  Silva ") == "JOSÉ DA SILVA"
    assert standard_spelling(" A@B.Test", lower=True) == "a@b.test"
    assert standard_spelling(" \n") is None and standard_spelling(None) is None


def test_versions_match_a_plain_merge_and_stay_as_they_are(spark, odd):
    period = loaded_period(spark, odd, ENTITIES)
    dims = {e.name: period.dimension(e) for e in ENTITIES}
    target = store(spark)
    found = standardise(dims, period.fact, target).collect()
    expected = Counter()
    for e in ENTITIES:
        sales = Counter(r[0] for r in period.fact.select(e.surrogate_key).collect()) if e in FACT_ENTITIES else Counter()
        text = lambda c, v: standard_spelling(v, c == "email") if isinstance(v, str) else v
        rows = sorted(dims[e.name].collect(), key=lambda r: (r[e.business_key], r.dt_inicio, r.dt_fim or dt.date.max, r[e.surrogate_key]))
        for (key, values), run in groupby(rows, key=lambda r: (r[e.business_key], tuple(text(c, r[c]) for c in e.tracked))):
            run = list(run)
            expected[e.dimension, key, run[0].dt_inicio, run[-1].dt_fim, run[-1].ativo,
                     "|".join("" if v is None else str(v) for v in values), len(run), sum(sales[r[e.surrogate_key]] for r in run)] += 1
    assert Counter(map(tuple, found)) == expected
    assert any(r.versoes > 1 for r in found)

    again = standardise({e.name: target.read(e.dimension) for e in ENTITIES}, target.appended(FACT, list(FACT_COLUMNS)), store(spark))
    assert Counter((*r[:6], r.vendas) for r in again.collect()) == Counter((*r[:6], r.vendas) for r in found)


def test_later_files_reopen_no_merged_version(spark):
    feeds, start, target = seed_feeds(spark), empty_warehouse(spark), store(spark)
    _, first = load_histories(spark, {e.feed: feeds[e.feed] for e in ENTITIES}, start.dims, store(spark))
    standardise({name: latest(h) for name, h in first.items()}, start.fact, target)
    day = D1 + dt.timedelta(days=3)
    t, f = stamp(day, "vendedores")
    # Made up: one seller typed differently, one who moved.
    sent = spark.createDataFrame([(1, " bento", "Centro-Oeste ", dt.date(2018, 8, 6), t, f), (2, "Lídia", "SUL", dt.date(2019, 3, 11), t, f)],
                                 FEED_SCHEMAS[SELLER.feed])
    _, second = load_histories(spark, {SELLER.feed: sent}, {SELLER.name: target.read(SELLER.dimension)}, target, (SELLER,))
    assert Counter(r.cod_vendedor for r in latest(second[SELLER.name]).collect()) == {1: 1, 2: 2, 3: 1}
