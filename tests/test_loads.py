"""The nightly load on a tiny seed warehouse: counts, laws, reruns and failures."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from armazem.model import CUSTOMER, SELLER
from armazem.operators import enrich as E
from armazem.plans.loads import appended_facts, committed_warehouse, daily_load, history_load
from armazem.sources.store import SnapshotStore
from seed import D1, D2, empty_warehouse, seed_feeds, stamp


def store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="armazem-test-"))


@pytest.fixture(scope="module")
def first_load(spark):
    return daily_load(spark, seed_feeds(spark), empty_warehouse(spark), store(spark))


def test_days_and_counts(first_load):
    days = {d.load_date: d for d in first_load.days}
    assert sorted(days) == [D1, D2]
    assert days[D1].facts_loaded == 2 and days[D2].facts_loaded == 2
    assert days[D2].active_customers == 3 and days[D2].total_facts == 4
    assert all(d.status == "SUCCESS" for d in first_load.days)


def test_appended_facts(spark, first_load):
    rows = sorted(appended_facts(first_load).collect(), key=lambda r: r["cod_venda_origem"])
    assert [r["cod_venda_origem"] for r in rows] == [1, 2, 3, 4]
    assert [r["vl_total"] for r in rows] == [Decimal("50.00"), Decimal("320.00"),
                                            Decimal("120.00"), Decimal("90.00")]
    assert len({r["fato_id"] for r in rows}) == 4
    assert [r["data_sk"] for r in rows] == [20240303, 20240303, 20240304, 20240304]


def test_reconciliation_law(first_load):
    for d in first_load.days:
        for f in d.files:
            assert f.received == f.rejected + f.present + f.unmatched + f.loaded


def test_rerun_on_own_output_loads_nothing(spark, first_load):
    again = daily_load(spark, seed_feeds(spark), first_load.warehouse, store(spark))
    assert [d.facts_loaded for d in again.days] == [0, 0]
    before = first_load.warehouse.dims["cliente"].orderBy("cliente_sk").collect()
    after = again.warehouse.dims["cliente"].orderBy("cliente_sk").collect()
    assert before == after


def test_failed_day_keeps_nothing(spark):
    result = daily_load(spark, seed_feeds(spark), empty_warehouse(spark), store(spark),
                        fail_on={D1})
    days = {d.load_date: d for d in result.days}
    assert days[D1].status == "FAILED" and days[D1].facts_loaded == 0
    # Customers of day one were not kept, so day two's sales cannot be keyed.
    assert days[D2].status == "SUCCESS" and days[D2].facts_loaded == 0
    statuses = {r["status"] for r in result.warehouse.log.collect()}
    assert statuses == {"FAILED", "SUCCESS"}


def test_a_killed_load_continues_from_its_last_commit(spark, first_load):
    class Killed(BaseException):
        pass

    stopped = store(spark)
    commit = stopped.commit

    def killed(entries, label=""):
        if label == str(D2):  # the second day's facts are written, but not committed
            raise Killed
        return commit(entries, label)

    stopped.commit = killed
    with pytest.raises(Killed):
        daily_load(spark, seed_feeds(spark), empty_warehouse(spark), stopped)
    again = SnapshotStore(spark, stopped.root)
    left = committed_warehouse(spark, again, empty_warehouse(spark))
    assert left.fact.count() == 2
    assert [r["status"] for r in left.log.orderBy("logid").collect()] == ["SUCCESS", "RUNNING"]
    result = daily_load(spark, seed_feeds(spark), left, again)
    assert [d.facts_loaded for d in result.days] == [0, 2]
    key = lambda r: tuple(map(str, r))
    rows = lambda frame: sorted(map(key, frame.collect()))
    assert rows(result.warehouse.fact) == rows(first_load.warehouse.fact)
    for name, dim in first_load.warehouse.dims.items():
        assert rows(result.warehouse.dims[name]) == rows(dim)


def _history_laws(dim, entity):
    rows = dim.collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r[entity.business_key], []).append(r)
    for versions in by_key.values():
        assert sum(1 for v in versions if v["ativo"]) == 1
        ordered = sorted(versions, key=lambda v: v["dt_inicio"])
        for a, b in zip(ordered, ordered[1:]):
            assert a["dt_fim"] == b["dt_inicio"] and not a["ativo"]
    assert len({r[entity.surrogate_key] for r in rows}) == len(rows)


def test_history_changes_reverts_and_same_day_updates(spark):
    from armazem.model import FEED_SCHEMAS
    # Made-up seller records: a change, a same-day second change, a revert.
    day = [dt.date(2024, 3, d) for d in (1, 2, 3)]
    rows = []
    for d, region, rerun in ((day[0], "SUL", False), (day[1], "NORTE", False),
                             (day[1], "LESTE", True), (day[2], "SUL", False)):
        t, f = stamp(d, "vendedores", rerun)
        rows.append((7, "Carla", region, dt.date(2020, 1, 1), t, f))
        rows.append((8, "Bruno", "SUL", dt.date(2020, 1, 1), t, f))
    feed = spark.createDataFrame(rows, FEED_SCHEMAS["feed_vendedor"])
    start = empty_warehouse(spark).dims["vendedor"]
    dim = history_load(spark, SELLER, feed, start, store(spark))
    carla = sorted((r for r in dim.collect() if r["cod_vendedor"] == 7),
                   key=lambda r: r["dt_inicio"])
    assert [(r["regiao"], r["dt_inicio"], r["dt_fim"]) for r in carla] == [
        ("SUL", day[0], day[1]), ("LESTE", day[1], day[2]), ("SUL", day[2], None)]
    assert sum(1 for r in dim.collect() if r["cod_vendedor"] == 8) == 1
    _history_laws(dim, SELLER)
    again = history_load(spark, SELLER, feed, dim, store(spark))
    key = lambda r: r["vendedor_sk"]
    assert sorted(again.collect(), key=key) == sorted(dim.collect(), key=key)


def test_customer_history_on_real_feed(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/feed_cliente.parquet")
    dim = spark.read.parquet(f"{sf001}/dim_cliente.parquet")
    out = history_load(spark, CUSTOMER, feed, dim, store(spark))
    _history_laws(out, CUSTOMER)
    given = {r["cliente_sk"]: r for r in dim.collect()}
    top = max(given)
    for r in out.collect():
        if r["cliente_sk"] in given:
            assert r["cod_cliente"] == given[r["cliente_sk"]]["cod_cliente"]
        else:
            assert r["cliente_sk"] > top
    assert out.where(F.col("ativo")).count() >= dim.where(F.col("ativo")).count()


def test_golden_labels_on_the_seed(spark, first_load):
    w = first_load.warehouse
    cuts = E.compute_cuts(E.analysable(w.fact))
    assert [float(c) for c in cuts.band] == [80.0, 170.0]
    assert [float(c) for c in cuts.seller] == [142.8, 218.0]
    assert [float(c) for c in cuts.tier] == [122.0, 260.0]
    assert [float(c) for c in cuts.ticket] == [27.5]
    labelled = {r["cod_venda_origem"]: r for r in E.enrich(E.analysable(w.fact), cuts).collect()}
    want = {
        1: ("Low", "Média Performance", "Ticket Baixo", "Prata", "Fim de Semana", "Novo"),
        2: ("High", "Alta Performance", "Ticket Alto", "Ouro", "Fim de Semana", "Novo"),
        3: ("Medium", "Média Performance", "Ticket Alto", "Prata", "Dia Útil", "Recorrente"),
        4: ("Medium", "Baixa Performance", "Ticket Baixo", "Bronze", "Dia Útil", "Novo"),
    }
    for sale, labels in want.items():
        r = labelled[sale]
        assert (r["faixa_venda"], r["performance_vendedor"], r["classificacao_ticket"],
                r["categoria_cliente"], r["tipo_dia"], r["novo_recorrente"]) == labels
        assert r["sazonalidade"] == "Outono"


def test_rerun_on_real_feeds_loads_nothing(spark, sf001):
    from armazem.plans.loads import Warehouse
    names = ("feed_cliente", "feed_produto", "feed_vendedor", "feed_fornecedor", "feed_vendas")
    feeds = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in names}
    dims = {e: spark.read.parquet(f"{sf001}/dim_{e}.parquet")
            for e in ("cliente", "produto", "vendedor", "fornecedor")}
    start = Warehouse(dims, spark.read.parquet(f"{sf001}/fato_vendas.parquet"),
                      spark.read.parquet(f"{sf001}/etl_log.parquet"))
    first = daily_load(spark, feeds, start, store(spark))
    assert sum(d.facts_loaded for d in first.days) > 0
    again = daily_load(spark, feeds, first.warehouse, store(spark))
    assert [d.facts_loaded for d in again.days] == [0] * len(first.days)
    for d in again.days:
        for f in d.files:
            assert f.received == f.rejected + f.present + f.unmatched + f.loaded
    for name in dims:
        key = lambda r: tuple(str(v) for v in r)
        assert sorted(first.warehouse.dims[name].collect(), key=key) == \
            sorted(again.warehouse.dims[name].collect(), key=key)
    assert again.warehouse.fact.count() == first.warehouse.fact.count()
