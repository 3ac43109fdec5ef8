"""One-pass histories and period loads agree with file-by-file merges and nightly runs."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from armazem.model import ENTITIES, FACT, FACT_ENTITIES, FEED_SCHEMAS, FEED_TABLES, SELLER
from armazem.operators import facts as FA
from armazem.operators.history import as_left_by, latest, snapshot_changes
from armazem.operators.keys import assign_keys, number_by_batch
from armazem.operators.scd2 import merge_batch
from armazem.plans import aftercare as A
from armazem.plans.catchup import LOADED, load_period, reconciliation
from armazem.plans.loads import NightlyRun, daily_load, files_by_day, write_history
from armazem.plans.staging import StagedFeed, from_files
from armazem.sources.store import SnapshotStore
from seed import D1, D2, at, empty_warehouse, seed_feeds, stamp


def store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="history-"))


def rows(frame):
    return sorted(tuple(map(str, r)) for r in frame.collect())


def test_every_state_equals_the_merge_of_its_file(spark):
    # Made-up sellers that change, revert, change twice on a day and come late.
    days = [dt.date(2024, 3, d) for d in (1, 2, 2, 3, 5)]
    regions = {7: ["SUL", "NORTE", "LESTE", "SUL", "SUL"], 8: ["SUL", "SUL", "NORTE", "SUL", None], 9: [None, None, "SUL", "SUL", "NORTE"]}
    sent = []
    for i, day in enumerate(days):
        t, name = stamp(day, "vendedores", rerun=i == 2)
        sent += [(key, "Carla", each[i], None, t, name) for key, each in regions.items() if each[i]]
    feed = spark.createDataFrame(sent, FEED_SCHEMAS["feed_vendedor"])
    # Seller 7 has a version that began on the second day: the first day's record is stale.
    first = spark.createDataFrame([(7, "Carla", "OESTE", None, *stamp(days[1], "vendedores"))], FEED_SCHEMAS["feed_vendedor"])
    keep = store(spark)
    dim = latest(write_history(spark, SELLER, StagedFeed(spark, keep, SELLER.feed, first, SELLER), empty_warehouse(spark).dims["vendedor"], keep))
    staged = StagedFeed(spark, keep, SELLER.feed, feed, SELLER)
    history = write_history(spark, SELLER, staged, dim, keep)
    now = dim
    for n, b in enumerate(staged.batches, 1):
        records = staged.batch(b.source_file).select(SELLER.business_key, *SELLER.tracked, "hash_attr")
        after = merge_batch(SELLER, now, records, b.day, staged.count(b.source_file))
        assert rows(as_left_by(history, n)) == rows(after)
        assert rows(snapshot_changes(SELLER, now, after)) == rows(snapshot_changes(SELLER, as_left_by(history, n - 1), as_left_by(history, n)))
        now = spark.createDataFrame(after.collect(), after.schema)
    assert snapshot_changes(SELLER, now, now.orderBy(F.rand())).isEmpty()


def test_a_period_equals_its_nightly_runs(spark):
    feeds, start = seed_feeds(spark), empty_warehouse(spark)
    nightly = daily_load(spark, feeds, start, store(spark), separate=True)
    period = load_period(spark, feeds, start, store(spark), ENTITIES)
    assert rows(period.fact) == rows(nightly.warehouse.fact)
    for e in ENTITIES:
        assert rows(period.dimension(e).select(*e.dimension_columns)) == rows(nightly.warehouse.dims[e.name])
    assert rows(reconciliation(period)) == sorted(
        tuple(map(str, (f.source_file, f.received, f.rejected, f.present, f.unmatched, f.loaded))) for d in nightly.days for f in d.files)
    found = {(d.load_date, c.table): (c.before, c.added, c.closed, c.after) for d in nightly.days for c in d.changes}
    assert found[D1, "dim_cliente"] == (0, 3, 0, 3) and found[D2, "dim_cliente"] == (3, 0, 0, 3)
    assert found[D1, FACT] == (0, 2, 0, 2) and found[D2, FACT] == (2, 2, 0, 4)
    again = load_period(spark, feeds, nightly.warehouse, store(spark), ENTITIES)
    assert again.appended.isEmpty()


def test_a_run_closes_the_log_of_the_run_that_was_killed(spark):
    class Killed(BaseException):
        pass

    feeds, start, keep = seed_feeds(spark), empty_warehouse(spark), store(spark)
    run = NightlyRun(spark, keep, start)
    run._merge = lambda *_: (_ for _ in ()).throw(Killed())
    day, files = next(iter(files_by_day(feeds).items()))
    with pytest.raises(Killed):
        run.load(day, {n: from_files(feeds[n], own) for n, own in files.items()})
    result = daily_load(spark, feeds, start, SnapshotStore(spark, keep.root))
    assert [r.status for r in result.warehouse.log.orderBy("logid").collect()] == ["FAILED", "SUCCESS", "SUCCESS"]


def test_rows_that_break_a_constraint_are_refused(spark):
    from armazem.operators.validation import ConstraintViolation
    from armazem.plans.loads import TableState, append_checked

    w = daily_load(spark, seed_feeds(spark), empty_warehouse(spark), store(spark)).warehouse
    dims, keep = {k: TableState(d, rows=3) for k, d in w.dims.items()}, store(spark)
    good = w.fact.withColumn("cod_venda_origem", F.col("cod_venda_origem") + 100)
    assert keep.appended(FACT, good.columns, [append_checked(keep, good, w.fact, dims)]).count() == 4
    for name, bad in {"UNIQUE_COD_VENDA": w.fact, "FK_CLIENTE": good.withColumn("cliente_sk", F.lit(99).cast("long")),
                      "FK_DATA": good.withColumn("data_sk", F.lit(20240230)),
                      "NOT_NULL_QTDE": good.withColumn("qtde", F.lit(None).cast("int"))}.items():
        with pytest.raises(ConstraintViolation, match=f"^{name}=4$"):
            append_checked(keep, bad, w.fact, dims)
    assert keep.committed_load_ids(FACT) == []


def test_keys_do_not_depend_on_how_values_are_spread(spark):
    frame = spark.createDataFrame([(i % 3, i if i else 2**60) for i in range(50)], "file long, key long").repartition(5)
    keyed, n = assign_keys(frame, "key", "id", 100, rows_per_bucket=7)
    assert n == 50 and [r.id for r in keyed.orderBy("key").collect()] == list(range(101, 151))
    numbered = number_by_batch(frame, "file", "key", "id", 100, rows_per_bucket=7)
    assert [r.id for r in numbered.orderBy("file", "key").collect()] == list(range(101, 151))


@pytest.fixture(scope="module")
def period(spark, odd):
    return A.loaded_period(spark, odd)


def test_sale_date_keys(spark, period):
    sales = period.arrivals.where(F.col("outcome") == LOADED)
    dims = {e.name: period.dimension(e) for e in FACT_ENTITIES}
    once = A.rekey_by_sale_date(sales, dims)
    assert once.count() == period.appended.count() and once.where("alterada").count() > 0
    again = A.rekey_by_sale_date(once.select(*sales.columns), dims)
    assert again.where("alterada").isEmpty()
    versions = {}
    for r in dims["cliente"].collect():
        versions.setdefault(r.cod_cliente, []).append((r.dt_inicio, r.cliente_sk))
    for r in once.select("cod_cliente", "dt_venda", "cliente_sk", "cliente_inicio").collect():
        own = sorted(versions[r.cod_cliente])
        assert (r.cliente_inicio, r.cliente_sk) == ([v for v in own if v[0] <= r.dt_venda] or own[:1])[-1]


def test_adjustments_reconcile_and_are_written_once(spark, period):
    first = A.write_adjustments(period)
    assert first.count() > 0
    assert A.write_adjustments(period).isEmpty()
    loaded, valid = {}, {}
    for r in period.fact.collect():
        q, v = loaded.get(r.cod_venda_origem, (0, 0))
        loaded[r.cod_venda_origem] = (q + r.qtde, v + r.qtde * r.valor_unitario)
    for r in sorted(period.staged["feed_vendas"].numbered().collect(), key=lambda r: r.seq):
        valid[r.cod_venda] = (r.source_file, r.qtde, r.qtde * r.valor_unitario)
    want = {(sale, f, q - loaded[sale][0], v - loaded[sale][1]) for sale, (f, q, v) in valid.items()
            if sale in loaded and (q, v) != loaded[sale]}
    assert {tuple(r) for r in first.collect()} == want


def test_recovered_and_pending_sales(spark, period):
    found = A.recover_unmatched(period).collect()
    valid = {r.cod_venda for r in period.staged["feed_vendas"].frame.select("cod_venda").collect()}
    held = {r[0] for r in period.fact.select("cod_venda_origem").collect()}
    assert {r.cod_venda for r in found} == valid - held and len(found) == len(valid - held)
    assert any(r.recuperada for r in found) and any(not r.recuperada for r in found)
    assert all(r.recuperada != (r.sem_cliente or r.sem_produto or r.sem_vendedor) for r in found)


def test_feed_tables_are_all_loaded():
    assert set(FEED_TABLES) == set(FEED_SCHEMAS)


def test_a_night_reads_a_dimension_once_for_all_files_of_the_day(spark, monkeypatch):
    # Made-up sellers, sent in four files on one day: two change back and forth, one is new in the last file.
    feeds, start = seed_feeds(spark), empty_warehouse(spark)
    regions = {1: ["SUL", "NORTE", "SUL", "LESTE"], 2: ["SUL", "NORTE", "NORTE", "SUL"], 4: [None, None, None, "SUL"]}
    sent = [(key, "Bento", each[i], None, at(D2, 3 + i), f"vendedores_{i}.csv") for i in range(4) for key, each in regions.items() if each[i]]
    feeds["feed_vendedor"] = feeds["feed_vendedor"].unionByName(spark.createDataFrame(sent, FEED_SCHEMAS["feed_vendedor"]))
    plans, write = [], SnapshotStore.write_snapshot

    def watched(self, table, df, label=""):
        if table == "dim_vendedor" and label == f"{D2:%Y%m%d}":
            plans.append(df._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n"))
        return write(self, table, df, label)

    monkeypatch.setattr(SnapshotStore, "write_snapshot", watched)
    nightly = daily_load(spark, feeds, start, store(spark))
    assert len(plans) == 1 and plans[0].count("dt_inicio") == 1
    history = load_period(spark, feeds, start, store(spark), ENTITIES).dimension(SELLER)
    assert rows(history.select(*SELLER.dimension_columns)) == rows(nightly.warehouse.dims["vendedor"])


def test_the_given_sales_are_searched_once_per_load(spark, monkeypatch):
    searched, existing = [], FA.existing_ids
    monkeypatch.setattr(FA, "existing_ids", lambda fact, *given: searched.append("held_sales" in "".join(fact.inputFiles())) or existing(fact, *given))
    daily_load(spark, seed_feeds(spark), empty_warehouse(spark), store(spark))
    assert searched.count(False) == 2  # one sales file on each of two days


def test_a_period_searches_the_given_sales_once(spark, monkeypatch):
    searched, existing = [], FA.existing_ids
    monkeypatch.setattr(FA, "existing_ids", lambda fact, *given: searched.append("held_sales" in "".join(fact.inputFiles())) or existing(fact, *given))
    load_period(spark, seed_feeds(spark), empty_warehouse(spark), store(spark), ENTITIES)
    assert searched == [False, True]
