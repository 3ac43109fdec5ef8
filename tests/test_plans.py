"""Physical plans: pruned scans, fused audits, broadcast calendar, no Python UDFs."""

from __future__ import annotations

import pytest

from armazem.plans import analysis as A
from armazem.plans import audits as Q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and f"/{table}.parquet" in line]


def test_column_audits_scan_the_fact_once(spark, sf001):
    for job in (Q.null_audit, Q.negative_audit, Q.type_audit, Q.date_key_audit):
        assert len(scans(plan_text(job(spark, sf001)), "fato_vendas")) == 1


def test_region_report_reads_only_what_it_needs(spark, sf001):
    plan = plan_text(A.region_category_report(spark, sf001))
    assert not scans(plan, "dim_cliente")
    fact = scans(plan, "fato_vendas")
    assert len(fact) == 1 and "cod_venda_origem" not in fact[0] and "fato_id" not in fact[0]
    assert "isnotnull(vl_total" in fact[0]


def test_calendar_is_broadcast(spark, sf001):
    plan = plan_text(A.star_join(spark, sf001))
    assert "BroadcastHashJoin [data_sk" in plan


@pytest.mark.parametrize("job", [A.label_distribution, A.region_category_report, A.star_join,
                                 Q.warehouse_audit])
def test_no_python_in_the_plan(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_key_audits_reduce_the_fact_to_distinct_keys(spark, sf001):
    plan = plan_text(Q.dangling_fact_keys(spark, sf001))
    assert len(scans(plan, "fato_vendas")) == 1
    assert "HashAggregate(keys=[dimensao" in plan


def test_merge_and_keying_probe_dimensions_without_shuffling_them(spark, sf001):
    import tempfile

    from armazem.model import CUSTOMER
    from armazem.operators import facts as FA
    from armazem.operators.scd2 import merge_batch
    from armazem.plans.staging import StagedFeed
    from armazem.sources.store import SnapshotStore

    feed = spark.read.parquet(f"{sf001}/feed_cliente.parquet")
    dim = spark.read.parquet(f"{sf001}/dim_cliente.parquet")
    staged = StagedFeed(spark, SnapshotStore(spark, tempfile.mkdtemp(prefix="plan-")),
                        CUSTOMER.feed, feed, CUSTOMER)
    batch = staged.batches[1]
    records = staged.batch(batch.source_file).select(
        CUSTOMER.business_key, *CUSTOMER.tracked, "hash_attr")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = merge_batch(CUSTOMER, dim, records, batch.day, staged.count(batch.source_file))
        plan = plan_text(merged)
        assert "LeftSemi, BuildRight" in plan and "LeftOuter, BuildRight" in plan
        sales = spark.read.parquet(f"{sf001}/feed_vendas.parquet").where("qtde > 1")
        dims = {name: spark.read.parquet(f"{sf001}/dim_{name}.parquet")
                for name in ("cliente", "produto", "vendedor")}
        keyed = FA.split_matched(sales.drop("dt_carga", "source_file"), dims, 10)
        assert plan_text(keyed).count("LeftSemi, BuildRight") == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
