"""Sales meet the tables they look up without being sorted or shuffled whole."""

from __future__ import annotations

import datetime as dt

import pytest

from armazem.model import FACT_SCHEMA
from armazem.operators import analytics as AN
from armazem.operators import enrich as E
from armazem.operators import lookups
from armazem.plans.aftercare import repaired
from armazem.plans.loads import TableState, with_known_keys


@pytest.fixture
def large_tables(spark, monkeypatch):
    """Plans as for tables too large to broadcast."""
    monkeypatch.setattr(lookups, "SMALL_TABLE_ROWS", 0)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


@pytest.fixture
def fact(spark):
    """Ten sales of one customer and one of a customer without a dimension row."""
    rows = [(i, 20240105, 1 if i < 10 else 7, 1, 1, 2, 5, 10, 100 + i) for i in range(11)]
    frame = spark.createDataFrame(rows, "fato_id long, data_sk int, cliente_sk long, produto_sk long, vendedor_sk long, "
                                        "qtde int, valor_unitario int, vl_total int, cod_venda_origem long")
    return frame.select(*[frame[f.name].cast(f.dataType) for f in FACT_SCHEMA.fields])


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def customers(spark):
    return spark.createDataFrame([(1, 50, "Ana", None, None, dt.date(1990, 1, 1), True)],
                                 "cliente_sk long, cod_cliente long, nome string, cpf string, email string, dt_nascimento date, ativo boolean")


def assert_looked_up(frame):
    assert "ShuffledHashJoin" in plan_text(frame) and "SortMergeJoin" not in plan_text(frame)


def test_star_join_does_not_sort_the_sales_of_a_frequent_customer(spark, fact, large_tables):
    wide = E.star_join(fact, customers(spark), None, None, None)
    assert_looked_up(wide)
    assert sorted(r.cod_cliente or 0 for r in wide.collect()) == [0] + [50] * 10


def test_sales_get_sellers_and_first_purchases_without_a_sort(fact, large_tables):
    assert_looked_up(E.seller_performance(fact, E.Cuts(seller=[5, 500])))
    first = E.new_vs_returning(fact)
    assert_looked_up(first)
    assert {r.novo_recorrente for r in first.collect()} == {"Novo"}


def test_sales_get_their_customers_tier_without_a_sort(fact, large_tables):
    tiers = E.customer_tier(fact, E.Cuts(tier=[10, 50]))
    assert_looked_up(tiers)
    assert sorted((r.cliente_sk, r.categoria_cliente) for r in tiers.collect()) == [(1, "Ouro")] * 10 + [(7, "Bronze")]


def test_customer_sales_are_keyed_without_a_sort(spark, fact, large_tables):
    keyed = AN.customer_sales(fact, customers(spark))
    assert_looked_up(keyed)
    assert keyed.count() == 10


def test_segments_do_not_sort_the_sales_of_a_frequent_customer(spark, fact, large_tables):
    segments = AN.rfm_segments(AN.customer_sales(fact, customers(spark)))
    assert_looked_up(segments)
    assert [(r.cod_cliente, r.frequencia) for r in segments.collect()] == [(50, 10)]


def test_quintiles_of_customers_do_not_read_the_sales_again(spark, fact, monkeypatch):
    plans, exact = [], AN.exact_quantiles
    monkeypatch.setattr(AN, "exact_quantiles", lambda df, *given: plans.append(plan_text(df)) or exact(df, *given))
    AN.rfm_segments(AN.customer_sales(fact, customers(spark)))
    assert len(plans) == 3 and not [plan for plan in plans if "Join" in plan]


def test_repair_looks_keys_up_without_sorting_the_fact(spark, fact, large_tables):
    dims = {name: spark.range(1, 2).withColumnRenamed("id", f"{name}_sk") for name in ("cliente", "produto", "vendedor")}
    judged = repaired(fact, dims)
    assert "SortMergeJoin" not in plan_text(judged)
    assert [r.fato_id for r in judged.where("acao = 'QUARENTENA'").collect()] == [10]


def test_constraint_check_of_few_sales_shuffles_neither_fact_nor_dimensions(spark, fact, large_tables):
    new = fact.where("fato_id < 3")
    dims = {name: TableState(spark.range(1, 2).withColumnRenamed("id", f"{name}_sk"), rows=10_000_000)
            for name in ("cliente", "produto", "vendedor")}
    checked = with_known_keys(new, fact.where("fato_id <> 2"), dims, 3)
    assert plan_text(checked).count("LeftSemi, BuildRight") == 4
    assert sorted((r.fato_id, r._held, r._cliente) for r in checked.collect()) == [(0, True, True), (1, True, True), (2, None, True)]
