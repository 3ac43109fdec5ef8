"""Nothing is lost or changed at the edges: unnamed files, long chains, close cut points."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from armazem.model import CUSTOMER, FEED_SCHEMAS
from armazem.operators import analytics as AN
from armazem.operators import enrich as E
from armazem.plans.loads import history_load
from armazem.sources.store import SnapshotStore
from seed import empty_dimension


def test_rows_of_unnamed_files_are_loaded(spark):
    day = dt.datetime(2024, 3, 1, 2)
    rows = [(i, f"Nome {i}", None, None, None, day + dt.timedelta(days=i), name)
            for i, name in enumerate([None, "", "clientes_20240303.csv"])]
    feed = spark.createDataFrame(rows, FEED_SCHEMAS["feed_cliente"])
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="unnamed-"))
    loaded = history_load(spark, CUSTOMER, feed, empty_dimension(spark, CUSTOMER), store)
    assert sorted(r.cod_cliente for r in loaded.collect()) == [0, 1, 2]


def test_a_chain_of_customers_is_one_person(spark):
    # made up: customer i shares a tax ID with the one before and an e-mail with the next
    rows = [(i, f"{(i + 1) // 2:011d}", f"m{i // 2}@chain.test") for i in range(130)]
    frame = spark.createDataFrame(rows, "cod_cliente long, cpf string, email string")
    people = AN.resolve_identities(spark, frame, frame.limit(0))
    assert people.select("id_pessoa", "chaves_no_grupo").distinct().collect() == [(0, 130)]


def test_totals_just_above_a_cut_take_the_higher_label(spark):
    value = spark.range(1).select(F.lit(Decimal("123.46")).cast("decimal(38,2)").alias("total_vendas_vendedor"))
    label = E.banded(F.col("total_vendas_vendedor").cast(E.CUT), [Decimal("123.4567")], ("below", "above"))
    assert value.select(label.alias("x")).first().x == "above"


def test_a_tenfold_price_is_flagged_where_prices_never_change(spark):
    rows = [(i, 1, 2, Decimal("10.00")) for i in range(20)] + [(99, 1, 2, Decimal("100.00"))]
    feed = spark.createDataFrame(rows, "cod_venda long, cod_produto long, qtde int, valor_unitario decimal(18,2)")
    assert [r.chave for r in AN.sale_anomalies(feed).collect()] == ["99"]


def test_masked_rows_carry_a_pseudonym_only_with_a_secret(spark):
    row = (1, "Nome", "10000000019", "a@mask.test", dt.date(2000, 1, 1))  # made up
    frame = spark.createDataFrame([row], "cod_cliente long, nome string, cpf string, email string, dt_nascimento date")
    assert "cpf_pseudonimo" not in AN.masked_customers(frame, frame).columns
    assert "cpf_pseudonimo" in AN.masked_customers(frame, frame, "secret").columns
