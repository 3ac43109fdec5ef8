"""Sales analysis jobs over a warehouse folder: star join, labels, reports.

Each job takes ``(spark, warehouse_dir)`` and returns a DataFrame. Cut points
are computed once per job over every analysable sale; everything else stays a
lazy plan that Catalyst prunes down to the columns each report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armazem.model import FACT_COLUMNS
from armazem.operators import enrich as E
from armazem.operators import reports as R
from armazem.operators.quantiles import exact_quantiles, lower_rank_quantiles
from armazem.sources.tables import Tables, literal_frame


def _tables(spark: SparkSession, warehouse_dir: str) -> Tables:
    return Tables(spark, warehouse_dir)


def wide_sales(spark: SparkSession, warehouse_dir: str,
               sides: tuple[str, ...] = ("cliente", "produto", "vendedor", "calendario")
               ) -> DataFrame:
    """The star join, with only the dimension sides a report reads."""
    return E.star_join_tables(spark, _tables(spark, warehouse_dir), sides)


def sales(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return E.analysable(_tables(spark, warehouse_dir)["fato_vendas"])


def star_join(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Each analysable sale joined to its customer, product, seller versions and day."""
    return wide_sales(spark, warehouse_dir)


def region_category_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Revenue, quantity, distinct products and selling sellers per region and category."""
    return R.region_category_report(wide_sales(spark, warehouse_dir, ("produto", "vendedor")))


def monthly_product_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Monthly revenue, quantity and mean line total per product (see exports for the CSV)."""
    return R.monthly_product_report(wide_sales(spark, warehouse_dir, ("produto", "calendario")))


def sales_overview(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.sales_overview(wide_sales(spark, warehouse_dir, ("produto", "calendario")))


def fact_preview(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    fact = _tables(spark, warehouse_dir)["fato_vendas"]
    return R.preview(fact.select(*FACT_COLUMNS), ["fato_id"], 5)


def describe_measures(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    rows = sales(spark, warehouse_dir)
    quartiles = {m: exact_quantiles(rows, m, (0.25, 0.5, 0.75)) for m in R.MEASURES}
    return R.describe_measures(rows, R.MEASURES, quartiles)


def exact_quantile_cuts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The seven cut points of the labels, exact over all analysable sales."""
    return E.cuts_frame(spark, E.compute_cuts(sales(spark, warehouse_dir)))


def sale_band(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    rows = sales(spark, warehouse_dir)
    cuts = E.compute_cuts(rows, ("band",))
    return E.sale_band(rows, cuts).select("fato_id", "vl_total", "faixa_venda")


def season(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return E.with_season(sales(spark, warehouse_dir)).select("fato_id", "mes", "sazonalidade")


def seller_performance(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    rows = sales(spark, warehouse_dir)
    cuts = E.compute_cuts(rows, ("seller",))
    return E.seller_performance(rows, cuts).select(
        "fato_id", "vendedor_sk", "total_vendas_vendedor", "performance_vendedor")


def unit_ticket(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return E.unit_ticket(sales(spark, warehouse_dir)).select("fato_id", "ticket_medio")


def ticket_class(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    rows = sales(spark, warehouse_dir)
    cuts = E.compute_cuts(rows, ("ticket",))
    return E.ticket_class(E.unit_ticket(rows), cuts).select(
        "fato_id", "ticket_medio", "classificacao_ticket")


def customer_tier(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    rows = sales(spark, warehouse_dir)
    cuts = E.compute_cuts(rows, ("tier",))
    return E.customer_tier(rows, cuts).select(
        "fato_id", "cliente_sk", "total_vendas_cliente", "categoria_cliente")


def day_type(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return E.day_type(sales(spark, warehouse_dir)).select("fato_id", "tipo_dia")


def new_vs_returning(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return E.new_vs_returning(sales(spark, warehouse_dir)).select(
        "fato_id", "cliente_sk", "primeira_compra", "novo_recorrente")


def labelled_sales(spark: SparkSession, warehouse_dir: str,
                   first_purchase: bool = True) -> DataFrame:
    rows = sales(spark, warehouse_dir)
    return E.enrich(rows, E.compute_cuts(rows), first_purchase=first_purchase)


def label_distribution(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.label_distribution(labelled_sales(spark, warehouse_dir))


def sales_by_band(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    rows = sales(spark, warehouse_dir)
    return R.sales_by_band(E.sale_band(rows, E.compute_cuts(rows, ("band",))))


def sales_by_season(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.sales_by_season(E.with_season(sales(spark, warehouse_dir)))


def sales_by_seller_performance(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    rows = sales(spark, warehouse_dir)
    return R.sales_by_seller_performance(E.seller_performance(rows, E.compute_cuts(rows, ("seller",))))


def sales_by_customer_tier(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    rows = sales(spark, warehouse_dir)
    return R.sales_by_customer_tier(E.customer_tier(rows, E.compute_cuts(rows, ("tier",))))


def approx_sale_band_cuts(spark: SparkSession, warehouse_dir: str,
                          relative_error: float = 0.0005) -> DataFrame:
    """Quartile cuts of line totals from one sketch pass (rank error <= 0.001 n)."""
    probs = (0.25, 0.5, 0.75)
    values = lower_rank_quantiles(sales(spark, warehouse_dir), "vl_total", probs, relative_error)
    return literal_frame(spark, [(float(p), v) for p, v in zip(probs, values)],
                                 "p double, corte double")


def approx_distinct_customers_by_region(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return R.approx_distinct_customers_by_region(
        wide_sales(spark, warehouse_dir, ("vendedor",)), 0.01)


def enriched_wide(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The 36 joined columns plus the nine label columns (no first purchase).

    The customers are graded before the sales meet them, so the wide rows need no exchange
    for the grades.
    """
    tables, rows = _tables(spark, warehouse_dir), sales(spark, warehouse_dir)
    cuts = E.compute_cuts(rows)
    customers = E.written(tables["dim_cliente"].join(E.graded_customers(rows, cuts), "cliente_sk", "full"), "graded-customers")
    wide = E.star_join_tables(spark, Tables(spark, warehouse_dir, {"dim_cliente": customers}))
    labelled = E.enrich(wide, cuts, first_purchase=False)
    return labelled.select(*E.STAR_COLUMNS, *ENRICHED_LABELS)


ENRICHED_LABELS = ("faixa_venda", "sazonalidade", "total_vendas_vendedor",
                   "performance_vendedor", "ticket_medio", "classificacao_ticket",
                   "total_vendas_cliente", "categoria_cliente", "tipo_dia")
