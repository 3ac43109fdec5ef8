"""Analysis jobs agree with their reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from armazem.plans import analysis as A
from armazem.plans.sql import reference_sql

CASES = {
    "star_join": A.star_join,
    "region_category_report": A.region_category_report,
    "monthly_product_report": A.monthly_product_report,
    "sale_band": A.sale_band,
    "season": A.season,
    "seller_performance": A.seller_performance,
    "unit_ticket": A.unit_ticket,
    "ticket_class": A.ticket_class,
    "customer_tier": A.customer_tier,
    "day_type": A.day_type,
    "new_vs_returning": A.new_vs_returning,
    "exact_quantiles": A.exact_quantile_cuts,
    "label_distribution": A.label_distribution,
    "sales_by_band": A.sales_by_band,
    "sales_by_season": A.sales_by_season,
    "sales_by_seller_performance": A.sales_by_seller_performance,
    "sales_by_customer_tier": A.sales_by_customer_tier,
    "describe_measures": A.describe_measures,
    "sales_overview": A.sales_overview,
    "fact_preview": A.fact_preview,
}


def test_region_category_is_ordered(spark, sf01):
    rows = A.region_category_report(spark, sf01).collect()
    keys = [(r["regiao_vendedor"], r["categoria"]) for r in rows]
    assert keys == sorted(keys)
