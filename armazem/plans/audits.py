"""Audit, inventory and run-log jobs over a warehouse folder.

Each job takes ``(spark, warehouse_dir)`` and returns a small DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from armazem.model import CUSTOMER, FACT, FEED_TABLES, WAREHOUSE_TABLES
from armazem.operators import quality as Q
from armazem.operators import runlog as L
from armazem.operators.drift import drift_profile
from armazem.sources.tables import Tables, table_inventory as _inventory

# The clock of the shipped run log: the first instant after the feed period.
LOG_NOW = dt.datetime(2024, 3, 22, 0, 0, 0)
HISTORY_DAY = dt.date(2023, 12, 31)


def _tables(spark: SparkSession, warehouse_dir: str) -> Tables:
    return Tables(spark, warehouse_dir)


def null_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Q.null_audit(_tables(spark, warehouse_dir)[FACT])


def negative_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Q.negative_audit(_tables(spark, warehouse_dir)[FACT])


def type_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Q.type_audit(_tables(spark, warehouse_dir)[FACT])


def integer_conformance(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Q.tax_id_conformance(_tables(spark, warehouse_dir), Q.integer_violations)


def numeric_conformance(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Q.tax_id_conformance(_tables(spark, warehouse_dir), Q.numeric_violations)


def date_conformance(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Q.date_conformance(_tables(spark, warehouse_dir)[FACT])


def date_key_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Q.date_key_audit(_tables(spark, warehouse_dir)[FACT])


def unused_dimension_rows(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Q.unused_dimension_rows(spark, _tables(spark, warehouse_dir))


def dangling_fact_keys(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Q.dangling_fact_keys(spark, _tables(spark, warehouse_dir))


def foreign_key_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Q.foreign_key_audit(spark, _tables(spark, warehouse_dir))


def unused_dimension_sample(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Q.unused_dimension_sample(_tables(spark, warehouse_dir))


def hash_consistency_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Q.hash_consistency_audit(_tables(spark, warehouse_dir))


def primary_key_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Q.primary_key_audit(_tables(spark, warehouse_dir))


def warehouse_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Q.warehouse_audit(spark, _tables(spark, warehouse_dir))


def table_inventory(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return _inventory(_tables(spark, warehouse_dir), WAREHOUSE_TABLES)


def load_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Q.load_counts(_tables(spark, warehouse_dir))


def feed_duplicate_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Q.feed_duplicate_report(_tables(spark, warehouse_dir))


def late_sales_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Q.late_sales_report(_tables(spark, warehouse_dir)["feed_vendas"])


def dimension_change_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return Q.dimension_change_summary(_tables(spark, warehouse_dir))


def customer_history_as_of(spark: SparkSession, warehouse_dir: str,
                           day: dt.date = HISTORY_DAY) -> DataFrame:
    dim = _tables(spark, warehouse_dir)[CUSTOMER.dimension]
    return Q.history_as_of(dim, CUSTOMER, day)


def run_status(spark: SparkSession, warehouse_dir: str, now: dt.datetime = LOG_NOW) -> DataFrame:
    return L.run_status(_tables(spark, warehouse_dir)["etl_log"], now)


def package_run_summary(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return L.package_run_summary(_tables(spark, warehouse_dir)["etl_log"])


def feed_drift_profile(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per delivered file and column: share of NULLs against earlier files, and values not seen before."""
    t = Tables(spark, warehouse_dir)
    out = drift_profile(FEED_TABLES[0], t[FEED_TABLES[0]])
    for name in FEED_TABLES[1:]:
        out = out.unionByName(drift_profile(name, t[name]))
    return out
