"""Loading and staging jobs over a warehouse folder.

Each job takes ``(spark, warehouse_dir)``; jobs that write put their snapshots
in a new folder under the session's shared scratch root (see
:mod:`armazem.session`) and return the resulting table as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.expressions import attribute_digest
from armazem.model import (
    CUSTOMER, ENTITIES, FACT, FEED_TABLES, LOG, PRODUCT, SALES_FEED, SELLER, SUPPLIER,
    Entity,
)
from armazem.operators import facts as FA
from armazem.operators import runlog as L
from armazem.operators.keys import assign_keys, max_key
from armazem.operators.scd2 import scd2_changes as _classify
from armazem.operators.validation import (
    ConstraintViolation, constraint_violations, distinct_sales, refuse_if_violated,
)
from armazem.plans.aftercare import loaded_period
from armazem.plans.catchup import reconciliation
from armazem.plans.loads import Warehouse, daily_load, history_load
from armazem.plans.staging import StagedFeed
from armazem.session import new_run_dir
from armazem.sources.store import SnapshotStore
from armazem.sources.tables import Tables, literal_frame

FIRST_CUSTOMER_FILE = "clientes_20240301.csv"
LOG_NOW = dt.datetime(2024, 3, 22, 0, 0, 0)


def _tables(spark: SparkSession, warehouse_dir: str) -> Tables:
    return Tables(spark, warehouse_dir)


def _dims(tables: Tables) -> dict[str, DataFrame]:
    return {e.name: tables[e.dimension] for e in ENTITIES}


def attribute_hash(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Digest of each distinct customer record sent in the feeds."""
    feed = _tables(spark, warehouse_dir)[CUSTOMER.feed]
    records = feed.select(CUSTOMER.business_key, *CUSTOMER.tracked).distinct()
    return records.withColumn("hash_attr", attribute_digest(CUSTOMER.tracked))


def surrogate_keys(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Keys for customers first seen in the feeds, dense after the largest existing key."""
    t = _tables(spark, warehouse_dir)
    dim, feed = t[CUSTOMER.dimension], t[CUSTOMER.feed]
    new = feed.select(CUSTOMER.business_key).distinct() \
        .join(dim.select(CUSTOMER.business_key), CUSTOMER.business_key, "left_anti")
    keyed, _ = assign_keys(new, CUSTOMER.business_key, CUSTOMER.surrogate_key,
                           max_key(dim, CUSTOMER.surrogate_key))
    return keyed.select(CUSTOMER.business_key, CUSTOMER.surrogate_key)


def scd2_changes(spark: SparkSession, warehouse_dir: str,
                 source_file: str = FIRST_CUSTOMER_FILE) -> DataFrame:
    """NOVO / ALTERADO / SEM_ALTERACAO for each customer of one feed file."""
    t = _tables(spark, warehouse_dir)
    feed = t[CUSTOMER.feed].where(F.col("source_file") == source_file)
    records = feed.select(CUSTOMER.business_key, *CUSTOMER.tracked).distinct()
    conflicted = records.groupBy(CUSTOMER.business_key).agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") > 1)
    records = records.join(conflicted, CUSTOMER.business_key, "left_anti") \
        .withColumn("hash_attr", attribute_digest(CUSTOMER.tracked))
    return _classify(CUSTOMER, records, t[CUSTOMER.dimension])


def resolve_fact_keys(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    t = _tables(spark, warehouse_dir)
    return FA.resolve_fact_keys(distinct_sales(t[SALES_FEED]), _dims(t))


def new_facts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    t = _tables(spark, warehouse_dir)
    rows = t[SALES_FEED].distinct()
    return FA.new_sales(rows, t[FACT])


def unmatched_sales(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Feed sales with a customer, product or seller that has no current version."""
    t = _tables(spark, warehouse_dir)
    flagged = FA.unmatched_flags(t[SALES_FEED], _dims(t))
    return flagged.groupBy("source_file", "cod_venda").agg(
        F.bool_or("sem_cliente").alias("sem_cliente"),
        F.bool_or("sem_produto").alias("sem_produto"),
        F.bool_or("sem_vendedor").alias("sem_vendedor"))


def enforce_constraints(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Counts of feed sales that would break each declared constraint of the fact.

    The feed sales are then offered to a guarded write: it goes ahead only when
    every count is zero, and is refused otherwise.
    """
    t = _tables(spark, warehouse_dir)
    violations = constraint_violations(t[SALES_FEED], t[FACT], t["dim_cliente"],
                                       t["dim_produto"], t["dim_vendedor"])
    counts = violations.collect()
    checked = literal_frame(spark, [(r["restricao"], r["violacoes"]) for r in counts],
                            "restricao string, violacoes bigint")
    try:
        refuse_if_violated(checked)
    except ConstraintViolation:
        return checked
    resolved = FA.resolve_fact_keys(distinct_sales(t[SALES_FEED]), _dims(t))
    rows, _ = FA.fact_rows(resolved, max_key(t[FACT], "fato_id"))
    store = SnapshotStore(spark, new_run_dir(spark, "checked-facts"))
    store.commit([(FACT, store.write_snapshot(FACT, rows), None)], label="checked")
    return checked


def staging_validation(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rejected (table, file, key, rule) over the five feeds.

    Each feed is staged with its declared schema, load time and file name; the
    rejected rows are written to a quarantine folder and the rest to a staged
    table partitioned by file, ready for the load.
    """
    t = _tables(spark, warehouse_dir)
    store = SnapshotStore(spark, new_run_dir(spark, "staging"))
    parts = []
    for name in FEED_TABLES:
        entity = next((e for e in ENTITIES if e.feed == name), None)
        parts.append(StagedFeed(spark, store, name, t[name], entity, quarantine=True).rejections)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _history(spark: SparkSession, warehouse_dir: str, entity: Entity) -> DataFrame:
    t = _tables(spark, warehouse_dir)
    store = SnapshotStore(spark, new_run_dir(spark, f"{entity.name}-history"))
    return history_load(spark, entity, t[entity.feed], t[entity.dimension], store)


def customer_history_load(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return _history(spark, warehouse_dir, CUSTOMER)


def product_history_load(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return _history(spark, warehouse_dir, PRODUCT)


def seller_history_load(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return _history(spark, warehouse_dir, SELLER)


def supplier_history_load(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return _history(spark, warehouse_dir, SUPPLIER)


def run_daily_load(spark: SparkSession, warehouse_dir: str, state_dir: str | None = None, **options):
    """Run the nightly load over a warehouse folder's feeds.

    ``state_dir`` is the folder that keeps the loaded warehouse. A load into a folder
    that an earlier or a stopped load used continues from its last commit; by default
    every load begins in a new folder.
    """
    t = _tables(spark, warehouse_dir)
    feeds = {name: t[name] for name in FEED_TABLES}
    start = Warehouse(_dims(t), t[FACT], t[LOG])
    return daily_load(spark, feeds, start, SnapshotStore(spark, state_dir or new_run_dir(spark, "daily-load")), **options)


DAY_SCHEMA = ("load_date date, facts_loaded bigint, active_customers bigint, "
              "total_facts bigint, status string")


def day_report(spark: SparkSession, result) -> DataFrame:
    rows = [(d.load_date, d.facts_loaded, d.active_customers, d.total_facts, d.status)
            for d in result.days]
    return literal_frame(spark, rows, DAY_SCHEMA)


def daily_warehouse_load(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One row per feed day: facts loaded, current customers, all facts, status."""
    return day_report(spark, run_daily_load(spark, warehouse_dir))


def second_day_load(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The nightly load as one separate run per day: rows found, added, closed and left per table."""
    result = run_daily_load(spark, warehouse_dir, separate=True)
    rows = [(d.load_date, c.table, c.before, c.added, c.closed, c.after) for d in result.days for c in d.changes]
    return literal_frame(spark, rows, "load_date date, tabela string, linhas_antes bigint, novas bigint, "
                                      "fechadas bigint, linhas_depois bigint")


def sales_fact_load(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The fact rows appended from all sales files, taken in one pass."""
    return loaded_period(spark, warehouse_dir).appended


def feed_reconciliation(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per sales file: distinct sales received, rejected, present, unmatched, loaded."""
    return reconciliation(loaded_period(spark, warehouse_dir))


def log_retention(spark: SparkSession, warehouse_dir: str, now: dt.datetime = LOG_NOW,
                  days: int = L.RETENTION_DAYS) -> DataFrame:
    """Run-log rows kept by the retention period, written as a new log snapshot.

    The number of deleted rows is recorded in the commit label of the snapshot.
    """
    log = _tables(spark, warehouse_dir)[LOG]
    kept = L.log_retention(log, now, days)
    store = SnapshotStore(spark, new_run_dir(spark, "log-retention"))
    path = store.write_snapshot(LOG, kept.kept, f"{now:%Y%m%d}")
    store.commit([(LOG, path, None)], label=f"deleted={kept.deleted}")
    return spark.read.parquet(path)
