"""Loading the warehouse from delivered CSV files, with an account of every file."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.model import ENTITIES, FEED_KEYS, SALES_FEED
from armazem.plans.catchup import LOADED, Period, load_period
from armazem.plans.loads import Warehouse
from armazem.sources.feeds import DAMAGED, read_delivery
from armazem.sources.store import Entry, SnapshotStore


@dataclass
class Delivery:
    """``files``: one row per file: records read, damaged, rejected, and rows it added."""

    period: Period
    files: DataFrame


def load_delivery(spark: SparkSession, folders: dict[str, str], start: Warehouse, store: SnapshotStore) -> Delivery:
    """Read every feed's delivery folder once and load all of it.

    Damaged records are set aside in ``damaged_<feed>`` with the file they came in; the
    others are validated, merged and appended as always, and rejected ones quarantined.
    """
    def landed(table: str) -> DataFrame:
        rows = read_delivery(spark, folders[table], table)
        return spark.read.schema(rows.schema).parquet(store.write_snapshot(f"landed_{table}", rows))

    with ThreadPoolExecutor(max_workers=len(folders)) as pool:
        records = dict(zip(folders, pool.map(landed, folders)))
    entries = []
    for table, rows in records.items():
        broken = rows.where(F.col(DAMAGED).isNotNull()).select("source_file", DAMAGED)
        entries.append(Entry(f"damaged_{table}", store.write_snapshot(f"damaged_{table}", broken)))
    store.commit(entries, label="damaged records")
    feeds = {table: rows.where(F.col(DAMAGED).isNull()).drop(DAMAGED) for table, rows in records.items()}
    period = load_period(spark, feeds, start, store, ENTITIES, quarantine=True)
    accounts = [_account(table, rows, period) for table, rows in records.items()]
    files = accounts[0]
    for account in accounts[1:]:
        files = files.unionByName(account)
    return Delivery(period, files)


def _account(table: str, records: DataFrame, period: Period) -> DataFrame:
    read = records.groupBy("source_file").agg(F.count("*").alias("lidas"), F.count(DAMAGED).alias("danificadas"))
    staged = period.staged[SALES_FEED if table == SALES_FEED else next(e.name for e in ENTITIES if e.feed == table)]
    rejected = staged.rejections.groupBy(F.col("source_file").alias("_rejected_in")).agg(F.count_distinct("chave").alias("rejeitadas"))
    if table == SALES_FEED:
        added = period.arrivals.where(F.col("outcome") == LOADED).groupBy(F.col("source_file").alias("_added_by"))
    else:
        entity = next(e for e in ENTITIES if e.business_key == FEED_KEYS[table])
        opened = period.histories[entity.name].groupBy(entity.surrogate_key).agg(F.min("since").alias("seq"))
        files = F.broadcast(staged.file_table())
        added = opened.join(files, "seq").groupBy(F.col("_file").alias("_added_by"))
    added = added.agg(F.count("*").alias("gravadas"))
    both = read.join(rejected, F.col("source_file").eqNullSafe(F.col("_rejected_in")), "left") \
        .join(added, F.col("source_file").eqNullSafe(F.col("_added_by")), "left")
    zero = F.lit(0).cast("bigint")
    return both.select(F.lit(table).alias("tabela"), "source_file", "lidas", "danificadas",
                       F.coalesce("rejeitadas", zero).alias("rejeitadas"), F.coalesce("gravadas", zero).alias("gravadas"))
