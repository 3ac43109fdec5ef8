"""Loading a whole period at once: many days of feeds in one pass.

The nightly load takes its days one by one. When a warehouse is built or rebuilt from
stored feeds, that costs a run per day although all files are at hand. Here the four
dimensions' histories are computed first (:mod:`armazem.operators.history`); every sale
is then keyed to the versions that stood on the day its file came, which is what the
nightly run of that day would have seen. The tables that result are the same.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armazem.functions.expressions import date_key
from armazem.model import ENTITIES, FACT, FACT_COLUMNS, FACT_ENTITIES, FACT_SCHEMA, SALES_FEED, Entity
from armazem.operators import facts as FA
from armazem.operators.history import in_force_after, latest
from armazem.operators.keys import max_key, number_by_batch
from armazem.plans.loads import UNMATCHED, TableState, Warehouse, append_checked, held_sales, write_history
from armazem.plans.staging import StagedFeed
from armazem.sources.store import Entry, SnapshotStore
from armazem.sources.tables import literal_frame

PRESENT, LOADED, PENDING = "present", "loaded", "unmatched"


@dataclass
class Period:
    """A loaded period. ``arrivals`` holds each valid record of a sale with what became of it."""

    store: SnapshotStore
    staged: dict[str, StagedFeed]
    histories: dict[str, DataFrame]
    arrivals: DataFrame
    given: DataFrame
    appended: DataFrame

    @property
    def fact(self) -> DataFrame:
        """All facts, the given ones included."""
        return self.given.unionByName(self.appended)

    def dimension(self, entity: Entity) -> DataFrame:
        """A dimension as the last file left it."""
        return latest(self.histories[entity.name])


def load_histories(spark: SparkSession, feeds: dict[str, DataFrame], dims: dict[str, DataFrame], store: SnapshotStore,
                   entities: tuple[Entity, ...] = ENTITIES, quarantine: bool = False
                   ) -> tuple[dict[str, StagedFeed], dict[str, DataFrame]]:
    """Stage each entity's feed and write its history table, the entities side by side."""
    def one(e: Entity) -> tuple[StagedFeed, DataFrame]:
        staged = StagedFeed(spark, store, e.feed, feeds[e.feed], e, quarantine)
        return staged, write_history(spark, e, staged, dims[e.name], store)

    with ThreadPoolExecutor(max_workers=len(entities)) as pool:
        done = dict(zip([e.name for e in entities], pool.map(one, entities)))
    return {name: s for name, (s, _) in done.items()}, {name: h for name, (_, h) in done.items()}


def load_period(spark: SparkSession, feeds: dict[str, DataFrame], start: Warehouse, store: SnapshotStore,
                entities: tuple[Entity, ...] = FACT_ENTITIES, quarantine: bool = False) -> Period:
    """Apply all files of all feeds to the warehouse ``start`` and commit the result."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        waiting = pool.submit(StagedFeed, spark, store, SALES_FEED, feeds[SALES_FEED], None, quarantine)
        staged, histories = load_histories(spark, feeds, start.dims, store, entities, quarantine)
        sales = waiting.result()
    given = start.fact.select(*FACT_COLUMNS)
    held = held_sales(store, sales.frame, given)
    arrivals = judged_arrivals(sales.numbered(), histories, held, start.unmatched)
    arrivals = spark.read.schema(arrivals.schema).parquet(store.write_snapshot("arrivals", arrivals))
    entries = []
    loaded = arrivals.where(F.col("outcome") == LOADED)
    numbered = number_by_batch(loaded, "seq", "cod_venda", "fato_id", max_key(given, "fato_id"))
    appended = literal_frame(spark, [], FACT_SCHEMA)
    if not loaded.isEmpty():
        dims = {e.name: TableState(latest(histories[e.name]), rows=FA.BROADCAST_ROWS + 1) for e in FACT_ENTITIES}
        load_id = append_checked(store, fact_columns(numbered), held, dims)
        entries.append(Entry(FACT, None, load_id))
        appended = store.appended(FACT, list(FACT_COLUMNS), [load_id])
    flags = [F.col(e.surrogate_key).isNull().alias(f"sem_{e.name}") for e in FACT_ENTITIES]
    pending = arrivals.where(F.col("outcome") == PENDING).select("source_file", "cod_venda", "dt_venda", "qtde", "valor_unitario", *flags)
    entries.append(Entry(UNMATCHED, store.write_snapshot(UNMATCHED, pending)))
    store.commit(entries, label="period")
    return Period(store, {**staged, SALES_FEED: sales}, histories, arrivals, given, appended)


def fact_columns(sales: DataFrame) -> DataFrame:
    """Fact rows of keyed sales that have their ``fato_id``."""
    return sales.select("fato_id", date_key(F.col("dt_venda")).alias("data_sk"), *[e.surrogate_key for e in FACT_ENTITIES],
                        "qtde", "valor_unitario", FA.line_total().alias("vl_total"), F.col("cod_venda").alias("cod_venda_origem"))


def judged_arrivals(sales: DataFrame, histories: dict[str, DataFrame], fact: DataFrame,
                    settled: DataFrame | None = None) -> DataFrame:
    """Each record of a sale with its surrogate keys on the day it came, and its ``outcome``.

    A sale is loaded from the first file in which all its keys are known; records in later
    files, and sales of the given fact, are present already. ``settled`` lists (source_file,
    cod_venda) that an earlier load found unmatched and that are not tried again.
    """
    keyed = sales
    for e in FACT_ENTITIES:
        known = histories[e.name].where("ativo").select(
            F.col(e.business_key).alias("_key"), e.surrogate_key, "since_day", "until_day")
        keyed = keyed.join(known, (F.col(e.business_key) == F.col("_key")) & in_force_after(F.col("day")), "left") \
            .drop("_key", "since_day", "until_day")
    held = fact.select(F.col("cod_venda_origem").alias("cod_venda")).distinct().withColumn("_held", F.lit(True))
    keyed = keyed.join(held, "cod_venda", "left")
    matched = F.lit(True)
    for e in FACT_ENTITIES:
        matched &= F.col(e.surrogate_key).isNotNull()
    if settled is not None:
        done = settled.select(F.col("source_file").alias("_file"), F.col("cod_venda").alias("_sale")).distinct()
        keyed = keyed.join(done, F.col("source_file").eqNullSafe(F.col("_file")) & (F.col("cod_venda") == F.col("_sale")), "left")
        matched &= F.col("_sale").isNull()
    first = F.min(F.when(matched, F.col("seq"))).over(Window.partitionBy("cod_venda"))
    outcome = (F.when(F.col("_held") | (F.col("_first") < F.col("seq")), PRESENT)
               .when(F.col("_first") == F.col("seq"), LOADED).otherwise(PENDING))
    return keyed.withColumn("_first", first).withColumn("outcome", outcome) \
        .select(*sales.columns, *[e.surrogate_key for e in FACT_ENTITIES], "outcome")


def reconciliation(period: Period) -> DataFrame:
    """Per sales file: distinct sales received, rejected, present, unmatched and loaded."""
    sales = period.staged[SALES_FEED]
    rows = [(b.source_file, sales.count(b.source_file) + sales.rejected_counts[b.source_file],
             sales.rejected_counts[b.source_file]) for b in sales.batches]
    files = literal_frame(period.store.spark, rows, "source_file string, received bigint, rejected bigint")
    counts = period.arrivals.groupBy(F.col("source_file").alias("_file")).agg(
        *[F.count_if(F.col("outcome") == name).alias(name) for name in (PRESENT, PENDING, LOADED)])
    joined = files.join(counts, F.col("source_file").eqNullSafe(F.col("_file")), "left")
    return joined.select("source_file", "received", "rejected",
                         *[F.coalesce(name, F.lit(0)).alias(name) for name in (PRESENT, PENDING, LOADED)])
