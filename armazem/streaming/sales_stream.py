"""Sales files read as a stream from a landing folder.

Two streaming jobs over a folder where each sales file lands as one Parquet
file (files are read in arrival order, one or more per micro-batch):

* :func:`start_fact_stream` appends every unseen, valid, keyable sale to the
  fact. Each micro-batch drops rows rejected by the staging rules of their
  file, keys sales to the open dimension versions (unkeyable sales go to an
  unmatched folder), keeps per sale ID the earliest arrival (ties: smallest
  quantity, then unit price), and appends only IDs not yet in the fact.
* :func:`start_revenue_stream` keeps, per sale ID, its earliest arrival with
  both quantity and price present, and maintains revenue per sale date.

Both write with ``foreachBatch`` and restart from a checkpoint. A replayed
micro-batch (after a failure between the write and the checkpoint commit)
adds nothing, because IDs already written are anti-joined away; so the output
is exactly-once, and it does not depend on how files split into micro-batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.expressions import date_key
from armazem.model import FACT_COLUMNS, FACT_ENTITIES, SALES_FEED, SALES_FEED_SCHEMA, SUM_MONEY
from armazem.operators import facts as FA
from armazem.operators.validation import stage, staging_validation

FACT_MONTH = "ano_mes"


def read_landing(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """The landing folder as a stream of sales rows, with the declared feed schema."""
    reader = spark.readStream.schema(SALES_FEED_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def earliest_arrival(rows: DataFrame) -> DataFrame:
    """Per sale ID, the row with the smallest (dt_carga, qtde, valor_unitario)."""
    ranked = ["dt_carga", "qtde", "valor_unitario"]
    rest = [c for c in rows.columns if c not in ("cod_venda", *ranked)]
    order = F.struct(*[F.col(c) for c in (*ranked, *rest)])
    best = rows.groupBy("cod_venda").agg(F.min(order).alias("_best"))
    return best.select("cod_venda", *[F.col(f"_best.{c}").alias(c) for c in (*ranked, *rest)])


@dataclass
class FactStream:
    """Where the fact stream writes: appended facts, unmatched sales, checkpoint."""

    fact_path: str
    unmatched_path: str
    checkpoint: str


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None  # nothing appended yet
        raise


def fact_batch(spark: SparkSession, batch: DataFrame, given_fact: DataFrame,
               dims: dict[str, DataFrame], out: FactStream, batch_id: int,
               state: dict | None = None) -> None:
    """Process one micro-batch of landed sales rows into the fact.

    ``state`` carries the largest fact ID between micro-batches of one run; it
    is recomputed from the written data after a restart.
    """
    state = {} if state is None else state
    arrived = batch.count()  # bounds the batch side of the sale-ID anti join
    rows = stage(SALES_FEED, batch, staging_validation(SALES_FEED, batch))
    split = FA.split_matched(rows, dims, arrived)
    matched = split.where(F.col("matched")).select(
        "cod_venda", "cliente_sk", "produto_sk", "vendedor_sk", "dt_venda", "qtde",
        "valor_unitario", "dt_carga")
    winners = earliest_arrival(matched)
    appended = _read_or_none(spark, out.fact_path)
    fact_now = given_fact.select(*FACT_COLUMNS)
    if appended is not None:
        fact_now = fact_now.unionByName(appended.select(*FACT_COLUMNS))
    new = FA.new_sales(winners, fact_now, arrived)
    # One job for both counts: unmatched rows, and the new sales' count and ID range.
    stats = (split.agg(F.count_if(~F.col("matched")).alias("unmatched"))
             .crossJoin(new.agg(F.count(F.lit(1)).alias("n"), F.min("cod_venda").alias("lo"),
                                F.max("cod_venda").alias("hi")))).first()
    if stats["unmatched"]:
        flags = [F.col(e.surrogate_key).isNull().alias(f"sem_{e.name}") for e in FACT_ENTITIES]
        split.where(~F.col("matched")).select(*rows.columns, *flags,
                                              F.lit(batch_id).alias("batch_id")) \
            .write.mode("append").parquet(out.unmatched_path)
    if not stats["n"]:
        return
    if "top" not in state:
        state["top"] = int(fact_now.agg(F.max("fato_id")).first()[0] or 0)
    keyed = new.select("cod_venda", "cliente_sk", "produto_sk", "vendedor_sk",
                       date_key(F.col("dt_venda")).alias("data_sk"), "qtde", "valor_unitario")
    rows_out, n = FA.fact_rows(keyed, state["top"], (stats["n"], stats["lo"], stats["hi"]))
    rows_out.withColumn(FACT_MONTH, (F.col("data_sk") / 100).cast("int")) \
        .write.mode("append").partitionBy(FACT_MONTH).parquet(out.fact_path)
    state["top"] += n


def start_fact_stream(spark: SparkSession, landing: str, given_fact: DataFrame,
                      dims: dict[str, DataFrame], out: FactStream,
                      files_per_batch: int | None = 1, available_now: bool = True):
    """Start the fact stream; returns the running ``StreamingQuery``."""
    stream = read_landing(spark, landing, files_per_batch)
    state: dict = {}
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: fact_batch(spark, df, given_fact, dims, out, bid,
                                                       state))
              .option("checkpointLocation", out.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def appended_stream_facts(spark: SparkSession, out: FactStream) -> DataFrame:
    appended = _read_or_none(spark, out.fact_path)
    if appended is None:
        from armazem.sources.tables import literal_frame
        from armazem.model import FACT_SCHEMA
        return literal_frame(spark, [], FACT_SCHEMA)
    return appended.select(*FACT_COLUMNS)


# --- revenue per sale date ----------------------------------------------------------------

@dataclass
class RevenueStream:
    """Where the revenue stream keeps its chosen sales and its checkpoint."""

    chosen_path: str
    checkpoint: str


def revenue_batch(spark: SparkSession, batch: DataFrame, out: RevenueStream, batch_id: int
                  ) -> None:
    """Keep each sale's earliest complete arrival; skip IDs already chosen."""
    complete = batch.where(F.col("qtde").isNotNull() & F.col("valor_unitario").isNotNull())
    winners = earliest_arrival(complete.select(
        "cod_venda", "dt_carga", "qtde", "valor_unitario", "dt_venda"))
    chosen = _read_or_none(spark, out.chosen_path)
    if chosen is not None:
        winners = winners.join(chosen.select("cod_venda"), "cod_venda", "left_anti")
    winners.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out.chosen_path)


def start_revenue_stream(spark: SparkSession, landing: str, out: RevenueStream,
                         files_per_batch: int | None = 1, available_now: bool = True):
    stream = read_landing(spark, landing, files_per_batch)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: revenue_batch(spark, df, out, bid))
              .option("checkpointLocation", out.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_revenue(spark: SparkSession, out: RevenueStream) -> DataFrame:
    """Revenue, sales and units per sale date over the chosen sales so far."""
    chosen = _read_or_none(spark, out.chosen_path)
    if chosen is None:
        from armazem.sources.tables import literal_frame
        return literal_frame(spark, [], "dt_venda date, vendas bigint, receita decimal(38,2), "
                                        "unidades bigint")
    return chosen.groupBy("dt_venda").agg(
        F.count(F.lit(1)).alias("vendas"),
        F.sum(FA.line_total()).cast(SUM_MONEY).alias("receita"),
        F.sum("qtde").cast("bigint").alias("unidades"))
