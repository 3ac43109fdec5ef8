"""Jobs that follow the load: re-keying late sales, corrections, recovery, change feeds, erasure.

Each works on a warehouse loaded from all feed files (:mod:`armazem.plans.catchup`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armazem.functions.expressions import attribute_digest, date_key, key_to_date, timestamp_literal
from armazem.model import (
    CUSTOMER, ENTITIES, FACT, FACT_COLUMNS, FACT_ENTITIES, FEED_TABLES, LOG, SALES_FEED, SUM_MONEY, Entity,
)
from armazem.operators import facts as FA
from armazem.operators.history import neighbour_changes
from armazem.operators.keys import max_key, number_by_batch
from armazem.operators.lookups import lookup
from armazem.operators.validation import in_calendar
from armazem.plans.catchup import LOADED, PENDING, Period, fact_columns, load_histories, load_period
from armazem.plans.loads import UNMATCHED, TableState, Warehouse, append_checked
from armazem.plans.staging import ERASED
from armazem.session import new_run_dir
from armazem.sources.store import REPLACED, Entry, SnapshotStore
from armazem.sources.tables import Tables

ADJUSTMENTS = "fato_ajustes"


def loaded_period(spark: SparkSession, warehouse_dir: str, entities: tuple[Entity, ...] = FACT_ENTITIES) -> Period:
    """The warehouse of a folder after all its feed files."""
    t = Tables(spark, warehouse_dir)
    start = Warehouse({e.name: t[e.dimension] for e in entities}, t[FACT], t[LOG])
    feeds = {name: t[name] for name in FEED_TABLES}
    return load_period(spark, feeds, start, SnapshotStore(spark, new_run_dir(spark, "period")), entities)


# --- late sales under the attributes of their time --------------------------------------

def versions_in_force(entity: Entity, dim: DataFrame) -> DataFrame:
    """(business key, key ``_sk``, ``inicio``, ``_from``, ``_to``): when each version is in force.

    A version holds until the next one of its key begins; the first also covers all days before it.
    """
    in_order = Window.partitionBy(entity.business_key).orderBy("dt_inicio", entity.surrogate_key)
    return dim.select(
        F.col(entity.business_key).alias("_key"), F.col(entity.surrogate_key).alias("_sk"), F.col("dt_inicio").alias(f"{entity.name}_inicio"),
        F.when(F.row_number().over(in_order) > 1, F.col("dt_inicio")).alias("_from"), F.lead("dt_inicio").over(in_order).alias("_to"))


def rekey_by_sale_date(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Sales with the surrogate keys of the versions in force on ``dt_venda``, and ``alterada``."""
    changed = F.lit(False)
    for e in FACT_ENTITIES:
        versions = versions_in_force(e, dims[e.name])
        day = F.col("dt_venda")
        sales = sales.join(versions, (F.col(e.business_key) == F.col("_key")) & (F.col("_from").isNull() | (F.col("_from") <= day))
                           & (F.col("_to").isNull() | (F.col("_to") > day)))
        sales = sales.withColumnRenamed("_sk", f"_{e.surrogate_key}").drop("_key", "_from", "_to")
        changed |= F.col(f"_{e.surrogate_key}") != F.col(e.surrogate_key)
    sales = sales.withColumn("alterada", changed)
    for e in FACT_ENTITIES:
        sales = sales.drop(e.surrogate_key).withColumnRenamed(f"_{e.surrogate_key}", e.surrogate_key)
    return sales


def sale_date_rekey(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Key each newly loaded sale to the versions in force when it was made; write the new facts."""
    period = loaded_period(spark, warehouse_dir)
    ids = period.appended.select("fato_id", F.col("cod_venda_origem").alias("cod_venda"))
    sales = period.arrivals.where(F.col("outcome") == LOADED).join(ids, "cod_venda")
    rekeyed = rekey_by_sale_date(sales, {e.name: period.dimension(e) for e in FACT_ENTITIES})
    path = period.store.write_snapshot("fato_por_data", rekeyed)
    period.store.commit([Entry("fato_por_data", path)], label="sale dates")
    return spark.read.schema(rekeyed.schema).parquet(path).select(
        F.col("cod_venda").alias("cod_venda_origem"), date_key(F.col("dt_venda")).alias("data_sk"),
        "cod_cliente", "cliente_inicio", "cod_produto", "produto_inicio", "cod_vendedor", "vendedor_inicio", "alterada")


# --- corrections ------------------------------------------------------------------------

def adjustments(valid: DataFrame, fact: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """What must be added to loaded sales so that they agree with the last valid record sent.

    ``valid`` holds valid records with the number ``seq`` of their file. ``earlier``
    adjustments count as loaded, so running again adds nothing twice.
    """
    value = F.col("qtde").cast("decimal(10,0)") * F.col("valor_unitario")
    sent = valid.groupBy("cod_venda").agg(F.max_by(F.struct("source_file", "qtde", value.alias("valor")), "seq").alias("s"))
    held = fact.select("cod_venda_origem", F.col("qtde").cast("bigint").alias("qtde"), value.cast(SUM_MONEY).alias("valor"))
    if earlier is not None:
        held = held.unionByName(earlier.select("cod_venda_origem", F.col("ajuste_qtde").alias("qtde"), F.col("ajuste_valor").alias("valor")))
    held = held.groupBy("cod_venda_origem").agg(F.sum("qtde").alias("qtde"), F.sum("valor").alias("valor"))
    both = held.join(sent, F.col("cod_venda_origem") == F.col("cod_venda"))
    return both.select("cod_venda_origem", "s.source_file", (F.col("s.qtde") - F.col("qtde")).alias("ajuste_qtde"),
                       (F.col("s.valor") - F.col("valor")).cast(SUM_MONEY).alias("ajuste_valor")) \
        .where("ajuste_qtde != 0 OR ajuste_valor != 0")


def write_adjustments(period: Period) -> DataFrame:
    """Write the adjustments still missing beside the fact and return them."""
    store, earlier = period.store, period.store.paths(ADJUSTMENTS)
    schema = f"cod_venda_origem bigint, source_file string, ajuste_qtde bigint, ajuste_valor {SUM_MONEY.simpleString()}"
    read = store.spark.read.schema(schema)
    new = adjustments(period.staged[SALES_FEED].numbered(), period.fact, read.parquet(*earlier) if earlier else None)
    path = store.write_snapshot(ADJUSTMENTS, new)
    store.commit([Entry(ADJUSTMENTS, path)], label="corrections")
    return read.parquet(path)


def sales_correction_adjustments(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Adjustments that bring loaded sales in line with the source's later corrections."""
    return write_adjustments(loaded_period(spark, warehouse_dir))


# --- sales that came before their customer, product or seller -----------------------------

def recover_unmatched(period: Period) -> DataFrame:
    """Append the unmatched sales whose keys are known by now; keep the others pending.

    Per sale, the first record with all three keys counts, or else the first record.
    """
    store, spark = period.store, period.store.spark
    loaded = period.fact.select(F.col("cod_venda_origem").alias("cod_venda"))
    waiting = period.arrivals.where(F.col("outcome") == PENDING).join(loaded, "cod_venda", "left_anti")
    columns = [c for c in waiting.columns if c not in [e.surrogate_key for e in FACT_ENTITIES]]
    keyed = FA.with_current_keys(waiting.select(*columns), {e.name: period.dimension(e) for e in FACT_ENTITIES}, "left")
    flags = {f"sem_{e.name}": F.col(e.surrogate_key).isNull() for e in FACT_ENTITIES}
    known = ~(flags["sem_cliente"] | flags["sem_produto"] | flags["sem_vendedor"])
    keyed = keyed.withColumns(flags).withColumn("recuperada", known)
    first = Window.partitionBy("cod_venda").orderBy(F.desc("recuperada"), "seq")
    chosen = keyed.withColumn("_place", F.row_number().over(first)).where("_place = 1").drop("_place")
    chosen = spark.read.schema(chosen.schema).parquet(store.write_snapshot("recovered_sales", chosen))
    entries = [Entry(f"pending_{UNMATCHED}", store.write_snapshot(f"pending_{UNMATCHED}", chosen.where(~F.col("recuperada"))))]
    found = chosen.where("recuperada")
    if not found.isEmpty():
        rows = fact_columns(number_by_batch(found, "seq", "cod_venda", "fato_id", max_key(period.fact, "fato_id")))
        dims = {e.name: TableState(period.dimension(e), rows=FA.BROADCAST_ROWS + 1) for e in FACT_ENTITIES}
        entries.append(Entry(FACT, None, append_checked(store, rows, period.fact, dims)))
    store.commit(entries, label="recovery")
    return chosen.select("cod_venda", "source_file", date_key(F.col("dt_venda")).alias("data_sk"), "qtde",
                         FA.line_total().alias("vl_total"), "recuperada", *flags)


def unmatched_sales_recovery(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Load the sales whose customer, product or seller came later; list those still pending."""
    return recover_unmatched(loaded_period(spark, warehouse_dir))


# --- change feed --------------------------------------------------------------------------

def dimension_snapshot_diff(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Versions added, closed and updated in place by each feed file, for all four dimensions."""
    t = Tables(spark, warehouse_dir)
    store = SnapshotStore(spark, new_run_dir(spark, "snapshot-diff"))
    staged, histories = load_histories(spark, {e.feed: t[e.feed] for e in ENTITIES}, {e.name: t[e.dimension] for e in ENTITIES}, store)
    parts = []
    for e in ENTITIES:
        files = F.broadcast(staged[e.name].file_table().select("seq", F.col("_file").alias("source_file")))
        parts.append(neighbour_changes(e, histories[e.name]).join(files, "seq").select(
            F.lit(e.dimension).alias("tabela"), "source_file", "chave", "dt_inicio", "dt_fim", "acao"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- erasure --------------------------------------------------------------------------------

def without_personal_data(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """Customer rows with the personal columns (and a digest that could reveal them) emptied.

    Works on any table with ``cod_cliente``: dimension snapshots, staged and quarantined records.
    """
    marked = rows.join(erased.select("cod_cliente").distinct().withColumn("_erased", F.lit(True)), "cod_cliente", "left")
    gone = F.col("_erased").isNotNull()
    empty = {c: F.lit(None).cast(rows.schema[c].dataType) for c in CUSTOMER.tracked if c in rows.columns}
    if "hash_attr" in rows.columns:
        empty["hash_attr"] = attribute_digest([F.lit(None).cast("string")] * len(CUSTOMER.tracked))
    return marked.withColumns({c: F.when(gone, value).otherwise(F.col(c)) for c, value in empty.items()}).select(*rows.columns)


def erase_customers(store: SnapshotStore, dim: DataFrame, requests: DataFrame, now: dt.datetime) -> DataFrame:
    """Carry out erasure requests (``cod_cliente``); returns the dimension without their data.

    The erased keys are committed to the store, and every later load into it skips these
    customers' records. The store's other tables that hold customer records (older
    snapshots, staged and quarantined records, histories) are written anew without the data
    in the same commit. Readers see only the new ones; the commit log lists the replaced
    folders, for whoever owns the storage to delete. The list of erased keys is also the
    log: when each request was carried out and how many versions it emptied.
    """
    spark = store.spark
    keys = requests.select("cod_cliente").distinct()
    log = keys.join(dim.groupBy("cod_cliente").agg(F.count("*").alias("linhas")), "cod_cliente", "left") \
        .select("cod_cliente", timestamp_literal(now).alias("pedido_em"), F.coalesce("linhas", F.lit(0)).alias("linhas"))
    log_path = store.write_snapshot(ERASED, log)
    erased = spark.read.schema(log.schema).parquet(log_path)
    entries = [Entry(ERASED, log_path)]
    older = f"{CUSTOMER.dimension}_older"
    for table in (CUSTOMER.dimension, older, f"{CUSTOMER.dimension}_history", f"staged_{CUSTOMER.feed}", f"quarantine_{CUSTOMER.feed}"):
        for old in store.paths(table):
            name = older if table == CUSTOMER.dimension else table
            entries += [Entry(REPLACED, old),
                        Entry(name, store.write_snapshot(name, without_personal_data(spark.read.parquet(old), erased)))]
    entries += [Entry(REPLACED, old) for old in store.paths(f"{CUSTOMER.dimension}_versions")]
    clean = without_personal_data(dim.select(*CUSTOMER.dimension_columns), erased)
    path = store.write_snapshot(CUSTOMER.dimension, clean)
    figures = clean.agg(F.count("*"), F.count_if("ativo"), F.max(CUSTOMER.surrogate_key)).first()
    store.commit([*entries, Entry(CUSTOMER.dimension, path, None, figures[0], figures[1], figures[2] or 0)], label="erasure")
    return spark.read.schema(clean.schema).parquet(path)


# --- repair of a fact that was loaded without constraints -----------------------------------

def repaired(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with what their repair does (``acao``, NULL: nothing) and the correct total.

    Rows with a bad date or key are set aside (QUARENTENA). Of a sale's other rows the first
    stays and the rest go (REPETIDA). Wrong or missing totals of rows that stay are
    recomputed (RECALCULADA).
    """
    marked = fact.select(*FACT_COLUMNS)
    for e in FACT_ENTITIES:
        known = dims[e.name].select(e.surrogate_key).withColumn(f"sem_{e.name}", F.lit(False))
        marked = marked.join(lookup(known), e.surrogate_key, "left").fillna(True, [f"sem_{e.name}"])
    marked = marked.withColumn("sem_data", ~F.coalesce(in_calendar(key_to_date(F.col("data_sk"))), F.lit(False)))
    bad = F.col("sem_data") | F.col("sem_cliente") | F.col("sem_produto") | F.col("sem_vendedor")
    first = F.min(F.when(~bad, F.col("fato_id"))).over(Window.partitionBy("cod_venda_origem"))
    action = (F.when(bad, "QUARENTENA").when(F.col("_first") < F.col("fato_id"), "REPETIDA")
              .when(~F.col("vl_total").eqNullSafe(FA.line_total()), "RECALCULADA"))
    return marked.withColumn("_first", first).withColumn("acao", action).drop("_first").withColumn("total", FA.line_total())


def fact_constraint_repair(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Bring the fact in line with its constraints; return every row not left as it was.

    The repaired fact (by sale month) and the rows set aside are written first and committed
    together, so readers keep the old fact until the new one is complete.
    """
    t, store = Tables(spark, warehouse_dir), SnapshotStore(spark, new_run_dir(spark, "fact-repair"))
    judged = repaired(t[FACT], {e.name: t[e.dimension] for e in FACT_ENTITIES})
    judged = spark.read.schema(judged.schema).parquet(store.write_snapshot("judged_facts", judged))
    removed = F.coalesce(F.col("acao").isin("QUARENTENA", "REPETIDA"), F.lit(False))
    stay = judged.where(~removed).withColumn("vl_total", F.col("total")).select(*FACT_COLUMNS)
    load_id = store.append(FACT, stay.withColumn("ano_mes", F.floor(F.col("data_sk") / 100).cast("int")), ["ano_mes"])
    aside = store.write_snapshot("removed_facts", judged.where(removed).drop("total"))
    store.commit([Entry(FACT, None, load_id), Entry("removed_facts", aside)], label="repair")
    return judged.where(F.col("acao").isNotNull()).select(
        "fato_id", "cod_venda_origem", "acao", "sem_data", "sem_cliente", "sem_produto", "sem_vendedor", F.col("total").alias("vl_total"))
