"""Bringing the dimensions to one spelling.

Names typed with other spaces, case or accents open versions that say nothing new. Here
all texts get one spelling, neighbouring versions that are then equal become one, and the
fact points to the version that stays, which is the last of them: an open version keeps
its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armazem.functions.expressions import attribute_digest, attribute_text
from armazem.functions.spelling import standardised
from armazem.model import ENTITIES, FACT, FACT_COLUMNS, FACT_ENTITIES, FACT_SCHEMA, Entity
from armazem.operators.lookups import lookup
from armazem.plans.aftercare import loaded_period
from armazem.plans.staging import MERGED
from armazem.session import new_run_dir
from armazem.sources.store import Entry, SnapshotStore


def with_merged_keys(entity: Entity, dim: DataFrame) -> DataFrame:
    """Versions in standard spelling, each with the surrogate key ``mantida`` of the version it becomes part of."""
    key, surrogate = entity.business_key, entity.surrogate_key
    order = [F.col("dt_inicio"), F.col("dt_fim").asc_nulls_last(), F.col(surrogate)]
    by_key = Window.partitionBy(key).orderBy(*order)
    same = F.lag(surrogate).over(by_key).isNotNull()
    for c in entity.tracked:
        same &= F.col(c).eqNullSafe(F.lag(c).over(by_key))
    rows = standardised(dim.select(*entity.dimension_columns), entity.tracked).withColumn("_new", F.when(same, 0).otherwise(1))
    rows = rows.withColumn("_run", F.sum("_new").over(by_key))
    whole = Window.partitionBy(key, "_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.withColumn("mantida", F.last(surrogate).over(whole)) \
        .withColumn("dt_inicio", F.first("dt_inicio").over(whole)).drop("_new", "_run")


def standardise(dims: dict[str, DataFrame], fact: DataFrame, store: SnapshotStore) -> DataFrame:
    """Write the warehouse in standard spelling to a new ``store``; return its versions.

    Everything becomes visible in one commit. Loads that continue in the store bring the
    feeds to the same spelling, so that they reopen no merged version. Each version comes
    with the number of versions it was made of and of the sales that point to it.
    """
    spark, entries, merged = store.spark, [], {}
    for e in ENTITIES:
        versions = with_merged_keys(e, dims[e.name])
        merged[e.name] = spark.read.schema(versions.schema).parquet(store.write_snapshot(f"{e.dimension}_{MERGED}", versions))
    sales = fact.select(*FACT_COLUMNS)
    for e in FACT_ENTITIES:
        moved = merged[e.name].where(F.col(e.surrogate_key) != F.col("mantida")).select(e.surrogate_key, "mantida")
        sales = sales.join(lookup(moved), e.surrogate_key, "left") \
            .withColumn(e.surrogate_key, F.coalesce("mantida", e.surrogate_key)).drop("mantida")
    load_id = store.append(FACT, sales.select(*FACT_COLUMNS).withColumn("ano_mes", F.floor(F.col("data_sk") / 100).cast("int")), ["ano_mes"])
    written = spark.read.schema(T.StructType([*FACT_SCHEMA.fields, T.StructField("load_id", T.StringType())])) \
        .parquet(store.append_path(FACT)).where(F.col("load_id") == load_id)
    if not written.isEmpty():
        entries.append(Entry(FACT, None, load_id))

    keys, report = None, None
    for e in ENTITIES:
        rows, surrogate = merged[e.name], e.surrogate_key
        pairs = rows.where(F.col(surrogate) != F.col("mantida")).select(F.lit(e.dimension).alias("tabela"), F.col(surrogate).alias("sk"), "mantida")
        keys = pairs if keys is None else keys.unionByName(pairs)
        parts = rows.groupBy("mantida").agg(F.count("*").alias("versoes"))
        stay = rows.where(F.col(surrogate) == F.col("mantida")).withColumn("hash_attr", attribute_digest(e.tracked))
        path = store.write_snapshot(e.dimension, stay.select(*e.dimension_columns))
        figures = stay.agg(F.count("*"), F.count_if("ativo"), F.max(surrogate)).first()
        entries.append(Entry(e.dimension, path, None, figures[0], figures[1], figures[2] or 0))
        found = stay.join(parts, "mantida")
        if e in FACT_ENTITIES:
            found = found.join(written.groupBy(F.col(surrogate).alias("mantida")).agg(F.count("*").alias("vendas")), "mantida", "left")
        else:
            found = found.withColumn("vendas", F.lit(0).cast("bigint"))
        found = found.select(F.lit(e.dimension).alias("tabela"), F.col(e.business_key).alias("chave"), "dt_inicio", "dt_fim", "ativo",
                             attribute_text(e.tracked).alias("atributos"), "versoes", F.coalesce("vendas", F.lit(0)).alias("vendas"))
        report = found if report is None else report.unionByName(found)
    store.commit([*entries, Entry(MERGED, store.write_snapshot(MERGED, keys))], label="spelling")
    return report


def dimension_standardisation(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Versions of all dimensions in one spelling, after all feeds were loaded."""
    period = loaded_period(spark, warehouse_dir, ENTITIES)
    store = SnapshotStore(spark, new_run_dir(spark, "standard-spelling"))
    return standardise({e.name: period.dimension(e) for e in ENTITIES}, period.fact, store)
