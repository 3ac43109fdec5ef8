"""How the columns of delivered files change: gaps, and values never seen before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armazem.model import STAMPS


def drift_profile(table: str, feed: DataFrame) -> DataFrame:
    """One row per file and column: NULLs against all earlier files, distinct and new values.

    Values are first counted per file, so a value costs one row per file that sends it,
    however often it occurs. Files are ordered by their earliest load time, then by name.
    """
    columns = [c for c in feed.columns if c not in STAMPS]
    cells = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).cast("string").alias("valor")) for c in columns])
    counted = feed.select("source_file", F.inline(cells)).groupBy("source_file", "coluna", "valor").agg(F.count("*").alias("n"))
    # One row per file.
    files = feed.groupBy(F.col("source_file").alias("_file")).agg(F.min("dt_carga").alias("t")) \
        .select("_file", F.row_number().over(Window.orderBy("t", F.col("_file").asc_nulls_last())).alias("seq"))
    seen = counted.join(F.broadcast(files), F.col("source_file").eqNullSafe(F.col("_file"))) \
        .withColumn("first", F.min("seq").over(Window.partitionBy("coluna", "valor")))
    profile = seen.groupBy("source_file", "seq", "coluna").agg(
        F.sum("n").alias("linhas"), F.coalesce(F.sum(F.when(F.col("valor").isNull(), F.col("n"))), F.lit(0)).alias("nulos"),
        F.count("valor").alias("distintos"), F.count_if(F.col("valor").isNotNull() & (F.col("first") == F.col("seq"))).alias("ineditos"))
    earlier = Window.partitionBy("coluna").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return profile.select(F.lit(table).alias("tabela"), "source_file", "coluna", "linhas", "nulos", (F.col("nulos") / F.col("linhas")).alias("taxa_nulos"),
                          (F.sum("nulos").over(earlier) / F.sum("linhas").over(earlier)).alias("taxa_nulos_antes"), "distintos", "ineditos")
