"""The calendar dimension: one row per day, keyed by the integer ``yyyyMMdd``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.expressions import date_key
from armazem.model import CALENDAR_DAYS, CALENDAR_START

CALENDAR_COLUMNS = ("data_sk", "data_completa", "ano", "trimestre", "mes", "nome_mes",
                    "dia", "nome_dia", "fim_de_semana")


def calendar_dimension(spark: SparkSession, start: dt.date = CALENDAR_START,
                       days: int = CALENDAR_DAYS) -> DataFrame:
    """Generate ``days`` consecutive days from ``start``.

    Columns: data_sk int (yyyyMMdd), data_completa date, ano smallint,
    trimestre, mes, dia tinyint, nome_mes and nome_dia (English names),
    fim_de_semana (Saturday or Sunday). The size is fixed by its parameters,
    so joins may broadcast it.
    """
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (
        spark.range(0, days, numPartitions=1)
        .select(day.alias("data_completa"))
        .select(
            date_key(F.col("data_completa")).alias("data_sk"),
            F.col("data_completa"),
            F.year("data_completa").cast("smallint").alias("ano"),
            F.quarter("data_completa").cast("tinyint").alias("trimestre"),
            F.month("data_completa").cast("tinyint").alias("mes"),
            F.date_format("data_completa", "MMMM").alias("nome_mes"),
            F.dayofmonth("data_completa").cast("tinyint").alias("dia"),
            F.date_format("data_completa", "EEEE").alias("nome_dia"),
            F.dayofweek("data_completa").isin(1, 7).alias("fim_de_semana"),
        )
    )
