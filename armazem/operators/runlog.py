"""Run-log operators: open and close runs, status view, retention, package summary.

``now`` is always passed in (one injected clock, UTC) so results are repeatable.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.expressions import minute_boundaries, timestamp_literal
from armazem.model import LOG_COLUMNS, LOG_SCHEMA
from armazem.sources.tables import literal_frame

LONG_RUN_ALERT = "ALERT - Long Running"
LONG_RUN_MINUTES = 60
RETENTION_DAYS = 30


def run_status(log: DataFrame, now: dt.datetime) -> DataFrame:
    """Each run with its duration in minute boundaries and a long-run alert.

    Duration runs to the end time, or to ``now`` for unfinished runs; a run still
    'RUNNING' more than 60 minute boundaries after its start is alerted.
    """
    now_lit = timestamp_literal(now)
    end = F.coalesce(F.col("endtime"), now_lit)
    since_start = minute_boundaries(F.col("starttime"), now_lit)
    alert = F.when((F.col("status") == "RUNNING") & (since_start > LONG_RUN_MINUTES),
                   F.lit(LONG_RUN_ALERT)).otherwise(F.col("status"))
    return log.select(
        "logid", "batchid", "packagename", "starttime", "endtime", "status", "recordsprocessed",
        minute_boundaries(F.col("starttime"), end).cast("bigint").alias("duracao_minutos"),
        alert.alias("status_alerta"))


@dataclass
class Retention:
    kept: DataFrame
    deleted: int
    cutoff: dt.datetime


def retention_cutoff(now: dt.datetime, days: int = RETENTION_DAYS) -> dt.datetime:
    return now - dt.timedelta(days=days)


def kept_rows(log: DataFrame, now: dt.datetime, days: int = RETENTION_DAYS) -> DataFrame:
    """Rows that survive retention: started at or after the cutoff, or no start."""
    cutoff = timestamp_literal(retention_cutoff(now, days))
    return log.where(F.col("starttime").isNull() | (F.col("starttime") >= cutoff))


def log_retention(log: DataFrame, now: dt.datetime, days: int = RETENTION_DAYS) -> Retention:
    """Split the log by the retention cutoff; count the deleted rows in one pass."""
    cutoff = retention_cutoff(now, days)
    deleted = log.agg(F.count_if(F.col("starttime") < timestamp_literal(cutoff))).first()[0]
    return Retention(kept_rows(log, now, days), int(deleted), cutoff)


def package_run_summary(log: DataFrame) -> DataFrame:
    """Per package: runs by status, records processed, mean duration, latest start."""
    minutes = F.when(
        F.col("starttime").isNotNull() & F.col("endtime").isNotNull(),
        F.timestamp_diff("MICROSECOND", F.col("starttime"), F.col("endtime"))
        / F.lit(60_000_000.0))
    return log.groupBy("packagename").agg(
        F.count(F.lit(1)).alias("execucoes"),
        F.count_if(F.col("status") == "SUCCESS").alias("sucesso"),
        F.count_if(F.col("status") == "FAILED").alias("falha"),
        F.count_if(F.col("status") == "RUNNING").alias("em_execucao"),
        F.sum("recordsprocessed").cast("bigint").alias("registros"),
        F.avg(minutes).alias("duracao_media_min"),
        F.max("starttime").alias("ultima_execucao"))


def batch_id(now: dt.datetime) -> int:
    """The integer yyyyMMddHH of a start time."""
    return int(now.strftime("%Y%m%d%H"))


def log_open(spark: SparkSession, log: DataFrame, package: str, now: dt.datetime,
             logid: int) -> DataFrame:
    """Add a 'RUNNING' row for a new run."""
    row = literal_frame(
        spark, [(logid, batch_id(now), package, now, None, "RUNNING", None, None)], LOG_SCHEMA)
    return log.select(*LOG_COLUMNS).unionByName(row)


def log_close(log: DataFrame, logid: int, now: dt.datetime, records: int | None,
              status: str = "SUCCESS", message: str | None = None) -> DataFrame:
    """Finish the run with ``logid``: end time, status, count and message."""
    match = F.col("logid") == F.lit(logid)

    def pick(new, old: str):
        return F.when(match, new).otherwise(F.col(old))

    return log.select(
        "logid", "batchid", "packagename", "starttime",
        pick(timestamp_literal(now), "endtime").alias("endtime"),
        pick(F.lit(status), "status").alias("status"),
        pick(F.lit(records).cast("bigint"), "recordsprocessed").alias("recordsprocessed"),
        pick(F.lit(message).cast("string"), "errormessage").alias("errormessage"))
