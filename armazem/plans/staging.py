"""Staging: the files of a feed, validated once and written for the loads to read.

A *batch* is one ``source_file`` (rows without a file name form one too). Batches run
in the order of their earliest load time, each on the date of that time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.spelling import standardised
from armazem.model import CUSTOMER, FEED_KEYS, FEED_SCHEMAS, Entity
from armazem.operators.validation import conform, judged_records, staged_records
from armazem.sources.store import Entry, SnapshotStore
from armazem.sources.tables import literal_frame

#: Lists of customers whose personal data were erased; no load may bring them back.
ERASED = "clientes_apagados"
#: Versions merged because they differed only in spelling; later loads bring texts to that spelling.
MERGED = "versoes_unidas"


@dataclass(frozen=True)
class Batch:
    source_file: str | None
    loaded_at: dt.datetime

    @property
    def day(self) -> dt.date:
        return self.loaded_at.date()


def same_file(column: str, source_file: str | None):
    return F.col(column).eqNullSafe(F.lit(source_file))


def delivered_files(feed: DataFrame) -> list[Batch]:
    """The files of a feed in load order (one small row per file)."""
    rows = feed.groupBy("source_file").agg(F.min("dt_carga").alias("t")).orderBy("t", "source_file").collect()
    return [Batch(r["source_file"], r["t"]) for r in rows]


def from_files(feed: DataFrame, files: list[Batch]) -> DataFrame:
    """The rows of some files of a feed."""
    names = [b.source_file for b in files]
    wanted = F.col("source_file").isin([n for n in names if n is not None])
    return feed.where(wanted | F.col("source_file").isNull() if None in names else wanted)


class StagedFeed:
    """A validated feed written once, with its files in load order and their counts.

    One aggregate per (file, key) judges all rules, and one write stores every record
    with the rules it breaks; ``frame`` (records that pass) and ``rejections`` are
    filters of that table. With ``quarantine``, all rows of rejected keys are stored as sent.
    Records of customers whose data were erased are skipped before anything is written.
    ``entries`` name the written tables, for the load to commit.
    """

    def __init__(self, spark: SparkSession, store: SnapshotStore, table: str, feed: DataFrame,
                 entity: Entity | None = None, quarantine: bool = False):
        self.spark, self.table, self.key = spark, table, FEED_KEYS[table]
        feed = conform(feed, FEED_SCHEMAS[table])
        if table == CUSTOMER.feed and (lists := store.paths(ERASED)):
            feed = feed.join(spark.read.schema("cod_cliente bigint").parquet(*lists), "cod_cliente", "left_anti") \
                .select(feed.columns)
        judged = judged_records(table, feed)
        self.entries = [Entry(f"staged_{table}", store.write_snapshot(f"staged_{table}", judged))]
        judged = spark.read.schema(judged.schema).parquet(self.entries[0].path)
        passes = F.size("regras") == 0
        self.frame = judged.where(passes).drop("regras")
        if entity is not None:
            if store.paths(MERGED):
                self.frame = standardised(self.frame, [entity.feed_column(c) for c in entity.tracked])
            self.frame = staged_records(entity, self.frame)
        self.rejections = judged.select(
            F.lit(table).alias("tabela"), "source_file", F.col(self.key).cast("bigint").alias("chave"),
            F.explode("regras").alias("regra"))
        files = judged.groupBy("source_file").agg(
            F.min("dt_carga").alias("t"), F.count_if(passes).alias("n"), F.count_if(~passes).alias("bad")) \
            .orderBy("t", "source_file").collect()
        self.batches = [Batch(r["source_file"], r["t"]) for r in files]
        self.counts = {r["source_file"]: int(r["n"]) for r in files}
        self.rejected_counts = {r["source_file"]: int(r["bad"]) for r in files}
        if quarantine and any(self.rejected_counts.values()):
            bad = judged.where(~passes).select(F.col("source_file").alias("_file"), F.col(self.key).alias("_key"), "regras")
            rows = feed.join(bad, feed["source_file"].eqNullSafe(bad["_file"]) & (feed[self.key] == bad["_key"]))
            self.entries.append(Entry(f"quarantine_{table}", store.write_snapshot(f"quarantine_{table}", rows.drop("_file", "_key"))))

    def batch(self, source_file: str | None) -> DataFrame:
        return self.frame.where(same_file("source_file", source_file))

    def count(self, source_file: str | None) -> int:
        return self.counts.get(source_file, 0)

    def numbered(self) -> DataFrame:
        """``frame`` with the number ``seq`` (from 1) and the date ``day`` of each record's file."""
        return self.frame.join(F.broadcast(self.file_table()), F.col("source_file").eqNullSafe(F.col("_file"))).drop("_file")

    def file_table(self) -> DataFrame:
        """One row per file: its name ``_file``, number ``seq`` and date ``day``."""
        rows = [(b.source_file, i, b.day) for i, b in enumerate(self.batches, 1)]
        return literal_frame(self.spark, rows, "_file string, seq int, day date")
