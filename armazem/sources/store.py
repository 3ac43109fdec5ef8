"""Snapshot store: versioned tables in a folder, committed through a log.

Parquet tables cannot be updated in place, and a path cannot be overwritten
while it is being read. So each new state of a table is written to a fresh
folder ``<root>/<table>/<seq>-<id>``, and a commit record naming it is appended
to ``<root>/_commits``. Readers take, per table, the latest committed folder;
a run that stopped before its commit leaves only an uncommitted folder that no
reader sees. Nothing is ever overwritten or deleted.

Appends to a large table (the sales fact) go to one folder partitioned by the
``load_id`` of each write; only committed load ids are read, so an append whose
run did not commit is ignored.

A commit entry may carry figures about its table (rows, open versions, largest
key), so that the next run starts without counting, and a run-log row, so that a
run's log and its data become visible together.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armazem.sources.tables import literal_frame

# Snapshot folders become visible only through the commit log, so task output
# may be moved into place directly (one rename per file instead of two).
FAST_COMMIT = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

COMMIT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("tabela", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("load_id", T.StringType()),
    T.StructField("label", T.StringType()), T.StructField("committed_at", T.StringType()),
    T.StructField("linhas", T.LongType()), T.StructField("abertas", T.LongType()),
    T.StructField("maior_chave", T.LongType()), T.StructField("run", T.StringType()),
])


#: Entries of this name list folders that no reader may use any more.
REPLACED = "replaced"


class Entry(NamedTuple):
    """One table's part of a commit; ``run`` is a run-log row as JSON."""

    table: str
    path: str | None = None
    load_id: str | None = None
    rows: int | None = None
    open_rows: int | None = None
    top_key: int | None = None
    run: str | None = None


class SnapshotStore:
    """Versioned tables under ``root``; one load at a time, which may commit from several threads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seq = None
        self._lock = threading.Lock()

    # --- commits -------------------------------------------------------------------
    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self.commits_path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return literal_frame(self.spark, [], COMMIT_SCHEMA)

    def _next_seq(self) -> int:
        if self._seq is None:
            last = self.commits().agg(F.max("seq")).first()[0]
            self._seq = int(last) if last is not None else 0
        self._seq += 1
        return self._seq

    def commit(self, entries: list[tuple], label: str = "") -> int:
        """Record entries (:class:`Entry`, or its first fields) as one commit; returns its number."""
        stamp = dt.datetime.now(dt.timezone.utc).isoformat()
        with self._lock:
            seq = self._next_seq()
            rows = [(seq, e.table, e.path, e.load_id, label, stamp, e.rows, e.open_rows, e.top_key, e.run)
                    for e in (Entry(*given) for given in entries)]
            literal_frame(self.spark, rows, COMMIT_SCHEMA).coalesce(1) \
                .write.mode("append").json(self.commits_path)
        return seq

    # --- snapshots -----------------------------------------------------------------
    def new_path(self, table: str, label: str = "") -> str:
        tag = f"-{label}" if label else ""
        return f"{self.root}/{table}/{uuid.uuid4().hex[:12]}{tag}"

    def write_snapshot(self, table: str, df: DataFrame, label: str = "") -> str:
        """Write ``df`` as a new, not yet committed snapshot of ``table``."""
        path = self.new_path(table, label)
        df.write.options(**FAST_COMMIT).parquet(path)
        return path

    def paths(self, table: str) -> list[str]:
        """The committed snapshot folders of ``table``, oldest first, without replaced ones."""
        rows = (self.commits().where(F.col("tabela").isin(table, REPLACED) & F.col("path").isNotNull())
                .orderBy("seq").select("tabela", "path").collect())
        replaced = {r["path"] for r in rows if r["tabela"] == REPLACED}
        return [r["path"] for r in rows if r["tabela"] == table and r["path"] not in replaced]

    def latest_path(self, table: str) -> str | None:
        found = self.paths(table)
        return found[-1] if found else None

    def read(self, table: str) -> DataFrame | None:
        path = self.latest_path(table)
        return self.spark.read.parquet(path) if path else None

    # --- append-only tables ----------------------------------------------------------
    def append_path(self, table: str) -> str:
        return f"{self.root}/{table}_appended"

    def append(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Append rows stamped with a new load id (visible once committed)."""
        load_id = uuid.uuid4().hex
        df.withColumn("load_id", F.lit(load_id)).write.options(**FAST_COMMIT).mode("append") \
            .partitionBy("load_id", *(partition_by or [])).parquet(self.append_path(table))
        return load_id

    def committed_load_ids(self, table: str) -> list[str]:
        rows = (self.commits().where((F.col("tabela") == table) & F.col("load_id").isNotNull())
                .select("load_id").distinct().collect())
        return [r[0] for r in rows]

    def appended(self, table: str, columns: list[str], load_ids: list[str] | None = None
                 ) -> DataFrame | None:
        """Committed appended rows of ``table`` (only the given load ids, if any).

        Only the folders of these loads are read.
        """
        ids = self.committed_load_ids(table) if load_ids is None else load_ids
        if not ids:
            return None
        df = self.spark.read.parquet(self.append_path(table))
        return df.where(F.col("load_id").isin(*ids)).select(*columns)
