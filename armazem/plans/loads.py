"""The nightly load: one run per feed day, each continuing from the last commit.

A run reads only its day's files and what earlier runs committed. It commits twice: its
'RUNNING' log row before any other work, and at the end everything else together (four
dimensions, facts, unmatched sales, the closed log row). A run that is stopped in between
leaves tables that no reader sees; starting it again ends as if it had never stopped.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import traceback
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from armazem.functions.expressions import date_key, key_to_date
from armazem.model import (
    CUSTOMER, ENTITIES, FACT, FACT_COLUMNS, FACT_ENTITIES, FACT_SCHEMA, LOG, LOG_COLUMNS, LOG_SCHEMA, SALES_FEED,
    Entity,
)
from armazem.operators import facts as FA
from armazem.operators.history import dimension_history, latest
from armazem.operators.runlog import batch_id
from armazem.operators.scd2 import IN_PLACE, merge_batch
from armazem.operators.validation import ConstraintViolation, in_calendar
from armazem.plans.staging import Batch, StagedFeed, delivered_files, from_files, same_file
from armazem.sources.store import Entry, SnapshotStore
from armazem.sources.tables import literal_frame

PACKAGE = "CARGA_DW_DIARIA"
UNMATCHED = "unmatched_sales"
INTERRUPTED = "stopped before it finished; continued by a later run"


# --- whole histories --------------------------------------------------------------------

def write_history(spark: SparkSession, entity: Entity, staged: StagedFeed, dim: DataFrame,
                  store: SnapshotStore) -> DataFrame:
    """Apply all staged files to ``dim``; write and return the history table.

    The table holds the dimension as every file left it (see :mod:`armazem.operators.history`);
    each file's state is committed under the file's number.
    """
    entries = list(staged.entries)

    def written(part: DataFrame) -> DataFrame:
        entries.append(Entry(f"{entity.dimension}_versions", store.write_snapshot(f"{entity.dimension}_versions", part)))
        return spark.read.schema(part.schema).parquet(entries[-1].path)

    history = dimension_history(entity, dim.select(*entity.dimension_columns), staged.numbered(), written)
    path = store.write_snapshot(f"{entity.dimension}_history", history)
    store.commit([*entries, Entry(f"{entity.dimension}_history", path)], label=f"files 1 to {len(staged.batches)}")
    return spark.read.schema(history.schema).parquet(path)


def history_load(spark: SparkSession, entity: Entity, feed: DataFrame, dim: DataFrame, store: SnapshotStore) -> DataFrame:
    """Apply every file of ``feed`` in order to ``dim``; return the final dimension."""
    return latest(write_history(spark, entity, StagedFeed(spark, store, entity.feed, feed, entity), dim, store)) \
        .select(*entity.dimension_columns)


# --- the nightly load -------------------------------------------------------------------

@dataclass
class TableState:
    """A table as the last commit left it; ``frame`` is lazy, the figures are known."""

    frame: DataFrame
    path: str | None = None
    rows: int = 0
    open_rows: int = 0
    top_key: int = 0


@dataclass
class Warehouse:
    """The state a load starts from: dimensions, fact, run log and unmatched sales.

    ``unmatched`` holds (source_file, cod_venda) of sales already found
    unkeyable; such a row is never retried when its file is loaded again.
    ``origin`` names the store folder that committed this state, and what its first
    load began with; a load into that same store continues instead of starting from here.
    """

    dims: dict[str, DataFrame]
    fact: DataFrame
    log: DataFrame
    unmatched: DataFrame | None = None
    origin: tuple[str, Warehouse] | None = None


def committed_warehouse(spark: SparkSession, store: SnapshotStore, start: Warehouse) -> Warehouse:
    """The warehouse as the last commit in ``store`` left it, to continue loading from.

    ``start`` is what the first load into ``store`` began with: its facts precede the
    appended ones, and it stands in for tables that no load has committed yet.
    """
    def latest_dimension(e: Entity) -> DataFrame:
        found = store.read(e.dimension)
        return (start.dims[e.name] if found is None else found).select(*e.dimension_columns)

    fact = start.fact.select(*FACT_COLUMNS)
    appended = store.appended(FACT, list(FACT_COLUMNS))
    return Warehouse({e.name: latest_dimension(e) for e in ENTITIES},
                     fact if appended is None else fact.unionByName(appended),
                     committed_log(store, start.log), settled_sales(spark, store.paths(UNMATCHED), start.unmatched),
                     (store.root, start))


def committed_log(store: SnapshotStore, given: DataFrame) -> DataFrame:
    """The given run log and the latest committed row of every later run."""
    runs = store.commits().where(F.col("run").isNotNull()).select("seq", F.from_json("run", LOG_SCHEMA).alias("row"))
    newest = runs.groupBy("row.logid").agg(F.max_by("row", "seq").alias("row"))
    return given.select(*LOG_COLUMNS).unionByName(newest.select("row.*").select(*LOG_COLUMNS))


def settled_sales(spark: SparkSession, paths: list[str], given: DataFrame | None = None) -> DataFrame | None:
    """(source_file, cod_venda) of the sales that earlier runs could not key."""
    parts = [] if given is None else [given.select("source_file", "cod_venda")]
    if paths:
        parts.append(spark.read.schema("source_file string, cod_venda bigint").parquet(*paths))
    return None if not parts else parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


@dataclass
class FileReconciliation:
    source_file: str | None
    received: int = 0
    rejected: int = 0
    present: int = 0
    unmatched: int = 0
    loaded: int = 0


@dataclass
class TableChange:
    """Rows of one table around a run: found, added, closed and left."""

    table: str
    before: int
    added: int
    closed: int
    after: int


@dataclass
class DayResult:
    load_date: dt.date
    facts_loaded: int = 0
    active_customers: int = 0
    total_facts: int = 0
    status: str = "SUCCESS"
    error: str | None = None
    seconds: float = 0.0
    files: list[FileReconciliation] = field(default_factory=list)
    changes: list[TableChange] = field(default_factory=list)


@dataclass
class LoadResult:
    days: list[DayResult]
    store: SnapshotStore
    fact_load_ids: list[str]
    warehouse: Warehouse


class NightlyRun:
    """One run of the load over a store; knows nothing but the store and the given tables."""

    def __init__(self, spark: SparkSession, store: SnapshotStore, start: Warehouse, package: str = PACKAGE):
        self.spark, self.store, self.package = spark, store, package
        self.load_ids, unmatched = [], []
        found: dict[str, Entry] = {}
        self.open_runs: dict[int, dict] = {}
        last_log = 0
        for row in store.commits().orderBy("seq").collect():
            entry = Entry(row["tabela"], row["path"], row["load_id"], row["linhas"], row["abertas"], row["maior_chave"], row["run"])
            if entry.run:
                run = json.loads(entry.run)
                last_log = max(last_log, run["logid"])
                self.open_runs.pop(run["logid"], None)
                if run["status"] == "RUNNING":
                    self.open_runs[run["logid"]] = run
            elif entry.table == UNMATCHED:
                unmatched.append(entry.path)
            elif entry.rows is not None:
                found[entry.table] = entry
                if entry.load_id:
                    self.load_ids.append(entry.load_id)
        if FACT not in found:
            found = self._count_given(start) | found
            last_log = start.log.agg(F.max("logid")).first()[0] or 0
        self.next_log = max(last_log, found[LOG].top_key) + 1
        self.dims = {}
        for e in ENTITIES:
            at = found[e.dimension]
            given = start.dims[e.name].select(*e.dimension_columns)
            frame = self.spark.read.schema(given.schema).parquet(at.path) if at.path else given
            self.dims[e.name] = TableState(frame, at.path, at.rows, at.open_rows, at.top_key)
        self.given_fact = start.fact.select(*FACT_COLUMNS)
        self.fact = TableState(self._fact_rows(self.load_ids), None, found[FACT].rows, 0, found[FACT].top_key)
        self.unmatched = settled_sales(spark, unmatched, start.unmatched)

    def _fact_rows(self, load_ids: list[str]) -> DataFrame:
        """The given facts and those of the given loads."""
        if not load_ids:
            return self.given_fact
        return self.given_fact.unionByName(self.store.appended(FACT, list(FACT_COLUMNS), load_ids))

    def _count_given(self, start: Warehouse) -> dict[str, Entry]:
        """Figures of the given tables, committed once so that later runs need not count."""
        def figures(table: str, frame: DataFrame, key: str, is_open=F.lit(False)) -> Entry:
            r = frame.agg(F.count("*").alias("n"), F.count_if(is_open).alias("open"), F.max(key).alias("top")).first()
            return Entry(table, rows=r["n"], open_rows=r["open"], top_key=r["top"] or 0)

        with ThreadPoolExecutor(max_workers=3) as pool:
            jobs = [pool.submit(figures, e.dimension, start.dims[e.name], e.surrogate_key, F.col("ativo")) for e in ENTITIES]
            jobs += [pool.submit(figures, FACT, start.fact, "fato_id"), pool.submit(figures, LOG, start.log, "logid")]
            entries = [job.result() for job in jobs]
        self.store.commit(entries, label="given")
        return {e.table: e for e in entries}

    # --- the run log ---------------------------------------------------------------
    def _log_row(self, logid: int, start: dt.datetime, status: str, end: dt.datetime | None = None,
                 records: int | None = None, message: str | None = None) -> Entry:
        row = {"logid": logid, "batchid": batch_id(start), "packagename": self.package, "starttime": start.isoformat(),
               "endtime": end and end.isoformat(), "status": status, "recordsprocessed": records, "errormessage": message}
        return Entry(LOG, run=json.dumps(row))

    def _interrupted(self, now: dt.datetime) -> list[Entry]:
        """Runs of this package that never ended are closed as failed by the next run."""
        return [Entry(LOG, run=json.dumps(run | {"status": "FAILED", "endtime": max(now.isoformat(), run["starttime"]),
                                                 "errormessage": INTERRUPTED}))
                for run in self.open_runs.values() if run["packagename"] == self.package]

    # --- the run -------------------------------------------------------------------
    def load(self, day: dt.date, feeds: dict[str, DataFrame], fail: bool = False) -> DayResult:
        """Load one day's files (``feeds`` holds no others) and commit, or log the failure."""
        clock, started, logid = time.monotonic(), dt.datetime.combine(day, dt.time(2, 0)), self.next_log
        self.store.commit([*self._interrupted(started), self._log_row(logid, started, "RUNNING")], label=f"{day} running")
        self.next_log, self.open_runs = logid + 1, {}

        def now() -> dt.datetime:
            return started + dt.timedelta(seconds=round(time.monotonic() - clock, 3))

        result = DayResult(day)
        try:
            if fail:
                raise RuntimeError(f"forced failure on {day}")
            dims, sales = self._merge(day, feeds)
            fact, load_ids, unmatched = self._load_sales(day, sales, dims, result)
            entries = self.entries + [Entry(e.dimension, s.path, None, s.rows, s.open_rows, s.top_key)
                                      for e, s in ((e, dims[e.name]) for e in ENTITIES)]
            entries += [Entry(FACT, None, i, fact.rows, 0, fact.top_key) for i in load_ids]
            entries += [Entry(UNMATCHED, path) for path in unmatched]
            entries.append(self._log_row(logid, started, "SUCCESS", now(), result.facts_loaded))
            self.store.commit(entries, label=str(day))
        except Exception as exc:  # the day fails alone; later days still run
            error = "".join(traceback.format_exception_only(type(exc), exc)).strip()
            self.store.commit([self._log_row(logid, started, "FAILED", now(), None, error)], label=f"{day} failed")
            result = DayResult(day, status="FAILED", error=error)
            dims, fact, load_ids, unmatched = self.dims, self.fact, [], []
        result.changes = [_change(e.dimension, self.dims[e.name], dims[e.name]) for e in ENTITIES]
        result.changes.append(_change(FACT, self.fact, fact))
        self.dims, self.fact = dims, fact
        self.load_ids += load_ids
        self.unmatched = settled_sales(self.spark, unmatched, self.unmatched)
        result.active_customers, result.total_facts = dims[CUSTOMER.name].open_rows, fact.rows
        result.seconds = round(time.monotonic() - clock, 3)
        return result

    def _stage(self, feeds: dict[str, DataFrame], name: str, entity: Entity | None = None) -> StagedFeed | None:
        if name not in feeds:
            return None
        staged = StagedFeed(self.spark, self.store, name, feeds[name], entity, True)
        self.entries += staged.entries
        return staged

    def _merge(self, day: dt.date, feeds: dict[str, DataFrame]) -> tuple[dict[str, TableState], StagedFeed | None]:
        """Stage the day's files and merge them into the dimensions, each feed on its own thread."""
        self.entries = []

        def merge(e: Entity) -> TableState:
            at, feed = self.dims[e.name], self._stage(feeds, e.feed, e)
            frame, bound, top, opened = at.frame, at.rows, at.top_key, 0

            def written(changes: DataFrame) -> DataFrame:
                nonlocal opened
                seen = Observation()
                changes = changes.observe(seen, F.count_if(F.col("acao") != IN_PLACE).alias("opened"))
                path = self.store.write_snapshot(f"{e.dimension}_changes", changes, f"{day:%Y%m%d}")
                opened = seen.get["opened"]
                return self.spark.read.schema(changes.schema).parquet(path)

            for b in feed.batches if feed else []:
                n = feed.count(b.source_file)
                records = feed.batch(b.source_file).select(e.business_key, *e.tracked, "hash_attr")
                frame = merge_batch(e, frame, records, day, n, dimension_rows=bound, written=written, top_key=top)
                bound, top = bound + n, top + opened
            if at.path and frame is at.frame:
                return at
            seen = Observation()
            frame = frame.observe(seen, F.count(F.lit(1)).alias("n"), F.count_if("ativo").alias("open"),
                                  F.max(e.surrogate_key).alias("top"))
            path = self.store.write_snapshot(e.dimension, frame, f"{day:%Y%m%d}")
            figures = seen.get
            return TableState(self.spark.read.schema(at.frame.schema).parquet(path), path,
                              figures["n"], figures["open"], figures["top"] or 0)

        with ThreadPoolExecutor(max_workers=5) as pool:
            jobs = {e.name: pool.submit(merge, e) for e in ENTITIES}
            sales = pool.submit(self._stage, feeds, SALES_FEED)
            return {name: job.result() for name, job in jobs.items()}, sales.result()

    def _load_sales(self, day: dt.date, staged: StagedFeed | None, dims: dict[str, TableState], result: DayResult
                    ) -> tuple[TableState, list[str], list[str]]:
        fact, load_ids, unmatched = self.fact, [], []
        for b in staged.batches if staged else []:
            rec = FileReconciliation(b.source_file, rejected=staged.rejected_counts[b.source_file])
            n = staged.count(b.source_file)
            rec.received = rec.rejected + n
            result.files.append(rec)
            if n:
                path, load_id = self._load_file(day, staged, b, n, dims, fact, rec)
                result.facts_loaded += rec.loaded
                unmatched += [path] if path else []
                if load_id:
                    load_ids.append(load_id)
                    fact = TableState(self._fact_rows([*self.load_ids, *load_ids]), None, fact.rows + rec.loaded, 0,
                                      fact.top_key + rec.loaded)
        return fact, load_ids, unmatched

    def _load_file(self, day: dt.date, staged: StagedFeed, b: Batch, n: int, dims: dict[str, TableState],
                   fact: TableState, rec: FileReconciliation) -> tuple[str | None, str | None]:
        """Key one file's new sales once; write its facts and its unmatched sales from that."""
        rows = staged.batch(b.source_file).drop("dt_carga")
        held = held_sales(self.store, rows, fact.frame, n)
        new = FA.new_sales(rows, held, n)
        keyed = FA.split_matched(new, {name: s.frame for name, s in dims.items()}, n, {k: s.rows for k, s in dims.items()})
        if self.unmatched is not None:
            done = self.unmatched.where(same_file("source_file", b.source_file)).select("cod_venda").distinct()
            keyed = keyed.join(done.withColumn("_settled", F.lit(True)), "cod_venda", "left")
        else:
            keyed = keyed.withColumn("_settled", F.lit(None).cast("boolean"))
        matched = F.col("matched") & F.col("_settled").isNull()
        seen = Observation()
        keyed = keyed.withColumn("matched", matched).observe(
            seen, F.count(F.lit(1)).alias("new"), F.count_if("matched").alias("loaded"), F.count("_settled").alias("settled"),
            F.min(F.when(F.col("matched"), F.col("cod_venda"))).alias("lo"),
            F.max(F.when(F.col("matched"), F.col("cod_venda"))).alias("hi"))
        path = self.store.write_snapshot("keyed_sales", keyed, f"{day:%Y%m%d}")
        found = seen.get
        keyed = self.spark.read.schema(keyed.schema).parquet(path)
        rec.loaded, rec.unmatched, rec.present = found["loaded"], found["new"] - found["loaded"], n - found["new"]
        unmatched_path = load_id = None
        if rec.unmatched > found["settled"]:
            flags = [F.col(e.surrogate_key).isNull().alias(f"sem_{e.name}") for e in FACT_ENTITIES]
            unmatched = keyed.where(~F.col("matched") & F.col("_settled").isNull()).select(*rows.columns, *flags)
            unmatched_path = self.store.write_snapshot(UNMATCHED, unmatched, f"{day:%Y%m%d}")
        if rec.loaded:
            sales = keyed.where("matched").withColumn("data_sk", date_key(F.col("dt_venda")))
            facts, _ = FA.fact_rows(sales, fact.top_key, (rec.loaded, found["lo"], found["hi"]))
            load_id = append_checked(self.store, facts, held, dims, rec.loaded)
        return unmatched_path, load_id


def _change(table: str, before: TableState, after: TableState) -> TableChange:
    """A version is opened for every row added, so what is missing from the open ones was closed."""
    added = after.rows - before.rows
    closed = 0 if table == FACT else before.open_rows + added - after.open_rows
    return TableChange(table, before.rows, added, closed, after.rows)


def held_sales(store: SnapshotStore, sales: DataFrame, fact: DataFrame, count: int | None = None) -> DataFrame:
    """The sale IDs of ``fact`` that ``sales`` holds too, stored under their name in the fact.

    For choosing and for checking rows of ``sales`` they stand for the whole fact, which is
    by far the largest table and so is searched once per load. ``count`` is the number of sales, if known.
    """
    held = FA.existing_ids(fact, sales, count).select(F.col("cod_venda").alias("cod_venda_origem"))
    return store.spark.read.schema(held.schema).parquet(store.write_snapshot("held_sales", held))


def append_checked(store: SnapshotStore, facts: DataFrame, fact: DataFrame, dims: dict[str, TableState],
                   count: int | None = None) -> str:
    """Append rows to the fact, by sale month, and check them against its declared constraints.

    ``fact`` may be narrowed to the sales at hand (:func:`held_sales`).
    ``count`` is the number of rows, if known. Returns the load id to commit. Rows that break a constraint raise
    :class:`ConstraintViolation`; they were written, but without a commit no reader sees them.
    """
    load_id = store.append(FACT, facts.withColumn("ano_mes", F.floor(F.col("data_sk") / 100).cast("int")), ["ano_mes"])
    broken = broken_constraints(store.appended(FACT, list(FACT_COLUMNS), [load_id]), fact, dims, count)
    if broken:
        raise ConstraintViolation(", ".join(f"{name}={n}" for name, n in sorted(broken.items())))
    return load_id


def with_known_keys(rows: DataFrame, fact: DataFrame, dims: dict[str, TableState], count: int | None = None) -> DataFrame:
    """New fact rows with marks: copies of their sale ID, whether the fact holds it, and which keys exist.

    The fact and large dimensions are narrowed to the keys of ``rows`` before they are joined.
    When ``count`` says that these are few, they are broadcast, so neither table is shuffled.
    """
    copies = F.count(F.lit(1)).over(Window.partitionBy("cod_venda_origem"))
    checked = rows.withColumn("_copies", copies)
    held = FA.existing_ids(fact, rows.select(F.col("cod_venda_origem").alias("cod_venda")), count)
    held = held.withColumnRenamed("cod_venda", "cod_venda_origem")
    checked = checked.join(held.withColumn("_held", F.lit(True)), "cod_venda_origem", "left")
    for e in FACT_ENTITIES:
        known = dims[e.name].frame.select(e.surrogate_key)
        if dims[e.name].rows > FA.BROADCAST_ROWS:
            used = rows.select(e.surrogate_key).distinct()
            used = F.broadcast(used) if count is not None and count <= FA.BROADCAST_IDS else used
            known = known.join(used, e.surrogate_key, "left_semi")
        checked = checked.join(known.withColumn(f"_{e.name}", F.lit(True)), e.surrogate_key, "left")
    return checked


def broken_constraints(rows: DataFrame, fact: DataFrame, dims: dict[str, TableState],
                       count: int | None = None) -> dict[str, int]:
    """How many new fact rows break each declared constraint: keys, uniqueness, dates, NULLs."""
    required = [f.name for f in FACT_SCHEMA.fields if not f.nullable]
    checked = with_known_keys(rows, fact, dims, count)
    day = F.coalesce(in_calendar(key_to_date(F.col("data_sk"))), F.lit(False))
    tests = {f"NOT_NULL_{c.upper()}": F.col(c).isNull() for c in required}
    tests |= {"UNIQUE_COD_VENDA": (F.col("_copies") > 1) | F.col("_held").isNotNull(), "FK_DATA": ~day}
    tests |= {f"FK_{e.name.upper()}": F.col(f"_{e.name}").isNull() for e in FACT_ENTITIES}
    counts = checked.agg(*[F.count_if(test).alias(name) for name, test in tests.items()]).first().asDict()
    return {name: n for name, n in counts.items() if n}


def files_by_day(feeds: dict[str, DataFrame]) -> dict[dt.date, dict[str, list[Batch]]]:
    """The delivered files of each day, by feed, days in order."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        files = dict(zip(feeds, pool.map(delivered_files, feeds.values())))
    days = sorted({b.day for batches in files.values() for b in batches})
    return {day: {name: own for name, batches in files.items() if (own := [b for b in batches if b.day == day])}
            for day in days}


def daily_load(spark: SparkSession, feeds: dict[str, DataFrame], start: Warehouse, store: SnapshotStore,
               package: str = PACKAGE, fail_on: Iterable[dt.date] = (), separate: bool = False) -> LoadResult:
    """Run the nightly load for every feed day in order.

    For each day: merge each entity file into its dimension (in load order), then key the
    day's new sales to the merged dimensions, append them to the fact by sale month and
    write the unmatched ones. A failed day is logged 'FAILED' and keeps nothing; later
    days still run. ``fail_on`` forces failures, to exercise that path. Loading continues
    from whatever ``store`` holds. With ``separate``, every day starts anew from the
    store, as a scheduler's separate runs do; the result is the same.
    """
    if start.origin and start.origin[0] == store.root:
        start = start.origin[1]
    run, days = None, []
    for day, files in files_by_day(feeds).items():
        if run is None or separate:
            run = NightlyRun(spark, SnapshotStore(spark, store.root) if separate else store, start, package)
        days.append(run.load(day, {name: from_files(feeds[name], own) for name, own in files.items()}, day in set(fail_on)))
    return LoadResult(days, store, store.committed_load_ids(FACT), committed_warehouse(spark, store, start))


def appended_facts(result: LoadResult) -> DataFrame:
    """The fact rows appended by a load."""
    found = result.store.appended(FACT, list(FACT_COLUMNS), result.fact_load_ids)
    return literal_frame(result.store.spark, [], FACT_SCHEMA) if found is None else found
