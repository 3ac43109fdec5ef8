"""The monthly product figures, kept as a stored table and refreshed after every load.

The mart holds a folder for each month sold. A day's refresh reads and rewrites only the
months in which the day's new sales fall and commits them together, so a refresh that was
stopped leaves the mart of the day before, and the next one continues from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.calendar import calendar_dimension
from armazem.model import PRODUCT, SUM_MONEY
from armazem.operators import enrich as E
from armazem.operators.reports import money_sum, non_null_groups
from armazem.plans.aftercare import loaded_period
from armazem.plans.catchup import LOADED, Period
from armazem.sources.store import Entry, SnapshotStore

MART = "mart_mensal"
GROUP = ("ano", "mes", "cod_produto", "descricao")
#: A row's last three columns are set only where the refresh that wrote the row changed it.
MART_SCHEMA = (f"ano smallint, mes tinyint, cod_produto bigint, descricao string, vendas_totais {SUM_MONEY.simpleString()}, "
               f"qtd_total bigint, vendas bigint, load_date date, vendas_novas bigint, vendas_totais_antes {SUM_MONEY.simpleString()}")


def _figures(sales: DataFrame, *keys: str) -> DataFrame:
    return non_null_groups(sales, GROUP).groupBy(*keys, *GROUP).agg(
        money_sum("vl_total").alias("vendas_totais"), F.sum("qtde").cast("bigint").alias("qtd_total"), F.count("*").alias("vendas"))


def _month() -> Column:
    return F.col("ano").cast("int") * 100 + F.col("mes")


def _refreshed(stored: DataFrame, gains: DataFrame, day: dt.date) -> DataFrame:
    """The stored figures of some months with a day's gains added."""
    gained = gains.select(*GROUP, *[F.col(c).alias(f"_{c}") for c in ("vendas_totais", "qtd_total", "vendas")])
    both = stored.select(*GROUP, "vendas_totais", "qtd_total", "vendas").join(gained, list(GROUP), "full")
    total = lambda c: F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))
    changed = F.col("_vendas").isNotNull()
    return both.select(*GROUP, total("vendas_totais").cast(SUM_MONEY).alias("vendas_totais"), total("qtd_total").alias("qtd_total"),
                       total("vendas").alias("vendas"), F.when(changed, F.lit(day)).alias("load_date"),
                       F.col("_vendas").alias("vendas_novas"), F.when(changed, F.col("vendas_totais")).alias("vendas_totais_antes"))


class MonthlyMart:
    """The committed mart of a store: the folder of each month and the days it includes."""

    def __init__(self, store: SnapshotStore):
        self.store, self.months, self.days = store, {}, set()
        for row in store.commits().where(F.col("tabela").startswith(MART)).orderBy("seq").collect():
            self.days.add(row.label)
            if row.path:
                self.months[int(row.tabela.removeprefix(f"{MART}_"))] = row.path

    def read(self, months: list[int] | None = None) -> DataFrame:
        """The figures of all months, or of some."""
        paths = [p for m, p in self.months.items() if months is None or m in months]
        read = self.store.spark.read.schema(MART_SCHEMA)
        return read.parquet(*paths) if paths else self.store.spark.createDataFrame([], MART_SCHEMA)

    def write(self, figures: DataFrame, months: list[int], label: str) -> None:
        """Replace some months at once; ``label`` names the day that this adds."""
        path = self.store.new_path(MART, label)
        figures.withColumn("parte", _month()).repartition("parte").write.partitionBy("parte").parquet(path)
        folders = {m: f"{path}/parte={m}" for m in months}
        self.store.commit([Entry(MART), *[Entry(f"{MART}_{m}", folder) for m, folder in folders.items()]], label=label)
        self.months |= folders
        self.days.add(label)


def refresh_mart(period: Period) -> DataFrame:
    """Bring the mart up to date with a loaded period, day by day, and list what changed.

    The first refresh builds the mart from the facts that stood before the period. Days
    that the mart includes already are left out. One row per day and group that gained
    sales; sales without a month, product or description count in no group.
    """
    spark, mart = period.store.spark, MonthlyMart(period.store)
    wide = lambda fact: E.star_join(fact, None, period.dimension(PRODUCT), None, calendar_dimension(spark))
    if not mart.days:
        none = [F.lit(None).cast(t).alias(c) for c, t in (("load_date", "date"), ("vendas_novas", "bigint"), ("vendas_totais_antes", SUM_MONEY))]
        path = period.store.write_snapshot("mart_start", _figures(wide(period.given)).select("*", *none))
        start = spark.read.schema(MART_SCHEMA).parquet(path)
        mart.write(start, [r[0] for r in start.select(_month()).distinct().collect()], "start")
    days = period.arrivals.where(F.col("outcome") == LOADED).select(F.col("cod_venda").alias("cod_venda_origem"), "day")
    gains = _figures(wide(period.appended).join(days, "cod_venda_origem"), "day")
    gains = spark.read.schema(gains.schema).parquet(period.store.write_snapshot("mart_gains", gains))
    touched: dict[dt.date, list[int]] = {r.day: r.months for r in gains.groupBy("day").agg(F.collect_set(_month()).alias("months")).collect()}
    written = []
    for day in sorted(touched):
        if str(day) in mart.days:
            continue
        months = touched[day]
        mart.write(_refreshed(mart.read(months), gains.where(F.col("day") == F.lit(day)), day), months, str(day))
        written += [mart.months[m] for m in months]
    read = spark.read.schema(MART_SCHEMA)
    changed = read.parquet(*written).where("load_date IS NOT NULL") if written else spark.createDataFrame([], MART_SCHEMA)
    return changed.select("load_date", *GROUP, "vendas_novas", "vendas_totais", "qtd_total",
                          (F.col("vendas_totais").cast("double") / F.col("vendas")).alias("ticket_medio"), "vendas_totais_antes")


def monthly_mart_refresh(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """How each day's load moved the published monthly product figures."""
    return refresh_mart(loaded_period(spark, warehouse_dir))
