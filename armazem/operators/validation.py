"""Staging validation, staging, and the fact's declared constraints.

A feed row is *rejected* for its (file, business key) when a text value is
longer than its declared limit, when the key appears in the same file with
different values, or (sales) when quantity or price is NULL or the sale date
lies outside the calendar. Exact copies are not rejected; they count once.

Conflicts are found with one partial aggregate per (file, key): the key is in
conflict when the smallest and largest value tuple differ, so no per-key list
of rows is ever built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armazem.functions.expressions import attribute_digest
from armazem.model import (
    CALENDAR_END, CALENDAR_START, FEED_KEYS, SALES_FEED, TEXT_LIMITS, Entity,
)

REJECTION_SCHEMA = T.StructType([
    T.StructField("tabela", T.StringType()), T.StructField("source_file", T.StringType()),
    T.StructField("chave", T.LongType()), T.StructField("regra", T.StringType()),
])


def conform(feed: DataFrame, schema: T.StructType) -> DataFrame:
    """The feed with exactly the declared columns, cast to the declared types."""
    return feed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _payload(feed: DataFrame) -> list[str]:
    """Columns compared between rows: all but the load time."""
    return [c for c in feed.columns if c != "dt_carga"]


def _values(feed: DataFrame, key: str) -> list[str]:
    return [c for c in _payload(feed) if c not in (key, "source_file")]


def in_calendar(day: Column) -> Column:
    return day.between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))


def row_rules(table: str, feed: DataFrame) -> list[tuple[str, Column]]:
    """Rules checked on each row alone: (rule name, condition for a failure)."""
    rules = []
    too_long = [F.length(F.col(c)) > F.lit(limit) for c, limit in TEXT_LIMITS.items()
                if c in feed.columns]
    if too_long:
        cond = too_long[0]
        for extra in too_long[1:]:
            cond = cond | extra
        rules.append(("LENGTH", F.coalesce(cond, F.lit(False))))
    if table == SALES_FEED:
        rules += [("NULL_QTDE", F.col("qtde").isNull()),
                  ("NULL_PRICE", F.col("valor_unitario").isNull()),
                  ("DATE_RANGE", F.coalesce(~in_calendar(F.col("dt_venda")), F.lit(False)))]
    return rules


def staging_validation(table: str, feed: DataFrame, key: str | None = None) -> DataFrame:
    """One row per distinct (table, file, key, rule) that fails."""
    key = key or FEED_KEYS[table]
    rules = row_rules(table, feed)
    parts = []
    if rules:
        failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
        per_row = (feed.select("source_file", F.col(key).cast("bigint").alias("chave"),
                               F.explode(failed).alias("regra")))
        parts.append(per_row)
    values = F.struct(*_values(feed, key))
    conflicts = (feed.groupBy("source_file", F.col(key).cast("bigint").alias("chave"))
                 .agg(F.min(values).alias("lo"), F.max(values).alias("hi"))
                 .where(~F.col("lo").eqNullSafe(F.col("hi")))
                 .select("source_file", "chave", F.lit("CONFLICT").alias("regra")))
    parts.append(conflicts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().select(F.lit(table).alias("tabela"), "source_file", "chave", "regra")


def judged_records(table: str, feed: DataFrame) -> DataFrame:
    """One row per (file, key): a record's values, earliest load time and broken rules.

    The rules are those of :func:`staging_validation`, all found in one aggregate. Where
    ``regras`` is empty, every copy of the record is equal and passes; otherwise the
    values are those of one of the rejected rows.
    """
    key = FEED_KEYS[table]
    rules = row_rules(table, feed)
    values = F.struct(*_values(feed, key))
    by_key = feed.groupBy("source_file", key).agg(
        F.min(values).alias("lo"), F.max(values).alias("hi"), F.min("dt_carga").alias("dt_carga"),
        *[F.max(broken).alias(name) for name, broken in rules])
    broken = [F.when(F.col(name), F.lit(name)) for name, _ in rules]
    broken.append(F.when(~F.col("lo").eqNullSafe(F.col("hi")), F.lit("CONFLICT")))
    return by_key.select(key, "lo.*", "dt_carga", "source_file", F.array_compact(F.array(*broken)).alias("regras"))


def rejected_keys(rejections: DataFrame) -> DataFrame:
    """Distinct (source_file, chave) with at least one rejection."""
    return rejections.select("source_file", "chave").distinct()


def stage(table: str, feed: DataFrame, rejections: DataFrame | None = None,
          key: str | None = None) -> DataFrame:
    """Feed rows that pass validation, exact copies once, with the earliest load time.

    Without conflicts each (file, key) has one distinct record left; its load
    time is the earliest of its copies.
    """
    key = key or FEED_KEYS[table]
    rejections = staging_validation(table, feed, key) if rejections is None else rejections
    bad = rejected_keys(rejections).withColumnRenamed("chave", "_chave") \
        .withColumnRenamed("source_file", "_file")
    cond = (feed["source_file"].eqNullSafe(bad["_file"])
            & (feed[key].cast("bigint") == bad["_chave"]))
    kept = feed.join(bad, cond, "left_anti")
    payload = _payload(feed)
    return kept.groupBy(*payload).agg(F.min("dt_carga").alias("dt_carga")) \
        .select(*feed.columns)


def staged_records(entity: Entity, staged: DataFrame) -> DataFrame:
    """Staged entity rows under dimension names, with their change digest."""
    cols = [F.col(entity.business_key)]
    cols += [F.col(entity.feed_column(c)).alias(c) for c in entity.tracked]
    out = staged.select(*cols, "dt_carga", "source_file")
    return out.withColumn("hash_attr", attribute_digest(entity.tracked))


# --- declared constraints of the fact ---------------------------------------------------

CONSTRAINTS = ("NOT_NULL_QTDE", "NOT_NULL_VALOR_UNITARIO", "UNIQUE_COD_VENDA", "FK_CLIENTE",
               "FK_PRODUTO", "FK_VENDEDOR", "FK_DATA")


def constraint_violations(sales: DataFrame, fact: DataFrame, dim_cliente: DataFrame,
                          dim_produto: DataFrame, dim_vendedor: DataFrame) -> DataFrame:
    """Rows of ``sales`` (as fact rows to add) that break each declared constraint.

    Distinct sales rows (load stamps ignored) are checked for NOT NULL
    measures, a sale ID unique among themselves and against the fact, business
    keys present in their dimension (any version), and a date in the calendar.
    The key checks are left joins to distinct key sets; one aggregate counts all.
    """
    rows = sales.drop("dt_carga", "source_file").distinct()
    ids_in_batch = rows.groupBy("cod_venda").agg(F.count(F.lit(1)).alias("_n"))
    in_fact = fact.select(F.col("cod_venda_origem").alias("cod_venda")).distinct() \
        .withColumn("_in_fact", F.lit(True))
    checked = rows.join(ids_in_batch, "cod_venda", "left").join(in_fact, "cod_venda", "left")
    for name, dim, key in (("cli", dim_cliente, "cod_cliente"), ("pro", dim_produto, "cod_produto"),
                           ("ven", dim_vendedor, "cod_vendedor")):
        known = dim.select(key).distinct().withColumn(f"_has_{name}", F.lit(True))
        checked = checked.join(known, key, "left")
    counts = checked.agg(
        F.count_if(F.col("qtde").isNull()).alias("NOT_NULL_QTDE"),
        F.count_if(F.col("valor_unitario").isNull()).alias("NOT_NULL_VALOR_UNITARIO"),
        F.count_if((F.col("_n") > 1) | F.col("_in_fact").isNotNull()).alias("UNIQUE_COD_VENDA"),
        F.count_if(F.col("_has_cli").isNull()).alias("FK_CLIENTE"),
        F.count_if(F.col("_has_pro").isNull()).alias("FK_PRODUTO"),
        F.count_if(F.col("_has_ven").isNull()).alias("FK_VENDEDOR"),
        F.count_if(~F.coalesce(in_calendar(F.col("dt_venda")), F.lit(False))).alias("FK_DATA"))
    structs = [F.struct(F.lit(c).alias("restricao"), F.col(c).cast("bigint").alias("violacoes"))
               for c in CONSTRAINTS]
    return counts.select(F.inline(F.array(*structs)))


class ConstraintViolation(Exception):
    """A write was refused because rows break the fact's declared constraints."""


def refuse_if_violated(violations: DataFrame) -> dict[str, int]:
    """Raise :class:`ConstraintViolation` when any count is above zero."""
    counts = {r["restricao"]: int(r["violacoes"]) for r in violations.collect()}
    broken = {k: v for k, v in counts.items() if v > 0}
    if broken:
        raise ConstraintViolation(", ".join(f"{k}={v}" for k, v in sorted(broken.items())))
    return counts


def distinct_sales(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    cols = list(columns or [c for c in feed.columns if c not in ("dt_carga", "source_file")])
    return feed.select(*cols).distinct()
