"""Type-2 history of a dimension over many feed files, found in one pass.

The rules for one file are those of :mod:`armazem.operators.scd2`. Applied file after
file they rewrite the dimension each time; here all files of a period are applied
together: the records of a key, in load order, are compared with the record before
them (a window per business key), which shows every version they open, update or close.

The result is a *history table*: one row per state of a version, valid from the file
``since`` until the file ``until`` (exclusive; 0 is the given dimension, NULL is never).
The dimension as any file left it is then a filter, not a copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armazem.model import Entity
from armazem.operators.keys import max_key, number_by_batch

SPAN = ("since", "until", "since_day", "until_day")


def dimension_history(entity: Entity, dim: DataFrame, records: DataFrame,
                      written: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The history table that ``records`` make of ``dim``.

    ``records`` holds the valid records with the tracked columns, ``hash_attr``, the
    number ``seq`` of their file (1, 2, ... in load order) and its date ``day``; a file
    has at most one record per key. New versions get surrogate keys above the given
    ones, by file and business key. ``written`` stores an intermediate table and reads
    it back. A key's rows grow with the files that send it, not with its sales.
    """
    bk, sk = entity.business_key, entity.surrogate_key
    values = (*entity.tracked, "hash_attr")
    given = dim.where("ativo").select(bk, *values, F.lit(0).alias("seq"), F.col("dt_inicio").alias("day"), sk)
    sent = records.select(bk, *values, "seq", "day", F.lit(None).cast("bigint").alias(sk))
    key = Window.partitionBy(bk)
    in_order = key.orderBy("seq")
    began = F.max(F.when(F.col("seq") == 0, F.col("day"))).over(key)
    # Records older than the given open version are stale.
    fresh = given.unionByName(sent).withColumn("_began", began) \
        .where((F.col("seq") == 0) | F.col("_began").isNull() | (F.col("_began") <= F.col("day")))
    changes = fresh.withColumn("_before", F.lag("hash_attr").over(in_order)) \
        .where((F.col("seq") == 0) | ~F.col("hash_attr").eqNullSafe(F.col("_before")))
    states = changes.withColumn("until", F.lead("seq").over(in_order)) \
        .withColumn("until_day", F.lead("day").over(in_order))
    # States that begin on one day belong to one version: later files of a day update it.
    versions = written(states.groupBy(bk, "day").agg(
        F.max(sk).alias(sk), F.min("seq").alias("opened"),
        F.array_sort(F.collect_list(F.struct("seq", "until", "until_day", *values))).alias("states")))
    opened = number_by_batch(versions.where(F.col(sk).isNull()).drop(sk), "opened", bk, sk, max_key(dim, sk))
    known = versions.where(F.col(sk).isNotNull())
    each = known.unionByName(opened).select(sk, bk, "day", F.explode("states").alias("s"))
    nothing, no_day = F.lit(None).cast("int"), F.lit(None).cast("date")

    def state(end: Column, active: bool, *span: Column) -> Column:
        columns = [F.col(sk), F.col(bk), *[F.col(f"s.{c}") for c in entity.tracked], F.col("day").alias("dt_inicio"),
                   end.alias("dt_fim"), F.lit(active).alias("ativo"), F.col("s.hash_attr")]
        return F.struct(*columns, *[value.alias(name) for value, name in zip(span, SPAN)])

    current = state(no_day, True, F.col("s.seq"), F.col("s.until"),
                    F.when(F.col("s.seq") > 0, F.col("day")), F.col("s.until_day"))
    closed = state(F.col("s.until_day"), False, F.col("s.until"), nothing, F.col("s.until_day"), no_day)
    is_closed = F.col("s.until_day") != F.col("day")
    rows = each.select(F.inline(F.when(is_closed, F.array(current, closed)).otherwise(F.array(current))))
    columns = [*entity.dimension_columns, *SPAN]
    old = dim.where(~F.col("ativo")).select(
        *entity.dimension_columns, F.lit(0).alias("since"), nothing.alias("until"),
        no_day.alias("since_day"), no_day.alias("until_day"))
    return rows.select(*columns).unionByName(old)


def as_left_by(history: DataFrame, file_number: int) -> DataFrame:
    """The dimension as the file with this number left it (0: as given)."""
    n = F.lit(file_number)
    return history.where((F.col("since") <= n) & (F.col("until").isNull() | (F.col("until") > n))).drop(*SPAN)


def in_force_after(day: Column) -> Column:
    """True for the states of a history table that stand once all files of ``day`` are merged."""
    return (F.col("since_day").isNull() | (F.col("since_day") <= day)) \
        & (F.col("until_day").isNull() | (F.col("until_day") > day))


def latest(history: DataFrame) -> DataFrame:
    """The dimension after all files."""
    return history.where(F.col("until").isNull()).drop(*SPAN)


def snapshot_changes(entity: Entity, before: DataFrame, after: DataFrame) -> DataFrame:
    """Versions that differ between any two states of a dimension.

    ``acao`` is NOVA (only in ``after``), FECHADA (no longer open) or ATUALIZADA (still
    open, but a stored value changed). Values compare exactly. Versions are matched by
    surrogate key, so the order of rows doesn't matter; equal states give no rows.
    """
    sk = entity.surrogate_key
    values = [c for c in entity.dimension_columns if c != sk]
    old = before.select(sk, F.struct(*values).alias("old"))
    new = after.select(sk, F.struct(*values).alias("new"))
    action = (F.when(F.col("old").isNull(), F.lit("NOVA"))
              .when(F.col("old.ativo") & ~F.col("new.ativo"), F.lit("FECHADA"))
              .when(F.col("new.ativo") & ~F.col("old").eqNullSafe(F.col("new")), F.lit("ATUALIZADA")))
    return new.join(old, sk, "left").select(
        F.col(f"new.{entity.business_key}").alias("chave"), "new.dt_inicio", "new.dt_fim", action.alias("acao")) \
        .where(F.col("acao").isNotNull())


def neighbour_changes(entity: Entity, history: DataFrame) -> DataFrame:
    """:func:`snapshot_changes` from every file's state to the next, with the file number ``seq``.

    Read off the history table: a state that begins at a file is a change made by it.
    """
    versions = Window.partitionBy(entity.surrogate_key).orderBy("since")
    first = F.row_number().over(versions) == 1
    action = F.when(first, F.lit("NOVA")).when(F.col("ativo"), F.lit("ATUALIZADA")).otherwise(F.lit("FECHADA"))
    return history.withColumn("acao", action).where("since > 0").select(
        F.col("since").alias("seq"), F.col(entity.business_key).alias("chave"), "dt_inicio", "dt_fim", "acao")
