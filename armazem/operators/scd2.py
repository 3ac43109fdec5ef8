"""Type-2 history for the versioned dimensions.

Rules for one batch of staged records (one record per business key) applied
on date ``as_of``:

* no open version: open one (``dt_inicio = as_of``, ``dt_fim`` NULL, ``ativo``);
* digest differs and the open version began on ``as_of``: update it in place
  (same surrogate key);
* digest differs otherwise: close the open version (``dt_fim = as_of``,
  ``ativo`` false) and open a new one;
* digest equal, or the key is absent: nothing changes; no row is deleted;
* the open version began after ``as_of`` (a batch older than the history):
  the record is stale for that key and ignored, so replaying old batches over
  newer history changes nothing.

The batch is small next to the dimension, so the merge joins the dimension to
the broadcast batch when the batch has at most ``broadcast_rows`` rows: one
map-only pass over the dimension, no shuffle of it. Larger batches (such as a
first full snapshot) use a shuffled join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.functions.expressions import date_literal
from armazem.model import Entity
from armazem.operators.keys import SINGLE_TASK_ROWS, assign_keys, assign_keys_after, max_key

BROADCAST_ROWS = 2_000_000

NEW, CHANGED, IN_PLACE, SAME, STALE = "NOVO", "ALTERADO", "NO_DIA", "SEM_ALTERACAO", "ANTIGO"


def _maybe_broadcast(df: DataFrame, rows: int, limit: int) -> DataFrame:
    return F.broadcast(df) if rows <= limit else df


def classify(entity: Entity, records: DataFrame, dim: DataFrame,
             as_of: dt.date | None = None, broadcast: bool = False,
             small_dimension: bool = False) -> DataFrame:
    """Each staged record with the open version of its key and its action.

    ``records`` holds one row per key with the tracked columns and
    ``hash_attr``. Without ``as_of`` only NEW, CHANGED and SAME are told apart.
    """
    bk = entity.business_key
    open_versions = dim.where(F.col("ativo")).select(
        F.col(bk), F.col(entity.surrogate_key).alias("_open_sk"),
        F.col("dt_inicio").alias("_open_start"), F.col("hash_attr").alias("_open_hash"))
    if small_dimension:
        # A dimension of checked small size is itself broadcast.
        joined = records.join(F.broadcast(open_versions), bk, "left")
    elif broadcast:
        # Only the open versions of staged keys: a map-side probe of the dimension
        # against the broadcast batch keys, so the dimension is never shuffled.
        touched = open_versions.join(F.broadcast(records.select(bk)), bk, "left_semi")
        joined = records.join(touched, bk, "left")
    else:
        joined = records.join(open_versions, bk, "left")
    differs = ~F.col("hash_attr").eqNullSafe(F.col("_open_hash"))
    action = F.when(F.col("_open_sk").isNull(), F.lit(NEW))
    if as_of is not None:
        day = date_literal(as_of)
        action = (action.when(F.col("_open_start") > day, F.lit(STALE))
                  .when(differs & (F.col("_open_start") == day), F.lit(IN_PLACE)))
    action = action.when(differs, F.lit(CHANGED)).otherwise(F.lit(SAME))
    return joined.withColumn("acao", action)


def merge_batch(entity: Entity, dim: DataFrame, records: DataFrame, as_of: dt.date,
                records_count: int, broadcast_rows: int = BROADCAST_ROWS,
                dimension_rows: int | None = None,
                written: Callable[[DataFrame], DataFrame] = lambda changes: changes,
                top_key: int | None = None) -> DataFrame:
    """Apply one batch; return the whole new dimension.

    ``records`` has one row per business key (tracked columns + hash_attr);
    ``records_count`` is its size, used to choose the join and the key
    assignment; ``dimension_rows`` (an upper bound of the dimension's size, if
    known) lets a small dimension be broadcast instead of probed. New surrogate keys continue after the largest key of ``dim``;
    for batches up to ``SINGLE_TASK_ROWS`` the whole merge stays one lazy plan. The records that
    change something are used twice: ``written`` may store them and read them back, so
    that they are compared with the dimension only once. With that and ``top_key`` (the largest
    surrogate key of ``dim``, if known) the result reads ``dim`` once, so merges can follow each other in one plan.
    """
    bk, sk = entity.business_key, entity.surrogate_key
    small = records_count <= broadcast_rows
    small_dim = dimension_rows is not None and dimension_rows <= broadcast_rows
    acted = classify(entity, records, dim, as_of, broadcast=small, small_dimension=small_dim)
    acted = written(acted.where(F.col("acao").isin(NEW, CHANGED, IN_PLACE)).select(bk, *entity.tracked, "hash_attr", "acao"))
    touching = acted.where(F.col("acao").isin(CHANGED, IN_PLACE))
    # Changes to existing open versions: close them, or rewrite them in place.
    change_cols = [F.col(bk), F.col("acao").alias("_acao")] + \
        [F.col(c).alias(f"_new_{c}") for c in (*entity.tracked, "hash_attr")]
    changes = touching.select(*change_cols)
    changes = F.broadcast(changes) if small else changes
    day = date_literal(as_of)
    updated = dim.join(changes, bk, "left")
    is_open = F.col("ativo") & F.col("_acao").isNotNull()
    in_place = is_open & (F.col("_acao") == IN_PLACE)
    closing = is_open & (F.col("_acao") == CHANGED)
    out_cols = [F.col(sk), F.col(bk)]
    for c in (*entity.tracked,):
        out_cols.append(F.when(in_place, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
    out_cols += [
        F.col("dt_inicio"),
        F.when(closing, day).otherwise(F.col("dt_fim")).alias("dt_fim"),
        F.when(closing, F.lit(False)).otherwise(F.col("ativo")).alias("ativo"),
        F.when(in_place, F.col("_new_hash_attr")).otherwise(F.col("hash_attr")).alias("hash_attr"),
    ]
    kept = updated.select(*out_cols)
    # New open versions: for new keys and for changed keys.
    opened = acted.where(F.col("acao").isin(NEW, CHANGED)).select(bk, *entity.tracked, "hash_attr")
    if records_count <= SINGLE_TASK_ROWS:
        current_max = dim.agg(F.max(sk).alias("_max")) if top_key is None else \
            dim.sparkSession.range(1).select(F.lit(top_key).alias("_max"))
        keyed = assign_keys_after(opened, bk, sk, current_max, records_count)
    else:
        keyed, _ = assign_keys(opened, bk, sk, max_key(dim, sk) if top_key is None else top_key)
    new_rows = keyed.select(
        F.col(sk), F.col(bk), *entity.tracked, day.alias("dt_inicio"),
        F.lit(None).cast("date").alias("dt_fim"), F.lit(True).alias("ativo"), "hash_attr")
    return kept.unionByName(new_rows).select(*entity.dimension_columns)


def scd2_changes(entity: Entity, records: DataFrame, dim: DataFrame) -> DataFrame:
    """(business key, acao) for each staged record: NOVO, ALTERADO or SEM_ALTERACAO."""
    return classify(entity, records, dim).select(entity.business_key, "acao")
