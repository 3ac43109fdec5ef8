"""Keying and appending sales to the fact.

New sales are found by sale ID alone (IDs are global, so the fact is never
pruned by date). The fact can be far larger than a daily batch, so
:func:`new_sales` first semi-joins the fact's ID column against the broadcast
batch IDs (a map-only scan of one column), and then anti-joins the batch
against that small result. A batch too large to broadcast falls back to a plain
shuffled anti join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.functions.expressions import date_key
from armazem.model import FACT_COLUMNS, FACT_ENTITIES, LINE_TOTAL
from armazem.operators.keys import assign_keys

BROADCAST_ROWS = 2_000_000
#: Sale IDs alone are one number each, so more of them fit in a task (some 100 bytes each).
BROADCAST_IDS = 5_000_000


def current_versions(dim: DataFrame, entity) -> DataFrame:
    """(business key, surrogate key) of the open versions."""
    return dim.where(F.col("ativo")).select(entity.business_key, entity.surrogate_key)


def existing_ids(fact: DataFrame, ids: DataFrame, ids_count: int | None = None,
                 broadcast_rows: int = BROADCAST_IDS) -> DataFrame:
    """Sale IDs of ``ids`` (column ``cod_venda``) already in the fact."""
    fact_ids = fact.select(F.col("cod_venda_origem").alias("cod_venda"))
    wanted = ids.select("cod_venda").distinct()
    if ids_count is not None and ids_count <= broadcast_rows:
        wanted = F.broadcast(wanted)
    return fact_ids.join(wanted, "cod_venda", "left_semi").distinct()


def new_sales(sales: DataFrame, fact: DataFrame, sales_count: int | None = None,
              broadcast_rows: int = BROADCAST_IDS) -> DataFrame:
    """Rows of ``sales`` whose ``cod_venda`` is no ``cod_venda_origem`` of the fact."""
    if sales_count is not None and sales_count <= broadcast_rows:
        present = existing_ids(fact, sales, sales_count, broadcast_rows)
        return sales.join(present, "cod_venda", "left_anti")
    fact_ids = fact.select(F.col("cod_venda_origem").alias("cod_venda"))
    return sales.join(fact_ids, "cod_venda", "left_anti")


def with_current_keys(sales: DataFrame, dims: dict[str, DataFrame], how: str = "inner",
                      sales_count: int | None = None,
                      broadcast_rows: int = BROADCAST_ROWS,
                      dimension_rows: dict[str, int] | None = None) -> DataFrame:
    """Add the surrogate key of each business key's open version.

    ``dims`` maps entity name to dimension. ``how='left'`` keeps unmatched
    sales with NULL keys (for the unmatched report). When the sales are known to
    be few (``sales_count``), each dimension is first narrowed to the open
    versions of the keys the sales use, by a map-side probe against the
    broadcast keys, so a large dimension is scanned but never shuffled. A
    dimension known to be small (``dimension_rows``) is broadcast instead.
    """
    out = sales
    small = sales_count is not None and sales_count <= broadcast_rows
    for e in FACT_ENTITIES:
        current = current_versions(dims[e.name], e)
        rows = (dimension_rows or {}).get(e.name)
        if rows is not None and rows <= broadcast_rows:
            current = F.broadcast(current)
        elif small:
            keys = F.broadcast(sales.select(e.business_key).distinct())
            current = current.join(keys, e.business_key, "left_semi")
        out = out.join(current, e.business_key, how)
    return out


def resolve_fact_keys(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Sales with business keys swapped for current surrogate keys; unmatched drop out."""
    keyed = with_current_keys(sales, dims, "inner")
    return keyed.select("cod_venda", "cliente_sk", "produto_sk", "vendedor_sk",
                        date_key(F.col("dt_venda")).alias("data_sk"), "qtde", "valor_unitario")


def unmatched_flags(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Sales with ``sem_cliente``, ``sem_produto``, ``sem_vendedor`` flags (any missing)."""
    keyed = with_current_keys(sales, dims, "left")
    flags = [F.col(e.surrogate_key).isNull().alias(f"sem_{e.name}") for e in FACT_ENTITIES]
    out = keyed.select(*sales.columns, *flags)
    return out.where(F.col("sem_cliente") | F.col("sem_produto") | F.col("sem_vendedor"))


def split_matched(sales: DataFrame, dims: dict[str, DataFrame],
                  sales_count: int | None = None,
                  dimension_rows: dict[str, int] | None = None) -> DataFrame:
    """Sales with current surrogate keys (NULL where unmatched) and a ``matched`` flag."""
    keyed = with_current_keys(sales, dims, "left", sales_count,
                              dimension_rows=dimension_rows)
    matched = F.col("cliente_sk").isNotNull() & F.col("produto_sk").isNotNull() \
        & F.col("vendedor_sk").isNotNull()
    return keyed.withColumn("matched", matched)


def line_total(qty: str = "qtde", price: str = "valor_unitario"):
    """Stored line total: quantity x unit price, exact, decimal(29,2)."""
    return (F.col(qty).cast("decimal(10,0)") * F.col(price)).cast(LINE_TOTAL)


def fact_rows(keyed: DataFrame, max_fact_id: int, stats=None) -> tuple[DataFrame, int]:
    """Fact rows for keyed sales: new ``fato_id`` above ``max_fact_id`` by sale ID order.

    ``stats`` = (count, min, max) of ``cod_venda`` if already known.
    """
    with_ids, n = assign_keys(keyed, "cod_venda", "fato_id", max_fact_id, stats=stats)
    rows = with_ids.select(
        "fato_id", "data_sk", "cliente_sk", "produto_sk", "vendedor_sk", "qtde",
        "valor_unitario", line_total().alias("vl_total"),
        F.col("cod_venda").alias("cod_venda_origem"))
    return rows.select(*FACT_COLUMNS), n
