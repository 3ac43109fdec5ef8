"""Joining many rows to a table that has one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A table of at most this many rows is sent to every task whole.
SMALL_TABLE_ROWS = 500_000


def lookup(table: DataFrame) -> DataFrame:
    """``table`` as the right side of a join by its key: looked up in memory, not sorted.

    A sort-merge join sorts all rows of a key in one task, and the walk-in customer alone can
    hold a tenth of all sales. Here the sales stream past a hash table of ``table``, or of
    their partition's share of it, so memory follows the table and not the largest key.
    ``table`` is counted first, so it should be a stored table or cheap to count.
    """
    return F.broadcast(table) if table.count() <= SMALL_TABLE_ROWS else table.hint("shuffle_hash")
