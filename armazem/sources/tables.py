"""Reading warehouse tables from a folder of Parquet tables.

A *warehouse folder* holds one ``<name>.parquet`` (file or folder) per table.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a warehouse folder."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables(Mapping[str, DataFrame]):
    """Lazy, cached name -> DataFrame view of a warehouse folder.

    Explicit frames passed in ``overrides`` take the place of files, which is
    how tests and jobs feed in derived or in-memory tables.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None,
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base_dir is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)


INVENTORY_SCHEMA = T.StructType([
    T.StructField("tabela", T.StringType(), False),
    T.StructField("linhas", T.LongType()),
    T.StructField("colunas", T.IntegerType()),
    T.StructField("status", T.StringType(), False),
])


def table_inventory(tables: Tables, names: Iterable[str]) -> DataFrame:
    """Row and column counts per table; an unreadable table is reported 'ERRO'.

    Each table is counted in its own job (Parquet answers ``count`` from file
    footers), so a table that cannot be read fails only its own row while the
    others are still listed. Only one count per table reaches the driver.
    """
    rows = []
    for name in names:
        try:
            frame = tables[name]
            rows.append((name, frame.count(), len(frame.columns), "OK"))
        except Exception:  # an unreadable table is itself the finding
            rows.append((name, None, None, "ERRO"))
    return literal_frame(tables.spark, rows, INVENTORY_SCHEMA)


def literal_frame(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str
                  ) -> DataFrame:
    """A small frame of literal rows built inside the JVM (no Python workers).

    For result tables of a handful of rows: the rows become one ``inline`` of an
    array of literal structs over a single-row range.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    rows = list(rows)
    fields = schema.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [F.struct(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(row, fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def _literal(value, data_type: T.DataType):
    """A typed literal; text forms keep dates, times and decimals exact."""
    if value is None:
        return F.lit(None).cast(data_type)
    if isinstance(value, (bytes, bytearray)):
        return F.unhex(F.lit(bytes(value).hex()))
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast(data_type)
    if isinstance(value, (dt.date, Decimal)):
        return F.lit(str(value)).cast(data_type)
    return F.lit(value).cast(data_type)
