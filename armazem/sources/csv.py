"""CSV sink and reader for the exports.

Dialect: UTF-8, a header row, comma separated, RFC 4180 quoting (a quote inside
a value is doubled), no trimming of spaces. NULL is written as an empty field
and the empty text as ``""``, so both survive a round trip. Every part file
starts with a byte-order mark: the first header name carries U+FEFF.

Output is a folder of part files written by the executors; a single file is
opt-in for small, already aggregated reports. Parts of large exports are bounded in
rows and may be compressed: a reader takes a part whole, since a quoted value may hold
line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"
# Read-side marker for NULL that never occurs in data: an unquoted empty field
# is NULL, a quoted empty field is the empty text.
_NO_NULL_TEXT = "\u0000"

#: Rows of a part file at most.
PART_ROWS = 500_000

WRITE_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NO_NULL_TEXT, "mode": "FAILFAST",
}


def binary_as_hex(df: DataFrame) -> DataFrame:
    """Binary columns as lower-case hex text (CSV has no binary type)."""
    cols = [F.lower(F.hex(F.col(f.name))).alias(f.name)
            if isinstance(f.dataType, T.BinaryType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, bom: bool = True, single_file: bool = False,
              compression: str = "none") -> str:
    """Write ``df`` as CSV parts under ``path`` (a new folder); returns ``path``."""
    out = binary_as_hex(df)
    if bom:
        first = out.columns[0]
        out = out.withColumnRenamed(first, BOM + first)
    if single_file:
        out = out.coalesce(1)
    out.write.options(**WRITE_OPTIONS, maxRecordsPerFile=0 if single_file else PART_ROWS).csv(path, compression=compression)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read parts written by :func:`write_csv` with a declared schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def csv_schema(df: DataFrame) -> T.StructType:
    """The schema a frame has once written: binary columns become text."""
    return binary_as_hex(df).schema
