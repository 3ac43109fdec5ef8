"""Reading feed files as they are delivered: CSV files named ``<entity>_YYYYMMDD.csv``.

Each file is read with the feed's declared schema (no inference), and every row
is stamped with the file it came in (``source_file``, the file's base name) and
its load time (``dt_carga``): a given instant, or the file's modification time.
The result has the same columns as the staged feed tables and goes straight
into validation and the loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armazem.functions.expressions import timestamp_literal
from armazem.model import FEED_SCHEMAS, STAMPS
from armazem.sources.csv import READ_OPTIONS

CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"',
               "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST"}


def feed_file_schema(table: str) -> T.StructType:
    """The columns a delivered file carries: the feed's, without the two stamps."""
    return T.StructType([f for f in FEED_SCHEMAS[table].fields if f.name not in STAMPS])


def read_feed_files(spark: SparkSession, paths: str | list[str], table: str,
                    loaded_at: dt.datetime | None = None, **options: str) -> DataFrame:
    """Read delivered CSV files of one feed, stamped with file name and load time."""
    reader = spark.read.schema(feed_file_schema(table)).options(**{**CSV_OPTIONS, **options})
    raw = reader.csv(paths if isinstance(paths, list) else [paths])
    name = F.regexp_extract(F.col("_metadata.file_name"), r"([^/]+)$", 1)
    when = timestamp_literal(loaded_at) if loaded_at is not None else \
        F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    stamped = raw.select("*", when.alias("dt_carga"), name.alias("source_file"))
    return stamped.select(*[F.col(f.name).cast(f.dataType) for f in FEED_SCHEMAS[table].fields])


#: Holds the text of a record that does not fit the declared columns, NULL for all others.
DAMAGED = "registro_danificado"


def read_delivery(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read delivered CSV files that carry all of the feed's columns, stamps included.

    An empty field is NULL and a quoted empty field the empty text; line breaks, quotes and
    spaces stay as sent. A record that can't be read in the declared types is kept as text in
    ``DAMAGED`` with the ``source_file`` that the other records of its file name; a file
    is parsed by one task, and the files side by side.
    """
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in FEED_SCHEMAS[table].fields])
    options = {**READ_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": DAMAGED, "lineSep": "\n",
               "recursiveFileLookup": "true", "columnPruning": "false",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(DAMAGED, T.StringType())])).options(**options) \
        .csv(folder).withColumn("_path", F.col("_metadata.file_path"))
    names = rows.where(F.col(DAMAGED).isNull()).groupBy("_path").agg(F.max("source_file").alias("_name"))
    sent = rows.join(F.broadcast(names), "_path", "left")
    stamp = F.when(F.col(DAMAGED).isNull(), F.col("source_file")).otherwise(F.col("_name"))
    return sent.withColumn("source_file", stamp).select(*schema.fieldNames(), DAMAGED)
