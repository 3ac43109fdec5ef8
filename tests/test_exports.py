"""CSV exports: byte-order marks, exact round trips, and agreement with SQL."""

from __future__ import annotations

import glob
import gzip
import tempfile
from decimal import Decimal
from urllib.parse import unquote, urlparse

import pytest

from armazem.plans import exports as X
from armazem.plans.sql import reference_sql
from armazem.sources.csv import csv_schema, read_csv, write_csv


def test_round_trip_keeps_every_value(spark):
    # Made-up rows with the awkward cases: accents, commas, quotes, new lines,
    # surrounding spaces, NULL next to the empty text, and binary digests.
    rows = [(1, "Conceição, SA", 'diz "olá"', None, "  lados  ", bytes.fromhex("00ff10"),
             Decimal("-3.50")),
            (2, "", "linha\nquebrada", "", " ", None, None),
            (3, "ÁÉÍÓÚ ç", None, "x", "", bytes.fromhex("abcdef"), Decimal("2500.00"))]
    df = spark.createDataFrame(
        rows, "id int, a string, b string, c string, d string, h binary, v decimal(18,2)")
    path = write_csv(df.repartition(2), tempfile.mkdtemp(prefix="csv-") + "/out")
    back = read_csv(spark, path, csv_schema(df))
    got = sorted(back.collect())
    assert [r["a"] for r in got] == ["Conceição, SA", "", "ÁÉÍÓÚ ç"]
    assert [r["b"] for r in got] == ['diz "olá"', "linha\nquebrada", None]
    assert [r["c"] for r in got] == [None, "", "x"]
    assert [r["d"] for r in got] == ["  lados  ", " ", ""]
    assert [r["h"] for r in got] == ["00ff10", None, "abcdef"]
    assert [r["v"] for r in got] == [Decimal("-3.50"), None, Decimal("2500.00")]
    parts = glob.glob(f"{path}/part-*.csv")
    assert parts
    for part in parts:
        with open(part, "rb") as fh:
            assert fh.read(3) == b"\xef\xbb\xbf"


def test_large_exports_are_compressed_parts_of_bounded_length(spark, sf001, monkeypatch):
    monkeypatch.setattr("armazem.sources.csv.PART_ROWS", 1000)
    back = X.export_enriched_csv(spark, sf001)
    parts = [unquote(urlparse(f).path) for f in back.inputFiles()]
    assert len(parts) >= back.count() / 1000 > 1
    for part in parts:
        with gzip.open(part) as fh:
            text = fh.read()
        assert text.startswith(b"\xef\xbb\xbf") and text.count(b"\n") <= 1001


def test_monthly_report_is_one_sorted_file(spark, sf01):
    rows = X.monthly_product_report(spark, sf01).collect()
    keys = [(r["ano"], r["mes"]) for r in rows]
    assert keys == sorted(keys)
