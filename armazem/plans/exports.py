"""CSV exports of the sales analysis.

Each export writes CSV parts (UTF-8, header, byte-order mark) to a new folder
under the session's shared scratch root and returns what reads back from the
files with the frame's own schema, so a caller sees exactly what was written.
Exports that have a row per sale or customer are gzip files (``.csv.gz``), a
small part of the text's size; reports of one file are plain text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armazem.operators import enrich as E
from armazem.operators import reports as R
from armazem.plans import analysis as A
from armazem.session import new_run_dir
from armazem.sources.csv import csv_schema, read_csv, write_csv

SALE_LABELS = ("fato_id", "faixa_venda", "sazonalidade", "performance_vendedor", "ticket_medio",
               "classificacao_ticket", "categoria_cliente", "tipo_dia")


def _export(spark: SparkSession, df: DataFrame, label: str, single_file: bool = False
            ) -> DataFrame:
    path = write_csv(df, f"{new_run_dir(spark, label)}/csv", single_file=single_file,
                     compression="none" if single_file else "gzip")
    return read_csv(spark, path, csv_schema(df))


def export_enriched_csv(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The joined sales with their nine label columns, as CSV, read back."""
    return _export(spark, A.enriched_wide(spark, warehouse_dir), "enriched-sales")


def sales_enrichment_export(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Each analysable sale's labels, as CSV, read back."""
    rows = A.sales(spark, warehouse_dir)
    labelled = E.enrich(rows, E.compute_cuts(rows), first_purchase=False)
    return _export(spark, labelled.select(*SALE_LABELS), "sale-labels")


def monthly_product_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The monthly product report as one CSV sorted by year and month, read back.

    It has a row for each product and month sold, however many sales there are.
    """
    report = R.monthly_product_report(A.wide_sales(spark, warehouse_dir, ("produto", "calendario")))
    return _export(spark, report, "monthly-product-report", single_file=True)
