"""Preparation of a training corpus, stage by stage, from the ``documents`` table.

Every stage takes ``(spark, docs, sf_dir)`` and returns the documents that go on, with
the columns of ``documents``; the last adds where each document is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm.contamination import find_benchmark
from armazem.llm.near_duplicates import near_duplicates
from armazem.llm.shard_tree import shard_documents
from armazem.llm.source_mix import mix_sources
from armazem.llm.toxicity import score_toxicity
from armazem.session import new_run_dir
from armazem.sources.tables import read_table

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below TOXIC."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(docs, labels).where(F.col("score") < TOXIC).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates; rows without doc_id all stay."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    hit = find_benchmark(docs, read_table(spark, sf_dir, "benchmark")).where(F.size("hits") > 0).select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    placed = shard_documents(docs)
    return placed.select("row.*", F.col("shard").alias("shard_no"), F.col("slot").alias("shard_slot"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("source-mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_run_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
