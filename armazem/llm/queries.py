"""The corpus operators applied to the tables of a folder.

Every function takes ``(spark, sf_dir)`` and reads the whole ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.llm import passages
from armazem.llm.contamination import find_benchmark
from armazem.llm.language_model import score_texts
from armazem.llm.manifest import prove, row_digest
from armazem.llm.near_duplicates import near_duplicates
from armazem.llm.quality_rules import passes, rule_ledger
from armazem.llm.rule_ensemble import score_quality
from armazem.llm.secrets import find_secrets
from armazem.llm.shard_tree import shard_documents
from armazem.llm.source_mix import mix_sources, word_count
from armazem.llm.token_files import ids_checksum, read_tokens, write_tokens
from armazem.llm.toxicity import score_toxicity
from armazem.llm.whitening import whiten
from armazem.session import new_run_dir
from armazem.sources.tables import read_table


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes left of each document without the passages that earlier documents hold."""
    docs = read_table(spark, sf_dir, "documents")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return passages.remove_repeated_passages(docs).select(
        "doc_id", (F.length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "spans")


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's class of near-duplicates and whether it is the one to keep."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources to their target weights takes from each document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", word_count("text").alias("words"))
    return mix_sources(docs, F.col("words")).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that repeat ten-word windows of the benchmark."""
    found = find_benchmark(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard and slot of each document, and its shard once one more is added."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit(None).cast("string").alias("text"))
    return shard_documents(docs).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def _remainder(divisor: int) -> Column:
    """Which of ``divisor`` folds a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements and rule failures of each document, with the policies' verdicts."""
    ledger = rule_ledger(read_table(spark, sf_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes(1)).alias("base_failed"), passes(2).alias("kept"), "failures")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of each document by rules learned from the labelled ones; fold 0 is held out."""
    labels = read_table(spark, sf_dir, "labels").where(_remainder(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return score_quality(read_table(spark, sf_dir, "documents"), labels).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document by words learned from the labelled ones; fold 1 is held out."""
    labels = read_table(spark, sf_dir, "labels").where(_remainder(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, labels).select("row.doc_id", "score")
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Likely secrets in all documents, by a forest over their form and surroundings."""
    return find_secrets(read_table(spark, sf_dir, "documents"))


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of each document under a model of the others' words; fold 1 is held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(_remainder(5) == 1, F.lit(False))
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A digest and a proof per document; half of them are checked against texts without line breaks."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = row_digest(*fields, F.col("text"))
    tampered = row_digest(*fields, F.replace(F.col("text"), F.lit("\n"), F.lit("")))
    found = F.when(_remainder(2) == 0, tampered).otherwise(leaf)
    return prove(read_table(spark, sf_dir, "documents"), "source", "doc_id", leaf, found) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, one row per component."""
    rows, model = whiten(read_table(spark, sf_dir, "embeddings"), "embedding", 32)
    explained = model.explained.tolist() if model else []
    each = rows.select("row.vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation",
        "whitened", F.get(F.array(*map(F.lit, explained)).cast("array<double>"), "place").alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def token_files(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of all documents, written as ORC files and read back: where each begins and a checksum."""
    folder = new_run_dir(spark, "tokens")
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(read_table(spark, sf_dir, "documents"), file, 2, folder)
    return ids_checksum(read_tokens(spark, folder))
