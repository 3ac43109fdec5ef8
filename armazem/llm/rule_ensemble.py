"""A quality classifier made of few readable rules.

Shallow trees are grown on statistics of the text; every path to a node is a
conjunction of conditions, that is, a candidate rule. A logistic regression with a
lasso penalty gives most rules no weight. The rest compile into one column
expression over the statistics, which one pass over the whole texts measures.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.llm.trees import holds, tree_paths
from armazem.llm.words import binary_rows, shingles
from armazem.session import new_run_dir

#: Labelled documents that the rules are learned from, at most.
SAMPLE = 10_000
#: Statistics of a text, most of them as shares of its words, characters or lines.
FEATURES = ("f_words", "f_word_length", "f_symbols", "f_lines", "f_capitals", "f_exclamations", "f_repeats")
WINDOW = 8
SYMBOLS, CAPITALS = b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CONTINUED = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character


def statistics(text: bytes) -> tuple[float, ...]:
    """FEATURES of a UTF-8 text; all are 0 for a text without words."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    characters = len(b"".join(words).translate(None, _CONTINUED))
    windows = len(words) - WINDOW + 1
    count = lambda characters: len(text) - len(text.translate(None, characters))
    n = max(len(words), 1)
    return (math.log1p(len(words)), characters / n, count(SYMBOLS) / n, 1 - len(set(lines)) / len(lines) if lines else 0.0,
            count(CAPITALS) / max(characters, 1), count(b"!") / n,
            1 - len(shingles(text, WINDOW)) / windows if windows > 0 else 0.0)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [statistics(text) for text in binary_rows(batch.column(1))]
        columns = [pa.array([row[i] for row in rows], pa.float64()) for i in range(len(FEATURES))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", *FEATURES])


def text_features(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its statistics instead of the text."""
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_measured, rows.select("doc_id", *[F.lit(0.0).alias(name) for name in FEATURES]).schema)


def learn_rules(examples: DataFrame) -> Column:
    """The probability of label 1 as an expression over FEATURES.

    ``examples`` holds the features and ``label`` (0 or 1). With no examples, or one
    label only, the expression is the share of label 1 (0.5 without examples).
    """
    n, share = examples.agg(F.count("label"), F.avg("label")).first()
    if not n or share in (0, 1):
        return F.lit(0.5 if not n else float(share))
    names = list(FEATURES)
    forest = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=12, maxDepth=3, minInstancesPerNode=10, seed=7)
    model = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(examples))
    leaves = {path for tree in tree_paths(model.toDebugString) for path, _ in tree}
    rules = sorted({path[:depth] for path in leaves for depth in range(1, len(path) + 1)})
    if not rules:
        return F.lit(float(share))
    met = examples.select("label", *[holds(rule, names).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    lasso = LogisticRegression(featuresCol="rules", labelCol="label", elasticNetParam=1.0, regParam=0.001, maxIter=60, standardization=False)
    fitted = lasso.fit(VectorAssembler(inputCols=met.columns[1:], outputCol="rules").transform(met))
    total = F.lit(float(fitted.intercept))
    for rule, weight in zip(rules, fitted.coefficients):
        if weight:
            total = total + F.when(holds(rule, names), F.lit(float(weight))).otherwise(F.lit(0.0))
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and the ``score`` (0 to 1) that a document is of good quality.

    ``labels`` holds ``doc_id`` and ``label``; of those, up to SAMPLE are used, chosen by a
    hash. Null texts count as empty and are scored like any other; null labels are
    left out.
    """
    texts = docs.select("doc_id", "text")
    chosen = (labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    folder = new_run_dir(docs.sparkSession, "rule-ensemble")
    known = texts.join(F.broadcast(chosen), "doc_id")  # bounded by SAMPLE
    text_features(known).join(F.broadcast(chosen), "doc_id").write.parquet(folder)
    score = learn_rules(docs.sparkSession.read.parquet(folder).withColumn("label", F.col("label").cast("double")))
    return text_features(texts).select("doc_id", score.alias("score"))
