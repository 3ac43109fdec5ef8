"""Scores against a plain count of words and pairs; a state's probabilities add up to one."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from armazem.llm import language_model
from armazem.llm.language_model import PRIOR, Automaton, score_texts


def _lower(text):
    return [w if w == "É" else w.lower() for w in (text or "").split()] + [""]


@pytest.mark.parametrize("block, bucket", [(8 << 20, 4 << 20), (60, 50), (0, 5)])
def test_scores_match_a_plain_count_whatever_the_blocks(spark, monkeypatch, block, bucket):
    monkeypatch.setattr(language_model, "BLOCK", block)
    monkeypatch.setattr(language_model, "BUCKET", bucket)
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice(["A", "b", "c", "É", f"x{rng.randrange(12)} y{rng.randrange(3)}"]) for _ in range(rng.randrange(30))))
            for i in range(80)]
    rows += [(200, None), (201, ""), (201, "b b"), (None, "zz b"), (202, "a new pair")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, score string").repartition(3)
    known = [_lower(t) for i, t in rows if i is not None and i < 60]
    counts = Counter(w for t in known for w in t)
    pairs = Counter(p for t in known for p in zip(["", *t], t))
    total, distinct = sum(counts.values()), len(counts)
    word = lambda w: (counts[w] + 0.5) / (total + 0.5 * (distinct + 1))
    chance = lambda h, w: (pairs[h, w] + PRIOR * word(w)) / (counts[h] + PRIOR)
    expected = []
    for i, text in rows:
        tokens = _lower(text)
        expected.append((i, len(tokens), sum(counts[w] > 0 for w in tokens), total,
                         round(sum(math.log10(word(w)) for w in tokens), 6),
                         round(sum(math.log10(chance(*p)) for p in zip(["", *tokens], tokens)), 6)))
    found = [(*r[:4], round(r.base_score, 6), round(r.score, 6)) for r in score_texts(docs, F.col("doc_id") < 60).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_without_known_texts_or_without_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in score_texts(docs, F.lit(False)).collect()} == {(1, 3, 0, 0), (2, 1, 0, 0)}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_arcs_and_failures_of_a_state_add_up_to_one():
    frequencies = np.array([10, 50, 40])
    steps = np.array([1 << 32, 1 << 32 | 1, 1 << 32 | 2], np.uint64)
    model = Automaton(frequencies, 100, 3, steps, np.array([0, 20, 30]))
    unknown = 0.5 / (100 + 0.5 * 4)
    assert len(model.arcs) == 2
    assert (10 ** model.read(steps)).sum() + 10 ** model.failure[1] * unknown == pytest.approx(1)
