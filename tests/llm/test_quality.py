"""Quality measurements against a plain count, and the learned rule ensemble."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from armazem.llm.quality_rules import POLICIES, ablations, measure, passes, rule_bits, rule_ledger
from armazem.llm.rule_ensemble import score_quality, statistics


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated))


def test_measurements_match_a_plain_count(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice(["ab", "é#", "漢|", "c"]) + rng.choice([" ", "  ", "\n", "\t\x0b"]) for _ in range(n))
    part = text(12)
    rows = [(i, text(rng.randrange(50)) + part * rng.randrange(4)) for i in range(60)]
    rows += [(90, None), (91, ""), (92, " \n "), (93, "a " * 3000), (94, "a b\na b\n a b\na b"), (None, "x")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = [tuple(r) for r in measure(frame.drop("n_words")).select(columns).collect()]
    assert sorted(found, key=str) == sorted(((i, *brute(t)) for i, t in rows), key=str)
    assert rule_ledger(frame).count() == len(rows)


def test_ablations_count_what_each_rule_removes(spark):
    few, symbols = rule_bits(("few_words",)), rule_bits(("many_symbols",))
    ledger = spark.createDataFrame([(0,), (few,), (few,), (few | symbols,), (symbols,)], "failures int")
    counts = {r.rule: (r.failing, r.only_this_rule) for r in ablations(ledger, 2).collect()}
    assert counts["few_words"] == (3, 2) and counts["many_symbols"] == (2, 1) and counts["capitals"] == (0, 0)
    assert set(POLICIES[1]) < set(POLICIES[2])
    assert ledger.where(passes(1)).count() == 2 and ledger.where(passes(2)).count() == 1


def test_statistics_of_a_text():
    assert statistics(b"") == statistics(b" \n\t") == (0,) * 7
    words, length, symbols, lines, capitals, exclamations, repeats = statistics("É# b!\nC d\nC d".encode())
    assert (words, length, symbols, lines) == pytest.approx((math.log(7), 8 / 6, 1 / 6, 1 / 3))
    assert (capitals, exclamations, repeats) == pytest.approx((2 / 8, 1 / 6, 0))
    assert statistics(b"a b c d e f g h " * 3)[-1] == 1 - 8 / 17


def test_rules_separate_held_out_documents(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    rows = [(i, " ".join(word() + ("$$$" if i % 4 == 0 else "") for _ in range(40))) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("label"))
    scores = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.5) == (i % 4 != 0) for i in range(200, 400))
    assert score_quality(docs, labels.limit(0)).where("score != 0.5").count() == 0
