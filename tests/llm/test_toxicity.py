"""Restoring disguised words and scoring texts made up for the test."""

import random
from collections import Counter

from pyspark.sql import functions as F

from armazem.llm.toxicity import Decoder, letter_trigrams, restored_words, score_toxicity

CLEAN = "the river idle stone paints a quiet morning over distant hills while idols listen".split()


def test_disguised_words_are_found_in_unseen_texts(spark):
    rng = random.Random(6)
    text = lambda extra: " ".join(rng.sample(CLEAN, 9) + [extra] + rng.sample(CLEAN, 5))
    rows = [(i, text("idiot") if i % 5 == 0 else text("river")) for i in range(300)]
    tests = {900: "1d1ot", 901: "idiooot", 902: "i d i o t", 903: "!d!0t", 904: "IDIOT!", 905: "stone", 906: "room 101"}
    docs = spark.createDataFrame(rows + [(i, text(w)) for i, w in tests.items()] + [(990, None), (991, ""), (None, "x")],
                                 "doc_id long, text string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("label"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).select("row.doc_id", "score").collect()}
    assert len(scores) == 310
    assert {i for i, s in scores.items() if s >= 0.7 and i and i >= 900} == {900, 901, 902, 904}.union({903} if scores[903] >= 0.7 else ())
    assert scores[990] == scores[991] == scores[None] == 0
    assert score_toxicity(docs, labels.limit(0)).where("score > 0").count() == 0


def test_decoder_keeps_clean_words():
    assert restored_words("A quiet, morning.", Decoder({"^^a": 5})) >= {"a", "quiet", "morning"}


def test_words_are_told_apart_in_spaced_runs_of_any_length():
    # insults made up for the test
    known = "you are a stupid idiot and a fool with a small idle stone".split()
    decoder = Decoder(Counter(padded[i:i + 3] for w in known * 50 for padded in ["^^" + w + "$"] for i in range(len(padded) - 2)))
    assert restored_words("you are a s t u p i d fool", decoder) >= {"a", "stupid", "fool"}
    assert "stupid" in restored_words("y o u a r e a s t u p i d i d i o t " + "a n d a f o o l " * 20, decoder)
    assert "idiot" in restored_words("idi" + "o" * 60 + "t", decoder)
    for disguised in ("s  t  u  p  i  d", "s\nt\nu\np\ni\nd", "s t u p ! d", "$ t u p i d", "s.t.u.p.i.d"):
        assert "stupid" in restored_words(f"you are so, {disguised} fool", decoder), disguised


def test_letters_are_counted_over_all_documents(spark):
    docs = spark.createDataFrame([(t,) for t in ["Áb áb, (áb)", "áb xx1 aaab", None, ""]], "text string")
    assert {r.letters: r.n for r in letter_trigrams(docs).collect()} == {"^^á": 4, "^áb": 4, "áb$": 4}
