"""Passage removal against a brute-force search on texts made up for the test."""

import random

import numpy as np

from armazem.llm import passages
from armazem.llm.suffixes import as_words, deep_shallow_sort


def brute(rows):
    texts = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            key = data[i:i + 50]
            texts[key] = min(texts.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 49):
            if texts[data[i:i + 50]] < doc_id:
                gone.update(range(i, i + 50))
        spans = sum(i - 1 not in gone for i in gone)
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        out.append((doc_id, len(gone), spans, kept))
    return sorted(out)


def sample_rows():
    rng = random.Random(5)
    words = [w for w in "the and of tion ing héüß 漢字 lorem dolor a\tb \n".split(" ")]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [text(30) for _ in range(6)]
    rows = [(i, text(rng.randrange(60)) + rng.choice(shared)[:rng.randrange(160)] + text(rng.randrange(9)))
            for i in range(120)]
    rows += [(200, "a" * 700), (201, "b" + "a" * 400 + "c"), (202, None), (203, ""), (204, rows[3][1]),
             (205, "\x00" * 90), (206, "x" + "\x00" * 60), (207, "ab" * 300), (208, "ba" * 100),
             (209, " ".join(shared) * 40), (210, "y" * 49), (211, "y" * 50), (212, "y" * 50)]
    return rows


def test_matches_brute_force(spark, monkeypatch):
    rows = sample_rows()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted((r.doc_id, sum(s.stop - s.start for s in r.spans), len(r.spans), bytes(r.kept))
                   for r in passages.remove_repeated_passages(frame).collect())
    assert found == brute(rows)


def test_rows_without_ids_repeated_ids_and_empty_tables(spark):
    text = "some words that go on for rather more than fifty bytes in all"
    frame = spark.createDataFrame([(None, text), (7, text), (7, text), (None, None)], "doc_id long, text string")
    found = [(r.doc_id, len(r.kept)) for r in passages.remove_repeated_passages(frame).collect()]
    assert sorted(found, key=str) == [(7, len(text)), (7, len(text)), (None, 0), (None, 0)]
    assert passages.remove_repeated_passages(frame.limit(0)).count() == 0


def test_deep_shallow_sort_orders_long_common_prefixes():
    rng = np.random.default_rng(1)
    rows = rng.integers(97, 99, (3000, 41)).astype(np.uint8)
    rows[:1000, :30] = 97
    rows[2000:2500] = rows[:500]
    order, repeats = deep_shallow_sort(as_words(rows))
    texts = [rows[i].tobytes() for i in order]
    assert texts == sorted(texts)
    assert repeats.tolist() == [i > 0 and texts[i] == texts[i - 1] for i in range(len(texts))]
