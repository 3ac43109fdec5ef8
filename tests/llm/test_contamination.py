"""Benchmark windows in documents against a plain search, on made-up texts."""

import random
import re

from armazem.llm import contamination
from armazem.llm.contamination import find_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(docs, items):
    out = []
    for doc_id, text in docs:
        words, hit, names = WORD.findall(lowered(text)), set(), set()
        for name, item in items:
            own = WORD.findall(lowered(item))
            size = min(10, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words)):
                if size and tuple(words[i:i + size]) in windows and len(words) >= i + size:
                    hit |= set(range(i, i + size))
                    names.add(str(name))
        out.append((doc_id, len(words), len(hit), sorted(names)))
    return sorted(out)


def test_matches_plain_search(spark, monkeypatch):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice(["Ab", "é9", "漢", "c", "d"]) + rng.choice([" ", ", ", "--", "\n"]) for _ in range(n))
    items = [(i, text(rng.choice([3, 10, 14, 30]))) for i in range(20)] + [(50, ""), (51, None), (52, "...")]
    docs = []
    for i in range(60):
        item = items[rng.randrange(20)][1]
        docs.append((i, text(rng.randrange(40)) + (item[rng.randrange(9):] if i % 3 else "") + text(5)))
    docs += [(90, None), (91, ""), (92, items[0][1] * 500)]
    for part_bytes in (contamination.PART_BYTES, 300):
        monkeypatch.setattr(contamination, "PART_BYTES", part_bytes)
        frame = find_benchmark(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string"))
        rows = frame.collect()
        assert sorted((r.doc_id, r.n_words, len(r["hits"]), r["items"]) for r in rows) == brute(docs, items)
    spans = {r.doc_id: r["hits"] for r in rows}
    for doc_id, original in docs:
        for span in spans[doc_id]:
            assert WORD.fullmatch(lowered((original or "").encode()[span.start:span.stop].decode()))
