"""Targets by repeated sharing, and copies that meet them, on made-up documents."""

import random

import numpy as np
import pytest

from armazem.llm.source_mix import balanced_rates, mix_sources


def brute_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, target = 1.5 * sum(sizes.values()), {}
    while len(target) < len(order):
        total = sum(w for s, w in weights.items() if s not in target)
        full = [s for s in order if s not in target and left * weights[s] / total >= 2 * sizes[s]]
        if not full:
            return target | {s: left * weights[s] / total for s in order if s not in target}
        target |= {s: 2.0 * sizes[s] for s in full}
        left = 1.5 * sum(sizes.values()) - sum(target.values())
    return target


def test_targets_and_copies(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["b", "a", "a", "a", "é", None, "z"]), "w " * min(900, int(rng.lognormvariate(3, 1.2))), 5)
            for i in range(3000)]
    rows += [(None, "a", None, 1), (7, "empty", "", 1), (7, "empty", " \t", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size long")
    found = mix_sources(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()
    assert len(found) == len(rows)
    sizes = {}
    for _, source, text, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = brute_targets(sizes)
    for source, size in sizes.items():
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(targets[source])
        taken = sum(r.size * r.copies for r in own)
        assert abs(taken - targets[source]) <= max(r.size for r in own)
        assert all(0 <= r.copies <= 2 for r in own)
    again = mix_sources(docs.repartition(5)).select("row.doc_id", "copies")
    assert sorted(map(tuple, again.collect()), key=str) == sorted(((r.doc_id, r.copies) for r in found), key=str)
    assert mix_sources(docs.limit(0)).count() == 0


def test_rates_meet_their_target():
    sizes, counts = np.array([1.0, 10, 20000]), np.array([5.0, 300, 2])
    for share in (0.001, 0.4, 1, 1.7, 1.999, 2):
        target = share * (sizes * counts).sum()
        assert (sizes * counts * balanced_rates(sizes, counts, target)).sum() == pytest.approx(target, rel=1e-6)
