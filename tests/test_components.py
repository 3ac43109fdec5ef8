"""Connected components against union-find on graphs made up for the test."""

import random

from armazem.operators.components import connected_components


def by_union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in parent}


def test_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    chain = list(range(1000, 1130))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(5000, n) for n in range(5001, 5040)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(9000, 9000)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == by_union_find(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
