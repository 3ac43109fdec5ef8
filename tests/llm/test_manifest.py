"""The manifest against a tree built in plain Python."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from armazem.llm import manifest as M


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """(top, per node: list of (before, after)) of one tree."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, i in zip(paths, at):
            run = i - i % 3
            path.append(("".join(level[run:i]), "".join(level[i + 1:run + 3])))
        at = [i // 3 for i in at]
        level = [h(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], paths


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def manifest(rows):
    key = lambda r: (r[1] is not None, (r[1] or "").encode())
    groups = [sorted(g) for _, g in groupby(sorted(rows, key=lambda r: (key(r), r[0])), key)]
    trees = [climb([h(*map(field, r)) for r in g]) for g in groups]
    root, crown = climb([top for top, _ in trees])
    out = {}
    for group, (top, paths), above in zip(groups, trees, crown):
        for row, path in zip(group, paths):
            path = path + above
            fold = h(field(row[0]), field(row[1]), "-" if row[2] is None else field(row[2].replace("x", "")))
            for before, after in path:
                fold = h(before, fold, after)
            out[row[0]] = (h(*map(field, row)), top, root, h(*[a + b for a, b in path]), fold)
    return out


def proved(spark, rows, height=8):
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("tree", F.lit(1)).withColumn("leaf", F.lit(2))
    leaf = M.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    found = M.row_digest(F.col("doc_id"), F.col("source"), F.replace("text", F.lit("x"), F.lit("")))
    return {r[0]: tuple(r)[1:] for r in M.prove(frame, "source", "doc_id", leaf, found, height=height).collect()}


@pytest.mark.parametrize("height", [1, 2, 8])
def test_equals_a_plain_tree(spark, height):
    rows = [(i * 7 % 101, ["a", "b", None, "é", "", "z"][min(i % 11, 5)], None if i % 13 == 0 else f"x{i}" * (i % 3)) for i in range(60)]
    assert proved(spark, rows, height) == manifest(rows)


def test_one_row_and_none(spark):
    assert proved(spark, [(5, None, "ax")]) == manifest([(5, None, "ax")])
    assert proved(spark, []) == {}
