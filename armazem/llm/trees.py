"""Decision trees of a Spark model as plain column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

Path = tuple[tuple[int, str, float], ...]


def tree_paths(description: str) -> list[list[tuple[Path, float]]]:
    """For each tree of a model's ``toDebugString``: the conditions and value of each leaf."""
    trees: list[list[tuple[Path, float]]] = []
    path: list[tuple[int, str, float]] = []
    root = 0
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        if line.lstrip().startswith("Tree "):
            trees.append([])
            path, root = [], depth + 2
        elif condition := re.search(r"\(feature (\d+) (<=|>) (\S+)\)", line):
            path = path[:depth - root] + [(int(condition[1]), condition[2], float(condition[3]))]
        elif value := re.search(r"Predict: (\S+)", line):
            trees[-1].append((tuple(path[:depth - root]), float(value[1])))
    return trees


def holds(path: Path, features: list[str]) -> Column:
    """Whether a row meets all conditions of a path."""
    found = F.lit(True)
    for feature, sign, limit in path:
        column = F.col(features[feature])
        found = found & (column <= limit if sign == "<=" else column > limit)
    return found
