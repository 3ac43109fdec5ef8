"""Deep-shallow ordering of fixed-length byte strings.

Strings are rows of a matrix of big-endian 8-byte words, so one comparison
looks at eight characters. Multikey quicksort orders them down to a shallow
depth; the groups that still agree there (long common prefixes, where comparing
from the start would be wasted work) are ordered by blind tries, which store
only the bits at which strings part.
"""

from __future__ import annotations

import numpy as np

SHALLOW_WORDS = 3


def as_words(rows: np.ndarray) -> np.ndarray:
    """Byte rows (uint8, any width) as big-endian words, zero-padded on the right."""
    width = -(-rows.shape[1] // 8) * 8
    padded = np.zeros((len(rows), width), np.uint8)
    padded[:, :rows.shape[1]] = rows
    return padded.view(">u8").astype(np.uint64)


def _trie_order(values: list[int]) -> tuple[list[int], list[bool]]:
    """Order of equally long strings (as integers), and which equal their predecessor.

    An insertion follows the stored bits blindly to one leaf, compares once with
    it, and adds a branch at the first differing bit.
    """
    root: list | tuple = (values[0], [0])
    for i in range(1, len(values)):
        value, node = values[i], root
        while type(node) is list:
            node = node[1 + (value >> node[0] & 1)]
        differs = value ^ node[0]
        if not differs:
            node[1].append(i)
            continue
        bit, parent, node = differs.bit_length() - 1, None, root
        while type(node) is list and node[0] > bit:
            parent, side = node, 1 + (value >> node[0] & 1)
            node = node[side]
        leaf = (value, [i])
        branch = [bit, node, leaf] if value >> bit & 1 else [bit, leaf, node]
        if parent is None:
            root = branch
        else:
            parent[side] = branch
    order, repeats, stack = [], [], [root]
    while stack:
        node = stack.pop()
        if type(node) is list:
            stack += (node[2], node[1])
        else:
            order += node[1]
            repeats += [False] + [True] * (len(node[1]) - 1)
    return order, repeats


def deep_shallow_sort(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of the rows, and for each place whether its row equals the one before."""
    n, depth = words.shape
    order, together = np.arange(n), np.zeros(n, bool)
    if n == 0:
        return order, together
    together[1:] = True  # place i is still in one group with place i - 1
    for level in range(min(SHALLOW_WORDS, depth)):
        tied = together.copy()
        tied[:-1] |= together[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            return order, together
        group = np.cumsum(~together[places])
        keys = words[order[places], level]
        inner = np.argsort(keys) if group[-1] <= 1 else np.lexsort((keys, group))
        order[places] = order[places][inner]
        keys = keys[inner]
        differs = np.ones(len(places), bool)
        differs[1:] = keys[1:] != keys[:-1]
        together[places] &= ~differs
    if depth <= SHALLOW_WORDS:
        return order, together
    starts = np.flatnonzero(~together)
    sizes = np.diff(np.append(starts, n))
    long_groups = sizes > 1
    tails = np.ascontiguousarray(words[:, SHALLOW_WORDS:].astype(">u8"))
    for start, size in zip(starts[long_groups].tolist(), sizes[long_groups].tolist()):
        members = order[start:start + size]
        inner, repeats = _trie_order([int.from_bytes(tails[i].data, "big") for i in members.tolist()])
        order[start:start + size] = members[inner]
        together[start:start + size] = repeats
    return order, together
