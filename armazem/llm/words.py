"""Words of UTF-8 text, and arrow tables cut between groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: A-Z to a-z; other bytes stay.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
ODD = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) words between the ASCII spaces 0x20 and 0x09 to 0x0D."""
    return text.translate(LOWER).split()


_table = np.ones((2, 1), np.uint64)


def _powers(n: int) -> np.ndarray:
    """The first n powers of ODD and of its inverse modulo 2**64, kept for the next text."""
    global _table
    if _table.shape[1] < n:
        _table = np.ones((2, 2 * n), np.uint64)
        _table[0, 1:], _table[1, 1:] = ODD, pow(int(ODD), -1, 2**64)
        np.cumprod(_table, axis=1, out=_table)
    return _table[:, :n]


def shingles(text: bytes, size: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of ``size`` consecutive words.

    A text with fewer words is one shingle; one without words has none. The hash
    covers the bytes of the words and one space between them.
    """
    found = words(text)
    if not found:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(found), np.uint8)
    powers, inverses = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
    gaps = np.flatnonzero(data == 32)
    starts, stops = np.append(0, gaps + 1), np.append(gaps, len(data))
    size = min(size, len(found))
    starts, stops = starts[:len(starts) - size + 1], stops[size - 1:]
    hashes = (sums[stops] - sums[starts]) * inverses[starts]
    hashes ^= hashes >> np.uint64(32)
    return np.unique(hashes * ODD)


def binary_rows(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8; null is empty."""
    return column.fill_null("").cast(pa.large_binary()).to_pylist()


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by their first column, cut so that no group is split."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1])
        if len(cuts):
            cut = int(cuts[-1]) + 1
        elif waiting and waiting[-1].column(0)[-1].as_py() != keys[0]:
            cut = 0
        else:
            waiting.append(batch)
            continue
        yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
        waiting = [batch.slice(cut)]
    if waiting:
        yield pa.Table.from_batches(waiting)
