"""Suffix arrays of byte strings, refined by doubling."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first ``depth`` (8 or more) bytes, and each one's rank.

    Suffixes alike that far share a rank, the place of the first of them; so a
    common prefix of ``depth`` bytes needs no further comparison.  Larsson and
    Sadakane's refinement: suffixes sorted by their first h bytes are sorted by
    twice as many using the ranks h further on, and groups of one are left alone.
    The text counts as followed by zero bytes.
    """
    n = len(text)
    key = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        key = (key[:-width] << np.uint64(8 * width)) | key[width:]
    order = np.argsort(key[:n], kind="stable")
    place, key = np.arange(n), key[order]
    rank = np.zeros(n + depth, np.int64)
    sorted_by = 8
    while True:
        first = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[place]] = place[np.maximum.accumulate(np.where(first, np.arange(len(place)), 0))] + 1
        alone = first & np.concatenate([first[1:], [True]])
        place = place[~alone]
        if sorted_by >= depth or not len(place):
            return order, rank[:n]
        step = min(sorted_by, depth - sorted_by)
        suffix = order[place]
        key = (rank[suffix] << 32) | rank[suffix + step]
        by_key = np.argsort(key, kind="stable")
        order[place], key = suffix[by_key], key[by_key]
        sorted_by += step
