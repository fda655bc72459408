"""Burrows-Wheeler transforms over a large alphabet, merged by refining their interleaving.

A text is read as strings of symbols; a symbol stands for ``STEP`` bytes, and its
successor starts ``STEP`` bytes later.  The transform of a shard lists, for its
suffixes in sorted order, the symbol before each.  Several transforms are merged
without sorting suffixes again: starting from any interleaving of the shards,
each pass reads the symbols in the current order and deals them stably by symbol,
after which the interleaving is right for one symbol more.  Rows that are still
together after ``i`` passes have a common prefix of ``i`` symbols.
"""

from __future__ import annotations

import numpy as np

STEP = 200


def stable_order(keys: np.ndarray) -> np.ndarray:
    """Row numbers in stable order of small non-negative keys."""
    bits = max(1, len(keys) - 1).bit_length()
    packed = keys.astype(np.uint64) << np.uint64(bits) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64((1 << bits) - 1)).astype(np.int64)


def transform(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of one shard, sorted by their first ``depth`` symbols, and the symbol before each.

    The symbol 0 ends a string.  An end counts as a suffix if a string leads to
    it, so there are as many ends as first symbols, which have a 0 before them.
    """
    before = np.concatenate((np.zeros(STEP, symbols.dtype), symbols[:-STEP]))
    order = np.flatnonzero((symbols > 0) | (before > 0))
    following = np.concatenate((symbols, np.zeros(STEP * depth, symbols.dtype)))
    for place in reversed(range(depth)):
        order = order[stable_order(following[order + STEP * place])]
    return order, before[order]


def merge(befores: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave shards by their suffixes' first ``depth`` symbols.

    Returns the rows of all shards, numbered one shard after another, in merged
    order, and for each the number of its group of equal prefixes.
    """
    symbols = np.concatenate(befores)
    shard = np.repeat(np.arange(len(befores), dtype=np.uint16), [len(b) for b in befores])
    group = np.zeros(len(symbols), np.int64)
    rows = np.empty(len(symbols), np.int64)
    for _ in range(depth):
        rows[np.argsort(shard, kind="stable")] = np.arange(len(symbols))
        dealt = symbols[rows]
        order = stable_order(dealt)
        dealt, shard, group = dealt[order], shard[order], group[order]
        opens = (dealt[1:] != dealt[:-1]) | (group[1:] != group[:-1])
        group = np.concatenate(([0], np.cumsum(opens)))
    rows[np.argsort(shard, kind="stable")] = np.arange(len(symbols))
    return rows, group
