"""Apply byte-pair encoding (BPE) merges in rank order using a segment tree.

Each symbol's leaf stores ``rank * width + position`` for the pair starting at that symbol, and each
internal node stores the minimum of its children. The root is therefore the leftmost pair with the
lowest rank. A merge updates three leaves, so a piece of ``n`` bytes takes ``O(n log n)`` steps.

Nearly all pieces are short, and their trees are updated in vectorized NumPy batches. Long pieces
need too many merges to benefit from batching and are processed individually.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

REMOVED_TOKEN = -1

_NO_MERGE = 1 << 62
_MAX_SHARED_WIDTH = 128


class MergeTable:
    """A table of ``(left, right, merged)`` token ids, one row per rank."""

    def __init__(self, table: np.ndarray):
        self._pairs = pd.Index(table[:, 0] << 32 | table[:, 1])
        self._merged = table[:, 2]
        self._ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges within each of the consecutive pieces defined by ``lengths``.

        The right symbol of each merged pair is replaced with ``REMOVED_TOKEN``.
        """
        result = symbols.copy()
        starts = np.cumsum(lengths) - lengths
        widths = 1 << np.ceil(np.log2(lengths + 2)).astype(np.int64)
        for width in np.unique(widths[(lengths > 1) & (widths <= _MAX_SHARED_WIDTH)]):
            batch = np.flatnonzero((lengths > 1) & (widths == width))
            offsets = np.arange(width) - 1
            mask = (offsets >= 0) & (offsets < lengths[batch, None])
            indices = (starts[batch, None] + offsets)[mask]
            rows = np.full(mask.shape, REMOVED_TOKEN)
            rows[mask] = symbols[indices]
            result[indices] = self._merge_rows(rows)[mask]
        for piece in np.flatnonzero(widths > _MAX_SHARED_WIDTH):
            indices = slice(starts[piece], starts[piece] + lengths[piece])
            result[indices] = self._merge_one(
                [REMOVED_TOKEN, *symbols[indices].tolist(), REMOVED_TOKEN]
            )[1:-1]
        return result

    def _merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Apply merges to a batch of pieces, one merge per row per iteration.

        Each row is a piece padded with ``REMOVED_TOKEN`` on both sides.
        """
        n_rows, width = rows.shape
        symbols = rows.ravel()
        indices = np.arange(rows.size)
        prev_idx, next_idx = indices - 1, indices + 1

        def compute_leaves(idx: np.ndarray) -> np.ndarray:
            ranks = self._pairs.get_indexer(symbols[idx] << 32 | symbols[next_idx[idx]])
            return np.where(ranks < 0, _NO_MERGE, ranks * width + idx % width)

        trees = np.full((n_rows, 2 * width), _NO_MERGE)
        trees[:, width:][rows != REMOVED_TOKEN] = compute_leaves(
            np.flatnonzero(symbols != REMOVED_TOKEN)
        )
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])

        nodes = trees.ravel()
        active_rows = np.arange(n_rows)
        while (active_rows := active_rows[trees[active_rows, 1] < _NO_MERGE]).size:
            rank, position = np.divmod(trees[active_rows, 1], width)
            left = active_rows * width + position
            right = next_idx[left]
            symbols[left], symbols[right] = self._merged[rank], REMOVED_TOKEN
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            changed = np.concatenate([prev_idx[left], left, right])
            tree_offset = np.tile(active_rows * 2 * width, 3)
            node = width + changed % width
            nodes[tree_offset + node] = compute_leaves(changed)
            while node[0] > 1:
                node >>= 1
                child = tree_offset + 2 * node
                nodes[tree_offset + node] = np.minimum(nodes[child], nodes[child + 1])
        return symbols.reshape(rows.shape)

    def _merge_one(self, symbols: list[int]) -> list[int]:
        width = len(symbols)
        ranks = self._ranks
        get_merged_id = self._merged.item
        prev_idx = list(range(-1, width - 1))
        next_idx = list(range(1, width + 1))

        def compute_leaf(idx: int) -> int:
            rank = ranks.get(symbols[idx] << 32 | symbols[next_idx[idx]])
            return _NO_MERGE if rank is None else rank * width + idx

        tree = [_NO_MERGE] * width + [*map(compute_leaf, range(width - 1)), _NO_MERGE]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < _NO_MERGE:
            rank, left = divmod(tree[1], width)
            right = next_idx[left]
            symbols[left], symbols[right] = get_merged_id(rank), REMOVED_TOKEN
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            for changed in (prev_idx[left], left, right):
                node = width + changed
                min_value = compute_leaf(changed)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return symbols
