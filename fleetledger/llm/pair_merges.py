"""Byte-pair merging with a segment tree over the ranks of a word's adjacent pairs.

Each leaf stores the rank and position of the pair that starts there, and each internal node stores
the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge
updates three leaves, so a word of ``n`` symbols takes ``O(n log n)`` time in the worst case.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd

from fleetledger.llm.batches import lengths_to_offsets

# Both (left id, right id) and (rank, position) pairs are bit-packed into a single integer.
_SHIFT = 32
_LOW_BITS_MASK = (1 << _SHIFT) - 1
_NO_RANK = 1 << 30
_NO_MERGE = _NO_RANK << _SHIFT
_DELETED = -1

_MAX_LEAVES_PER_BATCH = 1 << 16
_MIN_VECTORIZED_BATCH = 32


class MergeRules:
    """BPE merge rules that map each symbol pair to its merged symbol, in rank order."""

    def __init__(self, rules: Mapping[tuple[int, int], int]) -> None:
        self._ranks = {
            left << _SHIFT | right: rank for rank, (left, right) in enumerate(rules)
        }
        self._pairs = pd.Index(list(self._ranks), np.int64)
        self._merged = np.fromiter(rules.values(), np.int64)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge symbols within each word until no rule applies; return the symbols and offsets.

        Words of similar length are batched as the rows of an array. If they are too few or too
        long to benefit from vectorization, they are merged one at a time, with the same result.
        """
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        # The leaf count is a power of two, with padding before and after the word.
        widths = 1 << np.frexp(lengths + 1)[1].astype(np.int64)
        for width in np.unique(widths[lengths > 1]).tolist():
            word_indices = np.flatnonzero((widths == width) & (lengths > 1))
            local_positions = np.arange(width) - 1
            batch_size = max(_MAX_LEAVES_PER_BATCH // width, 1)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                in_word = (local_positions >= 0) & (
                    local_positions < lengths[batch, None]
                )
                positions = (offsets[batch, None] + local_positions)[in_word]
                rows = np.full(in_word.shape, _DELETED)
                rows[in_word] = symbols[positions]
                if len(batch) >= _MIN_VECTORIZED_BATCH:
                    self._merge_in_step(rows)
                else:
                    rows[:] = [self._merge_alone(row) for row in rows.tolist()]
                symbols[positions] = rows[in_word]
        keep_mask = symbols != _DELETED
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _merge_alone(self, symbols: list[int]) -> list[int]:
        width = len(symbols)
        next_pos = list(range(1, width + 1))
        prev_pos = list(range(-1, width - 1))
        tree = [_NO_MERGE] * (2 * width)

        def update(pos: int) -> None:
            rank = self._ranks.get(
                symbols[pos] << _SHIFT | symbols[next_pos[pos]], _NO_RANK
            )
            node, min_key = width + pos, rank << _SHIFT | pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        for pos in range(width - 1):
            update(pos)
        while tree[1] < _NO_MERGE:
            pos = tree[1] & _LOW_BITS_MASK
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = (
                int(self._merged[tree[1] >> _SHIFT]),
                _DELETED,
            )
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos, right_pos):
                update(changed_pos)
        return symbols

    def _merge_in_step(self, rows: np.ndarray) -> None:
        """Vectorized ``_merge_alone`` with one tree per row. Positions index the flattened array."""
        symbols, width = rows.ravel(), rows.shape[1]
        positions = np.arange(len(symbols))
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)

        def compute_leaf_keys(pos: np.ndarray) -> np.ndarray:
            ranks = self._pairs.get_indexer(
                symbols[pos] << _SHIFT | symbols[next_pos[pos]]
            )
            return np.where(ranks < 0, _NO_RANK, ranks) << _SHIFT | pos

        levels = [compute_leaf_keys(positions)]
        while len(levels[-1]) > len(rows):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        roots = levels[-1][levels[-1] < _NO_MERGE]
        while len(roots):
            pos = roots & _LOW_BITS_MASK
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = self._merged[roots >> _SHIFT], _DELETED
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            nodes = np.concatenate([prev_pos[pos], pos, right_pos])
            min_keys = compute_leaf_keys(nodes)
            for level in levels[:-1]:
                level[nodes] = min_keys
                nodes, min_keys = nodes >> 1, np.minimum(min_keys, level[nodes ^ 1])
            levels[-1][nodes] = min_keys
            roots = levels[-1][pos // width]
            roots = roots[roots < _NO_MERGE]
