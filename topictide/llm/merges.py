"""BPE merges within pre-tokens, in O(n log n) for n bytes.

Each active position holds the rank of the pair starting there. A segment tree over the positions tracks the minimum
(rank, position), so its root is the leftmost pair with the lowest rank. Merging that pair updates three leaves: its
left and right positions, and the previous active position. A token's id is its rank.
"""

from __future__ import annotations

import numpy as np

from topictide.llm.arrays import lengths_to_offsets

# Sentinel id for a position where no token starts, and sentinel rank for a pair that is not in the vocabulary.
NO_RANK = 2**31 - 1
POSITION_MASK = 2**32 - 1

# Pre-tokens of similar length are merged in vectorized batches of this many positions, if there are enough of them.
POSITIONS_PER_BATCH = 2**17
MIN_VECTORIZED_BATCH_SIZE = 16


class PairMerger:
    """Apply a BPE merge table: ``keys`` holds ``left << 32 | right`` in ascending order, ``ranks`` the merged ids."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray):
        self.keys = np.append(keys, NO_RANK << 32 | NO_RANK)
        self.ranks = np.append(ranks, NO_RANK)
        self.rank_by_key = dict(zip(keys.tolist(), ranks.tolist()))

    def merge(
        self, byte_ids: np.ndarray, offsets: np.ndarray, vocab_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each pre-token and return the resulting token ids and offsets.

        ``vocab_ids`` holds the id of each pre-token that is already in the vocabulary, and ``NO_RANK`` otherwise.
        """
        lengths = np.diff(offsets)
        ids = np.where(np.repeat(vocab_ids == NO_RANK, lengths), byte_ids, NO_RANK)
        ids[offsets[:-1][vocab_ids != NO_RANK]] = vocab_ids[vocab_ids != NO_RANK]
        heights = np.where(vocab_ids == NO_RANK, np.frexp(lengths)[1], 0)
        for height in np.unique(heights[heights > 0]).tolist():
            indices = np.flatnonzero(heights == height)
            columns = np.arange(1 << height)
            for batch in np.array_split(
                indices, (len(indices) << height) // POSITIONS_PER_BATCH + 1
            ):
                valid_mask = columns < lengths[batch, None]
                positions = (offsets[batch, None] + columns)[valid_mask]
                rows = np.full(valid_mask.shape, NO_RANK)
                rows[valid_mask] = ids[positions]
                if len(batch) >= MIN_VECTORIZED_BATCH_SIZE:
                    self._merge_in_step(rows.reshape(-1), height)
                else:
                    for row in rows:
                        row[:] = self._merge_alone(row.tolist())
                ids[positions] = rows[valid_mask]
        is_active = ids != NO_RANK
        return ids[is_active], lengths_to_offsets(is_active)[offsets]

    def _merge_in_step(self, ids: np.ndarray, height: int) -> None:
        """Merge a batch of rows of ``2 ** height`` positions in place, one tree per row. Rows must end in padding."""
        positions = np.arange(len(ids))
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)
        levels = [self._leaves(ids, positions, next_pos)]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        roots = levels[-1]
        while len(roots := roots[roots >> 32 != NO_RANK]):
            left = roots & POSITION_MASK
            right = next_pos[left]
            before, after = prev_pos[left], next_pos[right]
            ids[left], ids[right], next_pos[left], prev_pos[after] = (
                roots >> 32,
                NO_RANK,
                after,
                left,
            )
            nodes = np.concatenate([before, left, right])
            levels[0][nodes] = self._leaves(ids, nodes, next_pos[nodes])
            for child_level, parent_level in zip(levels, levels[1:]):
                min_values = np.minimum(child_level[nodes], child_level[nodes ^ 1])
                nodes >>= 1
                parent_level[nodes] = min_values
            roots = levels[-1][left >> height]

    def _leaves(
        self, ids: np.ndarray, positions: np.ndarray, next_pos: np.ndarray
    ) -> np.ndarray:
        ranks = np.full(len(positions), NO_RANK)
        active = np.flatnonzero(ids[positions] != NO_RANK)
        pair_keys = ids[positions[active]] << 32 | ids[next_pos[active]]
        key_indices = np.searchsorted(self.keys, pair_keys)
        ranks[active] = np.where(
            self.keys[key_indices] == pair_keys, self.ranks[key_indices], NO_RANK
        )
        return ranks << 32 | positions

    def _merge_alone(self, ids: list[int]) -> list[int]:
        """Merge a single row in pure Python, for batches too small to justify the NumPy overhead."""
        width, get_rank = len(ids), self.rank_by_key.get
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def compute_leaf(position: int) -> int:
            return (
                get_rank(ids[position] << 32 | ids[next_pos[position]], NO_RANK) << 32
                | position
            )

        tree = [0] * width + [compute_leaf(position) for position in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] >> 32 != NO_RANK:
            left = tree[1] & POSITION_MASK
            right = next_pos[left]
            after = next_pos[right]
            ids[left], ids[right], next_pos[left], prev_pos[after] = (
                tree[1] >> 32,
                NO_RANK,
                after,
                left,
            )
            for position in (prev_pos[left], left, right):
                node = width + position
                min_value = compute_leaf(position)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return ids
