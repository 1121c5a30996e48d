"""Distributed suffix sorting by the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006).

The input is a table of blocks, each an array of symbols with 0 as the string separator. Each recursion level

1. sorts the triples at all positions that are not multiples of 3 and names each by its rank,
2. ranks those sampled suffixes by recursing on the string of names, and
3. merges the remaining suffixes with them: any two suffixes reach sampled positions at a common offset of 0, 1 or 2.

Each of these is a global sort across all blocks. Keys are range-partitioned on sampled splitters, one task sorts each
range, and the ranks are joined back to their blocks. Keys are deduplicated within each block before the shuffle, so
even a string that makes up a third of the text does not become a hot key.

Suffixes are ordered by their first ``depth`` symbols and share a rank if those are equal. This is enough to find
repeats of that length, and it makes the recursion depth independent of the corpus size.
Ranks preserve order but are not contiguous. A suffix shorter than ``depth`` has rank 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topictide.llm.arrays import (
    compute_dense_ranks,
    argsort_rows,
    find_duplicate_offsets,
)
from topictide.llm.blocks import (
    BLOCK_SCHEMA,
    ResponseFn,
    make_block_row,
    pack,
    aggregate_and_join_back,
    unpack,
    unpack_blocks,
)
from topictide.llm.scratch import ScratchTable, collect_small

# Prefixes of up to this many symbols are no longer than a merge key, so they are sorted directly.
DIRECT_DEPTH = 7

# Together these cap the key sample, and therefore the splitters, at 64 MB. Larger inputs get larger ranges.
MAX_RANGES = 2**15
SAMPLES_PER_RANGE = 32

# Each range reserves this multiple of its expected number of ranks. The probability of overflow is below 1e-60.
RANK_HEADROOM = 8

# Keys use a columnar layout: one array per key component.
Keys = Sequence[np.ndarray]


def get_alignment_period(depth: int) -> int:
    """Return the period such that equal strings a multiple of it apart in a block have equal keys at every level."""
    return (
        1
        if depth <= DIRECT_DEPTH
        else 3 * get_alignment_period(_MergeOrder(depth).sample_depth)
    )


@dataclass(frozen=True)
class _PrefixOrder:
    """Orders suffixes by comparing their first ``depth`` symbols directly."""

    depth: int

    def keys(self, symbols: np.ndarray) -> Keys:
        """Return the sort key at every position. The key of a truncated prefix contains a 0."""
        return _shift_symbols(symbols, range(self.depth))

    def trim(self, keys: np.ndarray) -> np.ndarray:
        """Zero out key components that are never compared, so that they compress away when packed."""
        return keys

    def splitters(self, sample: np.ndarray) -> np.ndarray:
        return sample[
            :, np.argsort(self.ranks(sample))[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
        ]

    def ranges(self, keys: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        return _search_splitters(splitters, keys)

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        return compute_dense_ranks(keys)


@dataclass(frozen=True)
class _SampledTripleOrder(_PrefixOrder):
    """Orders the triples at positions 1, 4, 7, ... and then 2, 5, 8, ..., whose ranks form the next level's input."""

    depth: int = 3

    def keys(self, symbols: np.ndarray) -> Keys:
        columns = super().keys(np.pad(symbols, (0, 3 - len(symbols) % 3)))
        return [np.concatenate([column[1::3], column[2::3]]) for column in columns]


@dataclass(frozen=True)
class _MergeOrder(_PrefixOrder):
    """Orders all suffixes using the ranks of the sampled suffixes.

    A key consists of the residue plus 1, the first two symbols, the ranks at the next positions that are 1 and 2
    modulo 3, and the trailing symbols that those ranks may not cover. The first rank of a suffix of residue r is at
    the same offset as the second rank of a suffix of residue r + 1, so the two suffixes are compared on those ranks.
    """

    @property
    def sample_depth(self) -> int:
        return (self.depth - 2) // 3

    def keys(self, symbols: np.ndarray, sample_ranks: np.ndarray) -> Keys:
        mod1_ranks, mod2_ranks = np.split(
            np.stack([sample_ranks] * 3, axis=1).reshape(-1), 2
        )
        residues = np.tile(np.arange(1, 4, dtype=np.uint8), len(mod1_ranks) // 3)
        num_symbols = len(symbols)
        first, second, *tail = _shift_symbols(
            symbols, [0, 1, *range(3 * self.sample_depth, self.depth)]
        )
        return [
            residues[:num_symbols],
            first,
            second,
            mod1_ranks[1 : num_symbols + 1],
            mod2_ranks[:num_symbols],
            *tail,
        ]

    def trim(self, keys: np.ndarray) -> np.ndarray:
        residues, _, second_symbol, _, _, first_tail_symbol, *_ = keys
        first_tail_symbol *= residues != 1
        second_symbol *= residues != 2
        return keys

    def ranges(self, keys: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        bounds = [splitters[:, splitters[0] == residue + 1] for residue in range(3)]
        range_ids = np.empty(keys.shape[1], np.int64)
        for residue in range(3):
            indices = np.flatnonzero(keys[0] == residue + 1)
            next_residue = (residue + 1) % 3
            residue_keys = keys.take(indices, axis=1)
            second_rank_bounds = _get_first_rank_keys(bounds[residue - 1], residue - 1)
            first_rank_bounds = np.hstack(
                [
                    _get_first_rank_keys(bounds[residue], residue),
                    _get_second_rank_keys(bounds[next_residue], next_residue),
                ]
            )
            counts = _search_splitters(
                first_rank_bounds, _get_first_rank_keys(residue_keys, residue)
            ), _search_splitters(
                second_rank_bounds, _get_second_rank_keys(residue_keys, residue)
            )
            range_ids[indices] = np.add(*counts)
        return range_ids

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Merge the residue classes pairwise and rank each suffix by the number of smaller prefixes in all three."""
        residue_indices = [
            np.flatnonzero(keys[0] == residue + 1) for residue in range(3)
        ]
        residue_keys = [keys.take(indices, axis=1) for indices in residue_indices]
        merged_ranks = np.zeros(keys.shape[1], np.int32)
        for residue, next_residue in ((0, 1), (1, 2), (2, 0)):
            column_pairs = zip(
                _get_first_rank_keys(residue_keys[residue], residue),
                _get_second_rank_keys(residue_keys[next_residue], next_residue),
            )
            order, is_new_key = argsort_rows(list(map(np.concatenate, column_pairs)))
            is_current = order < len(residue_indices[residue])
            prefix_ranks = np.cumsum(is_new_key)
            has_prefix = np.zeros((2, len(order) + 1), np.int32)
            has_prefix[0][prefix_ranks * is_current] = has_prefix[1][
                prefix_ranks * ~is_current
            ] = 1
            has_prefix[:, 0] = 0
            smaller_in_current, smaller_in_next = np.cumsum(
                has_prefix, axis=1, dtype=np.int32
            ).take(prefix_ranks - 1, axis=1)
            smaller_counts = np.empty(len(order), np.int32)
            smaller_counts[order] = smaller_in_current + smaller_in_next * is_current
            merged_ranks[
                np.concatenate(
                    [residue_indices[residue], residue_indices[next_residue]]
                )
            ] += smaller_counts
        return merged_ranks


def _get_first_rank_keys(keys: np.ndarray, residue: int) -> Keys:
    """Select the merge key columns needed to compare suffixes on their first rank."""
    shift = (1 - residue) % 3
    return [*keys[1 : 1 + shift], keys[3], *keys[5 + shift :]]


def _get_second_rank_keys(keys: np.ndarray, residue: int) -> Keys:
    shift = 2 - residue
    return [*keys[1 : 1 + shift], keys[4], *keys[5 + shift :]]


def _shift_symbols(symbols: np.ndarray, shifts: Sequence[int]) -> Keys:
    padded = np.pad(symbols, (0, max(shifts)))
    return [padded[shift : shift + len(symbols)] for shift in shifts]


def _is_complete_key(keys: Keys) -> np.ndarray:
    return np.logical_and.reduce([column != 0 for column in keys])


@dataclass(frozen=True)
class SuffixSorter:
    """Sorts the suffixes of materialized blocks containing about ``length`` unsigned symbols in total.

    ``bytewise`` requires that no symbol exceeds 256. Each triple then packs into an integer that serves as its rank,
    which saves a sort.
    """

    blocks: DataFrame
    length: int
    keys_per_range: int = 2**20
    bytewise: bool = False

    def ranks(self, depth: int) -> ScratchTable:
        """Return the inverse suffix array: for each block, the rank of the suffix at each position."""
        return self._sort(depth, compare_adjacent=False)

    def repeats(self, depth: int) -> ScratchTable:
        """Flag the suffixes in each block that share ``depth`` symbols with a neighbour in the suffix array."""
        return self._sort(depth, compare_adjacent=True)

    def _sort(self, depth: int, compare_adjacent: bool) -> ScratchTable:
        final_step = self._flag_ties if compare_adjacent else self._rank
        if depth <= DIRECT_DEPTH:
            return final_step(self.blocks, _PrefixOrder(depth))
        merge_order = _MergeOrder(depth)
        with self._name_triples() as triple_ranks:
            sample_ranks_table = SuffixSorter(
                triple_ranks, 2 * self.length // 3 + 1, self.keys_per_range
            ).ranks(merge_order.sample_depth)
        with sample_ranks_table as sample_ranks:
            # Materialize the join so it runs once: the merge reads it twice, to sample splitters and to shuffle keys.
            joined_table = ScratchTable(
                self.blocks.join(sample_ranks.toDF("block", "sample_ranks"), "block")
            )
        with joined_table as ranked_blocks:
            return final_step(ranked_blocks, merge_order)

    def _name_triples(self) -> ScratchTable:
        def encode_triples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, (symbols,) in unpack_blocks(batches):
                first, second, third = triples = _SampledTripleOrder().keys(
                    symbols.astype(np.uint32)
                )
                yield make_block_row(
                    block_id,
                    data=pack(
                        ((first - 1 << 16 | second - 1 << 8) + third)
                        * _is_complete_key(triples)
                    ),
                )

        if self.bytewise:
            return ScratchTable(self.blocks.mapInArrow(encode_triples, BLOCK_SCHEMA))
        return self._rank(self.blocks, _SampledTripleOrder())

    @property
    def _range_length(self) -> int:
        return max(self.keys_per_range, self.length // MAX_RANGES + 1)

    def _rank(self, blocks: DataFrame, order: _PrefixOrder) -> ScratchTable:
        splitters = self._splitters(blocks, order)
        stride = RANK_HEADROOM * self._range_length
        dtype = np.promote_types(
            np.min_scalar_type((splitters.shape[1] + 1) * stride), np.uint32
        )

        def rank_range(range_id: int, keys: np.ndarray) -> np.ndarray:
            ranks = order.ranks(keys.T)
            if ranks.max(initial=0) >= stride:
                raise ValueError(
                    "a range has more keys than ranks; the blocks hold more symbols than was stated"
                )
            return ranks.astype(dtype) + (range_id * stride + 1)

        return _exchange_keys(blocks, order, splitters, rank_range, np.take)

    def _flag_ties(self, blocks: DataFrame, order: _PrefixOrder) -> ScratchTable:
        def compare_adjacent(range_id: int, keys: np.ndarray) -> np.ndarray:
            suffix_array, differs_from_previous = argsort_rows([order.ranks(keys.T)])
            is_tied = np.empty(len(keys), bool)
            is_tied[suffix_array] = ~(
                differs_from_previous & np.roll(differs_from_previous, -1)
            )
            return is_tied

        def propagate_ties(
            is_tied: np.ndarray, source_indices: np.ndarray
        ) -> np.ndarray:
            has_local_duplicates = (
                np.bincount(source_indices, minlength=len(source_indices)) > 1
            )
            return (is_tied | has_local_duplicates).take(source_indices)

        return _exchange_keys(
            blocks,
            order,
            self._splitters(blocks, order),
            compare_adjacent,
            propagate_ties,
        )

    def _splitters(self, blocks: DataFrame, order: _PrefixOrder) -> np.ndarray:
        """Sample boundary keys that partition all keys into ranges of roughly equal size."""
        sample_rate = min(1.0, SAMPLES_PER_RANGE / self._range_length)

        def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block_id, arrays in unpack_blocks(batches):
                rng, columns = np.random.default_rng(block_id), order.keys(*arrays)
                indices = rng.choice(
                    len(columns[0]), rng.binomial(len(columns[0]), sample_rate)
                )
                sampled = np.stack([column[indices] for column in columns])
                if _is_complete_key(sampled).any():
                    yield make_block_row(
                        block_id, data=pack(sampled.T[_is_complete_key(sampled)])
                    )

        sample_rows = (
            collect_small(blocks.mapInArrow(sample_keys, BLOCK_SCHEMA))
            if self.length > self._range_length
            else []
        )
        keys = [unpack(row.data)[0] for row in sample_rows]
        return order.splitters(np.concatenate(keys).T) if keys else np.zeros((0, 0))


def _exchange_keys(
    blocks: DataFrame,
    order: _PrefixOrder,
    splitters: np.ndarray,
    response_fn: ResponseFn,
    spread: Callable[..., np.ndarray],
) -> ScratchTable:
    """Shuffle each block's distinct keys to their ranges, apply ``response_fn`` and join the responses back.

    ``spread`` propagates each response to the duplicates of its key.
    """
    splitters_broadcast = blocks.sparkSession.sparkContext.broadcast(splitters)
    range_dtype = np.min_scalar_type(3 * splitters.shape[1] + 2)

    def build_requests(
        *arrays: np.ndarray,
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        columns = order.keys(*arrays)
        is_complete = _is_complete_key(columns)
        duplicate_offsets = find_duplicate_offsets(columns) * is_complete
        is_sent = is_complete & (duplicate_offsets == 0)
        keys = order.trim(np.stack([column[is_sent] for column in columns]))
        range_ids = (
            order.ranges(keys, splitters_broadcast.value)
            if splitters_broadcast.value.size
            else 0 * keys[0]
        ).astype(range_dtype)
        shuffle_order = _get_shuffle_order(is_sent, range_ids)
        return (
            [is_sent, duplicate_offsets, range_ids],
            range_ids[shuffle_order],
            keys.take(shuffle_order, axis=1).T,
        )

    def merge_responses(
        block_id: int, responses: np.ndarray, *state: np.ndarray
    ) -> pa.Table:
        is_sent, duplicate_offsets, range_ids = state
        values = np.zeros(len(is_sent), responses.dtype)
        ordered_responses = np.empty_like(responses)
        ordered_responses[_get_shuffle_order(is_sent, range_ids)] = responses
        values[is_sent] = ordered_responses
        return pa.table(
            make_block_row(
                block_id,
                data=pack(spread(values, np.arange(len(is_sent)) - duplicate_offsets)),
            )
        )

    return ScratchTable(
        aggregate_and_join_back(
            blocks, build_requests, response_fn, merge_responses, BLOCK_SCHEMA
        )
    )


def _get_shuffle_order(is_sent: np.ndarray, range_ids: np.ndarray) -> np.ndarray:
    """Return the indices that sort keys by range, then by residue, which makes zeroed key components adjacent."""
    residues = np.tile(np.arange(3, dtype=np.uint8), len(is_sent) // 3 + 1)[
        : len(is_sent)
    ]
    return np.argsort(3 * range_ids + residues[is_sent], kind="stable")


def _search_splitters(splitters: Keys, keys: Keys) -> np.ndarray:
    """Count the splitters less than or equal to each key. A 64-bit prefix resolves nearly all comparisons."""
    if not len(splitters[0]):
        return np.zeros(len(keys[0]), np.int64)
    prefixes = [np.zeros(len(side[0]), np.uint64) for side in (splitters, keys)]
    remaining_bits = 64
    for column_pair in zip(splitters, keys):
        bit_width = max(
            int(column.max(initial=0)) for column in column_pair
        ).bit_length()
        used_bits = min(bit_width, remaining_bits)
        for prefix, column in zip(prefixes, column_pair):
            prefix <<= used_bits
            prefix |= column >> bit_width - used_bits
        if not (remaining_bits := remaining_bits - used_bits):
            break
    bounds = np.sort(prefixes[0])
    counts = np.searchsorted(bounds, prefixes[1], side="right")
    tie_indices = np.flatnonzero(bounds.take(counts - 1) == prefixes[1])
    counts[tie_indices] = np.searchsorted(
        np.sort(_encode_sort_keys(splitters)),
        _encode_sort_keys([column[tie_indices] for column in keys]),
        side="right",
    )
    return counts


def _encode_sort_keys(keys: Keys) -> np.ndarray:
    """Encode keys as big-endian byte strings that preserve their sort order."""
    return np.stack(keys, axis=1).astype(">u8").reshape(-1).view(f"S{8 * len(keys)}")
