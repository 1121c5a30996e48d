"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# So many rows of a few columns stay in a processor's cache between two steps.
CACHED_ROWS = 2**15


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of some consecutive parts starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """The number of the part that each item belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each part of some whole numbers or flags, 0 for an empty part."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The first index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(([len(values) > 0], values[1:] != values[:-1]))
    )


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the ends of the runs of set flags."""
    edges = np.flatnonzero(np.diff(flags.astype(bool), prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_duplicate_offsets(columns: Sequence[np.ndarray]) -> np.ndarray:
    """For each row of some unsigned columns, how far back its first copy lies, or 0 if it stands for itself.

    Rows are matched by a hash and then compared, so a collision only leaves a few equal rows apart.
    """
    count = len(columns[0])
    parts = [
        slice(start, start + CACHED_ROWS) for start in range(0, count, CACHED_ROWS)
    ]
    entries = np.empty((count, 2), "<u4")
    rows, hashes = entries.T
    rows[:] = np.arange(count, dtype=np.uint32)
    for part in parts:
        mixed = np.zeros_like(rows[part])
        for column in columns:
            mixed ^= column[part].astype(np.uint32, copy=False)
            mixed *= 0x9E3779B1
            mixed ^= mixed >> 15
        hashes[part] = mixed
    entries.reshape(-1).view("<u8").sort()
    starts = find_run_starts(hashes)
    steps = np.empty(count, np.uint32)
    steps[rows] = rows - np.repeat(rows[starts], np.diff(starts, append=count))
    for part in parts:
        sources = np.arange(*part.indices(count)) - steps[part]
        for column in columns:
            steps[part] *= column[sources] == column[part]
    return steps


def argsort_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The lexicographic order of rows of whole numbers, and for each place in it whether a new value starts there.

    Each pass sorts by as many further bits as fit a word, and only the rows that are still tied take part.
    """
    count = len(columns[0])
    order = np.arange(count)
    fresh = np.zeros(count, bool)
    tied = slice(None)
    digits = [
        (column, int(column.max() - column.min()).bit_length())
        for column in columns[::-1]
        if count
    ]
    key = np.zeros(count, np.uint64)
    rows = slice(None)
    while digits and len(key):
        room = 64 - len(key).bit_length() - int(key[-1]).bit_length()
        while digits and room:
            column, bits = digits.pop()
            taken = min(bits, room)
            key <<= taken
            key |= (
                (column[rows] - column.min()) >> bits - taken & (1 << taken) - 1
            ).astype(np.uint64)
            room -= taken
            if taken < bits:
                digits.append((column, bits - taken))
        places, starts = _argsort_packed_words(key)
        order[tied], fresh[tied] = order[tied].take(places), starts
        tied = np.flatnonzero(~(fresh & np.roll(fresh, -1)))
        key = np.cumsum(fresh[tied], dtype=np.uint64)
        rows = order[tied]
    return order, fresh


def compute_dense_ranks(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Number rows of whole numbers from 0 in lexicographic order, equal rows alike."""
    order, fresh = argsort_rows(columns)
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(fresh) - 1
    return ranks


def _argsort_packed_words(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorting words in place, with their index in the spare bits, is several times faster than ``argsort``."""
    bits = len(words).bit_length()
    fresh = np.ones(len(words), bool)
    words <<= bits
    words |= np.arange(len(words), dtype=np.uint64)
    words.sort()
    order = (words & (1 << bits) - 1).view(np.int64)
    words >>= bits
    np.not_equal(words[1:], words[:-1], out=fresh[1:])
    return order, fresh


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of some strings or binary values, and the offsets of the values in them. A null has no bytes."""
    values = pc.fill_null(values.cast(pa.binary()), b"")
    offsets = np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    )
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The parts of an array of numbers as binary values, without copying them."""
    bounds = pa.array(offsets.astype(np.int64) * data.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, bounds.buffers()[1], pa.py_buffer(data)]
    )


def release_memory() -> None:
    """Give freed memory back to the system. A worker lives on after its task and would hold it beside the others."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_size(values: pa.Array, size: int) -> Iterator[slice]:
    """Cut strings or binary values into even runs of about ``size`` bytes at most, to bound a step's memory."""
    offsets = lengths_to_offsets(pc.fill_null(pc.binary_length(values), 0).to_numpy())
    total = int(offsets[-1]) + 1
    starts = find_run_starts(offsets[:-1] * (total // size + 1) // total).tolist() or [
        0
    ]
    yield from map(slice, starts, [*starts[1:], len(values)])
    release_memory()


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in runs whose column ``text`` holds about ``size`` bytes at most."""
    return (
        batch[part]
        for batch in batches
        if len(batch)
        for part in slice_by_size(batch["text"], size)
    )
