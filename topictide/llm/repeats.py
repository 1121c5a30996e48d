"""Exact substring deduplication across a corpus using a suffix array (Lee et al., 2022).

A window is a substring of ``length`` bytes within one document. Suffix sorting is expensive relative to the input
size, so provably unique text is filtered out first. Each window has an anchor (minimizer): among its substrings of
two thirds the window length, the one with the smallest hash. Equal windows have equal anchors, so a window is unique
if its anchor is selected at only one position in the corpus. The remaining text is packed into blocks, with identical
segments stored once per block. Those duplicate segments are removed in full. A second pass with longer anchors masks
unique text in the blocks, and the rest is suffix-sorted. Removal is based on the actual bytes, so a hash collision
only increases the amount of text to sort.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictide.llm.arrays import (
    get_bytes_and_offsets,
    find_run_starts,
    slice_text_batches,
    find_true_runs,
)
from topictide.llm.blocks import (
    BLOCK_SCHEMA,
    FinalizeFn,
    generate_block_ids,
    make_block_row,
    pack,
    aggregate_and_join_back,
    unpack_blocks,
)
from topictide.llm.rows import (
    KEY_COLUMN_NAMES,
    KEY_SCHEMA,
    join_results,
    select_keyed_texts,
    once,
    text_or_empty,
    with_struct_fields,
)
from topictide.llm.scratch import ScratchTable
from topictide.llm.suffix_array import SuffixSorter, get_alignment_period

SPAN_SCHEMA = f"{KEY_SCHEMA}, start bigint, end bigint"
SEGMENT_SCHEMA = (
    f"{KEY_SCHEMA}, start bigint, anchor bigint, anchor_at bigint, bytes binary"
)
REMOVAL_SCHEMA = "removed_spans array<struct<start: bigint, end: bigint>>, kept_bytes binary, kept_text string"

# Must be odd to be invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class WorkSizes:
    """Limits on how much data a task holds at a time. These do not affect results."""

    windows_per_stretch: int = 2**14
    text_per_anchor_block: int = 2**23
    symbols_per_block: int = 2**20
    keys_per_shard: int = 2**20


def remove_repeats(
    docs: DataFrame, length: int = 200, sizes: WorkSizes = WorkSizes()
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document. Matches never span documents. Adds:

    - ``removed_spans``: the maximal removed byte ranges, sorted, with exclusive ``end`` offsets;
    - ``kept_bytes``: the remaining bytes; and
    - ``kept_text``: the remaining bytes as text, dropping any characters split by a removal.

    Nothing is removed from null, empty or short texts. Duplicate rows count as repeats regardless of their IDs.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    spans = find_repeated_spans(select_keyed_texts(docs), length, sizes).rows
    spans_by_doc = spans.groupBy(*KEY_COLUMN_NAMES).agg(
        _collect_sorted_spans().alias("removed_spans")
    )
    return with_struct_fields(
        join_results(docs, spans_by_doc),
        once(F.arrow_udf(_remove_spans, REMOVAL_SCHEMA))(
            text_or_empty(), "removed_spans"
        ),
    )


def find_repeated_spans(
    texts: DataFrame, length: int, sizes: WorkSizes
) -> ScratchTable:
    """Return the byte span of each run of repeated windows in the keyed texts. Spans within a text may overlap."""
    with _find_candidate_spans(texts, length, sizes) as candidates:
        segments_table = _extract_segments(texts, candidates, length, sizes)
    with segments_table as segments:
        blocks_table = _build_symbol_blocks(
            segments, get_alignment_period(length), sizes
        )
    with blocks_table as blocks:
        total_symbols = _sum_column(blocks, "symbols")
        with _mask_unique_text(
            blocks.select("block", "data"), total_symbols, length, sizes
        ) as masked_blocks:
            flags_table = SuffixSorter(
                masked_blocks, total_symbols, sizes.keys_per_shard, bytewise=True
            ).repeats(length)
        with flags_table as flags:
            return _locate_spans_in_texts(
                flags.join(blocks.select("block", "directory"), "block"), length
            )


class _AnchorSelector:
    """Selects window anchors (minimizers) using a polynomial rolling hash.

    ``long`` anchors cover seven eighths of a window. They rule out more unique windows, at the cost of more anchors.
    """

    def __init__(self, length: int, sizes: WorkSizes, long: bool = False):
        self.length = length
        self.anchor_length = length - length // (8 if long else 3)
        self.choices = length - self.anchor_length + 1
        self.windows = sizes.windows_per_stretch
        max_length = self.windows + length
        self._powers = np.cumprod(np.full(max_length, HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(max_length, pow(HASH_BASE, -1, 2**64), np.uint64)
        )
        self._places = np.arange(max_length, dtype=np.uint64)
        self._place_bits = max_length.bit_length()

    def stretches(self, start: int, end: int) -> Iterator[slice]:
        """Split a byte span into overlapping segments so that each window is contained in exactly one."""
        for segment_start in range(start, end - self.length + 1, self.windows):
            yield slice(
                segment_start, min(segment_start + self.windows + self.length - 1, end)
            )

    def hashes(self, segment: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(segment) + 1, np.uint64)
        np.cumsum(segment * self._powers[1 : len(segment) + 1], out=prefix_sums[1:])
        shifted_hashes = (
            prefix_sums[self.anchor_length :] - prefix_sums[: -self.anchor_length]
        )
        return shifted_hashes * self._inverse_powers[: len(shifted_hashes)]

    def runs(self, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and length of each run of windows sharing an anchor position (the leftmost on ties)."""
        hashes = self.hashes(segment)
        minima = (
            hashes >> self._place_bits << self._place_bits | self._places[: len(hashes)]
        )
        width = 1
        while width < self.choices:
            step = min(width, self.choices - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        run_starts = find_run_starts(minima)
        return hashes[minima[run_starts] & ((1 << self._place_bits) - 1)], np.diff(
            run_starts, append=len(minima)
        )

    def block_runs(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply :meth:`runs` segment by segment to support any number of windows."""
        hashes, run_lengths = zip(
            *(self.runs(data[bounds]) for bounds in self.stretches(0, len(data)))
        )
        return np.concatenate(hashes), np.concatenate(run_lengths)

    def expected_runs(self, num_windows: int) -> int:
        """Estimate the number of runs. With random hashes, a run averages (choices + 1) / 2 windows."""
        return 2 * num_windows // (self.choices + 1)


def _match_anchors(
    blocks: DataFrame,
    num_shards: int,
    anchor_fn: Callable[..., tuple[np.ndarray, ...]],
    finalize_fn: FinalizeFn,
    schema: str,
) -> ScratchTable:
    """Find windows whose anchor is selected at more than one position across all blocks.

    ``anchor_fn(*arrays)`` returns a block's anchor hashes and run lengths, followed by any pass-through arrays.
    ``finalize_fn(block, flags, *arrays)`` converts the per-window flags and pass-through arrays to rows of ``schema``.
    """

    def emit_hashes(
        *arrays: np.ndarray,
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        hashes, *state = anchor_fn(*arrays)
        # Minimum hashes skew low, so rehash them to make their high bits distribute evenly across shards.
        unique_hashes, inverse = np.unique(
            hashes * np.uint64(HASH_BASE), return_inverse=True
        )
        return (
            [inverse, *state],
            (unique_hashes >> 32) * num_shards >> 32,
            unique_hashes,
        )

    def flag_duplicate_hashes(shard: int, hashes: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        return counts[inverse] > 1

    def flag_windows(
        block: int, in_other_blocks: np.ndarray, inverse: np.ndarray, *state: np.ndarray
    ) -> pa.Table:
        run_lengths, *arrays = state
        return finalize_fn(
            block,
            np.repeat(
                (in_other_blocks | (np.bincount(inverse) > 1))[inverse], run_lengths
            ),
            *arrays,
        )

    return ScratchTable(
        aggregate_and_join_back(
            blocks, emit_hashes, flag_duplicate_hashes, flag_windows, schema
        )
    )


def _find_candidate_spans(
    texts: DataFrame, length: int, sizes: WorkSizes
) -> ScratchTable:
    """Return the spans covered by windows whose anchor is selected at more than one position."""

    def build_anchor_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        selector = _AnchorSelector(length, sizes)
        for block, batch in zip(
            generate_block_ids(),
            slice_text_batches(batches, sizes.text_per_anchor_block),
        ):
            data, offsets = get_bytes_and_offsets(batch["text"])
            # Windows that cross document boundaries also get anchors. This is safe, as they can only add candidates.
            hashes, run_lengths = selector.block_runs(data)
            packed = pack(
                hashes,
                run_lengths,
                offsets,
                *(batch[name].to_numpy() for name in KEY_COLUMN_NAMES),
            )
            yield make_block_row(block, data=packed).append_column(
                "anchors", [len(hashes)]
            )

    def flags_to_spans(
        block: int, flags: np.ndarray, offsets: np.ndarray, *key: np.ndarray
    ) -> pa.Table:
        flags[offsets[1:-1, None] - np.arange(1, length)] = False
        separated_flags = np.insert(flags, offsets[1:-1], False)
        doc_indices = np.arange(len(offsets) - 1)
        return _build_span_rows(
            separated_flags,
            offsets[:-1] + doc_indices,
            np.zeros_like(doc_indices),
            key,
            length,
        )

    eligible_texts = texts.filter(F.octet_length("text") >= length)
    with ScratchTable(
        eligible_texts.mapInArrow(
            build_anchor_blocks, f"{BLOCK_SCHEMA}, anchors bigint"
        )
    ) as blocks:
        num_shards = _sum_column(blocks, "anchors") // sizes.keys_per_shard + 1
        return _match_anchors(
            blocks.drop("anchors"),
            num_shards,
            lambda *arrays: arrays,
            flags_to_spans,
            SPAN_SCHEMA,
        )


def _extract_segments(
    texts: DataFrame, candidates: DataFrame, length: int, sizes: WorkSizes
) -> ScratchTable:
    """Extract candidate spans as byte segments of bounded size, each with its minimum anchor."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        selector = _AnchorSelector(length, sizes)
        for batch in slice_text_batches(batches, sizes.text_per_anchor_block):
            (data, offsets), records = get_bytes_and_offsets(batch["text"]), []
            for row, offset in zip(batch.drop_columns("text").to_pylist(), offsets):
                for bounds in (
                    bounds
                    for span in row.pop("spans")
                    for bounds in selector.stretches(**span)
                ):
                    segment = data[offset:][bounds]
                    hashes = selector.hashes(segment)
                    anchor_offset = int(hashes.argmin())
                    anchor = {
                        "anchor": int(hashes[anchor_offset]) >> 1,
                        "anchor_at": anchor_offset,
                    }
                    records.append(
                        {
                            **row,
                            "start": bounds.start,
                            **anchor,
                            "bytes": segment.tobytes(),
                        }
                    )
            yield pa.RecordBatch.from_pylist(records)

    spans_by_doc = candidates.groupBy(*KEY_COLUMN_NAMES).agg(
        _collect_sorted_spans().alias("spans")
    )
    return ScratchTable(
        texts.join(spans_by_doc, list(KEY_COLUMN_NAMES)).mapInArrow(
            extract_batches, SEGMENT_SCHEMA
        )
    )


def _build_symbol_blocks(
    segments: DataFrame, alignment: int, sizes: WorkSizes
) -> ScratchTable:
    """Pack segments into symbol blocks, with a directory that maps each segment back to its source.

    Segments with the same minimum anchor mostly contain the same text. They are stored adjacently, with the anchor at
    a multiple of ``alignment``, so a block shuffles their shared keys only once. Identical segments share an offset.
    """

    def generate_layouts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict[bytes, int], list[tuple], int]]:
        block_offsets, directory, size = {}, [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            segment = row["bytes"]
            if segment not in block_offsets:
                block_offsets[segment] = (
                    size + 1 + (-size - 1 - row["anchor_at"]) % alignment
                )
                size = block_offsets[segment] + len(segment)
            directory.append(
                (
                    block_offsets[segment],
                    len(segment),
                    row["start"],
                    *(row[name] for name in KEY_COLUMN_NAMES),
                )
            )
            if size + 8 * len(directory) >= sizes.symbols_per_block:
                yield block_offsets, directory, size
                block_offsets, directory, size = {}, [], 0
        if directory:
            yield block_offsets, directory, size

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, (block_offsets, directory, size) in zip(
            generate_block_ids(), generate_layouts(batches)
        ):
            symbols = np.zeros(size, np.uint16)
            for segment, offset in block_offsets.items():
                symbols[offset : offset + len(segment)] = np.frombuffer(
                    segment, np.uint8
                ) + np.uint16(1)
            row = make_block_row(
                block,
                data=pack(symbols),
                directory=pack(np.array(sorted(directory), np.int64)),
            )
            yield row.append_column("symbols", [size])

    sort_columns = ("anchor", *KEY_COLUMN_NAMES, "start")
    sorted_segments = segments.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return ScratchTable(
        sorted_segments.mapInArrow(
            build_blocks, f"{BLOCK_SCHEMA}, directory binary, symbols bigint"
        )
    )


def _mask_unique_text(
    blocks: DataFrame, total_symbols: int, length: int, sizes: WorkSizes
) -> ScratchTable:
    """Replace symbols with separators unless they are covered by a window whose anchor repeats in the blocks.

    Identical segments already share an offset, so their windows are unique unless they also occur in other text. Most
    windows that extend past a repeat are unique too. The sort would flag none of these, and it shuffles no keys for
    separators.
    """
    selector = _AnchorSelector(length, sizes, long=True)

    def mask_block(block: int, flags: np.ndarray, symbols: np.ndarray) -> pa.Table:
        masked_symbols = np.zeros_like(symbols)
        for start, end in zip(*find_true_runs(flags)):
            span = slice(start, end + length - 1)
            masked_symbols[span] = symbols[span]
        return pa.table(make_block_row(block, data=pack(masked_symbols)))

    num_shards = selector.expected_runs(total_symbols) // sizes.keys_per_shard + 1
    return _match_anchors(
        blocks,
        num_shards,
        lambda symbols: (*selector.block_runs(symbols), symbols),
        mask_block,
        BLOCK_SCHEMA,
    )


def _locate_spans_in_texts(flagged_blocks: DataFrame, length: int) -> ScratchTable:
    def locate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (flags, directory) in unpack_blocks(batches):
            block_offsets, _, text_offsets, *key = directory.T
            yield from _build_span_rows(
                flags, block_offsets, text_offsets, key, length
            ).to_batches()
            _, inverse, counts = np.unique(
                block_offsets, return_inverse=True, return_counts=True
            )
            _, lengths, text_offsets, *key = directory[counts[inverse] > 1].T
            yield pa.record_batch(
                [*key, text_offsets, text_offsets + lengths],
                [*KEY_COLUMN_NAMES, "start", "end"],
            )

    return ScratchTable(flagged_blocks.mapInArrow(locate_spans, SPAN_SCHEMA))


def _build_span_rows(
    flags: np.ndarray,
    block_offsets: np.ndarray,
    text_offsets: np.ndarray,
    key: list,
    length: int,
) -> pa.Table:
    """Convert runs of flagged windows to spans, mapping ``block_offsets`` in ``flags`` to source ``text_offsets``."""
    run_starts, run_ends = find_true_runs(flags)
    segment_ids = np.searchsorted(block_offsets, run_starts, side="right") - 1
    shift = text_offsets[segment_ids] - block_offsets[segment_ids]
    columns = [
        *(column[segment_ids] for column in key),
        run_starts + shift,
        run_ends + shift + length - 1,
    ]
    return pa.table(columns, [*KEY_COLUMN_NAMES, "start", "end"])


def _collect_sorted_spans() -> Column:
    return F.sort_array(F.collect_set(F.struct("start", "end")))


def _sum_column(df: DataFrame, column_name: str) -> int:
    return df.agg(F.sum(column_name)).first()[0] or 0


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    removed_spans, kept_bytes, kept_texts = [], [], []
    for text, spans in zip(texts.cast(pa.binary()), span_lists.to_pylist()):
        data, merged_spans = text.as_py(), []
        for span in spans or ():
            if merged_spans and span["start"] <= merged_spans[-1]["end"]:
                merged_spans[-1]["end"] = max(merged_spans[-1]["end"], span["end"])
            else:
                merged_spans.append(span)
        boundaries = [
            0,
            *(
                offset
                for merged_span in merged_spans
                for offset in merged_span.values()
            ),
            len(data),
        ]
        parts = [
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        removed_spans.append(merged_spans)
        kept_bytes.append(b"".join(parts))
        kept_texts.append(
            "".join(part.decode(errors="ignore") for part in parts)
            if merged_spans
            else data
        )
    columns = [
        pa.array(removed_spans, span_lists.type),
        pa.array(kept_bytes, pa.binary()),
        pa.array(kept_texts, pa.string()),
    ]
    return pa.StructArray.from_arrays(
        columns, ["removed_spans", "kept_bytes", "kept_text"]
    )
