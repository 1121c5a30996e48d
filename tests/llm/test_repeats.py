"""Tests for suffix sorting and repeated-substring removal against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from tests.helpers import create_df, get_physical_plan, collect_records
from tests.llm.corpus import (
    assert_rows_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from topictide.llm import suffix_array
from topictide.llm.blocks import BLOCK_SCHEMA, pack, unpack
from topictide.llm.repeats import WorkSizes, remove_repeats
from topictide.llm.suffix_array import SuffixSorter

TINY_WORK_SIZES = WorkSizes(
    windows_per_stretch=150,
    text_per_anchor_block=3000,
    symbols_per_block=2000,
    keys_per_shard=500,
)


def assert_matches_brute_force(result: list[dict], min_length: int) -> None:
    texts = [(row["text"] or "").encode() for row in result]
    counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for row, text in zip(result, texts):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            removed_mask[i : i + min_length] |= counts[text[i : i + min_length]] > 1
        runs = [
            (removed, list(run))
            for removed, run in groupby(range(len(text)), removed_mask.__getitem__)
        ]
        kept_segments = [
            text[run[0] : run[-1] + 1] for removed, run in runs if not removed
        ]
        assert row["removed_spans"] == [
            {"start": run[0], "end": run[-1] + 1} for removed, run in runs if removed
        ]
        assert row["kept_bytes"] == b"".join(kept_segments)
        assert row["kept_text"] == "".join(
            segment.decode(errors="ignore") for segment in kept_segments
        )


@pytest.mark.parametrize("depth", [5, 9, 31])
def test_ranks_order_suffixes_across_blocks(spark, depth):
    rng = np.random.default_rng(depth)
    blocks = [
        rng.choice(3, size, p=[0.01, 0.89, 0.1]).astype(np.uint16)
        for size in (1, 600, 601, 602)
    ]
    blocks_df = create_df(
        spark,
        [(block_id, pack(block)) for block_id, block in enumerate(blocks)],
        BLOCK_SCHEMA,
    )
    with SuffixSorter(blocks_df, sum(map(len, blocks)), keys_per_range=100).ranks(
        depth
    ) as ranks_df:
        ranks = {row.block: unpack(row.data)[0] for row in ranks_df.collect()}

    pairs = set()
    for block_id, block in enumerate(blocks):
        for offset, rank in zip(range(len(block)), ranks[block_id], strict=True):
            prefix = tuple(block[offset : offset + depth])
            assert (rank > 0) == (len(prefix) == depth and 0 not in prefix)
            pairs |= {(prefix, rank)} if rank else set()
    prefixes, ordered_ranks = zip(*sorted(pairs))
    assert len(set(prefixes)) == len(pairs)
    assert list(ordered_ranks) == sorted(set(ordered_ranks))


def test_merge_joins_blocks_to_ranks_once(spark, monkeypatch):
    plans = []

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    for name in ("collect_small", "ScratchTable"):
        monkeypatch.setattr(
            suffix_array, name, with_plan_capture(getattr(suffix_array, name))
        )
    blocks_df = create_df(
        spark,
        [(block_id, pack(np.arange(1, 301, dtype=np.uint16))) for block_id in range(2)],
        BLOCK_SCHEMA,
    )
    with SuffixSorter(blocks_df, 600, keys_per_range=100).repeats(9) as repeats_df:
        assert [unpack(row.data)[0].sum() for row in repeats_df.collect()] == [292, 292]
    assert sum("Join" in plan for plan in plans) == 1


def test_removes_exactly_the_repeated_bytes_across_block_boundaries(spark):
    passage, base = prose(10, 80), prose(11, 400)
    texts = [
        f"{prose(seed, seed)}{passage}{prose(-seed, 50)}" for seed in range(20, 40)
    ]
    texts += [
        base,
        base,
        base[:700] + "#" + base[701:],
        base[:333] + "##" + base[333:],
        prose(12, 300),
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "xyz" * 300,
        "語" * 66,
        "é" + "ö" * 99 + "qä",
        "©" + "ö" * 99 + "qü",
    ]
    source = prose(13, 200, "ab cd ef gh")
    texts += [
        source[:300],
        source[:150],
        source[150:300],
        f"<{source[400:599]}>",
        f"[{source[400:599]}]",
    ]
    result = collect_records(
        remove_repeats(documents(spark, enumerate(texts)), sizes=TINY_WORK_SIZES)
    )
    assert len(result) == len(texts)
    assert_matches_brute_force(result, 200)


def test_exact_duplicates_are_suffix_sorted_only_where_they_overlap_other_texts(
    spark, monkeypatch
):
    symbol_counts = []
    original_repeats = SuffixSorter.repeats

    def record_symbol_counts(sorter, depth):
        symbol_counts.extend(
            np.count_nonzero(unpack(row.data)[0]) for row in sorter.blocks.collect()
        )
        return original_repeats(sorter, depth)

    monkeypatch.setattr(SuffixSorter, "repeats", record_symbol_counts)
    duplicate = prose(20, 600, "ab cd ef gh ij kl")
    rows = [
        (1, duplicate),
        (1, duplicate),
        (None, duplicate),
        (2, f"<{duplicate[1000:1300]}>"),
        (3, None),
        (3, None),
        (4, ""),
    ]
    result = collect_records(
        remove_repeats(with_conflicting_columns(documents(spark, rows)))
    )
    assert_rows_preserved(result, rows)
    assert_matches_brute_force(result, 200)
    assert 2 * 300 <= sum(symbol_counts) < len(duplicate) / 3


@pytest.mark.parametrize(
    "sizes", [TINY_WORK_SIZES, WorkSizes()], ids=["many blocks", "one block"]
)
def test_removes_all_text_from_a_fully_duplicated_corpus(spark, sizes):
    texts = [random.Random(seed).randbytes(200).hex() for seed in range(12)] * 3
    result = collect_records(
        remove_repeats(documents(spark, enumerate(texts)), 20, sizes)
    )
    assert [row["kept_text"] for row in result] == [""] * len(texts)


@pytest.mark.parametrize("length", [1, 13])
def test_custom_min_length_on_a_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab\x00", [9, 9, 1], k=rng.randrange(200)))
        for _ in range(40)
    ] + ["z"]
    assert_matches_brute_force(
        collect_records(
            remove_repeats(documents(spark, enumerate(texts)), length, TINY_WORK_SIZES)
        ),
        length,
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [*make_edge_case_rows(), (7, prose(1, 40_000)[1000:150_000])]
    result = collect_records(
        remove_repeats(
            with_conflicting_columns(
                documents(spark, rows), "removed_spans", "KEPT_TEXT"
            )
        )
    )
    assert_rows_preserved(result, rows)
    assert_matches_brute_force(result, 200)


def test_empty_table(spark):
    result_df = remove_repeats(documents(spark, []), 9)
    assert result_df.columns == [
        "doc_id",
        "text",
        "removed_spans",
        "kept_bytes",
        "kept_text",
    ]
    assert result_df.count() == 0
