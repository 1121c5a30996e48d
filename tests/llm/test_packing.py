"""Test that sequence packing emits every token exactly once and needs little padding."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.helpers import assert_rows_equal, create_df, collect_records
from tests.llm.corpus import (
    assert_pieces_contiguous,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from topictide.llm import packing
from topictide.llm.packing import assemble_sequences, pack_documents, place_pieces
from topictide.llm.packing_plan import (
    find_exact_fit_combinations,
    plan_patterns,
    round_repeat_counts,
    solve_repeat_counts,
)
from topictide.llm.plans import PACKING_TOKENIZER
from topictide.llm.tokenizer_files import resolve_tokenizer_path


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=24)
)
def test_plan_allocates_one_slot_per_piece(counts):
    slot_counts = Counter()
    for repeats, contents in plan_patterns(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(
            length * piece_count for length, piece_count in contents
        ) <= len(counts)
        for length, piece_count in contents:
            slot_counts[length] += repeats * piece_count
    assert [slot_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_least_squares_finds_optimal_packing_where_greedy_fails():
    histogram = np.bincount([4, 3, 3], minlength=11) * 1000
    assert plan_patterns(histogram) == [(1000, ((4, 1), (3, 2)))]


def test_least_squares_packs_most_pieces_of_wide_length_distribution():
    lengths = np.random.default_rng(0).lognormal(5, 0.9, 200_000).astype(int) % 512 + 1
    histogram = np.bincount(lengths)
    combinations = find_exact_fit_combinations(histogram)
    repeats = solve_repeat_counts(combinations, histogram)
    assert (combinations.sum(axis=1) == 512).all() and (repeats >= 0).all()
    assert sum(round_repeat_counts(combinations, repeats, histogram)[1]) < 0.15 * len(
        lengths
    )
    assert (
        512 * sum(pattern.repeats for pattern in plan_patterns(histogram))
        < 1.002 * lengths.sum()
    )


def test_packed_token_ids_match_reference_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(packing, "BYTES_AT_ONCE", 2_000)
    monkeypatch.setattr(packing, "REMEMBERED_BYTES", 20_000)
    rows = [
        *make_edge_case_rows(),
        *((seed, prose(seed, seed % 70)) for seed in range(300)),
    ]
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    window = 100
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows), "length", "offset"),
        path,
        1,
        window,
    )
    pieces = collect_records(packed_df)
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.update(
            (doc_id, start, len(ids), ids[start : start + window].tobytes())
            for start in range(0, len(ids), window)
        )
    assert (
        Counter(
            (row["doc_id"], row["start"], row["doc_tokens"], row["token_ids"])
            for row in pieces
        )
        == expected
    )
    assert_pieces_contiguous(pieces, window)

    sequences = {
        row["sequence_id"]: row["token_ids"]
        for row in collect_records(assemble_sequences(packed_df, 7, window))
    }
    for piece in pieces:
        assert (
            sequences[piece["sequence_id"]][4 * piece["offset"] :][
                : 4 * piece["length"]
            ]
            == piece["token_ids"]
        )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    rows = [(0, 0, 3, bytes(12)), (1, 0, 3, bytes(12)), (1, 3, 1, bytes(4))]
    packed_df = create_df(
        spark,
        rows,
        "sequence_id bigint, offset bigint, length bigint, token_ids binary",
    )
    result = collect_records(
        assemble_sequences(packed_df, pad_id=7, window=6).orderBy("sequence_id")
    )
    assert [np.frombuffer(row["token_ids"], "<u4").tolist() for row in result] == [
        [0, 0, 0, 7, 7, 7],
        [0, 0, 0, 0],
    ]
    assert [row["piece_lengths"] for row in result] == [[3], [3, 1]]


def test_placement_of_skewed_lengths_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).withColumn(
        "length", F.when(F.col("id") < 2000, 5).otherwise(F.col("id") % 64 + 1)
    )
    packed_df = place_pieces(pieces_df, 64)
    assert_pieces_contiguous(collect_records(packed_df), 64)
    assert_rows_equal(place_pieces(pieces_df.repartition(3), 64), packed_df)


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        place_pieces(create_df(spark, [(9,), (None,), (8,)], "length bigint"), 8)


def test_empty_table(spark):
    assert (
        collect_records(
            pack_documents(
                documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 1
            )
        )
        == []
    )
