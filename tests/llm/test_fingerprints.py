"""Test quartile digests and their distances against a pure-Python reference implementation."""

from __future__ import annotations

import math
import random
import zlib

from pyspark.sql import functions as F

from tests.helpers import create_df, collect_records
from tests.llm.corpus import (
    assert_rows_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from topictide.llm.fingerprints import (
    HASH_MULTIPLIERS,
    TRIPLET_OFFSETS,
    digest_distance,
    fingerprint,
    digest_similarity,
    with_fingerprint,
)


def compute_reference_digest(text: bytes) -> str:
    bucket_counts, padded = [0] * 128, bytes(4) + text
    for i in range(4, len(padded)):
        for salt, (near_offset, far_offset) in enumerate(TRIPLET_OFFSETS, 1):
            triplet_hash = (
                (
                    salt << 24
                    | padded[i - far_offset] << 16
                    | padded[i - near_offset] << 8
                    | padded[i]
                )
                * HASH_MULTIPLIERS[0]
                % 2**32
            )
            bucket_counts[
                (triplet_hash ^ triplet_hash >> 13) * HASH_MULTIPLIERS[1] % 2**32 >> 25
            ] += 1
    quartiles = [sorted(bucket_counts)[index] for index in (31, 63, 95)]
    body = int(
        "".join(
            str(sum(count > quartile for quartile in quartiles))
            for count in bucket_counts
        ),
        4,
    )
    ratios = "".join(
        f"{15 * quartile // max(quartiles[2], 1):x}" for quartile in quartiles[:2]
    )
    return f"{zlib.crc32(text) % 256:02x}{int(math.log(len(text) + 1, 1.4)):02x}{ratios}{body:064x}"


def compute_reference_distance(left: str, right: str) -> int:
    distance = int(left[:2] != right[:2])
    for field in (slice(2, 4), slice(4, 5), slice(5, 6)):
        diff = abs(int(left[field], 16) - int(right[field], 16))
        distance += diff if diff < 2 else 12 * (diff - 1)
    for shift in range(0, 256, 2):
        distance += (0, 1, 2, 6)[
            abs((int(left, 16) >> shift & 3) - (int(right, 16) >> shift & 3))
        ]
    return min(distance, 300)


def test_digests_match_reference_for_edge_case_rows(spark):
    result = collect_records(
        with_fingerprint(
            with_conflicting_columns(
                documents(spark, make_edge_case_rows()), "fingerprint"
            )
        )
    )
    assert_rows_preserved(result, make_edge_case_rows())
    for row in result:
        assert row["fingerprint"] == compute_reference_digest(
            (row["text"] or "").encode()
        )


def test_distances_match_reference_and_are_bounded(spark):
    rng = random.Random(0)
    digests = [
        compute_reference_digest(prose(seed % 5, rng.randrange(200)).encode())
        for seed in range(20)
    ] + ["f" * 70]
    pairs = [(left, right) for left in digests for right in digests]
    pairs_df = create_df(
        spark, [*pairs, (None, digests[0])], "one string, other string"
    )
    actual = [
        row[0]
        for row in pairs_df.select(
            digest_distance(F.col("one"), F.col("other"))
        ).collect()
    ]
    assert actual == [*(compute_reference_distance(*pair) for pair in pairs), None]
    assert {0, 300} < set(actual)


def test_similarity_decreases_as_replaced_suffix_grows(spark):
    text = prose(1, 3000)[:15_000]
    replacement = prose(2, 3000, "ab ec id of ug yp")
    edits = [
        (text, text[: len(text) - size] + replacement[:size])
        for size in (0, 300, 3000, 15_000)
    ]
    edits_df = create_df(spark, edits, "text string, edited string")
    digests_df = edits_df.select(
        fingerprint(F.col("text")).alias("one"),
        fingerprint(F.col("edited")).alias("other"),
    )
    identical, small_edit, large_edit, unrelated = (
        row[0]
        for row in digests_df.select(
            digest_similarity(digests_df.one, digests_df.other)
        ).collect()
    )
    assert 1 == identical > small_edit > large_edit > unrelated >= 0


def test_empty_table(spark):
    assert collect_records(with_fingerprint(documents(spark, []))) == []
