"""Fuzzy document fingerprints based on the TLSH quartile digest of Oliver, Cheng and Chen (2013).

Each byte forms six triplets with the four preceding bytes. These are hashed into 128 buckets, and the digest records
the quartile of each bucket's count. An edit changes few buckets significantly, so similar texts have similar digests.

A digest is 70 hex digits: a checksum (2), the log-scaled length (2), the quartile ratios Q1/Q3 and Q2/Q3 (1 each),
and two bits per bucket (64). Digests are not compatible with those produced by other tools.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictide.llm.rows import once, text_or_empty

BUCKET_BITS = 7
NUM_BUCKETS = 1 << BUCKET_BITS
HEADER_DIGITS = 6

# Lookback offsets from the current byte to the other two bytes of each triplet.
TRIPLET_OFFSETS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
MAX_LOOKBACK = 4

# The two multipliers of the 32-bit finaliser of MurmurHash3.
HASH_MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35)

LENGTH_LOG_BASE = 1.4
BYTES_AT_ONCE = 2**14

# Penalty per unit of length or quartile-ratio difference beyond the first, and the distance of unrelated texts.
HEADER_PENALTY = 12
MAX_DIGEST_DISTANCE = 300


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint``, computed from the text alone so identical texts share it. Null is treated as empty."""
    return docs.withColumn("fingerprint", fingerprint(text_or_empty()))


def fingerprint(text: Column) -> Column:
    """Compute the digest of a text of any length, including empty text."""
    return once(F.arrow_udf(_compute_digests, "string"))(text)


def digest_distance(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 (identical) to at most 300, or null if either is null.

    Each bucket contributes its quartile difference (0, 1 or 2), or 6 if its quartiles are at opposite extremes.
    """

    def parse_field(start: int, num_digits: int) -> list[Column]:
        return [
            F.conv(F.substring(digest, start + 1, num_digits), 16, 10).cast("bigint")
            for digest in (left, right)
        ]

    def compute_field_diff(start: int, num_digits: int) -> Column:
        left_value, right_value = parse_field(start, num_digits)
        return F.abs(left_value - right_value)

    distance = F.when(compute_field_diff(0, 2) == 0, 0).otherwise(1)
    for diff in (
        compute_field_diff(2, 2),
        compute_field_diff(4, 1),
        compute_field_diff(5, 1),
    ):
        distance += F.greatest(diff, (diff - 1) * HEADER_PENALTY)
    for start in range(HEADER_DIGITS, HEADER_DIGITS + NUM_BUCKETS // 2, 8):
        distance += _sum_bucket_distances(*parse_field(start, 8))
    return F.when(
        left.isNotNull() & right.isNotNull(),
        F.least(distance, F.lit(MAX_DIGEST_DISTANCE)),
    )


def digest_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two digests, from 0 (unrelated) to 1 (identical)."""
    return 1 - digest_distance(left, right) / MAX_DIGEST_DISTANCE


def _sum_bucket_distances(left: Column, right: Column) -> Column:
    """Sum the distances of 16 packed two-bit codes. When both bits differ, the codes are 1 and 2, or 0 and 3."""
    diff_bits = left.bitwiseXOR(right)
    low = diff_bits.bitwiseAND(0x55555555)
    high = F.shiftright(diff_bits, 1).bitwiseAND(0x55555555)
    both = low.bitwiseAND(high)
    extremes = F.bitwise_not(left.bitwiseXOR(F.shiftright(left, 1)))
    return (
        F.bit_count(low)
        + 2 * (F.bit_count(high) - F.bit_count(both))
        + 5 * F.bit_count(both.bitwiseAND(extremes))
    )


def _compute_digests(texts: pa.Array) -> pa.Array:
    return pa.array(
        (_compute_digest(text.as_py() or b"") for text in texts.cast(pa.binary())),
        pa.string(),
    )


def _compute_digest(text: bytes) -> str:
    counts = _compute_bucket_counts(text)
    quartiles = np.sort(counts)[NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    q1, q2, q3 = quartiles.tolist()
    body = np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)
    log_length = int(math.log(len(text) + 1, LENGTH_LOG_BASE))
    ratios = 15 * q1 // max(q3, 1) << 4 | 15 * q2 // max(q3, 1)
    return bytes([zlib.crc32(text) & 0xFF, log_length, ratios, *body.tolist()]).hex()


def _compute_bucket_counts(text: bytes) -> np.ndarray:
    """Count triplets per hash bucket. The text is left-padded with zeros so that its first bytes form triplets too."""
    padded = np.frombuffer(bytes(MAX_LOOKBACK) + text, np.uint8)
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for start in range(0, len(text), BYTES_AT_ONCE):
        chunk = padded[start : start + BYTES_AT_ONCE + MAX_LOOKBACK].astype(np.uint32)
        second_bytes = chunk << 8
        third_bytes = chunk << 16
        hashes = (
            np.arange(1, len(TRIPLET_OFFSETS) + 1, dtype=np.uint32)[:, None] << 24
            | chunk[MAX_LOOKBACK:]
        )
        for row, (near_lag, far_lag) in zip(hashes, TRIPLET_OFFSETS):
            row |= (
                second_bytes[MAX_LOOKBACK - near_lag : -near_lag]
                | third_bytes[MAX_LOOKBACK - far_lag : -far_lag]
            )
        hashes *= HASH_MULTIPLIERS[0]
        hashes ^= hashes >> 13
        hashes *= HASH_MULTIPLIERS[1]
        counts += np.bincount(
            hashes.reshape(-1) >> 32 - BUCKET_BITS, minlength=NUM_BUCKETS
        )
    return counts
