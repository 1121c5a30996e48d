"""Vectorised variational inference for LDA on one Arrow batch of posts.

A post's variational Dirichlet parameters (``gamma``) are initialised to 1. Each iteration computes the topic
responsibilities of every known token in proportion to ``theta * beta``, where ``theta`` is exp(digamma(gamma)) and
``beta`` is exp(E[log P(term | topic)]), rescaled per term. It then sets ``gamma`` to 1/k plus the expected topic
counts. A post converges when the mean absolute change in ``gamma`` is at most ``TOLERANCE``. Arrays are topic-major.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.polynomial import Chebyshev, Polynomial

TOLERANCE = 1e-3

# Maximum gamma values (topics x posts) per block, chosen so that its arrays fit in a core's CPU cache.
BLOCK_STRENGTHS = 8_000

# Unconverged posts are re-bucketed in stages of (buckets per doubling of post length, minimum active gamma values).
# When a block drops below the minimum, its remaining posts are deferred to the next stage.
BLOCK_STAGES = ((4, 1_500), (2, 500), (1, 150))

SCORE_TYPE = "struct<mix: array<double>, known_tokens: bigint, log_likelihood: double>"


class BagsOfWords(NamedTuple):
    """Sparse term counts for the posts in a batch that are scored by one model.

    ``rows`` indexes the posts with in-vocabulary tokens and ``sizes`` holds their distinct term counts. ``counts`` and
    ``terms`` have one entry per (post, term) pair. ``terms`` indexes into ``term_ids``, the batch's distinct terms.
    """

    rows: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray
    terms: np.ndarray
    term_ids: np.ndarray


class InferenceResult(NamedTuple):
    """Topic mixture per post, plus log likelihood and expected topic counts (``shares``) per (post, term) entry."""

    mixes: np.ndarray
    log_likelihoods: np.ndarray
    shares: np.ndarray


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute the digamma function for positive inputs."""
    return np.log(x + 8) - _digamma_correction(x)


def build_bags_of_words(rows: np.ndarray, term_ids: np.ndarray) -> BagsOfWords:
    """Count tokens by row index and term ID. Sorting makes a post's result independent of word order."""
    keys, counts = np.unique(
        (rows.astype(np.int64) << 32) | term_ids, return_counts=True
    )
    sizes = np.bincount(keys >> 32)
    encoded = pa.array(keys & 0xFFFFFFFF).dictionary_encode()
    nonempty = np.flatnonzero(sizes)
    return BagsOfWords(
        nonempty,
        sizes[nonempty],
        counts.astype(np.float64),
        encoded.indices.to_numpy(),
        encoded.dictionary.to_numpy(),
    )


def infer_topic_mixtures(
    bags: BagsOfWords, weights: np.ndarray, totals: np.ndarray, in_blocks: bool = False
) -> InferenceResult:
    """Infer topic mixtures from the batch's term ``weights`` and the per-topic ``totals`` over the full vocabulary.

    ``in_blocks`` runs the same updates much faster, but a post's floating-point rounding then depends on other posts.
    """
    log_beta = digamma(weights) - digamma(totals)[:, None]
    # Subtract each term's maximum so its values cannot all underflow. Responsibilities are unaffected.
    term_beta = np.exp(log_beta - log_beta.max(axis=0))
    initial_gamma = (
        _iterate_in_blocks(bags, term_beta)
        if in_blocks
        else np.ones((len(weights), len(bags.sizes)))
    )
    beta = term_beta.take(bags.terms, axis=1)
    gamma, theta = _iterate_until_converged(
        beta, bags.counts, bags.sizes, initial_gamma
    )
    mixtures = gamma / gamma.sum(axis=0)
    term_probs = np.einsum(
        "tc,tc->c",
        (mixtures / totals[:, None]).repeat(bags.sizes, 1),
        weights.take(bags.terms, 1),
    )
    expected_counts = beta * theta.repeat(bags.sizes, axis=1)
    expected_counts *= bags.counts / expected_counts.sum(axis=0)
    return InferenceResult(mixtures, bags.counts * np.log(term_probs), expected_counts)


def score_batch(
    topic_counts: np.ndarray,
    model_inputs: Iterable[tuple[BagsOfWords, np.ndarray, np.ndarray]],
) -> pa.StructArray:
    """Return a ``SCORE_TYPE`` struct per row, given each model's arguments to :func:`infer_topic_mixtures`."""
    offsets = np.concatenate([[0], np.cumsum(topic_counts)]).astype(np.int32)
    values = np.zeros(offsets[-1])
    known_tokens = np.zeros(len(topic_counts))
    log_likelihood = np.zeros(len(topic_counts))
    for bags, weights, totals in model_inputs:
        result = infer_topic_mixtures(bags, weights, totals)
        values[offsets[bags.rows] + np.arange(len(totals))[:, None]] = result.mixes
        known_tokens[bags.rows] = _sum_per_post(bags.counts, bags.sizes)
        log_likelihood[bags.rows] = _sum_per_post(result.log_likelihoods, bags.sizes)
    columns = [
        pa.ListArray.from_arrays(offsets, values),
        pa.array(known_tokens.astype(np.int64)),
        pa.array(log_likelihood),
    ]
    return pa.StructArray.from_arrays(
        columns, ["mix", "known_tokens", "log_likelihood"]
    )


def compute_term_stats(
    bags: BagsOfWords, weights: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the total log likelihood (row 0) and expected topic counts (remaining rows) of each term in the batch."""
    result = infer_topic_mixtures(bags, weights, totals, in_blocks=True)
    return np.stack(
        [
            np.bincount(bags.terms, values)
            for values in (result.log_likelihoods, *result.shares)
        ]
    )


def term_stats_to_batch(
    version: int, term_ids: np.ndarray, stats: np.ndarray
) -> pa.RecordBatch:
    """Convert a model's term statistics to a record batch with one row per term."""
    columns = [
        np.full(len(term_ids), version),
        term_ids.astype(np.int32),
        stats[0],
        matrix_to_lists(stats[1:]),
    ]
    return pa.record_batch(
        columns, ["model_version", "term_id", "log_likelihood", "shares"]
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per column."""
    return pa.ListArray.from_arrays(
        np.arange(matrix.shape[1] + 1) * len(matrix), matrix.T.ravel()
    )


def _bucket_by_length(
    sizes: np.ndarray, topic_count: int, buckets_per_doubling: int, min_posts: int
) -> Iterator[np.ndarray]:
    """Yield index blocks of posts with a similar number of terms, skipping buckets smaller than ``min_posts``."""
    buckets = np.ceil(buckets_per_doubling * np.log2(sizes)).astype(np.uint8)
    for bucket in np.flatnonzero(np.bincount(buckets) >= min_posts):
        indices = np.flatnonzero(buckets == bucket)
        yield from np.array_split(
            indices,
            -(-len(indices) // max(BLOCK_STRENGTHS // topic_count, 2 * min_posts)),
        )


def _iterate_in_blocks(bags: BagsOfWords, term_beta: np.ndarray) -> np.ndarray:
    """Return a warm-start gamma for :func:`_iterate_until_converged`. Most posts need only one more iteration."""
    topic_count = len(term_beta)
    offsets = np.cumsum(bags.sizes) - bags.sizes
    gamma = np.ones((topic_count, len(bags.sizes)))
    active = np.ones(len(bags.sizes), bool)
    for buckets_per_doubling, min_gamma_values in BLOCK_STAGES:
        active_idx = np.flatnonzero(active)
        min_posts = -(-min_gamma_values // topic_count)
        for block_idx in _bucket_by_length(
            bags.sizes[active_idx], topic_count, buckets_per_doubling, min_posts
        ):
            post_idx = active_idx[block_idx]
            sizes = bags.sizes[post_idx]
            positions = np.arange(sizes.max())[:, None]
            entry_idx = offsets[post_idx] + np.minimum(positions, sizes - 1)
            beta = term_beta.take(bags.terms[entry_idx], axis=1)
            counts = bags.counts[entry_idx] * (positions < sizes)
            gamma[:, post_idx], active[post_idx] = _iterate_block(
                beta, counts, gamma.take(post_idx, 1), min_posts
            )
    return gamma


def _iterate_block(
    beta: np.ndarray, counts: np.ndarray, gamma: np.ndarray, min_posts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until fewer than ``min_posts`` are unconverged. Return the warm-start gamma and a mask of those posts.

    ``beta`` is dense (topics x entries x posts) and ``counts`` is zero-padded, so each iteration is two contractions.
    """
    topic_count, num_active = gamma.shape
    warm_start = np.empty_like(gamma)
    post_idx = np.arange(num_active)
    active = np.ones(num_active, bool)
    while num_active >= min_posts:
        if num_active <= 0.6 * len(post_idx):
            active_idx = np.flatnonzero(active)
            beta = beta.take(active_idx, 2)
            counts = counts.take(active_idx, 1)
            gamma = gamma.take(active_idx, 1)
            post_idx = post_idx[active_idx]
            active = active[active_idx]
        theta = _exp_digamma(gamma)
        norms = np.einsum("tcp,tp->cp", beta, theta)
        prev_gamma = gamma
        gamma = np.einsum("tcp,cp->tp", beta, np.divide(counts, norms, out=norms))
        gamma *= theta
        gamma += 1 / topic_count
        delta = np.add.reduce(
            np.abs(np.subtract(gamma, prev_gamma, out=theta), out=theta)
        )
        (converged,) = (active > (delta > TOLERANCE * topic_count)).nonzero()
        if len(converged):
            warm_start[:, post_idx[converged]], active[converged], num_active = (
                prev_gamma.take(converged, 1),
                False,
                num_active - len(converged),
            )
    unconverged = np.zeros(warm_start.shape[1], bool)
    warm_start[:, post_idx[active]], unconverged[post_idx] = gamma[:, active], active
    return warm_start, unconverged


def _iterate_until_converged(
    beta: np.ndarray, counts: np.ndarray, sizes: np.ndarray, gamma: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each post's converged gamma and the theta used to compute responsibilities in its last iteration."""
    topic_count = len(beta)
    final_gamma, final_theta = np.ones((2, topic_count, len(sizes)))
    post_idx = np.arange(len(sizes))
    active = np.ones(len(sizes), bool)
    while len(post_idx):
        theta = _exp_digamma(gamma)
        entries = theta.repeat(sizes, axis=1)
        np.multiply(beta, counts / np.einsum("tc,tc->c", entries, beta), out=entries)
        prev_gamma = gamma
        gamma = 1 / topic_count + theta * _sum_per_post(entries, sizes)
        above_tolerance = (
            np.abs(gamma - prev_gamma).sum(axis=0) / topic_count > TOLERANCE
        )
        converged = np.flatnonzero(active & ~above_tolerance)
        final_gamma[:, post_idx[converged]], final_theta[:, post_idx[converged]] = (
            gamma.take(converged, 1),
            theta.take(converged, 1),
        )
        active[converged] = False
        # Dropping converged posts copies every array, so compact only when enough of them have converged.
        if np.count_nonzero(active) <= 0.6 * len(post_idx):
            active_entries = np.flatnonzero(active.repeat(sizes))
            beta = beta.take(active_entries, axis=1)
            counts = counts[active_entries]
            sizes = sizes[active]
            gamma = gamma.compress(active, axis=1)
            post_idx = post_idx[active]
            active = active[active]
    return final_gamma, final_theta


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) with four recurrence steps and a polynomial approximation.

    This dominates the cost of an iteration, so intermediate arrays are updated in place.
    """
    shifted = x + 1.5
    correction = shifted * shifted
    correction -= 1.25
    denominator = x + 3
    denominator *= x
    denominator *= correction + 1
    correction *= shifted
    correction /= denominator
    correction *= -4.0
    result = np.exp(correction, out=correction)
    shifted += 2
    result *= shifted
    shifted *= shifted
    inverse_square = np.divide(1.0, shifted, out=shifted)
    leading_coefficient, *coefficients, constant_term = _exp_digamma_coefficients()
    series = np.multiply(inverse_square, leading_coefficient, out=denominator)
    for coefficient in coefficients:
        series += coefficient
        series *= inverse_square
    series += constant_term
    result *= series
    return result


@cache
def _exp_digamma_coefficients() -> list[np.ndarray]:
    """Fit exp(digamma(y + 1/2)) / y for y >= 3.5 as a polynomial in 1 / y**2, highest-degree coefficient first."""
    interpolant = Chebyshev.interpolate(
        lambda u: np.exp(digamma(u**-0.5 + 0.5)) * u**0.5, 7, [0, 3.5**-2]
    )
    return [
        np.array(coefficient)
        for coefficient in interpolant.convert(kind=Polynomial).coef[::-1]
    ]


def _digamma_correction(x: np.ndarray) -> np.ndarray:
    """Compute log(x + 8) - digamma(x) using eight recurrence steps, combined in pairs, and the asymptotic series."""
    product, inverse = x * (x + 7), 1 / (x + 8)
    inverse_square = inverse * inverse
    series = inverse_square / 12
    for coefficient in (-691 / 32760, 1 / 132, -1 / 240, 1 / 252, -1 / 120, 1 / 12):
        series += coefficient
        series *= inverse_square
    return (
        series
        + 0.5 * inverse
        + (2 * x + 7)
        * (1 / product + 1 / (product + 6) + 1 / (product + 10) + 1 / (product + 12))
    )


def _sum_per_post(cells: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(cells, np.cumsum(sizes) - sizes, axis=-1)
