"""Plan sequence packing from the histogram of piece lengths alone (Krell et al., 2021).

The plan's size depends on the window, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

# The solver stops once a round reduces the squared error by less than this fraction, or by less than one piece.
TOLERANCE = 1e-3
STEPS_PER_ROUND = 60


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``contents`` given as (length, piece count) pairs."""

    repeats: int
    contents: tuple[tuple[int, int], ...]


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that place each piece exactly once. ``histogram`` counts pieces by length, 0 to the window."""
    combinations = find_exact_fit_combinations(histogram)
    patterns, residual = round_repeat_counts(
        combinations, solve_repeat_counts(combinations, histogram), histogram
    )
    return patterns + best_fit_decreasing(residual)


def find_exact_fit_combinations(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that sum to the window, longest first, zero-padded."""
    window = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    combinations = [np.zeros((0, 3), np.int32)]
    for longest in np.flatnonzero(is_present).tolist():
        remaining = window - longest
        middle = np.arange(
            (remaining + 1) // 2, min(longest, remaining) + 1, dtype=np.int32
        )
        middle = middle[is_present[middle] & is_present[remaining - middle]]
        combinations.append(
            np.stack(
                [np.full_like(middle, longest), middle, remaining - middle], axis=1
            )
        )
    return np.concatenate(combinations)


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the repeat count of each combination to the histogram using non-negative least squares.

    Errors on longer pieces are weighted more heavily, since short leftovers are easy to place. Each round solves
    over the active set plus the steepest-descent candidate for each longest length, which keeps the solution sparse.
    """
    repeats = np.zeros(len(combinations))
    weights = (np.arange(len(histogram)) / max(len(histogram) - 1, 1)) ** 2
    groups = np.split(
        np.arange(len(combinations)), np.flatnonzero(np.diff(combinations[:, 0])) + 1
    )
    residual, error = histogram.astype(float), np.inf
    while len(combinations):
        neg_gradient = (weights * residual)[combinations].sum(axis=1)
        candidates = [group[neg_gradient[group].argmax()] for group in groups]
        active = np.union1d(np.flatnonzero(repeats), candidates)
        repeats[active] = _run_projected_gradient(
            combinations[active], repeats[active], histogram, weights
        )
        residual = histogram - _count_pieces_by_length(
            combinations[active].T, repeats[active], len(histogram)
        )
        prev_error, error = error, weights @ residual**2
        if prev_error - error <= max(TOLERANCE * error, 1):
            break
    return repeats


def round_repeat_counts(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingPattern], list[int]]:
    """Round by largest remainder, capped by the available pieces. Return the patterns and the residual histogram."""
    active = np.flatnonzero(repeats)
    active = active[np.argsort(-(repeats[active] % 1), kind="stable")]
    contents = [
        tuple(Counter(filter(None, lengths)).items())
        for lengths in combinations[active].tolist()
    ]
    remaining, rounded = histogram.tolist(), Counter()
    for requested_counts in (
        repeats[active].astype(np.int64).tolist(),
        [1] * len(active),
    ):
        for content, requested in zip(contents, requested_counts):
            allocated = min(
                requested, *(remaining[length] // copies for length, copies in content)
            )
            rounded[content] += allocated
            for length, copies in content:
                remaining[length] -= allocated * copies
    return [
        PackingPattern(count, content) for content, count in rounded.items() if count
    ], remaining


def best_fit_decreasing(histogram: list[int]) -> list[PackingPattern]:
    """Pack pieces, longest first, into the fullest sequence they fit. Identical sequences are filled as a batch."""
    window, bins_by_capacity = len(histogram) - 1, []
    for length in range(window, 0, -1):
        remaining = histogram[length]
        while remaining:
            index = bisect_left(bins_by_capacity, (length,))
            capacity, repeats, contents = (
                bins_by_capacity.pop(index)
                if index < len(bins_by_capacity)
                else (window, remaining, ())
            )
            copies = min(capacity // length, remaining)
            num_filled = min(repeats, remaining // copies)
            if contents and num_filled < repeats:
                insort(bins_by_capacity, (capacity, repeats - num_filled, contents))
            insort(
                bins_by_capacity,
                (capacity - copies * length, num_filled, (*contents, (length, copies))),
            )
            remaining -= num_filled * copies
    return [
        PackingPattern(repeats, contents) for _, repeats, contents in bins_by_capacity
    ]


def _run_projected_gradient(
    combinations: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent. Dividing by the normal matrix's row sums keeps each step stable."""
    piece_lengths = np.ascontiguousarray(combinations.T, np.intp)
    num_lengths = len(histogram)
    step_sizes = 1 / (
        weights
        * _count_pieces_by_length(piece_lengths, np.ones(len(repeats)), num_lengths)
    )[piece_lengths].sum(axis=0)
    lookahead = repeats
    for step in range(STEPS_PER_ROUND):
        neg_gradient = (
            weights
            * (
                histogram
                - _count_pieces_by_length(piece_lengths, lookahead, num_lengths)
            )
        )[piece_lengths].sum(axis=0)
        prev_repeats = repeats
        repeats = np.maximum(lookahead + step_sizes * neg_gradient, 0)
        lookahead = repeats + step / (step + 3) * (repeats - prev_repeats)
    return repeats


def _count_pieces_by_length(
    piece_lengths: np.ndarray, repeats: np.ndarray, num_lengths: int
) -> np.ndarray:
    return sum(np.bincount(lengths, repeats, num_lengths) for lengths in piece_lengths)
