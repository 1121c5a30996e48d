"""Tests for batching and inference within a training pass, using synthetic posts."""

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from topictide.topics import broadcast, kernel


def generate_random_posts(topic_count):
    rng = np.random.default_rng(topic_count)
    sizes = np.append(rng.integers(0, 14, 12_000), 900)
    post_indices = np.arange(len(sizes)).repeat(sizes)
    bags = kernel.build_bags_of_words(
        post_indices, rng.integers(0, 300, len(post_indices))
    )
    weights = rng.gamma(4, 10, (topic_count, len(bags.term_ids)))
    return bags, weights, weights.sum(axis=1)


@pytest.mark.parametrize("topic_count", [2, 3, 8])
def test_blockwise_inference_matches_default_inference(topic_count):
    args = generate_random_posts(topic_count)
    for actual, expected in zip(
        kernel.infer_topic_mixtures(*args, in_blocks=True),
        kernel.infer_topic_mixtures(*args),
    ):
        np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_training_pass_runs_most_iterations_blockwise(monkeypatch):
    args = generate_random_posts(5)
    post_counts = []
    sum_per_post = kernel._sum_per_post

    def record_post_count(cells, sizes):
        post_counts.append(len(sizes))
        return sum_per_post(cells, sizes)

    monkeypatch.setattr(kernel, "_sum_per_post", record_post_count)
    kernel.compute_term_stats(*args)
    training_post_count = sum(post_counts)
    kernel.infer_topic_mixtures(*args)
    assert training_post_count < 0.1 * (sum(post_counts) - training_post_count)


def test_exp_digamma_matches_reference():
    concentrations = np.geomspace(0.01, 1e9, 2_000)
    expected = np.exp(
        [brute_force.digamma(concentration) for concentration in concentrations]
    )
    np.testing.assert_allclose(
        kernel._exp_digamma(concentrations), expected, rtol=1e-12
    )


@pytest.mark.parametrize(
    "limits, fits", [({}, 4), ({"TOKENS_PER_FIT": 25}, 8), ({"TOKENS_WAITING": 1}, 40)]
)
def test_posts_are_buffered_per_model_across_batches_without_loss(
    monkeypatch, limits, fits
):
    for name, value in limits.items():
        monkeypatch.setattr(broadcast, name, value)
    term_ids = pa.array([[7, 8, 7]] * 4 + [[]] * 5, pa.list_(pa.int32()))
    batch = pa.record_batch(
        [[0, 1, 2, 3, 0, 1, 2, 3, 4], term_ids], ["model_version", "term_ids"]
    )
    encoded_bags = list(broadcast._iter_encoded_bags([batch] * 10))
    assert len(encoded_bags) == fits
    for version in range(4):
        model_bags = [
            bags for model_version, bags in encoded_bags if model_version == version
        ]
        term_counts = [
            pair
            for bags in model_bags
            for pair in zip(bags.term_ids[bags.terms], bags.counts)
        ]
        assert [size for bags in model_bags for size in bags.sizes] == [
            2
        ] * 10 and term_counts == [(7, 2), (8, 1)] * 10
