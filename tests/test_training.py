"""Tests for training from scratch: topic recovery, reproducibility and training plan guarantees."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests import awkward, brute_force
from tests.helpers import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    create_texts_df,
)
from topictide.operators.lookup import WordLookupTable
from topictide.plans.feed import TRAINING_CORPUS_SQL
from topictide.plans.text import FIT_VOCABULARY_SQL
from topictide.topics.broadcast import BroadcastModels
from topictide.topics.model import explode_topic_mixture
from topictide.topics.training import (
    Candidate,
    TrainingSettings,
    train,
    train_candidates,
    train_models_per_group,
    trained_mixes,
)

TWO_ITERATION_SETTINGS = TrainingSettings(iterations=2)


@pytest.fixture(scope="module")
def stop_words(spark):
    return WordLookupTable(create_df(spark, [("the",)], "word string"))


@pytest.fixture(scope="module")
def themed(spark):
    """Generate synthetic posts where post i samples its words from topic i % 3."""
    rng = random.Random(5)
    return create_texts_df(
        spark,
        [
            " ".join(["the", *rng.choices(awkward.TOPIC_TEXTS[i % 3].split(), k=6)])
            for i in range(300)
        ],
    )


@pytest.fixture(scope="module")
def two_pass_model(themed, stop_words):
    return train(themed, stop_words, TWO_ITERATION_SETTINGS)


def explode_term_weights(terms_df):
    return explode_topic_mixture(terms_df, "weights").select(
        "topic", "term_index", "term", "weight"
    )


def compute_purity(model, posts_df):
    label_counts_by_topic = defaultdict(Counter)
    for row in model.score(posts_df).collect():
        label_counts_by_topic[max(range(3), key=row.topics.mix.__getitem__)][
            row.id % 3
        ] += 1
    return sum(max(counts.values()) for counts in label_counts_by_topic.values()) / sum(
        counts.total() for counts in label_counts_by_topic.values()
    )


def count_words(data_dir, documents):
    stop_words = brute_force.stop_words(data_dir)
    return Counter(
        token
        for text in documents
        for token in brute_force.tokens(text)
        if token not in stop_words
    )


def assert_top_terms(rows, word_counts):
    for topic in ("topic_0", "topic_1", "topic_2"):
        top_terms = sorted(
            (row for row in rows if row["topic"] == topic),
            key=lambda row: row["term_rank"],
        )
        weights = [row["weight"] for row in top_terms]
        assert [row["term_rank"] for row in top_terms] == [1, 2, 3][: len(word_counts)]
        assert len({row["term"] for row in top_terms} & set(word_counts)) == len(
            top_terms
        )
        assert (
            weights == sorted(weights, reverse=True)
            and min(weights) > 0
            and sum(weights) <= 1 + 1e-12
        )


def test_recovers_ground_truth_topics_in_held_out_posts(
    themed, stop_words, model_layout
):
    model = train(
        themed.filter("id < 240"),
        stop_words,
        TrainingSettings(iterations=30, tolerance=1e-4),
    )
    assert compute_purity(model, themed.filter("id >= 240")) == 1.0
    assert 2 < model.iterations < 30
    assert model.log_likelihood == pytest.approx(math.log(1 / 4), abs=0.15)


def test_first_training_pass_runs_inference_to_convergence(
    themed, stop_words, monkeypatch
):
    initial_models = []
    train_pass = BroadcastModels.train_pass

    def record_initial_model(models, corpus):
        initial_models.append(
            brute_force.Model(
                {row.term: row.weights for row in models.terms().collect()}
            )
        )
        return train_pass(models, corpus)

    monkeypatch.setattr(BroadcastModels, "train_pass", record_initial_model)
    model = train(themed, stop_words, TrainingSettings(iterations=1))
    expected = initial_models[0].refitted(row.text for row in themed.collect())
    assert all(
        row.weights == pytest.approx(expected.weights[row.term])
        for row in model.terms().collect()
    )


def test_same_seed_yields_same_model_regardless_of_layout(
    themed, stop_words, two_pass_model, model_layout
):
    retrained_model = train(
        themed.repartition(5).sortWithinPartitions(F.desc("id")),
        stop_words,
        TWO_ITERATION_SETTINGS,
    )
    assert_rows_equal(
        explode_term_weights(retrained_model.terms()),
        explode_term_weights(two_pass_model.terms()),
    )
    assert retrained_model.log_likelihood == pytest.approx(
        two_pass_model.log_likelihood
    )


def test_candidates_trained_together_equal_those_trained_alone(
    themed, stop_words, two_pass_model, model_layout
):
    five_topic_model, baseline_model, reseeded_model = train_candidates(
        themed,
        stop_words,
        [Candidate(5, 1), Candidate(3, 1), Candidate(3, 2)],
        TWO_ITERATION_SETTINGS,
    )
    assert_rows_equal(
        explode_term_weights(baseline_model.terms()),
        explode_term_weights(two_pass_model.terms()),
    )
    assert len(five_topic_model.score(themed).first().topics.mix) == 5
    assert sorted(explode_term_weights(reseeded_model.terms()).collect()) != sorted(
        explode_term_weights(baseline_model.terms()).collect()
    )


def test_group_models_are_trained_independently(
    spark, themed, stop_words, two_pass_model, model_layout
):
    other_groups_df = create_df(
        spark, [(20, "rain rain pit"), (30, "the")], "model_version bigint, text string"
    )
    posts_df = themed.select(
        F.lit(10).cast("bigint").alias("model_version"), "text"
    ).union(other_groups_df)
    terms_df = train_models_per_group(posts_df, stop_words, TWO_ITERATION_SETTINGS)
    assert_rows_equal(
        explode_term_weights(terms_df.filter("model_version = 10")),
        explode_term_weights(two_pass_model.terms()),
    )
    assert sorted(
        terms_df.filter("model_version > 10").select("term_index", "term").collect()
    ) == [(0, "rain"), (1, "pit")]


def test_empty_vocabulary_yields_zero_mixtures(spark, stop_words, model_layout):
    posts_df = create_texts_df(spark, ["the", "!!!"])
    assert [
        row.topics for row in train(posts_df, stop_words).score(posts_df).collect()
    ] == [([0.0] * 3, 0, 0.0)] * 2


def test_encoded_corpus_mixtures_match_raw_text_mixtures(
    spark, themed, stop_words, model_layout
):
    posts_df = create_texts_df(
        spark, [None, "", "the", *(row.text for row in themed.take(30)), "!"]
    )
    expected_df = explode_topic_mixture(
        train(posts_df, stop_words, TWO_ITERATION_SETTINGS).score(posts_df)
    )
    columns = ("id", "topics.known_tokens", "topic", "weight")
    with trained_mixes(posts_df, stop_words, TWO_ITERATION_SETTINGS) as scored_df:
        assert_rows_equal(
            explode_topic_mixture(scored_df).select(*columns),
            expected_df.select(*columns),
        )
        assert (
            "regexp_extract_all("
            not in get_physical_plan(scored_df).partition("InMemoryRelation")[0]
        )
