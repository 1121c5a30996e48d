"""Test scoring and incremental training with saved models against a token-by-token reference implementation."""

import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import awkward, brute_force
from tests.helpers import assert_rows_equal, run_sql, read_table_records
from topictide.plans import documents, models
from topictide.plans.feed import PARSE_POSTS_SQL
from topictide.topics import kernel


@pytest.fixture(scope="module")
def published(data_dir):
    return brute_force.load_published_models(data_dir)


@pytest.fixture(scope="module")
def newest(published):
    return published[-1][1]


@pytest.fixture(scope="module")
def posts(data_dir):
    return [post for post in read_table_records(data_dir, "posts") if post["text"]]


def test_digamma_at_known_points():
    expected = [-np.euler_gamma - 2 * math.log(2), -np.euler_gamma, 1 - np.euler_gamma]
    np.testing.assert_allclose(
        kernel.digamma(np.array([0.5, 1.0, 2.0])), expected, rtol=1e-14
    )


@settings(deadline=None, database=None)
@given(st.floats(1e-12, 1e15))
def test_digamma_matches_reference(x):
    assert kernel.digamma(np.array([x]))[0] == pytest.approx(
        brute_force.digamma(x), rel=1e-13, abs=1e-13
    )


def test_tiny_weights_do_not_underflow():
    weights = np.array([[1e-9, 5.0], [2e-9, 1.0]])
    result = kernel.infer_topic_mixtures(
        kernel.build_bags_of_words(np.array([0]), np.array([0])),
        weights[:, :1],
        weights.sum(axis=1),
    )
    np.testing.assert_allclose(result.mixes[:, 0], [0.25, 0.75])


def test_topic_mixtures_use_latest_model(spark, data_dir, model_layout, posts, newest):
    expected = [
        {
            "delivery_id": post["delivery_id"],
            "topic": f"topic_{topic}",
            "weight": weight,
        }
        for post in posts
        for topic, weight in enumerate(newest.mix(post["text"]))
    ]
    assert_rows_equal(models.infer_saved_topics(spark, data_dir), expected)


def test_posts_are_scored_with_model_active_at_arrival(
    spark, data_dir, model_layout, posts, published
):
    expected = []
    for post in posts:
        model = [
            model
            for published_at, model in published
            if published_at <= max(post["received_at"], published[0][0])
        ][-1]
        expected += [
            {
                "delivery_id": post["delivery_id"],
                "topic": f"topic_{topic}",
                "model_version": model.version,
                "weight": weight,
            }
            for topic, weight in enumerate(model.mix(post["text"]))
        ]
    assert_rows_equal(models.classify_with_model_swap(spark, data_dir), expected)


def test_daily_perplexity(spark, data_dir, model_layout, posts, newest):
    texts_by_day = defaultdict(list)
    for post in posts:
        if newest.known(post["text"]):
            texts_by_day[post["received_at"].date()].append(post["text"])
    expected = []
    for day, texts in texts_by_day.items():
        known_token_count = sum(len(newest.known(text)) for text in texts)
        perplexity = math.exp(
            -sum(map(newest.log_likelihood, texts)) / known_token_count
        )
        expected.append(
            dict(
                arrival_day=day,
                known_posts=len(texts),
                known_tokens=known_token_count,
                perplexity=perplexity,
            )
        )
    assert_rows_equal(models.model_perplexity_daily(spark, data_dir), expected)


def test_migration_between_last_two_models(spark, data_dir, posts, published):
    (_, old_model), (_, new_model) = published[-2:]
    migration_matrix = sum(
        np.outer(old_model.mix(post["text"]), new_model.mix(post["text"]))
        for post in posts
    )
    expected = [
        {
            "old_topic": f"topic_{i}",
            "new_topic": f"topic_{j}",
            "weight": weight,
            "share": weight / migration_matrix[i].sum(),
        }
        for (i, j), weight in np.ndenumerate(migration_matrix)
    ]
    assert_rows_equal(models.topic_migration(spark, data_dir), expected)


def test_no_migration_with_single_model(spark, tmp_path):
    version_record = {
        "model_version": 1,
        "published_at": awkward.ms_to_datetime(0),
        "topic_count": 3,
    }
    assert (
        models.topic_migration(
            spark, awkward.write_tables(tmp_path, model_versions=[version_record])
        ).count()
        == 0
    )


def test_rebuild_series_from_archive(spark, data_dir, newest):
    texts_by_hour = defaultdict(list)
    for post in run_sql(data_dir, PARSE_POSTS_SQL).to_pylist():
        texts_by_hour[post["timestamp_ms"] // awkward.HOUR_MS].append(post["text"])
    expected = [
        {
            "topic": f"topic_{topic}",
            "hour_start": awkward.ms_to_datetime(hour * awkward.HOUR_MS),
            "weight": sum(newest.mix(text)[topic] for text in texts),
            "known_posts": sum(bool(newest.known(text)) for text in texts),
            "model_version": newest.version,
        }
        for hour, texts in texts_by_hour.items()
        for topic in newest.topics
    ]
    assert_rows_equal(models.rebuild_series_from_archive(spark, data_dir), expected)


def test_rescore_document_store(spark, data_dir, newest):
    writes = sorted(
        read_table_records(data_dir, "scored_posts"),
        key=lambda write: (write["written_at"], write["write_id"]),
    )
    expected = [
        {
            "id_str": post_id,
            "topic": f"topic_{topic}",
            "weight": weight,
            "model_version": newest.version,
            "old_weight": (write["topic_distribution"] or {}).get(f"topic_{topic}"),
            "polarity": (write["sentiment"] or {}).get("polarity"),
        }
        for post_id, write in {write["id_str"]: write for write in writes}.items()
        for topic, weight in enumerate(newest.mix(write["text"]))
    ]
    assert_rows_equal(documents.rescore_document_store(spark, data_dir), expected)
