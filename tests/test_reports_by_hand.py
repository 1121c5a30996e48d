"""Test reports against hand-computed values, using small synthetic inputs with ties, nulls and boundary cases."""

import datetime as dt
import json
import math

import pytest

from tests import awkward
from tests.awkward import HOUR_MS, ms_to_datetime
from tests.helpers import assert_rows_equal
from topictide.plans.catalog import all_plans

DAY_MS = 24 * HOUR_MS
DATES = [dt.date(1970, 1, 1 + day) for day in range(4)]
HOUR_STARTS = [ms_to_datetime(hour * HOUR_MS) for hour in range(50)]


@pytest.fixture
def expect(spark, tmp_path):
    def assert_plan_output(name, expected_rows, **tables):
        result_df = all_plans()[name](spark, awkward.write_tables(tmp_path, **tables))
        assert_rows_equal(
            result_df,
            [dict(zip(result_df.columns, row, strict=True)) for row in expected_rows],
        )

    return assert_plan_output


def writes(*overrides):
    """Build write records with the same write time and a distinct post ID, unless overridden."""
    return [
        {
            "write_id": i,
            "written_at": ms_to_datetime(0),
            "id_str": str(i),
            "text": "",
            "timestamp_ms": 0,
        }
        | override
        for i, override in enumerate(overrides)
    ]


def write(mixture, sentiment_scores=None, name=None, time_zone=None, **extra_fields):
    sentiment = sentiment_scores and dict(
        zip(("polarity", "subjectivity"), sentiment_scores)
    )
    user = {"screen_name": name, "time_zone": time_zone}
    return {
        "topic_distribution": mixture,
        "sentiment": sentiment,
        "user_info": user,
        **extra_fields,
    }


def weights(*rows):
    payloads = [
        json.dumps(dict(zip(("timestamp_ms", "key", "value", "id_str"), row)))
        for row in rows
    ]
    return [
        {"msg_id": i, "received_at": ms_to_datetime(0), "payload": payload}
        for i, payload in enumerate(payloads)
    ]


def posts(*rows):
    return [
        {
            "delivery_id": i,
            "received_at": ms_to_datetime(0),
            "timestamp_ms": str(ms),
            **dict(zip(("text", "user_id"), rest)),
        }
        for i, (ms, *rest) in enumerate(rows)
    ]


def test_topic_sentiment_hourly(expect):
    scored = writes(
        write({"a": 1.0}, (1.0, 1.0), id_str="replaced"),
        write({"a": 0.25, "b": 0.0}, (-1.0, 0.0), id_str="replaced"),
        write({"a": 0.75, "b": None}, (1.0, 1.0), timestamp_ms=HOUR_MS - 1),
        write({"a": 0.5}, (0.5, 0.25), timestamp_ms=HOUR_MS),
        write({"a": 1.0}, (1.0, None)),
    )
    rows = [
        ("a", HOUR_STARTS[0], 2, 1.0, 0.5, 0.75),
        ("a", HOUR_STARTS[1], 1, 0.5, 0.5, 0.25),
    ]
    expect("topic_sentiment_hourly", rows, scored_posts=scored)


def test_time_zone_topics(expect):
    scored = writes(
        write({"a": 0.25}, (1.0, 0.0), "sam", ""),
        write({"a": 0.75}, (-1.0, None), "Sam", None),
        write({"a": 1.0, "b": None}, None, None, "unknown"),
        write({"a": 0.0}, (1.0, 1.0), "sam", " Rome"),
    )
    rows = [("unknown", "a", 3, 2, 2.0, -0.5), (" Rome", "a", 1, 1, 0.0, None)]
    expect("time_zone_topics", rows, scored_posts=scored)


def test_top_authors_per_topic(expect):
    tied = [write({"a": 0.5}, name=name) for name in "abcdefghijkZ"]
    others = [
        write({"a": 1.0}, name="z"),
        write({"a": 1.0, "b": 0.0}, name="z"),
        write({"a": 1.0}),
    ]
    rows = [
        ("a", 1, "z", 2, 2.0, 0.25),
        *(
            ("a", rank, name, 1, 0.5, 1 / 16)
            for rank, name in enumerate("Zabcdefgh", 2)
        ),
    ]
    expect("top_authors_per_topic", rows, scored_posts=writes(*tied, *others))


def test_representative_posts(expect):
    tied = [
        write({"a": 0.5, "b": 0.0}, id_str=str(post_id), text="same")
        for post_id in range(8, 14)
    ]
    boundary_posts = [
        write({"a": 0.75}, id_str=f"9{ms}", timestamp_ms=ms)
        for ms in (DAY_MS - 1, DAY_MS)
    ]
    rows = [
        ("a", DATES[0], 1, "986399999", 0.75, ""),
        ("a", DATES[1], 1, "986400000", 0.75, ""),
    ]
    rows += [
        ("a", DATES[0], rank, id_str, 0.5, "same")
        for rank, id_str in enumerate(("10", "11", "12", "13"), 2)
    ]
    expect("representative_posts", rows, scored_posts=writes(*tied, *boundary_posts))


def test_topic_keywords_daily(expect):
    scored = writes(
        write({"t": 0.25, "u": 0.0}, text="The z, Z! k j i h g f e d c b a"),
        write({"t": 0.5}, text="k"),
    )
    ranked = [("k", 0.75), ("z", 0.5), *((word, 0.25) for word in "abcdefgh")]
    expect(
        "topic_keywords_daily",
        [("t", DATES[0], rank, *row) for rank, row in enumerate(ranked, 1)],
        scored_posts=scored,
    )


def test_sentiment_histogram(expect):
    scored = writes(
        write({"b": 0.5, "a": 0.5}, (1.0, 1.0)),
        write({"a": 0.25, "b": None}, (0.75, 0.75)),
        write({"a": 0.0}, (-1.0, 0.0)),
        write(None, (-0.01, 0.25)),
        write({"a": 1.0}, (None, 0.5)),
    )
    expect(
        "sentiment_histogram",
        [("a", 3, 3, 2), ("none", -4, 0, 1), ("none", -1, 1, 1)],
        scored_posts=scored,
    )


def test_topic_share_series(expect):
    rows = [
        ("a", HOUR_STARTS[0], 0.75, 0.75, 0.75),
        ("b", HOUR_STARTS[0], 0.25, 0.25, 0.25),
    ]
    rows += [
        ("a", HOUR_STARTS[hour], 0.0, None, 0.75 / (hour + 1)) for hour in range(1, 24)
    ]
    rows += [
        ("b", HOUR_STARTS[hour], 0.0, None, 0.25 / (hour + 1)) for hour in range(1, 24)
    ]
    rows += [
        ("a", HOUR_STARTS[24], 0.0, 0.0, 0.0),
        ("b", HOUR_STARTS[24], 1.0, 1.0, 1 / 24),
    ]
    messages = weights(
        (0, "a", 0.75),
        (HOUR_MS - 1, "b", 0.25),
        *[(DAY_MS, "b", 0.5)] * 2,
        (2 * DAY_MS, "c", "1"),
    )
    expect("topic_share_series", rows, weight_messages=messages)


def test_topic_bursts(expect):
    history = [(0, "even", 1.0), (0, "above", 1.0), (DAY_MS - 1, "unjudged", 1.0)]
    messages = weights(
        *history,
        (DAY_MS, "even", 0.125),
        (DAY_MS, "above", 0.25),
        (DAY_MS + HOUR_MS, "even", 0.0625),
    )
    rows = [
        ("above", HOUR_STARTS[24], 0.25, 1 / 24),
        ("even", HOUR_STARTS[25], 0.0625, 0.125 / 24),
    ]
    expect("topic_bursts", rows, weight_messages=messages)


def test_audit_topic_weights(expect):
    mixtures = {
        "sound": [("a", 0.5), ("b", 0.5000005)],
        "zeros": [("a", 0), ("b", 0)],
        "short": [("a", 0.5), ("a", 0.5), ("b", None)],
        "twice": [("a", 0.5), ("b", 0.5), ("b", 0.5)],
        "heavy": [("a", 0.5), ("b", 0.75)],
        None: [("c", 1.0)],
    }
    messages = weights(
        *(
            (0, *entry, id_str)
            for id_str, mixture in mixtures.items()
            for entry in mixture
        )
    )
    rows = [
        ("short", "incomplete", 2, 1, 1.0),
        ("twice", "repeated", 3, 2, 1.5),
        ("heavy", "bad_sum", 2, 2, 1.25),
    ]
    expect("audit_topic_weights", rows, weight_messages=messages)


def test_feed_health_hourly(expect):
    def build_payload(id_str, ms):
        return json.dumps({"id_str": id_str, "text": "x", "timestamp_ms": ms})

    arrivals = [
        (HOUR_MS, build_payload("1", HOUR_MS - 1)),
        (HOUR_MS + 5, build_payload("01", HOUR_MS)),
        (HOUR_MS, build_payload("2", HOUR_MS)),
    ]
    arrivals += [
        (10.9, build_payload("1", 30)),
        (11, build_payload("2", "soon")),
        (3 * HOUR_MS, None),
    ]
    feed = [
        {"msg_id": i, "received_at": ms_to_datetime(ms), "payload": payload}
        for i, (ms, payload) in enumerate(arrivals)
    ]
    rows = [
        (HOUR_STARTS[0], 2, 1, 0, 0, -20),
        (HOUR_STARTS[1], 3, 3, 1, 1, 5),
        (HOUR_STARTS[3], 1, 0, 0, 0, None),
    ]
    expect("feed_health_hourly", rows, feed_messages=feed)


def test_rising_terms(expect):
    letters = "abcdefghijklmnopqrstu"
    early_posts = [
        (0, "pit pit the"),
        (DAY_MS - 1, "a"),
        (DAY_MS, "pit a"),
        (DAY_MS, "A"),
        ("x", "pit"),
    ]
    rows = [
        (DATES[0], 1, "a", 1, 0),
        (DATES[0], 2, "pit", 1, 0),
        (DATES[1], 1, "a", 2, 1),
    ]
    rows += [(DATES[3], rank, word, 1, 0) for rank, word in enumerate(letters[:20], 1)]
    expect(
        "rising_terms", rows, posts=posts(*early_posts, (3 * DAY_MS, " ".join(letters)))
    )


def test_tracked_term_sentiment(expect):
    input_posts = posts(
        (0, "#F1 good #f1", 1),
        (0, "#f1 awful", 1),
        (0, "#f1", None),
        (0, "#f10 good", 2),
        (DAY_MS, "#f1"),
    )
    terms = [{"term": term, "lang": None} for term in ("#f1", "#F1", "unused")]
    rows = [("#f1", DATES[0], 3, 1, -0.5 / 3, 0.5), ("#f1", DATES[1], 1, 0, 0.0, 0.0)]
    expect("tracked_term_sentiment", rows, posts=input_posts, track_terms=terms)


@pytest.fixture
def one_model():
    """Return model tables where topic 0 ranks a, b, c (a and b tie) and topic 1 ranks c, b, a. Version 2 is unpublished."""
    weights_by_term = {"a": [2.0, 1.0], "b": [2.0, 2.0], "c": [1.0, 3.0]}
    return {
        "model_versions": [
            {"model_version": 1, "published_at": HOUR_STARTS[40], "topic_count": 2},
            {"model_version": 2},
        ],
        "model_terms": [
            {
                "model_version": version,
                "term_index": i,
                "term": term,
                "weights": term_weights,
            }
            for version in (1, 2)
            for i, (term, term_weights) in enumerate(weights_by_term.items())
        ],
    }


def test_topic_coherence(expect, one_model):
    input_posts = posts((0, "a b a"), (0, "A"), (0, "a"), (0, "a"), (0, "b"), (0, None))
    rows = [
        (1, "topic_0", 3, math.log(2 / 4 * 1 / 4 * 1 / 2)),
        (1, "topic_1", 1, math.log(2 / 2)),
    ]
    expect("topic_coherence", rows, posts=input_posts, **one_model)


def test_vocabulary_drift(expect, one_model):
    input_posts = posts(
        (0, "a a new"), (0, "new the words"), (0, "the"), (0, ""), (0, "unseen")
    )
    input_posts[-1]["received_at"] = HOUR_STARTS[24]
    expect(
        "vocabulary_drift",
        [(1, DATES[0], 3, 5, 3, 1), (1, DATES[1], 1, 1, 1, 1)],
        posts=input_posts,
        **one_model,
    )
