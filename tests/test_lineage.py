"""Tests for topic lineages against hand-computed cases, and their hourly series against a per-post Python reference."""

import math
import re
from collections import defaultdict

from tests import brute_force
from tests.awkward import HOUR_MS, ms_to_datetime
from tests.helpers import assert_rows_equal, create_df, read_table_records
from topictide.jobs.lineage import trace_lineages
from topictide.plans.models import topic_lineage_series


def compute_reference_origins(
    models: list[brute_force.Model],
) -> dict[tuple[int, int], tuple[int, int]]:
    def cosine_similarity(old, old_topic, new, new_topic):
        old_weights = {term: row[old_topic] for term, row in old.weights.items()}
        new_weights = {term: row[new_topic] for term, row in new.weights.items()}
        dot_product = sum(
            weight * new_weights.get(term, 0) for term, weight in old_weights.items()
        )
        return round(
            dot_product
            / math.hypot(*old_weights.values())
            / math.hypot(*new_weights.values()),
            9,
        )

    origins = {
        (model.version, topic): (model.version, topic)
        for model in models
        for topic in model.topics
    }
    for old, new in zip(models, models[1:]):
        similarities = [
            [
                cosine_similarity(old, old_topic, new, new_topic)
                for new_topic in new.topics
            ]
            for old_topic in old.topics
        ]
        for old_topic, row in enumerate(similarities):
            new_topic = row.index(max(row))
            column = [scores[new_topic] for scores in similarities]
            if column.index(max(column)) == old_topic and max(row) > 0:
                origins[new.version, new_topic] = origins[old.version, old_topic]
    return origins


def test_lineage_series_matches_python_reference(spark, data_dir):
    published = brute_force.load_published_models(data_dir)
    origins = compute_reference_origins([model for _, model in published])
    weights = defaultdict(list)
    for post in read_table_records(data_dir, "posts"):
        if post["text"] and re.fullmatch("[0-9]{1,13}", post["timestamp_ms"] or ""):
            *_, model = (
                model
                for published_at, model in published
                if published_at <= max(post["received_at"], published[0][0])
            )
            for topic, weight in enumerate(model.mix(post["text"])):
                weights[
                    origins[model.version, topic], int(post["timestamp_ms"]) // HOUR_MS
                ].append(weight)
    expected = [
        {
            "origin_version": version,
            "origin_topic": f"topic_{topic}",
            "hour_start": ms_to_datetime(hour * HOUR_MS),
            "posts": len(values),
            "weight": sum(values),
        }
        for ((version, topic), hour), values in weights.items()
    ]
    assert_rows_equal(topic_lineage_series(spark, data_dir), expected)


def test_lineages_track_swapped_topics_break_ties_by_lowest_index_and_end_without_shared_terms(
    spark,
):
    original = {"a": [9.0, 1.0], "b": [1.0, 9.0]}
    swapped = {"a": [1.0, 9.0], "b": [9.0, 1.0]}
    models = {
        9: original,
        8: swapped,
        7: original,
        6: swapped,
        5: swapped,
        4: {"a": [2.0, 2.0]},
        3: {"z": [1.0, 2.0]},
    }
    published_df = create_df(
        spark,
        [(v, ms_to_datetime(-v)) for v in models],
        "model_version bigint, published_at timestamp",
    )
    rows = [
        (version, term, weights)
        for version, terms in models.items()
        for term, weights in terms.items()
    ]
    lineages_df = trace_lineages(
        published_df,
        create_df(
            spark, rows, "model_version bigint, term string, weights array<double>"
        ),
    )
    assert sorted(lineages_df.filter("model_version < 6").collect()) == [
        (3, "topic_0", 3, "topic_0"),
        (3, "topic_1", 3, "topic_1"),
        (4, "topic_0", 9, "topic_0"),
        (4, "topic_1", 4, "topic_1"),
        (5, "topic_0", 9, "topic_1"),
        (5, "topic_1", 9, "topic_0"),
    ]
