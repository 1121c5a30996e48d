"""Tests that sketch-based plans match the exact results within their documented error bounds."""

import math
import random
from collections import Counter

import pytest

from tests.helpers import create_df, collect_records, run_sql
from topictide.operators.word_trends import summarize_heavy_hitters
from topictide.plans import documents, series, text
from topictide.plans.inputs import ARRIVAL_MS, VALID_WEIGHTS, sql_day, sql_words


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def pair_by_key(approx_df, exact_table, *key_columns):
    approx_by_key = {
        tuple(row[column] for column in key_columns): row
        for row in collect_records(approx_df)
    }
    exact_by_key = {
        tuple(row[column] for column in key_columns): row
        for row in exact_table.to_pylist()
    }
    assert approx_by_key.keys() == exact_by_key.keys() and approx_by_key
    return [(approx_by_key[key], exact_by_key[key]) for key in exact_by_key]


def is_near_quantile(value, sorted_values, quantile, rank_error):
    min_rank = math.floor((quantile - rank_error) * len(sorted_values))
    max_rank = math.ceil((quantile + rank_error) * len(sorted_values))
    return value in sorted_values[max(min_rank, 1) - 1 : max_rank]


def test_distinct_authors(spark, folder):
    sql = f"""SELECT topic, event_day, count(*) AS documents, count(DISTINCT screen_name) AS authors
              FROM {documents.MAIN_TOPICS} GROUP BY ALL"""
    approx_df = documents.approx_topic_authors(spark, folder)
    for approx, exact in pair_by_key(
        approx_df, run_sql(folder, sql), "topic", "event_day"
    ):
        assert approx["documents"] == exact["documents"]
        assert approx["authors"] == pytest.approx(exact["authors"], rel=0.05)


def test_polarity_quantiles(spark, folder):
    sql = f"""SELECT topic, event_day, list(polarity ORDER BY polarity) AS ordered
              FROM {documents.MAIN_TOPICS} WHERE polarity IS NOT NULL GROUP BY ALL"""
    approx_df = documents.approx_polarity_quantiles(spark, folder)
    for approx, exact in pair_by_key(
        approx_df, run_sql(folder, sql), "topic", "event_day"
    ):
        assert approx["documents"] == len(exact["ordered"])
        assert all(
            is_near_quantile(approx[f"p{pct}"], exact["ordered"], pct / 100, 0.01)
            for pct in (10, 50, 90)
        )


def test_arrival_delay_quantiles(spark, folder):
    sql = f"""SELECT {sql_day(ARRIVAL_MS)} AS arrival_day, list_sort(list({ARRIVAL_MS} - timestamp_ms)) AS ordered
              FROM {VALID_WEIGHTS} GROUP BY 1"""
    for approx, exact in pair_by_key(
        series.approx_arrival_delay(spark, folder), run_sql(folder, sql), "arrival_day"
    ):
        assert (approx["messages"], approx["max_ms"]) == (
            len(exact["ordered"]),
            exact["ordered"][-1],
        )
        assert all(
            is_near_quantile(approx[f"p{pct}_ms"], exact["ordered"], pct / 100, 0.001)
            for pct in (50, 95, 99)
        )


def test_vocabulary_growth(spark, folder):
    sql = f"""SELECT {sql_day(ARRIVAL_MS)} AS arrival_day, list(word) AS words
              FROM {sql_words("posts")} GROUP BY 1 ORDER BY 1"""
    vocabulary = set()
    for approx, exact in pair_by_key(
        text.approx_vocabulary_growth(spark, folder),
        run_sql(folder, sql),
        "arrival_day",
    ):
        vocabulary.update(exact["words"])
        assert approx["words"] == len(exact["words"])
        assert approx["day_terms"] == pytest.approx(len(set(exact["words"])), rel=0.05)
        assert approx["total_terms"] == pytest.approx(len(vocabulary), rel=0.05)


def test_frequent_words(spark, folder):
    counts = Counter(
        run_sql(folder, f"SELECT word FROM {sql_words('posts')}")["word"].to_pylist()
    )
    total = counts.total()
    rows = collect_records(text.approx_frequent_terms(spark, folder))
    assert {row["total_words"] for row in rows} == {total}
    assert {row["word"] for row in rows} >= {
        word for word, count in counts.items() if count >= 0.002 * total
    }
    for row in rows:
        assert counts[row["word"]] >= 0.001 * total
        assert 0 <= counts[row["word"]] - row["occurrences"] <= 0.0005 * total


def test_heavy_hitters_summary_stays_within_size_and_error_bounds_across_merges(spark):
    rng = random.Random(2)
    schema = "word string, occurrences bigint"
    max_counters = 9
    summary, exact_counts = [], Counter()
    for batch in range(6):
        counts = Counter(
            {
                "steady": 60,
                **{f"passing{batch}_{i}": rng.randint(1, 70) for i in range(12)},
            }
        )
        exact_counts += counts
        summary = summarize_heavy_hitters(
            create_df(spark, [*summary, *counts.items()], schema), max_counters
        ).collect()
        assert len(summary) <= max_counters
    assert "steady" in dict(summary)
    for word, count in exact_counts.items():
        assert (
            0
            <= count - dict(summary).get(word, 0)
            <= exact_counts.total() / (max_counters + 1)
        )
