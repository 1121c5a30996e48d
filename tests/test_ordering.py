"""Tests for global row numbers and running aggregates across multiple partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.helpers import create_df, session_settings
from topictide.operators.ordering import (
    with_preceding_max,
    latest,
    with_global_row_number,
    with_cumulative_sum,
)

SCHEMA = "id int, key int, value int"


@pytest.fixture(autouse=True)
def many_slices(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module", params=[0, 3, 600])
def rows(request):
    rng = random.Random(1)
    ids = rng.sample(range(10_000), request.param)
    return [
        (row_id, rng.choice([0, 0, 0, 1, 2, row_id]), rng.randrange(row_id + 1) // 100)
        for row_id in ids
    ]


def test_global_row_numbers_are_consecutive(spark, rows):
    ranked_df = with_global_row_number(
        create_df(spark, rows, SCHEMA), [F.desc("value"), "id"], "rank"
    ).orderBy("rank")
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    assert ranked_df.collect() == [
        (*row, rank) for rank, row in enumerate(sorted_rows, 1)
    ]


def test_cumulative_sum(spark, rows):
    totals_df = with_cumulative_sum(
        create_df(spark, rows, SCHEMA), "value", ["id"], "total"
    ).orderBy("id")
    assert [row.total for row in totals_df.collect()] == list(
        accumulate(value for _, _, value in sorted(rows))
    )


def test_preceding_max_spans_partitions(spark, rows):
    result_df = with_preceding_max(
        create_df(spark, rows, SCHEMA), "value", "key", ["id"], "before"
    )
    assert {row.id: row.before for row in result_df.collect()} == {
        row_id: max(
            (other[2] for other in rows if other[1] == key and other[0] < row_id),
            default=None,
        )
        for row_id, key, _ in rows
    }


def test_latest_keeps_entire_latest_row_per_key(spark):
    writes_df = create_df(
        spark, [(1, 7, 5), (2, 7, None), (2, 7, None), (0, None, 1)], SCHEMA
    )
    assert sorted(latest(writes_df, ["key"], ["id"]).collect()) == [
        (0, None, 1),
        (2, 7, None),
    ]
