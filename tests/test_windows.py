"""Tests for late data, window parameters and custom state."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.awkward import HOUR_MS, ms_to_datetime
from tests.helpers import (
    assert_rows_equal,
    create_df,
    create_messages_df,
    collect_records,
)
from topictide.functions.clock import hour_label
from topictide.operators.windows import PANE_KEYS, PANE_TOTALS, SlidingWindow
from topictide.plans.inputs import decode_valid_weights
from topictide.sources.tables import Tables
from topictide.streaming.runner import AVAILABLE_NOW
from topictide.streaming.state import TopicStateStore, StateUpdateRule, running_sum


@pytest.mark.parametrize(
    "window", [SlidingWindow(90, 60), SlidingWindow(7_200, 1_800, "event_time")]
)
def test_custom_windows_match_brute_force_aggregation(spark, awkward_dir, window):
    weights_df = decode_valid_weights(
        Tables(spark, awkward_dir).read("weight_messages")
    )
    weights_df = weights_df.withColumn("event_time", F.timestamp_millis("timestamp_ms"))
    weights_by_window = defaultdict(list)
    for row in collect_records(weights_df):
        epoch_seconds = (row[window.time_column] - ms_to_datetime(0)) // dt.timedelta(
            seconds=1
        )
        for end in range(epoch_seconds + 1, epoch_seconds + window.length_seconds + 1):
            if end % window.slide_seconds == 0:
                weights_by_window[
                    ms_to_datetime(1_000 * end), row["topic"], row["hour_start"]
                ].append(row["weight"])
    expected = [
        {
            "window_end": end,
            "topic": topic,
            "hour_start": hour,
            "messages": len(values),
            "weight": sum(values),
        }
        for (end, topic, hour), values in weights_by_window.items()
    ]
    assert_rows_equal(window.sums(window.panes(weights_df)), expected)


def test_expired_weights_leave_no_floating_point_error(spark):
    panes = [
        ("t", ms_to_datetime(0), ms_to_datetime(10_000 * i), 1, weight)
        for i, weight in enumerate([0.1, 0.2, 0.3, 0.0], 1)
    ]
    sums_df = SlidingWindow(30, 10).sums(
        create_df(spark, panes, f"{PANE_KEYS}, {PANE_TOTALS}")
    )
    assert sums_df.orderBy(F.desc("window_end")).first().weight == 0.0


def test_rejects_window_shorter_than_slide():
    with pytest.raises(ValueError):
        SlidingWindow(10, 20)


def test_state_store_applies_custom_update_rule(spark, awkward_dir, tmp_path):
    def update_max(new_rows, previous_state):
        return (max(float(new_rows["peak"].max()), *(previous_state or (0.0,))),)

    def decode_with_hour_label(messages_df):
        return decode_valid_weights(messages_df).withColumn(
            "hour", hour_label(F.col("timestamp_ms"))
        )

    source = Tables(spark, awkward_dir).source("weight_messages")
    for name, rule, key_schema, aggregate in (
        (
            "peak",
            StateUpdateRule("peak double", {"peak": "weight"}, update_max),
            "topic string",
            F.max,
        ),
        ("total", running_sum(), "topic string, hour string", F.sum),
    ):
        state_store = TopicStateStore(spark, tmp_path / name, rule, key_schema)
        state_store.start(
            decode_with_hour_label(source.stream()),
            str(tmp_path / name / "checkpoint"),
            AVAILABLE_NOW,
        ).awaitTermination()
        assert_rows_equal(
            state_store.read(),
            decode_with_hour_label(source.read())
            .groupBy(state_store.keys)
            .agg(aggregate("weight").alias(name)),
        )
