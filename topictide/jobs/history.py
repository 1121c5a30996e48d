"""Batch layer for the topic time series: full rebuilds, incremental daily loads and rollups."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictide.functions.clock import day_start, utc_day
from topictide.operators.enrichment import hourly_topics
from topictide.operators.messages import (
    filter_valid_rows,
    decode_posts,
    decode_weights,
    drop_valid_payloads,
)
from topictide.operators.series import roll_up_days
from topictide.session import cached
from topictide.sources.channels import Channel
from topictide.sources.stored import KeyedTable
from topictide.sources.stores import Quarantine, SeriesStore
from topictide.topics.model import TopicModel

LOADED_SERIES_SCHEMA = (
    "topic string, hour_start timestamp, weight double, loads bigint, "
    "first_load date, first_weight double, last_load date"
)
DAILY_MEASUREMENT = "daily_topic_weight"
DAILY_FIELDS = (
    "value double, active_hours bigint, peak_hour timestamp, peak_weight double"
)


def rebuild_series(
    archive: Channel, model: TopicModel, series: SeriesStore, quarantine: Quarantine
) -> None:
    """Score the entire raw archive with one model and overwrite the stored hourly series with the result."""
    scored_posts = model.score(drop_valid_payloads(decode_posts(archive.read())))
    with quarantine.screen(
        scored_posts.select(*quarantine.schema.names, "timestamp_ms", "topics")
    ) as valid_posts:
        series.replace(
            hourly_topics(valid_posts).withColumn("model_version", F.lit(model.version))
        )


def open_loaded_series(spark: SparkSession, path: str) -> KeyedTable:
    """Open an hourly series that tracks each point's load count, initial weight, and first and last load dates."""

    def merge_points(points: DataFrame) -> DataFrame:
        return points.groupBy("topic", "hour_start").agg(
            F.sum("weight").alias("weight"),
            F.sum("loads").alias("loads"),
            F.min("first_load").alias("first_load"),
            F.min_by("first_weight", "first_load").alias("first_weight"),
            F.max("last_load").alias("last_load"),
        )

    return KeyedTable(spark, path, LOADED_SERIES_SCHEMA, merge_points)


def merge_daily_loads(
    messages: DataFrame, series: KeyedTable, through: dt.date | None = None
) -> list[dt.date]:
    """Merge the weight messages for each UTC arrival date not yet loaded, and return those dates.

    Each date is loaded only once, so ``through`` should be the last complete day. Loaded dates are committed
    atomically with their points and filtered out of later scans.
    """
    loaded_dates = [
        dt.date.fromisoformat(day) for day in series.manifest().notes.get("loads", [])
    ]
    received_at = F.col("received_at")
    one_day = dt.timedelta(days=1)
    if through is not None:
        messages = messages.filter(received_at < day_start(F.lit(through + one_day)))
    for start, end in _find_consecutive_date_ranges(loaded_dates):
        messages = messages.filter(
            (received_at < day_start(F.lit(start)))
            | (received_at >= day_start(F.lit(end + one_day)))
        )

    load_date = utc_day(F.unix_millis(received_at)).alias("first_load")
    sums = (
        filter_valid_rows(decode_weights(messages))
        .groupBy("topic", "hour_start", load_date)
        .agg(F.sum("weight").alias("weight"))
    )
    with cached(sums):
        # Safe to collect to the driver: at most one row per calendar day.
        pending_dates = sorted(
            row.first_load for row in sums.select("first_load").distinct().collect()
        )
        if pending_dates:
            points = sums.withColumns(
                {
                    "loads": F.lit(1),
                    "first_weight": sums.weight,
                    "last_load": sums.first_load,
                }
            )
            series.upsert(
                points,
                notes={
                    "loads": [
                        day.isoformat() for day in sorted(loaded_dates + pending_dates)
                    ]
                },
            )
    return pending_dates


def open_daily_series(spark: SparkSession, path: str) -> SeriesStore:
    """Open the long-term series, which has one point per topic and UTC day."""
    return SeriesStore(spark, path, DAILY_MEASUREMENT, DAILY_FIELDS, "day_start")


def roll_up_series(hourly_points: DataFrame, daily_series: SeriesStore) -> None:
    """Aggregate hourly points by day and upsert them into ``daily_series``, leaving other days unchanged."""
    daily_series.upsert(
        roll_up_days(hourly_points).withColumn(
            "day_start", day_start(F.col("event_day"))
        )
    )


def _find_consecutive_date_ranges(
    dates: list[dt.date],
) -> list[tuple[dt.date, dt.date]]:
    """Return the inclusive start and end of each run of consecutive dates in a sorted list."""
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(dates), lambda item: item[1].toordinal() - item[0]
        )
    )
    return [(run[0][1], run[-1][1]) for run in runs]
