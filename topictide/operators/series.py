"""Hourly topic weight aggregates and the reports built on them.

All messages fall into a few topics, so every report starts with a partial aggregation that reduces each task's rows
before the shuffle. After aggregation, a topic has one row per calendar hour regardless of message volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictide.functions.clock import DAY_MS, HOUR_MS, utc_day
from topictide.functions.mixes import to_ranking_weight
from topictide.operators.ordering import with_global_row_number
from topictide.session import materialize, repartition_for_explode

# Absolute tolerance for comparing sums of weights.
WEIGHT_TOLERANCE = 1e-6

# The relative rank error of a delay quantile within its day is at most 1 / DELAY_QUANTILE_ACCURACY.
DELAY_QUANTILE_ACCURACY = 20_000


def hourly_measures() -> list[Column]:
    """Return aggregates for total ``weight``, row count (``posts``) and positive-weight count (``known_posts``)."""
    return [
        F.sum("weight").alias("weight"),
        F.count("*").alias("posts"),
        F.count_if(F.col("weight") > 0).alias("known_posts"),
    ]


def aggregate_hourly_weights(weights: DataFrame) -> DataFrame:
    """Compute :func:`hourly_measures` per ``topic`` and ``hour_start`` for batch or streaming input."""
    return weights.groupBy("topic", "hour_start").agg(*hourly_measures())


def weight_desc_order() -> list[Column]:
    """Return the sort order for all topic-hour rankings: weight descending, then topic and hour."""
    return [to_ranking_weight("weight").desc(), F.col("topic"), F.col("hour_start")]


def rank_hours(hourly: DataFrame) -> DataFrame:
    """Add ``weight_rank``, the global rank of each topic-hour by descending weight."""
    return with_global_row_number(hourly, weight_desc_order(), "weight_rank")


def build_share_series(hourly: DataFrame, window_hours: int = 24) -> DataFrame:
    """Build a gap-filled hourly series per topic, with its share of each hour's weight and its moving mean."""
    hourly, first_ms, last_ms = _materialize_with_hour_bounds(hourly)
    days = F.sequence(F.lit(first_ms).cast("bigint"), F.lit(last_ms), F.lit(DAY_MS))
    hours = F.sequence(
        F.col("day_ms"),
        F.least(F.col("day_ms") + DAY_MS - 1, F.lit(last_ms)),
        F.lit(HOUR_MS),
    )
    topic_days = hourly.select("topic").distinct().withColumn("day_ms", F.explode(days))
    grid = repartition_for_explode(topic_days, "topic", "day_ms").select(
        "topic", F.explode(hours).alias("hour_ms")
    )
    totals = hourly.groupBy("hour_ms").agg(F.sum("weight").alias("total"))
    hours_in_window = F.least(
        (F.col("hour_ms") - first_ms) / HOUR_MS + 1, F.lit(window_hours)
    )
    return (
        grid.join(
            _with_trailing_weight(hourly, window_hours - 1),
            ["topic", "hour_ms"],
            "left",
        )
        .join(totals, "hour_ms", "left")
        .fillna({"weight": 0.0, "earlier": 0.0})
        .select(
            "topic",
            F.timestamp_millis("hour_ms").alias("hour_start"),
            "weight",
            F.try_divide("weight", "total").alias("share"),
            ((F.col("weight") + F.col("earlier")) / hours_in_window).alias(
                "moving_mean"
            ),
        )
    )


def detect_bursts(
    hourly: DataFrame, factor: float = 3.0, baseline_hours: int = 24
) -> DataFrame:
    """Return the topic-hours whose weight exceeds ``factor`` times the mean of the preceding ``baseline_hours``.

    Hours without messages count as zero. The first ``baseline_hours`` of the series lack a full baseline and are
    excluded.
    """
    hourly, first_ms, _ = _materialize_with_hour_bounds(hourly)
    baseline = F.col("earlier") / baseline_hours
    return (
        _with_trailing_weight(hourly, baseline_hours)
        .filter(F.col("hour_ms") >= first_ms + baseline_hours * HOUR_MS)
        .filter(F.col("weight") - factor * baseline > WEIGHT_TOLERANCE)
        .select(
            "topic",
            F.timestamp_millis("hour_ms").alias("hour_start"),
            "weight",
            baseline.alias("baseline"),
        )
    )


def roll_up_days(hourly: DataFrame) -> DataFrame:
    """Aggregate total weight, active hours and the peak hour (earliest on ties) per topic and UTC day."""
    peak = F.min_by(
        F.struct("hour_start", "weight"),
        F.struct(-to_ranking_weight("weight"), "hour_start"),
    )
    return hourly.groupBy(
        "topic", utc_day(F.unix_millis("hour_start")).alias("event_day")
    ).agg(
        F.sum("weight").alias("weight"),
        F.count("*").alias("active_hours"),
        peak["hour_start"].alias("peak_hour"),
        peak["weight"].alias("peak_weight"),
    )


def audit_weights(weights: DataFrame) -> DataFrame:
    """Return the posts with a missing topic, a duplicate topic, or weights that sum to neither 0 nor 1."""
    post_topics = (
        weights.filter(F.col("id_str").isNotNull())
        .groupBy("id_str", "topic")
        .agg(F.count("*").alias("messages"), F.sum("weight").alias("weight"))
    )
    # This no-op filter prevents column pruning, so both branches can reuse one scan and one shuffle.
    all_post_topics = post_topics.filter(
        (F.col("messages") > 0) | F.col("weight").isNull()
    )
    topic_count = all_post_topics.agg(F.count_distinct("topic")).scalar()
    posts = post_topics.groupBy("id_str").agg(
        F.sum("messages").alias("messages"),
        F.count("*").alias("topics"),
        F.sum("weight").alias("weight"),
    )
    problem = (
        F.when(F.col("topics") < topic_count, "incomplete")
        .when(F.col("messages") > F.col("topics"), "repeated")
        .when(
            F.least(F.abs("weight"), F.abs(F.col("weight") - 1)) > WEIGHT_TOLERANCE,
            "bad_sum",
        )
    )
    return posts.select(
        "id_str", problem.alias("problem"), "messages", "topics", "weight"
    ).dropna(subset="problem")


def estimate_arrival_delays(weights: DataFrame) -> DataFrame:
    """Compute the maximum and approximate quantiles of the delay from event time to arrival, per arrival day."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    arrival_ms = F.unix_millis("received_at")
    delay = arrival_ms - F.col("timestamp_ms")
    estimates = F.percentile_approx(
        delay, list(quantiles.values()), DELAY_QUANTILE_ACCURACY
    )
    return weights.groupBy(utc_day(arrival_ms).alias("arrival_day")).agg(
        F.count("*").alias("messages"),
        F.max(delay).alias("max_ms"),
        *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
    )


def _materialize_with_hour_bounds(hourly: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the hourly weights, materialized to avoid rescanning the messages, with their min and max ``hour_ms``."""
    hourly = materialize(
        hourly.select("topic", F.unix_millis("hour_start").alias("hour_ms"), "weight")
    )
    first_ms, last_ms = hourly.agg(F.min("hour_ms"), F.max("hour_ms")).first()
    return hourly, first_ms or 0, last_ms or 0


def _with_trailing_weight(hourly: DataFrame, lookback_hours: int) -> DataFrame:
    """Return each topic-hour's ``weight`` and its sum over the preceding ``lookback_hours`` as ``earlier``.

    A row is emitted wherever either value exists. Each hourly sum is exploded onto the hours that follow it, because
    a window function would put a topic's entire history into one task.
    """
    lag = F.col("lag")
    return (
        hourly.withColumn(
            "lag", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(lookback_hours)))
        )
        .groupBy("topic", (F.col("hour_ms") + lag * HOUR_MS).alias("hour_ms"))
        .agg(
            F.sum(F.when(lag == 0, F.col("weight")).otherwise(0.0)).alias("weight"),
            F.sum(F.when(lag > 0, F.col("weight")).otherwise(0.0)).alias("earlier"),
        )
    )
