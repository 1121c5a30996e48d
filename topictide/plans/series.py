"""Topic weight time series: streaming aggregations, windows and reports on the hourly sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictide.functions.clock import hour_label, label_to_epoch, utc_day
from topictide.jobs.history import (
    open_daily_series,
    open_loaded_series,
    merge_daily_loads,
    roll_up_series,
)
from topictide.operators import series
from topictide.operators.ordering import latest
from topictide.operators.windows import SlidingWindow, running_totals
from topictide.plans.inputs import (
    ARRIVAL_MS,
    VALID_WEIGHTS,
    sql_day,
    decode_valid_weights,
)
from topictide.session import new_scratch_path
from topictide.sources.channels import TextChannel
from topictide.sources.connectors import parse_line_protocol
from topictide.sources.stores import TOPIC_MEASUREMENT, Quarantine, SeriesStore
from topictide.sources.tables import Tables
from topictide.streaming.corrections import DeduplicatedSums
from topictide.streaming.runner import AVAILABLE_NOW
from topictide.streaming.series import start_closing_series, start_hourly_series
from topictide.streaming.state import TopicStateStore, decayed_sum
from topictide.streaming.windows import (
    TrendingLeaderboard,
    open_pane_table,
    start_pane_query,
)

HOURLY = f"(SELECT topic, hour_start, count(*) AS messages, sum(weight) AS weight FROM {VALID_WEIGHTS} GROUP BY ALL)"
HEAVIEST_FIRST = "ORDER BY round(weight, 6) DESC, topic, hour_start"


def parse_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid weight messages into typed rows, adding the event hour as a label and in epoch microseconds."""
    weights_df = _table(spark, data_dir).withColumn(
        "hour_label", hour_label(F.col("timestamp_ms"))
    )
    time_us = label_to_epoch(F.col("hour_label"), "us").alias("time_us")
    return weights_df.select(
        "msg_id", "id_str", "timestamp_ms", "topic", "weight", "hour_label", time_us
    )


PARSE_WEIGHTS_SQL = f"""
    SELECT msg_id, id_str, timestamp_ms, topic, weight, strftime(hour_start, '%Y%m%d%H0000') AS hour_label,
           epoch_us(hour_start) AS time_us
    FROM {VALID_WEIGHTS}"""


def hourly_topic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weight stream by topic and event hour, and return the stored time series points."""
    work_dir = new_scratch_path(spark, "series")
    store = SeriesStore(spark, f"{work_dir}/points")
    quarantine = Quarantine(spark, f"{work_dir}/quarantine")
    messages_df = Tables(spark, data_dir).stream("weight_messages")
    start_hourly_series(
        messages_df, store, quarantine, f"{work_dir}/checkpoint", trigger=AVAILABLE_NOW
    ).awaitTermination()
    return store.read().select(
        "measurement",
        "topic",
        F.unix_micros("hour_start").alias("time_us"),
        hour_label(F.unix_millis("hour_start")).alias("hour_label"),
        "weight",
    )


HOURLY_TOPIC_SERIES_SQL = f"""
    SELECT '{TOPIC_MEASUREMENT}' AS measurement, topic, epoch_us(hour_start) AS time_us,
           strftime(hour_start, '%Y%m%d%H0000') AS hour_label, weight
    FROM {HOURLY}"""


def export_series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job with a line protocol export and return the latest exported version of each point."""
    work_dir = new_scratch_path(spark, "series")
    store = SeriesStore(spark, f"{work_dir}/points")
    quarantine = Quarantine(spark, f"{work_dir}/quarantine")
    messages_df = Tables(spark, data_dir).stream("weight_messages")
    export = TextChannel(spark, f"{work_dir}/export").create()
    start_hourly_series(
        messages_df, store, quarantine, f"{work_dir}/checkpoint", export, AVAILABLE_NOW
    ).awaitTermination()
    exported_df = parse_line_protocol(export.read()).select(
        "measurement",
        "topic",
        F.col("fields.value").cast("double").alias("weight"),
        F.rtrim("fields.posts", F.lit("i")).cast("bigint").alias("posts"),
        "time_us",
    )
    # Deduplicate, since a point is re-exported whenever a micro-batch adds posts to it.
    return latest(exported_df, ["measurement", "topic", "time_us"], ["posts"])


EXPORT_SERIES_POINTS_SQL = f"""
    SELECT '{TOPIC_MEASUREMENT}' AS measurement, topic, weight, messages AS posts, epoch_us(hour_start) AS time_us
    FROM {HOURLY}"""


def hourly_weight_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weight stream into hourly sums with a one-hour watermark.

    The watermark only advances between micro-batches, so no message in the initial backlog is dropped as late.
    """
    work_dir = new_scratch_path(spark, "series")
    store = SeriesStore(spark, f"{work_dir}/points")
    weights_df = decode_valid_weights(
        Tables(spark, data_dir).source("weight_messages", split_backlog=False).stream()
    )
    start_closing_series(
        weights_df, store, f"{work_dir}/checkpoint", trigger=AVAILABLE_NOW
    ).awaitTermination()
    return store.read().select(
        "topic", "hour_start", F.col("posts").alias("messages"), "weight"
    )


HOURLY_WEIGHT_WATERMARKED_SQL = f"SELECT * FROM {HOURLY}"


def hourly_weight_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weight stream into hourly sums, keeping only the latest message per post and topic."""
    work_dir = new_scratch_path(spark, "series")
    sums = DeduplicatedSums(spark, work_dir, keys=["id_str", "topic"])
    # Every micro-batch scans the deduplication state, so process the backlog in a single batch.
    weights_df = decode_valid_weights(
        Tables(spark, data_dir).source("weight_messages", split_backlog=False).stream()
    )
    sums.start(weights_df, f"{work_dir}/checkpoint", AVAILABLE_NOW).awaitTermination()
    return sums.read().withColumnRenamed("entries", "messages")


HOURLY_WEIGHT_DEDUPLICATED_SQL = f"""
    SELECT topic, hour_start, count(*) AS messages, sum(weight) AS weight
    FROM (SELECT * FROM {VALID_WEIGHTS}
          QUALIFY id_str IS NULL
               OR row_number() OVER (PARTITION BY id_str, topic ORDER BY received_at DESC, msg_id DESC) = 1)
    GROUP BY ALL"""


def trending_topic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five (topic, hour) pairs by weight in the latest one-hour arrival window."""
    work_dir = new_scratch_path(spark, "trending")
    leaderboard = TrendingLeaderboard(spark, work_dir)
    leaderboard.start(
        _read_weight_stream(spark, data_dir), f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return leaderboard.read()


TRENDING_TOPIC_HOURS_SQL = f"""
    SELECT CAST(row_number() OVER ({HEAVIEST_FIRST}) AS INTEGER) AS weight_rank, *
    FROM (SELECT topic, hour_start, sum(weight) AS weight, epoch_ms(end_ms) AS window_end
          FROM (SELECT *, max(batch_end_ms) OVER () AS end_ms FROM {VALID_WEIGHTS})
          WHERE {ARRIVAL_MS} >= end_ms - 3600000 GROUP BY ALL)
    QUALIFY weight_rank <= 5"""


def running_topic_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unbounded running total per topic and hour at each ten-second arrival interval that updates it."""
    return running_totals(_run_pane_stream(spark, data_dir, SlidingWindow()))


RUNNING_TOPIC_TOTAL_SQL = f"""
    SELECT *, sum(added) OVER (PARTITION BY topic, hour_start ORDER BY batch_end) AS total
    FROM (SELECT topic, hour_start, epoch_ms(batch_end_ms) AS batch_end, sum(weight) AS added
          FROM {VALID_WEIGHTS} GROUP BY ALL)"""


def sliding_topic_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum weights per topic and event hour over a one-hour arrival window that slides every ten seconds."""
    window = SlidingWindow()
    return window.sums(_run_pane_stream(spark, data_dir, window))


SLIDING_TOPIC_WEIGHT_SQL = f"""
    SELECT epoch_ms(end_ms) AS window_end, topic, hour_start, count(*) AS messages, sum(weight) AS weight
    FROM (SELECT *, unnest(range(batch_end_ms, batch_end_ms + 3600000, 10000)) AS end_ms FROM {VALID_WEIGHTS})
    GROUP BY ALL"""


def decayed_topic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream weights into a per-topic trend score with a one-hour half-life and return the final state."""
    work_dir = new_scratch_path(spark, "trend")
    state_store = TopicStateStore(spark, f"{work_dir}/states", decayed_sum())
    state_store.start(
        _read_weight_stream(spark, data_dir), f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return state_store.read()


DECAYED_TOPIC_SCORE_SQL = f"""
    SELECT topic, count(*) AS messages, last_event_ms,
           sum(weight * pow(0.5, (last_event_ms - timestamp_ms) / 3600000)) AS score
    FROM (SELECT *, max(timestamp_ms) OVER (PARTITION BY topic) AS last_event_ms FROM {VALID_WEIGHTS})
    GROUP BY topic, last_event_ms"""


def merge_weights_into_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily loads into a stored hourly series that tracks how late data revised each point."""
    store = open_loaded_series(spark, new_scratch_path(spark, "series"))
    merge_daily_loads(Tables(spark, data_dir).read("weight_messages"), store)
    return store.read().drop("first_load")


MERGE_WEIGHTS_INTO_SERIES_SQL = f"""
    SELECT topic, hour_start, sum(added) AS weight, count(*) AS loads, arg_min(added, day) AS first_weight,
           max(day) AS last_load
    FROM (SELECT topic, hour_start, {sql_day(ARRIVAL_MS)} AS day, sum(weight) AS added
          FROM {VALID_WEIGHTS} GROUP BY ALL)
    GROUP BY ALL"""


def rank_topic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all (topic, hour) pairs by descending weight."""
    return series.rank_hours(_load_hourly_weights(spark, data_dir))


RANK_TOPIC_HOURS_SQL = f"""
    SELECT topic, hour_start, weight, row_number() OVER ({HEAVIEST_FIRST}) AS weight_rank FROM {HOURLY}"""


def topic_share_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled dashboard series of each topic's weight, hourly share and 24-hour moving average."""
    return series.build_share_series(_load_hourly_weights(spark, data_dir))


TOPIC_SHARE_SERIES_SQL = f"""
    WITH hourly AS {HOURLY},
    hours AS (SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR) FROM hourly),
    filled AS (
        SELECT topic, hour_start, coalesce(weight, 0) AS weight
        FROM (SELECT topic, unnest((FROM hours)) AS hour_start FROM (SELECT DISTINCT topic FROM hourly))
             LEFT JOIN hourly USING (topic, hour_start))
    SELECT *, weight / nullif(sum(weight) OVER (PARTITION BY hour_start), 0) AS share,
           avg(weight) OVER (PARTITION BY topic ORDER BY hour_start ROWS 23 PRECEDING) AS moving_mean
    FROM filled"""


def daily_topic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly sums into daily points with each day's peak hour, and return the stored points."""
    store = open_daily_series(spark, new_scratch_path(spark, "daily"))
    roll_up_series(_load_hourly_weights(spark, data_dir), store)
    event_day = utc_day(F.unix_millis("day_start")).alias("event_day")
    return store.read().select(
        "topic", event_day, "weight", "active_hours", "peak_hour", "peak_weight"
    )


DAILY_TOPIC_ROLLUP_SQL = f"""
    SELECT topic, CAST(hour_start AS DATE) AS event_day, sum(weight) AS weight, count(*) AS active_hours,
           first(hour_start {HEAVIEST_FIRST}) AS peak_hour, first(weight {HEAVIEST_FIRST}) AS peak_weight
    FROM {HOURLY} GROUP BY 1, 2"""


def topic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a topic's weight exceeds three times its average over the preceding 24 hours."""
    return series.detect_bursts(_load_hourly_weights(spark, data_dir))


TOPIC_BURSTS_SQL = f"""
    SELECT topic, hour_start, weight, coalesce(sum(weight) OVER day_before, 0) / 24 AS baseline FROM {HOURLY}
    WINDOW day_before AS (
        PARTITION BY topic ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
    QUALIFY weight - 3 * baseline > 0.000001 AND hour_start >= min(hour_start) OVER () + INTERVAL 24 HOURS"""


def audit_topic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that distort the hourly sums through missing or duplicate messages or an invalid total weight."""
    return series.audit_weights(_table(spark, data_dir))


AUDIT_TOPIC_WEIGHTS_SQL = f"""
    WITH named AS (SELECT * FROM {VALID_WEIGHTS} WHERE id_str IS NOT NULL)
    SELECT id_str,
           CASE WHEN topics < topic_count THEN 'incomplete' WHEN messages > topics THEN 'repeated'
                WHEN abs(weight) > 0.000001 AND abs(weight - 1) > 0.000001 THEN 'bad_sum' END AS problem,
           messages, topics, weight
    FROM (SELECT id_str, count(*) AS messages, count(DISTINCT topic) AS topics, sum(weight) AS weight,
                 (SELECT count(DISTINCT topic) FROM named) AS topic_count
          FROM named GROUP BY id_str)
    WHERE problem IS NOT NULL"""


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the weight messages' arrival delay, to help choose a watermark."""
    return series.estimate_arrival_delays(_table(spark, data_dir))


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_valid_weights(Tables(spark, data_dir).read("weight_messages"))


def _read_weight_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_valid_weights(Tables(spark, data_dir).stream("weight_messages"))


def _load_hourly_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.aggregate_hourly_weights(_table(spark, data_dir)).select(
        "topic", "hour_start", "weight"
    )


def _run_pane_stream(
    spark: SparkSession, data_dir: str, window: SlidingWindow
) -> DataFrame:
    work_dir = new_scratch_path(spark, "panes")
    panes = open_pane_table(spark, f"{work_dir}/panes")
    start_pane_query(
        _read_weight_stream(spark, data_dir),
        panes,
        f"{work_dir}/checkpoint",
        window,
        AVAILABLE_NOW,
    ).awaitTermination()
    return panes.read()
