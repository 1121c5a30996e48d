"""Query plans for filtering, archiving, counting, decoding and replaying the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictide.jobs.compaction import compact, open_compacted_table
from topictide.operators.feed import hourly_health, with_message_total
from topictide.operators.messages import (
    SIGNAL_FIELD,
    filter_valid_rows,
    decode_corpus,
    decode_posts,
    encode_posts,
    filter_rejected_rows,
)
from topictide.operators.tracking import filter_text_messages
from topictide.plans.inputs import (
    ARRIVAL_MS,
    DECODED_FEED,
    VALID_POSTS,
    build_feed_archive,
    sql_day,
    sql_hour,
    sql_json,
)
from topictide.session import new_scratch_path
from topictide.sources.archive import RawArchive
from topictide.sources.channels import TextChannel, ParquetChannel
from topictide.sources.stored import TransactionalTable
from topictide.sources.stores import Quarantine
from topictide.sources.tables import Tables
from topictide.streaming.intake import MessageCounter, start_ingest, start_intake
from topictide.streaming.runner import AVAILABLE_NOW


def ingest_tracked_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed stream to English posts tagged #f1 and return the published messages."""
    work_dir = new_scratch_path(spark, "ingest")
    sink = TextChannel(spark, f"{work_dir}/raw").create()
    feed = Tables(spark, data_dir).stream("feed_messages")
    start_ingest(
        feed, sink, f"{work_dir}/checkpoint", trigger=AVAILABLE_NOW
    ).awaitTermination()
    return sink.read().select("payload")


INGEST_TRACKED_FEED_SQL = f"""
    SELECT payload FROM {DECODED_FEED}
    WHERE {sql_json("lang", "VARCHAR")} = 'en' AND regexp_matches(text, '(^|[^A-Za-z0-9_])#[fF]1($|[^A-Za-z0-9_])')"""


def text_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages with a top-level ``text`` key (even if null), dropping notices and malformed lines."""
    return filter_text_messages(Tables(spark, data_dir).read("feed_messages")).select(
        "msg_id", "payload"
    )


TEXT_MESSAGES_SQL = f"SELECT msg_id, payload FROM {DECODED_FEED} WHERE list_contains(json_keys(j), 'text')"


def archive_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw messages into the date-partitioned archive and return the archived lines."""
    work_dir = new_scratch_path(spark, "archive")
    archive = RawArchive(spark, f"{work_dir}/archive").create()
    feed = Tables(spark, data_dir).source("feed_messages", spread=False).stream()
    start_intake(
        feed, f"{work_dir}/checkpoint", archive=archive, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return archive.lines().select("ingest_date", "payload")


ARCHIVE_RAW_STREAM_SQL = f"""
    SELECT {sql_day(ARRIVAL_MS)} AS ingest_date, coalesce(payload, '') AS payload FROM feed_messages"""


def signal_message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the streamed message total. Return the count and running total per non-empty 10-second window."""
    work_dir = new_scratch_path(spark, "count")
    counter = MessageCounter(
        spark, f"{work_dir}/counts", TextChannel(spark, f"{work_dir}/signals")
    )
    feed = Tables(spark, data_dir).source("feed_messages", spread=False).stream()
    start_intake(
        feed, f"{work_dir}/checkpoint", counter=counter, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return with_message_total(counter.intervals.read(), SIGNAL_FIELD)


SIGNAL_MESSAGE_COUNT_SQL = f"""
    SELECT *, CAST(sum(batch_messages) OVER (ORDER BY batch_end) AS BIGINT) AS {SIGNAL_FIELD}
    FROM (SELECT epoch_ms(({ARRIVAL_MS} // 10000 + 1) * 10000) AS batch_end, count(*) AS batch_messages
          FROM feed_messages GROUP BY ALL)"""


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed's valid posts into the typed columns used by downstream jobs."""
    posts = filter_valid_rows(
        decode_posts(Tables(spark, data_dir).read("feed_messages"))
    )
    event_time = F.timestamp_millis("timestamp_ms").alias("event_time")
    return posts.select(
        "msg_id",
        "id_str",
        "text",
        "timestamp_ms",
        event_time,
        "created_at",
        "screen_name",
        "time_zone",
    )


PARSE_POSTS_SQL = f"""
    SELECT msg_id, id_str, text, timestamp_ms, epoch_ms(timestamp_ms) AS event_time, j ->> '$.created_at' AS created_at,
           j ->> '$.user.screen_name' AS screen_name, j ->> '$.user.time_zone' AS time_zone
    FROM {VALID_POSTS}"""


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages that fail post validation to a quarantine table, each with its first rejection reason."""
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    quarantine.append(
        filter_rejected_rows(
            decode_posts(Tables(spark, data_dir).read("feed_messages"))
        )
    )
    return quarantine.read().select("msg_id", "reason", "payload")


QUARANTINE_MESSAGES_SQL = (
    f"SELECT msg_id, reason, payload FROM {DECODED_FEED} WHERE reason IS NOT NULL"
)


def training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus of numeric post IDs and text from all archive partitions, quarantining invalid lines."""
    work_dir = new_scratch_path(spark, "corpus")
    decoded_df = decode_corpus(
        build_feed_archive(Tables(spark, data_dir), f"{work_dir}/archive").lines()
    )
    corpus = TransactionalTable(
        spark, f"{work_dir}/corpus", "post_id bigint, text string"
    )
    with Quarantine(spark, f"{work_dir}/quarantine").screen(decoded_df) as valid_df:
        corpus.replace(valid_df)
    return corpus.read()


TRAINING_CORPUS_SQL = f"""
    SELECT TRY_CAST(id_str AS BIGINT) AS post_id, text FROM {DECODED_FEED} WHERE post_id IS NOT NULL AND text <> ''"""


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a table partitioned by event day and return the latest delivery of each post."""
    work_dir = new_scratch_path(spark, "compaction")
    table = open_compacted_table(spark, f"{work_dir}/posts")
    compact(
        build_feed_archive(Tables(spark, data_dir), f"{work_dir}/archive").stream(),
        table,
        f"{work_dir}/checkpoint",
    )
    return table.read().select(
        "id_str", "event_day", "payload", "deliveries", "first_received_at"
    )


COMPACT_ARCHIVE_SQL = f"""
    SELECT id_str, {sql_day("timestamp_ms")} AS event_day, payload, count(*) OVER post AS deliveries,
           make_timestamp(min(epoch_us(received_at)) OVER post) AS first_received_at
    FROM {VALID_POSTS}
    WINDOW post AS (PARTITION BY id_str)
    QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY received_at DESC, msg_id DESC) = 1"""


def replay_posts_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all decoded posts as raw JSON messages to backfill the stream, then return the messages."""
    sink = ParquetChannel(spark, new_scratch_path(spark, "replay"))
    sink.publish(encode_posts(Tables(spark, data_dir).read("posts")))
    return sink.read().select(
        F.col("msg_id").alias("delivery_id"), F.col("payload").alias("message")
    )


def feed_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message volume, counts of valid, duplicate and late posts, and maximum delay per arrival hour."""
    return hourly_health(decode_posts(Tables(spark, data_dir).read("feed_messages")))


FEED_HEALTH_HOURLY_SQL = f"""
    SELECT arrival_hour, count(*) AS messages, count(*) FILTER (usable) AS valid_posts,
           count(*) FILTER (usable AND delivery > 1) AS repeats,
           count(*) FILTER (usable AND epoch_ms(timestamp_ms) < arrival_hour) AS late_posts,
           max({ARRIVAL_MS} - timestamp_ms) FILTER (usable) AS max_delay_ms
    FROM (SELECT *, reason IS NULL AS usable, {sql_hour(ARRIVAL_MS)} AS arrival_hour,
                 row_number() OVER (PARTITION BY id_str, reason ORDER BY received_at, msg_id) AS delivery
          FROM {DECODED_FEED})
    GROUP BY arrival_hour"""
