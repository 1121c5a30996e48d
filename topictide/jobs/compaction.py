"""Compaction of the archive's many small batch directories into one table of deduplicated posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictide.functions.clock import utc_day
from topictide.operators.messages import filter_valid_rows, decode_posts
from topictide.sources.layered import LayeredTable
from topictide.streaming.runner import AVAILABLE_NOW, start_foreach_batch

COMPACTED_SCHEMA = (
    "id_str string, payload string, received_at timestamp, msg_id bigint, "
    "deliveries bigint, first_received_at timestamp, event_day date"
)


def open_compacted_table(spark: SparkSession, path: str) -> LayeredTable:
    """Open the table of each post's latest delivery and delivery count, partitioned by event day."""
    return LayeredTable(
        spark,
        path,
        COMPACTED_SCHEMA,
        _deduplicate_posts,
        "event_day",
        F.col("event_day"),
    )


def compact(archive_stream: DataFrame, table: LayeredTable, checkpoint: str) -> None:
    """Upsert the valid posts added to ``archive_stream`` since the last run into the table.

    The checkpoint tracks processed files. All new posts are staged and then merged in one step, so each affected
    day partition is rewritten once, regardless of the number of micro-batches. Other partitions are untouched.
    """
    deliveries = filter_valid_rows(decode_posts(archive_stream)).withColumns(
        {
            "deliveries": F.lit(1),
            "first_received_at": F.col("received_at"),
            "event_day": utc_day(F.col("timestamp_ms")),
        }
    )
    start_foreach_batch(
        deliveries, table.upsert, checkpoint, AVAILABLE_NOW
    ).awaitTermination()
    table.merge()


def _deduplicate_posts(deliveries: DataFrame) -> DataFrame:
    latest_delivery = F.max_by(
        F.struct("payload", "received_at", "msg_id", "event_day"),
        F.struct("received_at", "msg_id"),
    )
    posts = deliveries.groupBy("id_str").agg(
        latest_delivery.alias("last"),
        F.sum("deliveries").alias("deliveries"),
        F.min("first_received_at").alias("first_received_at"),
    )
    return posts.select("id_str", "last.*", "deliveries", "first_received_at")
