"""Deduplicated hourly sums: a newer version of a post replaces the earlier one, however late it arrives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topictide.functions.clock import hour_start
from topictide.functions.mixes import get_dominant_topic
from topictide.operators.ordering import latest
from topictide.operators.windows import WEIGHT_DECIMAL_TYPE
from topictide.session import cached
from topictide.sources.batches import Batch
from topictide.sources.layered import Ledger
from topictide.sources.stored import open_totals_table
from topictide.streaming.runner import EVERY_TEN_SECONDS, Trigger, start_foreach_batch

ENTRY_SCHEMA = "id_str string, topic string, hour_start timestamp, weight double, received_at timestamp, msg_id bigint"
ORDER_COLUMNS = ("received_at", "msg_id")


class DeduplicatedSums:
    """Maintains the entry count and total weight per topic and hour, using only the latest entry for each key.

    A ledger tracks each key's current contribution. Each batch looks up its keys in the ledger and writes only
    the delta to the sums. Entries with a null ``id_str`` cannot be deduplicated and are all counted.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.keys = list(keys)
        self.ledger = Ledger(
            spark,
            f"{path}/ledger",
            ENTRY_SCHEMA,
            lambda df: latest(df, self.keys, ORDER_COLUMNS),
        )
        self.sums = open_totals_table(
            spark,
            f"{path}/sums",
            "topic string, hour_start timestamp",
            f"entries bigint, weight {WEIGHT_DECIMAL_TYPE}",
        )

    def start(
        self,
        entries_df: DataFrame,
        checkpoint: str,
        trigger: Trigger = EVERY_TEN_SECONDS,
    ) -> StreamingQuery:
        """Start a query that updates the sums from a stream with the columns of ``ENTRY_SCHEMA``."""
        return start_foreach_batch(
            entries_df.select(*self.ledger.schema.names),
            self._apply,
            checkpoint,
            trigger,
        )

    def read(self) -> DataFrame:
        """Return the sums for each topic and hour with at least one entry."""
        return (
            self.sums.read()
            .filter(F.col("entries") > 0)
            .withColumn("weight", F.col("weight").cast("double"))
        )

    def _apply(self, entries_df: DataFrame, batch: Batch) -> None:
        with cached(entries_df):
            keyed_df = entries_df.filter(F.col("id_str").isNotNull())
            previous_df = self.ledger.look_up(keyed_df.select(*self.keys).distinct())
            with cached(previous_df), cached(
                self.ledger.combine(previous_df.unionByName(keyed_df))
            ) as latest_df:
                additions_df = latest_df.unionByName(
                    entries_df.filter(F.col("id_str").isNull())
                )
                # Commit the sums first: until they include this batch, a replay must see the ledger unchanged.
                self.sums.upsert(
                    _apply_sign(additions_df, 1).union(_apply_sign(previous_df, -1)),
                    batch,
                )
                self.ledger.append(latest_df, batch)


def main_topic_entries(writes_df: DataFrame) -> DataFrame:
    """Convert document store writes to entries that assign a weight of 1 to each post's dominant topic."""
    return writes_df.select(
        "id_str",
        get_dominant_topic(F.col("topic_distribution")).alias("topic"),
        hour_start(F.col("timestamp_ms")).alias("hour_start"),
        F.lit(1.0).alias("weight"),
        F.col("written_at").alias("received_at"),
        F.col("write_id").alias("msg_id"),
    )


def _apply_sign(entries_df: DataFrame, sign: int) -> DataFrame:
    weight = (sign * F.col("weight")).cast(WEIGHT_DECIMAL_TYPE)
    return entries_df.select(
        "topic", "hour_start", F.lit(sign).alias("entries"), weight.alias("weight")
    )
