"""Trending topics: sliding-window sums of decoded topic weights and a top-N leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topictide.operators.ordering import top_n_per_group
from topictide.operators.series import weight_desc_order
from topictide.operators.windows import KEYS, PANE_KEYS, PANE_TOTALS, SlidingWindow
from topictide.session import cached
from topictide.sources.batches import Batch
from topictide.sources.stored import KeyedTable, TransactionalTable, open_totals_table
from topictide.streaming.runner import EVERY_TEN_SECONDS, Trigger, start_foreach_batch

LEADERBOARD_SCHEMA = "weight_rank int, topic string, hour_start timestamp, weight double, window_end timestamp"


def open_pane_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of weight sums per topic, event hour and pane (a short time interval)."""
    return open_totals_table(spark, path, PANE_KEYS, PANE_TOTALS)


def start_pane_query(
    weights_df: DataFrame,
    panes: KeyedTable,
    checkpoint: str,
    window: SlidingWindow = SlidingWindow(),
    trigger: Trigger = EVERY_TEN_SECONDS,
) -> StreamingQuery:
    """Start a query that upserts the window's panes and retains them indefinitely.

    ``window.sums`` and ``running_totals`` derive all historical sums from these panes.
    """
    return start_foreach_batch(
        weights_df,
        lambda df, batch: panes.upsert(window.panes(df), batch),
        checkpoint,
        trigger,
    )


class TrendingLeaderboard:
    """Tracks the top ``size`` (topic, hour) pairs by weight in the latest window, retaining only its panes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window: SlidingWindow = SlidingWindow(),
        size: int = 5,
    ):
        self.panes = open_pane_table(spark, f"{path}/panes")
        self.board = TransactionalTable(spark, f"{path}/board", LEADERBOARD_SCHEMA)
        self.window = window
        self.size = size

    def start(
        self,
        weights_df: DataFrame,
        checkpoint: str,
        trigger: Trigger = EVERY_TEN_SECONDS,
    ) -> StreamingQuery:
        """Start a query that refreshes the leaderboard after every batch."""
        return start_foreach_batch(weights_df, self._refresh, checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return the most recently published leaderboard."""
        return self.board.read()

    def sums(self) -> DataFrame:
        """Return the total weight per topic and hour in the latest window, including those outside the top N."""
        return self.panes.read().groupBy(*KEYS).agg(F.sum("weight").alias("weight"))

    def _refresh(self, weights_df: DataFrame, batch: Batch) -> None:
        with cached(
            self.panes.combine(
                self.panes.read().unionByName(self.window.panes(weights_df))
            )
        ) as panes_df:
            latest_pane_end = panes_df.agg(F.unix_seconds(F.max("pane_end"))).first()[0]
            if latest_pane_end is None:
                return
            window_end = latest_pane_end + -latest_pane_end % self.window.slide_seconds
            self.panes.replace(
                panes_df.filter(
                    F.unix_seconds("pane_end") > window_end - self.window.length_seconds
                ),
                batch,
            )
        sums_df = self.sums().withColumn(
            "window_end", F.timestamp_seconds(F.lit(window_end))
        )
        self.board.replace(
            top_n_per_group(
                sums_df, ["window_end"], weight_desc_order(), self.size, "weight_rank"
            ),
            batch,
        )
