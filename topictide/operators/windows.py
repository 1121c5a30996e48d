"""Running totals and sliding-window sums of topic weights, using pane-based aggregation.

A pane aggregates one topic-hour's messages over one short interval. Each message is added to a single pane instead
of to each of the hundreds of overlapping windows that contain it. A topic-hour has at most one pane per interval, so
the window function partitions here do not grow with message volume.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topictide.functions.clock import SECOND_MS, floor_ms, interval_end
from topictide.session import repartition_for_explode

KEYS = ("topic", "hour_start")
PANE_KEYS = "topic string, hour_start timestamp, pane_end timestamp"
PANE_TOTALS = "messages bigint, weight double"

# Weights that are added and later subtracted use decimals to avoid accumulating floating-point error.
WEIGHT_DECIMAL_TYPE = "decimal(38, 22)"


@dataclass(frozen=True)
class SlidingWindow:
    """Windows of ``length_seconds`` over ``time_column``, ending at every multiple of ``slide_seconds``."""

    length_seconds: int = 3_600
    slide_seconds: int = 10
    time_column: str = "received_at"

    def __post_init__(self) -> None:
        if not 0 < self.slide_seconds <= self.length_seconds:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def pane_seconds(self) -> int:
        """The longest pane duration that aligns with every window boundary."""
        return math.gcd(self.length_seconds, self.slide_seconds)

    def panes(self, weights: DataFrame) -> DataFrame:
        """Aggregate ``messages`` and ``weight`` per topic, hour and ``pane_end``."""
        pane_end = interval_end(
            F.unix_millis(self.time_column), self.pane_seconds
        ).alias("pane_end")
        return weights.groupBy(*KEYS, pane_end).agg(
            F.count("*").alias("messages"), F.sum("weight").alias("weight")
        )

    def sums(self, panes: DataFrame) -> DataFrame:
        """Sum ``messages`` and ``weight`` per topic-hour for every window that contains any of its messages.

        A sum changes only when a pane enters or leaves the window. These deltas are accumulated and each total is
        forward-filled until the next delta, so the work is proportional to the output size.
        """
        slide_ms = self.slide_seconds * SECOND_MS
        start_ms = F.unix_millis("pane_end") - self.pane_seconds * SECOND_MS

        def build_delta(after_ms: Column, sign: int) -> Column:
            return F.struct(
                (floor_ms(after_ms, slide_ms) + slide_ms).alias("end_ms"),
                (sign * F.col("messages")).alias("messages"),
                (sign * F.col("weight")).cast(WEIGHT_DECIMAL_TYPE).alias("weight"),
            )

        deltas = F.array(
            build_delta(start_ms, 1),
            build_delta(start_ms + self.length_seconds * SECOND_MS, -1),
        )
        cumulative_window = Window.partitionBy(*KEYS).orderBy("end_ms")
        totals = (
            repartition_for_explode(panes.select(*KEYS, F.inline(deltas)), *KEYS)
            .withColumns(
                {
                    "messages": F.sum("messages").over(cumulative_window),
                    "weight": F.sum("weight").over(cumulative_window).cast("double"),
                    "until_ms": F.lead("end_ms").over(cumulative_window),
                }
            )
            .filter((F.col("messages") > 0) & (F.col("until_ms") > F.col("end_ms")))
        )
        window_ends = F.sequence(
            "end_ms", F.col("until_ms") - slide_ms, F.lit(slide_ms)
        )
        return totals.withColumn("end_ms", F.explode(window_ends)).select(
            F.timestamp_millis("end_ms").alias("window_end"),
            *KEYS,
            "messages",
            "weight",
        )


def running_totals(panes: DataFrame) -> DataFrame:
    """Return each pane's weight (``added``) and the running ``total`` of its topic-hour as of ``batch_end``."""
    cumulative_window = (
        Window.partitionBy(*KEYS)
        .orderBy("pane_end")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return panes.select(
        *KEYS,
        F.col("pane_end").alias("batch_end"),
        F.col("weight").alias("added"),
        F.sum("weight").over(cumulative_window).alias("total"),
    )
