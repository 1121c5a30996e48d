"""Track the most frequent words (heavy hitters) in a stream using bounded state."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topictide.operators.lookup import WordLookupTable
from topictide.operators.word_trends import summarize_heavy_hitters
from topictide.operators.words import explode_words, with_words
from topictide.session import cached
from topictide.sources.batches import Batch
from topictide.sources.stored import TransactionalTable
from topictide.streaming.runner import EVERY_TEN_SECONDS, Trigger, start_foreach_batch


class FrequentWords:
    """Reports every word with a relative frequency of at least ``2 * share``, and none below ``share``.

    Counts are underestimated by at most ``share / 2`` of the total word count, regardless of batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stop_words: WordLookupTable,
        share: float = 0.001,
    ):
        self.summary = TransactionalTable(
            spark, path, "word string, occurrences bigint"
        )
        self.stop_words = stop_words
        self.share = share
        self.counters = math.ceil(2 / share)

    def start(
        self, posts_df: DataFrame, checkpoint: str, trigger: Trigger = EVERY_TEN_SECONDS
    ) -> StreamingQuery:
        """Start a query that merges each batch's word counts into the summary."""
        return start_foreach_batch(
            posts_df.select("text"), self._add, checkpoint, trigger
        )

    def total(self) -> int:
        """Return the exact number of word occurrences processed so far."""
        return self.summary.manifest().notes.get("total_words", 0)

    def read(self) -> DataFrame:
        """Return the current frequent words with their estimated ``occurrences`` and the exact ``total_words``."""
        total_words = self.total()
        frequent_df = self.summary.read().filter(
            F.col("occurrences") >= self.share * total_words
        )
        return frequent_df.withColumn("total_words", F.lit(total_words).cast("bigint"))

    def _add(self, posts_df: DataFrame, batch: Batch) -> None:
        words_df = explode_words(with_words(posts_df, self.stop_words))
        with cached(
            words_df.groupBy("word").agg(F.count("*").alias("occurrences"))
        ) as counts_df:
            total_words = self.total() + (
                counts_df.agg(F.sum("occurrences")).first()[0] or 0
            )
            summary_df = summarize_heavy_hitters(
                self.summary.read().union(counts_df), self.counters
            )
            self.summary.replace(summary_df, batch, notes={"total_words": total_words})
