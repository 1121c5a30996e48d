"""Readers for a data directory with one Parquet file or directory per input table, named ``TABLE.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from topictide import schemas
from topictide.operators.lookup import WordLookupTable
from topictide.operators.words import parse_stop_words
from topictide.sources.channels import ParquetChannel
from topictide.sources.registry import ModelRegistry

TABLE_SCHEMAS = {
    "posts": schemas.POSTS,
    "feed_messages": schemas.MESSAGES,
    "feed_backlog": schemas.MESSAGES,
    "scored_posts": schemas.DOCUMENT_WRITES,
    "weight_messages": schemas.MESSAGES,
    "count_signals": schemas.COUNT_SIGNALS,
    "sentiment_lexicon": schemas.SENTIMENT_LEXICON,
    "stop_word_lines": schemas.STOP_WORD_LINES,
    "track_terms": schemas.TRACK_TERMS,
}

# Large tables whose first column is unique, so hash partitioning on it distributes rows evenly.
TABLES_WITH_UNIQUE_IDS = ("posts", "feed_messages", "weight_messages")

# Session config for the partition count of those tables. Useful when their files have fewer row groups than that.
PARALLELISM_SETTING = "spark.topictide.inputPartitions"

# Limits how much data a job caches, and reprocesses after a failure, when streaming a large table.
BATCH_BYTES_PER_CORE = 512 * 2**20


class InputTable(ParquetChannel):
    """A table that is repartitioned if the session sets a partition count, and otherwise keeps its file splits."""

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        df = super()._load(reader)
        num_partitions = self.spark.conf.get(PARALLELISM_SETTING, None)
        return (
            df.repartition(int(num_partitions), df.columns[0]) if num_partitions else df
        )


class Tables:
    """Reads the tables in a data directory with their declared schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def source(
        self, name: str, spread: bool = True, split_backlog: bool = True
    ) -> ParquetChannel:
        """Return a channel for the named table.

        ``spread`` enables repartitioning, which does not help jobs that only copy or count rows. Files are not
        ordered by time, so jobs that depend on arrival order must disable ``split_backlog`` to read the backlog
        in a single micro-batch.
        """
        batch_bytes = self.spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
        options = {"maxBytesPerTrigger": str(batch_bytes)} if split_backlog else {}
        channel_cls = (
            InputTable if spread and name in TABLES_WITH_UNIQUE_IDS else ParquetChannel
        )
        return channel_cls(
            self.spark, f"{self.path}/{name}.parquet", TABLE_SCHEMAS[name], options
        )

    def read(self, name: str) -> DataFrame:
        return self.source(name).read()

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream that also picks up files added later."""
        return self.source(name).stream()

    def stop_words(self) -> WordLookupTable:
        return parse_stop_words(self.read("stop_word_lines"))

    def lexicon(self) -> WordLookupTable:
        return WordLookupTable(self.read("sentiment_lexicon"))

    def models(self) -> ModelRegistry:
        return ModelRegistry(self.spark, self.path)
