"""Message channels between jobs, backed by Kafka topics or directories of JSON Lines or Parquet files.

Every channel reads and writes rows of ``msg_id``, ``received_at`` and ``payload``, so they are interchangeable.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from topictide import schemas
from topictide.sources.batches import Batch
from topictide.sources.files import HadoopDirectory

KAFKA_PREFIX = "kafka://"
PARQUET_PREFIX = "parquet:"

# A Kafka message ID packs the offset into the high bits and the partition number into this many low bits.
PARTITION_BITS = 16


class Channel(ABC):
    """Base class for message channels. ``options`` are passed to the Spark reader, e.g. to limit the batch size."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str] | None = None):
        self.spark = spark
        self.options = dict(options or {})

    def create(self) -> Channel:
        """Ensure that the channel can be read before anything is published."""
        return self

    def read(self) -> DataFrame:
        """Read all available messages as a batch DataFrame."""
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        """Read messages as a streaming DataFrame, starting from the earliest."""
        return self._load(self.spark.readStream)

    @abstractmethod
    def publish(self, messages_df: DataFrame, batch: Batch | None = None) -> None:
        """Publish one unkeyed UTF-8 message per row."""

    @abstractmethod
    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Load the channel with the given batch or streaming reader."""


class KafkaTopic(Channel):
    """A channel backed by Spark's Kafka connector. Delivery is at-least-once: a failed batch may be sent twice."""

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
    ):
        if not brokers or not topic:
            raise ValueError("a Kafka channel needs brokers and a topic")
        super().__init__(spark, {"kafka.bootstrap.servers": brokers, **(options or {})})
        self.topic = topic

    def publish(self, messages_df: DataFrame, batch: Batch | None = None) -> None:
        values_df = messages_df.select(F.col("payload").alias("value"))
        values_df.write.format("kafka").options(**self.options).option(
            "topic", self.topic
        ).mode("append").save()

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        defaults = {
            "startingOffsets": "earliest",
            "minPartitions": self.spark.sparkContext.defaultParallelism,
        }
        kafka_df = (
            reader.format("kafka")
            .options(**{**defaults, **self.options})
            .option("subscribe", self.topic)
            .load()
        )
        return kafka_df.select(
            (F.shiftleft("offset", PARTITION_BITS) + F.col("partition")).alias(
                "msg_id"
            ),
            F.col("timestamp").alias("received_at"),
            F.col("value").cast("string").alias("payload"),
        )


class DirectoryChannel(Channel):
    """A file-based channel with one subdirectory per batch. Publishing a batch is atomic and idempotent."""

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        super().__init__(spark, {"recursiveFileLookup": "true", **(options or {})})
        self.folder = HadoopDirectory(spark, path)

    def create(self) -> DirectoryChannel:
        self.folder.create()
        return self

    def publish(self, messages_df: DataFrame, batch: Batch | None = None) -> None:
        batch_name = (batch or Batch.one_off()).name
        if self.folder.exists(batch_name):
            return
        staging = self.folder.draft()
        self._save(messages_df, staging.path)
        if not staging.publish(batch_name):
            staging.discard()

    @abstractmethod
    def _save(self, messages_df: DataFrame, path: str) -> None:
        """Write the messages to a new directory."""


class TextChannel(DirectoryChannel):
    """A plain-text channel with one message per line, for interoperability with other tools.

    Only the payload is stored. Arrival time is the file's modification time, and IDs increase with line position.
    """

    def _save(self, messages_df: DataFrame, path: str) -> None:
        messages_df.select(payload_to_line(F.col("payload"))).write.text(path)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return lines_to_messages(
            reader.options(**self.options).text(self.folder.path, lineSep="\n")
        )


class ParquetChannel(DirectoryChannel):
    """A Parquet channel with an explicit schema. Like a broker, it preserves message IDs and arrival times."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = schemas.MESSAGES,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path, options)
        self.schema = schema

    def _save(self, messages_df: DataFrame, path: str) -> None:
        messages_df.write.parquet(path)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        path = self.folder.path
        if isinstance(reader, DataStreamReader) and self.folder.is_file():
            # The streaming file source only accepts a single file if its path is a glob pattern.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.schema(self.schema).options(**self.options).parquet(path)


def lines_to_messages(lines_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert a text file scan to messages. Line IDs are only computed if a job reads ``msg_id``."""
    base_id = F.shiftright(F.xxhash64("_metadata.file_path"), 2) + F.col(
        "_metadata.file_block_start"
    )
    return lines_df.select(
        F.arrow_udf(_assign_line_ids, "bigint")(base_id).alias("msg_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("payload"),
        *extra_cols,
    )


def _assign_line_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Assign sequential IDs from each file block's base ID. Lines take at least one byte, so ranges never overlap."""
    base_id, line_count = None, 0
    for base_ids in (batch.to_numpy() for batch in batches if len(batch)):
        for block in np.split(base_ids, np.flatnonzero(np.diff(base_ids)) + 1):
            base_id, line_count = block[0], (
                line_count if block[0] == base_id else 0
            ) + len(block)
            yield pa.array(block + np.arange(line_count - len(block), line_count))


def payload_to_line(payload: Column) -> Column:
    """Format a payload as one line. Null becomes an empty string, and newlines (whitespace in JSON) become spaces."""
    return F.replace(F.coalesce(payload, F.lit("")), F.lit("\n"), F.lit(" ")).alias(
        "value"
    )


def open_channel(
    spark: SparkSession, uri: str | None, options: Mapping[str, str] | None = None
) -> Channel:
    """Open the channel at ``kafka://BROKERS/TOPIC`` or ``parquet:PATH``. A plain path opens a text channel."""
    if not uri:
        raise ValueError("no topic or folder is named")
    if uri.startswith(KAFKA_PREFIX):
        brokers, _, topic = uri.removeprefix(KAFKA_PREFIX).partition("/")
        return KafkaTopic(spark, brokers, topic, options)
    if uri.startswith(PARQUET_PREFIX):
        return ParquetChannel(spark, uri.removeprefix(PARQUET_PREFIX), options=options)
    return TextChannel(spark, uri, options)
