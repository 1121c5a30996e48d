"""Output tables maintained by the jobs: documents, time series and quarantined messages."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topictide import schemas
from topictide.functions.clock import utc_day
from topictide.operators.documents import latest_documents
from topictide.operators.messages import (
    filter_valid_rows,
    drop_valid_payloads,
    filter_rejected_rows,
)
from topictide.operators.ordering import latest
from topictide.session import cached
from topictide.sources.batches import Batch
from topictide.sources.layered import LayeredTable
from topictide.sources.stored import KeyedTable, TransactionalTable

# Measurement name that dashboards query for the hourly topic weights.
TOPIC_MEASUREMENT = "number_of_tweets"

POINT_KEY = ("measurement", "tags", "time")

# value is the sum of the weights, posts is their count, and known_posts is the count of positive weights.
HOURLY_FIELDS = "value double, posts bigint, known_posts bigint, model_version bigint"


def open_document_store(spark: SparkSession, path: str) -> LayeredTable:
    """Open the table of enriched posts, keyed by ``id_str``, with its base layer partitioned by event day.

    The latest write replaces the entire document, even if writes arrive out of order.
    """
    event_day = utc_day(F.col("timestamp_ms"))
    return LayeredTable(
        spark, path, schemas.DOCUMENT_WRITES, latest_documents, "event_day", event_day
    )


class Quarantine(TransactionalTable):
    """A dead-letter table that stores rejected messages unchanged, along with the rejection reason."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.QUARANTINE)

    @contextmanager
    def screen(
        self,
        decoded_df: DataFrame,
        batch: Batch | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> Iterator[DataFrame]:
        """Quarantine the rows rejected by a decoder and yield the valid rows, cached to avoid recomputation.

        Without a ``batch``, the input is a full dataset and its rejected rows overwrite those of the previous scan.
        """
        with cached(drop_valid_payloads(decoded_df)) as df:
            if batch is None:
                self.replace(filter_rejected_rows(df))
            else:
                self.append(filter_rejected_rows(df), batch, notes)
            yield filter_valid_rows(df).drop("payload")


class SeriesStore:
    """Stores time series points, each with a measurement, a ``topic`` tag, a time in microseconds and fields.

    Writers and readers use flat rows: ``topic``, a timestamp named by ``time_column``, ``weight`` for the field
    ``value``, and the other fields under their own names. Fields that a writer omits are null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        measurement: str = TOPIC_MEASUREMENT,
        fields: str = HOURLY_FIELDS,
        time_column: str = "hour_start",
    ):
        self.measurement = measurement
        self.fields = StructType.fromDDL(fields)
        self.time_column = time_column
        schema = (
            "measurement string, tags struct<topic: string>, time bigint, "
            f"fields {self.fields.simpleString()}, revision bigint"
        )
        self.table = KeyedTable(
            spark, path, schema, lambda df: latest(df, POINT_KEY, ["revision"])
        )

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Upsert points from ``df``, which must be unique by topic and time."""
        self.table.append(self._nest(df), batch)

    def add(self, df: DataFrame, batch: Batch) -> None:
        """Increment the stored fields by the values in ``df``, once per batch. Evaluates ``df`` multiple times."""
        key_columns = ["topic", self.time_column]
        sum_exprs = [
            F.sum(name).alias(name) for name in df.columns if name not in key_columns
        ]
        existing_df = self._flatten(self.points(df)).select(*df.columns)
        self.upsert(existing_df.union(df).groupBy(*key_columns).agg(*sum_exprs), batch)

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the whole series with ``df``."""
        self.table.replace(self._nest(df))

    def points(self, df: DataFrame | None = None) -> DataFrame:
        """Return all points in nested form, or only those matching the topics and times in ``df``."""
        if df is None or not self.table.manifest().folders:
            return self.table.read().drop("revision")
        keys_df = self._nest(df).select(*POINT_KEY)
        min_time, max_time = keys_df.agg(F.min("time"), F.max("time")).first()
        return (
            self.table.look_up(keys_df)
            .filter(F.col("time").between(min_time, max_time))
            .drop("revision")
        )

    def read(self) -> DataFrame:
        """Return all points as flat rows."""
        return self._flatten(self.points())

    def _nest(self, df: DataFrame) -> DataFrame:
        df = df.withColumnRenamed("weight", "value")
        fields = [
            (F.col(name) if name in df.columns else F.lit(None)).alias(name)
            for name in self.fields.names
        ]
        return df.select(
            F.lit(self.measurement).alias("measurement"),
            F.struct("topic").alias("tags"),
            F.unix_micros(self.time_column).alias("time"),
            F.struct(*fields).alias("fields"),
            F.lit(self.table.manifest().number).alias("revision"),
        )

    def _flatten(self, df: DataFrame) -> DataFrame:
        timestamp = F.timestamp_micros("time").alias(self.time_column)
        return df.select(
            "measurement", "tags.topic", timestamp, "fields.*"
        ).withColumnRenamed("value", "weight")
