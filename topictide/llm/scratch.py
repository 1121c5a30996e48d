"""Intermediate tables stored in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession

from topictide.session import get_shared_dir
from topictide.sources.files import HadoopDirectory

SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def collect_small(df: DataFrame) -> list[Row]:
    """Collect a DataFrame to the driver. The caller is responsible for bounding its size."""
    with releasing_shuffles(df.sparkSession):
        return df.select("*").collect()


class ScratchTable:
    """A DataFrame materialised as Parquet in a new directory. ``rows`` reads it back with its lineage truncated.

    When used as a context manager, it deletes the directory on exit.
    """

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        self._draft = HadoopDirectory(spark, get_shared_dir(spark)).draft()
        with releasing_shuffles(spark):
            df.write.parquet(self._draft.path)
        self.rows = spark.read.schema(df.schema).parquet(self._draft.path)

    def discard(self) -> None:
        self._draft.discard()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self.discard()
