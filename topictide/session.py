"""Spark session setup, shared scratch space and helpers for caching and materializing intermediate results."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "topictide",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with defaults tuned for the jobs. Results do not depend on these defaults."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out. It then gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            temp_dir = tempfile.TemporaryDirectory(
                prefix="topictide-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            checkpoint_dir = temp_dir.name
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. With Arrow, Spark knows its size and reads it without a task."""
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), column_names) if rows else [], schema
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that its contents do not change after executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(
    rows: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, for iterative results and data read one partition at a time.

    A checkpoint retains its plan's size estimate, which would grow without bound across iterative joins.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    writer = (
        rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else rows.write
    )
    writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_for_explode(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so that AQE does not coalesce partitions based on their pre-explode size."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
