"""Deduplication, top-N, ranking and cumulative aggregates that avoid shuffling a whole group or table to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topictide.session import materialize

PARTITION_ID_COLUMN = "_slice"
POSITION_COLUMN = "_place"

# monotonically_increasing_id stores a row's position within its partition in the lowest 33 bits.
POSITION_MASK = (1 << 33) - 1


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``output_col``.

    Spark applies the limit in every task before the shuffle (a partial ``WindowGroupLimit``), so even a heavily
    skewed group shuffles only ``n`` rows per task. This optimization applies for ``n`` up to 1,000.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(F.col(output_col) <= n)


def latest(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Hot keys are reduced to one row per task before the shuffle."""
    return top_n_per_group(
        df, key_cols, [F.desc(name) for name in order_by], 1, "_recency"
    ).drop("_recency")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number ordered by ``order_by``, which should have no ties."""
    partitioned = _range_partition_rows(df, order_by)
    row_number = (
        _preceding_partitions_sum(partitioned, F.lit(1)) + F.col(POSITION_COLUMN) + 1
    )
    return partitioned.withColumn(output_col, row_number).drop(
        PARTITION_ID_COLUMN, POSITION_COLUMN
    )


def with_cumulative_sum(
    df: DataFrame, value_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column ``value_col``, including the current row."""
    partitioned = _range_partition_rows(df, order_by)
    cumulative_window = (
        Window.partitionBy(PARTITION_ID_COLUMN)
        .orderBy(POSITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = _preceding_partitions_sum(partitioned, F.col(value_col)) + F.sum(
        value_col
    ).over(cumulative_window)
    return partitioned.withColumn(output_col, total).drop(
        PARTITION_ID_COLUMN, POSITION_COLUMN
    )


def with_preceding_max(
    df: DataFrame,
    value_col: str,
    group_col: str,
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the maximum of ``value_col`` over the preceding rows of the same group, or null for a group's first row.

    A skewed group spans many partitions. Each is scanned by its own task and only its maximum is carried forward.
    """
    partitioned = _range_partition_rows(df, [group_col, *order_by])
    preceding_rows = (
        Window.partitionBy(group_col, PARTITION_ID_COLUMN)
        .orderBy(POSITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_partitions = (
        Window.partitionBy(group_col)
        .orderBy(PARTITION_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_maxima = (
        partitioned.groupBy(group_col, PARTITION_ID_COLUMN)
        .agg(F.max(value_col).alias(value_col))
        .select(
            group_col,
            PARTITION_ID_COLUMN,
            F.max(value_col).over(preceding_partitions).alias(output_col),
        )
    )
    return (
        partitioned.join(preceding_maxima, [group_col, PARTITION_ID_COLUMN], "left")
        .withColumn(
            output_col, F.greatest(output_col, F.max(value_col).over(preceding_rows))
        )
        .drop(PARTITION_ID_COLUMN, POSITION_COLUMN)
    )


def _range_partition_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding each row's partition ID and position within the partition.

    Range boundaries are sampled, so the result is materialized to give later steps and retried tasks the same
    partitioning.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = F.monotonically_increasing_id().bitwiseAND(POSITION_MASK)
    return materialize(
        ordered.withColumns(
            {PARTITION_ID_COLUMN: F.spark_partition_id(), POSITION_COLUMN: position}
        )
    )


def _preceding_partitions_sum(partitioned: DataFrame, value: Column) -> Column:
    """Return the sum of ``value`` over all preceding partitions. Collects one total per partition to the driver."""
    if partitioned.rdd.getNumPartitions() == 1:
        return F.lit(0).cast("bigint")
    totals = dict(partitioned.groupBy(PARTITION_ID_COLUMN).agg(F.sum(value)).collect())
    offsets = accumulate(
        (
            totals.get(partition_id) or 0
            for partition_id in range(max(totals, default=0))
        ),
        initial=0,
    )
    return F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"),
        PARTITION_ID_COLUMN,
    )
