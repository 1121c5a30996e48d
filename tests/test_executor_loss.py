"""Tests that plans return the same result when all cached blocks and shuffle outputs are lost before each action."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.helpers import assert_rows_equal
from topictide.plans.catalog import all_plans

ACTIONS = (
    (DataFrame, "collect"),
    (DataFrame, "toArrow"),
    (DataFrame, "checkpoint"),
    (DataFrameWriter, "parquet"),
)


def simulate_executor_loss(spark):
    sc = spark.sparkContext._jsc.sc()
    block_manager = sc.env().blockManager()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keySet().toArray():
        block_manager.master().removeRdd(rdd_id, True)
    sc.env().mapOutputTracker().removeOutputsOnExecutor(block_manager.executorId())


@pytest.mark.parametrize("name", ["hourly_weight_deduplicated", "signal_message_count"])
def test_results_are_unchanged_after_executor_loss(
    spark, awkward_dir, monkeypatch, name
):
    expected = all_plans()[name](spark, awkward_dir).toArrow()

    def with_executor_loss(action):
        def wrapper(*args, **kwargs):
            simulate_executor_loss(spark)
            return action(*args, **kwargs)

        return wrapper

    for cls, action in ACTIONS:
        monkeypatch.setattr(cls, action, with_executor_loss(getattr(cls, action)))
    assert_rows_equal(all_plans()[name](spark, awkward_dir), expected)
