"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import START_MS, ms_to_datetime
from topictide import schemas


def collect_records(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert equal columns and rows, ignoring row order and floating-point error caused by summation order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, list):
        assert all(list(row) == actual.column_names for row in expected)
        expected = pa.Table.from_pylist(
            expected, pa.schema(zip(actual.column_names, actual.schema.types))
        )
    elif isinstance(expected, DataFrame):
        expected = expected.toArrow()
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        assert actual[name].type == expected[name].type, name
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan without truncating its metadata."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df.select("*")._jdf.queryExecution().executedPlan().toString()


def create_messages_df(
    spark: SparkSession, payloads: Iterable[dict | str | None], first_id: int = 0
) -> DataFrame:
    """Create a DataFrame of messages received one second apart. Dictionary payloads are serialized as JSON."""
    rows = [
        (
            msg_id,
            ms_to_datetime(START_MS + 1_000 * msg_id),
            json.dumps(payload) if isinstance(payload, dict) else payload,
        )
        for msg_id, payload in enumerate(payloads, first_id)
    ]
    return create_df(spark, rows, schemas.MESSAGES)


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, list(enumerate(texts)), "id bigint, text string")


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


@contextmanager
def crash_after(owner: object, method: str) -> Iterator[None]:
    """Inject a failure right after the first call to ``method`` completes, and assert that the block raises it."""
    original_method: Callable = getattr(owner, method)

    def call_then_raise(*args, **kwargs) -> None:
        original_method(*args, **kwargs)
        raise RuntimeError("planned crash")

    with mock.patch.object(owner, method, call_then_raise), pytest.raises(
        Exception, match="planned crash"
    ):
        yield


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _sort_table(table: pa.Table) -> pa.Table:
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
