"""Tests for atomic, idempotent table writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward import ms_to_datetime
from tests.helpers import create_df
from topictide.sources import stored
from topictide.sources.batches import Batch
from topictide.sources.stored import (
    ConcurrentModificationError,
    TransactionalTable,
    open_totals_table,
)

SCHEMA = "key string, value bigint"


@pytest.fixture
def rows(spark):
    return lambda **values: create_df(spark, list(values.items()), SCHEMA)


def contents(table):
    return sorted(table.read().collect())


def test_new_table_is_empty(spark, tmp_path):
    assert TransactionalTable(spark, tmp_path / "new", SCHEMA).read().dtypes == [
        ("key", "string"),
        ("value", "bigint"),
    ]
    assert contents(TransactionalTable(spark, tmp_path / "new", SCHEMA)) == []


def test_batch_writes_are_idempotent_per_stream(spark, tmp_path, rows):
    TransactionalTable(spark, tmp_path, SCHEMA).append(
        rows(a=1), Batch("first", 0), notes={"seen": 1}
    )
    table = TransactionalTable(spark, tmp_path, SCHEMA)
    table.append(rows(a=1), Batch("first", 0), notes={"seen": 2})
    table.replace(rows(), Batch("first", 0))
    table.append(rows(b=2), Batch("second", 0))
    assert contents(table) == [("a", 1), ("b", 2)]
    assert table.manifest().notes == {"seen": 1}


def test_reopened_table_loads_latest_manifest(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(stored, "MANIFESTS_PER_SHELF", 2)
    for version in range(1, 5):
        TransactionalTable(spark, tmp_path, SCHEMA).replace(rows(a=version))
        assert TransactionalTable(spark, tmp_path, SCHEMA).manifest().number == version


def test_large_writes_are_not_compacted(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(stored, "WRITES_PER_FOLD", 2)
    monkeypatch.setattr(stored, "FOLD_UP_TO_BYTES", 1)
    table = TransactionalTable(spark, tmp_path, SCHEMA)
    for i in range(3):
        table.append(rows(a=i))
    assert (
        len(table.manifest().folders) == len(contents(table)) == 3
        and table.unused_folders() == []
    )


def test_failed_write_is_not_visible_to_readers(spark, tmp_path, rows):
    table = TransactionalTable(spark, tmp_path, SCHEMA)
    table.append(rows(a=1))
    with pytest.raises(Exception, match="planned crash"):
        table.replace(
            rows(b=2, c=3).filter(
                F.assert_true(F.col("value") < 3, "planned crash").isNull()
            )
        )
    assert contents(table) == [("a", 1)]


def test_reads_have_snapshot_isolation(spark, tmp_path, rows):
    table = TransactionalTable(spark, tmp_path, SCHEMA)
    table.append(rows(a=1))
    snapshot_df = table.read()
    table.replace(rows(b=2))
    assert (snapshot_df.collect(), contents(table)) == ([("a", 1)], [("b", 2)])


def test_replace_overwrites_only_specified_partitions(spark, tmp_path, rows):
    table = TransactionalTable(spark, tmp_path, SCHEMA, partition_by="value")
    table.append(rows(a=1, b=2, c=3))
    table.replace(rows(d=2), partitions=[1, 2])
    assert contents(table) == [("c", 3), ("d", 2)]


def test_accumulated_upserts_are_compacted(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(stored, "WRITES_PER_FOLD", 2)
    table = open_totals_table(spark, tmp_path, "key string", "value bigint")
    for batch_id in range(5):
        table.upsert(rows(a=1, **{f"b{batch_id % 2}": 10}), Batch("stream", batch_id))
    assert contents(table) == [("a", 5), ("b0", 30), ("b1", 20)]
    assert sorted(table.manifest().folders.values()) == [0, 2]
    assert table.look_up(rows(b0=0, z=0).select("key")).collect() == [("b0", 30)]


def test_rewrite_preserves_concurrent_upserts(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(stored, "WRITES_PER_FOLD", 2)
    stream_writer, maintenance_writer = (
        open_totals_table(spark, tmp_path, "key string", "value bigint")
        for _ in range(2)
    )
    stream_writer.upsert(rows(a=1, b=1))

    def drop_b_with_concurrent_upserts(snapshot_df):
        stream_writer.upsert(rows(a=10))
        stream_writer.upsert(rows(c=5))
        return snapshot_df.filter("key != 'b'")

    maintenance_writer.rewrite(drop_b_with_concurrent_upserts)
    assert contents(stream_writer) == [("a", 11), ("c", 5)]


def test_rewrite_fails_on_concurrent_replace(spark, tmp_path, rows):
    slow_writer = TransactionalTable(spark, tmp_path, SCHEMA)
    fast_writer = TransactionalTable(spark, tmp_path, SCHEMA)
    slow_writer.append(rows(a=1))

    def replace_concurrently(snapshot_df):
        fast_writer.replace(rows(b=2))
        return snapshot_df

    with pytest.raises(ConcurrentModificationError):
        slow_writer.rewrite(replace_concurrently)
    assert contents(slow_writer) == [("b", 2)]


def test_purge_removes_only_superseded_writes_from_current_run(spark, tmp_path, rows):
    TransactionalTable(spark, tmp_path, SCHEMA).append(rows(earlier=1))
    table = TransactionalTable(spark, tmp_path, SCHEMA)
    table.replace(rows(own=2))
    (previous_run_dir,) = table.unused_folders()
    table.replace(rows(own=3))
    assert len(table.unused_folders()) == 2
    table.purge()
    assert (
        table.unused_folders() == [previous_run_dir] and Path(previous_run_dir).exists()
    )
    assert contents(table) == [("own", 3)]
