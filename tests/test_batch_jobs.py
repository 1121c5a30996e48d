"""Tests for the batch maintenance jobs, including reruns and runs on already populated tables."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests.awkward import HOUR_MS, START_MS, ms_to_datetime
from tests.helpers import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_records,
    run_sql,
)
from topictide import schemas
from topictide.jobs.documents import expire_documents, rescore_documents
from topictide.jobs.history import (
    open_daily_series,
    open_loaded_series,
    merge_daily_loads,
    roll_up_series,
)
from topictide.plans.feed import COMPACT_ARCHIVE_SQL
from topictide.plans.series import MERGE_WEIGHTS_INTO_SERIES_SQL
from topictide.sources.stores import open_document_store
from topictide.sources.tables import Tables

DAY_MS = 24 * HOUR_MS
HOURLY_SCHEMA = "topic string, hour_start timestamp, weight double"


def test_expiry_has_millisecond_precision_and_does_not_restore_superseded_writes(
    spark, tmp_path
):
    now_ms = START_MS + 20 * DAY_MS

    def make_writes_df(write_id, **ages_ms):
        rows = [
            (write_id, ms_to_datetime(now_ms), post_id, "", now_ms - age, *[None] * 5)
            for post_id, age in ages_ms.items()
        ]
        return create_df(spark, rows, schemas.DOCUMENT_WRITES)

    store = open_document_store(spark, tmp_path)
    expire_documents(store)
    store.upsert(
        make_writes_df(
            1,
            edge=14 * DAY_MS,
            old=14 * DAY_MS + 1,
            future=-DAY_MS,
            backdated=0,
            renewed=19 * DAY_MS,
        )
    )
    store.upsert(make_writes_df(2, backdated=15 * DAY_MS, renewed=0))
    expire_documents(store)
    store.purge()
    on_disk_df = spark.read.parquet(str(tmp_path / "data")).select("id_str", "write_id")
    assert sorted(on_disk_df.collect()) == [("edge", 1), ("future", 1), ("renewed", 2)]

    manifest_before = store.manifest()
    expire_documents(store)
    assert store.manifest() == manifest_before


def test_unchanged_partitions_are_not_rewritten_on_expiry_or_shuffled_on_read(
    spark, tmp_path
):
    def upsert_posts(write_day, **event_days):
        rows = [
            (
                write_day,
                ms_to_datetime(write_day * DAY_MS),
                post_id,
                "",
                day * DAY_MS,
                *[None] * 5,
            )
            for post_id, day in event_days.items()
        ]
        open_document_store(spark, tmp_path).upsert(
            create_df(spark, rows, schemas.DOCUMENT_WRITES)
        )

    def get_partition_dirs():
        return {
            int(name[-2:]) - 1: name
            for name in open_document_store(spark, tmp_path).manifest().folders
        }

    upsert_posts(10, old=1, moved=8, quiet=9, busy=10)
    expire_documents(open_document_store(spark, tmp_path))
    dirs_before = get_partition_dirs()
    upsert_posts(19, moved=19)
    upsert_posts(20, late=10)
    upsert_posts(3, busy=3)

    docs = open_document_store(spark, tmp_path).read()
    expected = {"moved": 19, "quiet": 10, "busy": 10, "late": 20}
    assert dict(docs.select("id_str", "write_id").collect()) == expected | {"old": 10}
    assert re.search(
        r"BroadcastHashJoin .*LeftAnti.*\n(.*Project.*\n)?.*FileScan",
        get_physical_plan(docs),
    )

    store = open_document_store(spark, tmp_path)
    expire_documents(store)
    assert dict(store.read().select("id_str", "write_id").collect()) == expected
    assert "Exchange" not in get_physical_plan(store.read())
    assert (
        sorted(get_partition_dirs()) == [9, 10, 19]
        and get_partition_dirs()[9] == dirs_before[9]
    )
    assert {store.folder / dirs_before[day] for day in (1, 8, 10)} < set(
        store.unused_folders()
    )


def test_rescoring_updates_only_topics_and_is_idempotent(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    store = open_document_store(spark, tmp_path)
    store.upsert(tables.read("scored_posts"))

    def collect_non_topic_fields():
        return collect_records(
            store.read().drop("topic_distribution", "model_version").orderBy("id_str")
        )

    fields_before = collect_non_topic_fields()
    rescore_documents(store, tables.models().current())
    assert collect_non_topic_fields() == fields_before
    assert store.read().select(
        "model_version", F.size("topic_distribution")
    ).distinct().collect() == [(1, 3)]

    rescored_manifest = store.manifest()
    rescore_documents(store, tables.models().current())
    assert store.manifest() == rescored_manifest


def test_incremental_merge_matches_full_load_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    messages_df = Tables(spark, awkward_dir).read("weight_messages")
    first_day = dt.date(2024, 5, 6)
    second_day = dt.date(2024, 5, 7)
    second_day_df = messages_df.filter(
        F.unix_millis("received_at").between(
            START_MS + DAY_MS, START_MS + 2 * DAY_MS - 1
        )
    )

    assert merge_daily_loads(second_day_df, open_loaded_series(spark, tmp_path)) == [
        second_day
    ]
    assert (
        merge_daily_loads(
            messages_df, open_loaded_series(spark, tmp_path), through=second_day
        )[-1]
        == first_day
    )
    assert (
        min(merge_daily_loads(messages_df, open_loaded_series(spark, tmp_path)))
        > second_day
    )
    assert merge_daily_loads(messages_df, open_loaded_series(spark, tmp_path)) == []
    merged_df = open_loaded_series(spark, tmp_path).read().drop("first_load")
    assert_rows_equal(merged_df, run_sql(awkward_dir, MERGE_WEIGHTS_INTO_SERIES_SQL))


def test_second_rollup_overwrites_only_the_days_in_its_input(spark, tmp_path):
    daily_table = open_daily_series(spark, tmp_path)
    roll_up_series(
        create_df(
            spark,
            [("t", ms_to_datetime(0), 1.0), ("t", ms_to_datetime(DAY_MS), 2.0)],
            HOURLY_SCHEMA,
        ),
        daily_table,
    )
    roll_up_series(
        create_df(
            spark,
            [
                ("t", ms_to_datetime(DAY_MS), 2.0),
                ("t", ms_to_datetime(DAY_MS + HOUR_MS), 3.0),
            ],
            HOURLY_SCHEMA,
        ),
        daily_table,
    )
    assert sorted(
        daily_table.read().select("weight", "active_hours", "peak_weight").collect()
    ) == [(1, 1, 1), (5, 2, 3)]
