"""Tests for channels, the archive, the model registry and the shared directory."""

import datetime as dt
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.awkward import HOUR_MS, START_MS, ms_to_datetime
from tests.helpers import (
    assert_rows_equal,
    crash_after,
    create_df,
    create_messages_df,
    session_settings,
)
from topictide.session import new_scratch_path, get_shared_dir
from topictide.sources.batches import Batch
from topictide.sources.channels import (
    KafkaTopic,
    TextChannel,
    ParquetChannel,
    open_channel,
)
from topictide.sources.registry import ModelRegistry, NoPublishedModelError

# Synthetic payloads that catch unintended trimming, escaping or splitting on write.
PAYLOADS = [
    '{"a": "\\n é 🏁"}',
    "  spaced\t",
    "",
    "a,b\rc",
    '"quoted"',
    "twice",
    "twice",
]


def read_payloads(channel):
    return sorted(row.payload for row in channel.read().collect())


@pytest.mark.parametrize("kind", [TextChannel, ParquetChannel])
def test_messages_round_trip_and_replay_is_idempotent(spark, tmp_path, kind):
    channel = kind(spark, tmp_path / "channel").create()
    assert read_payloads(channel) == []
    for batch in (Batch("stream", 0), Batch("stream", 0), None):
        channel.publish(create_messages_df(spark, PAYLOADS), batch)
    assert read_payloads(channel) == sorted(PAYLOADS * 2)


def test_text_channel_writes_one_line_per_message(spark, tmp_path):
    channel = TextChannel(spark, tmp_path)
    channel.publish(create_messages_df(spark, [None, '{\n"a": 1}']))
    assert read_payloads(channel) == ["", '{ "a": 1}']


def test_message_ids_follow_file_line_order(spark, tmp_path):
    lines = [f"line {i % 7}" for i in range(100)]
    (tmp_path / "lines.txt").write_text("\n".join(lines))
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "9",
    }
    with session_settings(spark, small_partition_conf):
        payloads_by_id = dict(
            TextChannel(spark, tmp_path).read().select("msg_id", "payload").collect()
        )
    assert [payloads_by_id[msg_id] for msg_id in sorted(payloads_by_id)] == lines


@pytest.mark.parametrize(
    "address", [None, "", "parquet:", "kafka://broker.invalid:9092", "kafka:///topic"]
)
def test_open_channel_rejects_incomplete_address(spark, address):
    with pytest.raises(ValueError):
        open_channel(spark, address)


def test_kafka_records_are_read_as_messages_and_published_without_keys(spark):
    """The Kafka connector is not installed for tests, so its source and sink are mocked."""
    topic = open_channel(spark, "kafka://broker.invalid:9092/raw")
    assert isinstance(topic, KafkaTopic)
    assert (topic.topic, topic.options) == (
        "raw",
        {"kafka.bootstrap.servers": "broker.invalid:9092"},
    )
    records = [
        (b"key", "é".encode(), 1, 0, ms_to_datetime(0)),
        (None, None, 0, 1, ms_to_datetime(0)),
    ]
    records = create_df(
        spark,
        records,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    with mock.patch.object(DataFrameReader, "load", return_value=records):
        messages_df = topic.read()
    assert messages_df.dtypes == create_messages_df(spark, []).dtypes
    assert [row.payload for row in messages_df.orderBy("msg_id").collect()] == [
        "é",
        None,
    ]
    with mock.patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        topic.publish(messages_df)
    assert mock_save.call_args.args[0]._df.columns == ["value"]


def test_empty_registry_has_no_model(spark, tmp_path):
    registry = ModelRegistry(spark, tmp_path)
    assert not registry.has_model() and registry.terms().isEmpty()
    with pytest.raises(NoPublishedModelError):
        registry.current()


def test_incomplete_publish_is_ignored_and_its_version_is_not_reused(
    spark, tmp_path, awkward_dir
):
    registry = ModelRegistry(spark, tmp_path, inherited=awkward_dir)
    inherited = registry.current()
    with crash_after(ModelRegistry, "_add"):
        registry.publish(inherited, cause="first try")
    assert registry.current() is inherited and registry.version_for("first try") is None

    assert (
        registry.publish(inherited, cause="second try")
        == 11
        == registry.version_for("second try")
    )
    assert [publication.version for publication in registry.latest(9)] == [
        7,
        2,
        3,
        1,
        11,
    ]
    assert registry.current().version == 11
    assert_rows_equal(
        registry.current().terms().select("term_index", "term"),
        inherited.terms().select("term_index", "term"),
    )


@pytest.mark.parametrize(
    ("first_hour", "last_hour", "versions"),
    [(0, 1, [7]), (0, 100, [7, 3]), (100, 149, [3]), (120, 999, [3, 1])],
)
def test_registry_lists_only_models_active_in_time_range(
    spark, awkward_dir, first_hour, last_hour, versions
):
    time_range_us = [
        1_000 * (START_MS + hour * HOUR_MS) for hour in (first_hour, last_hour)
    ]
    assert [
        publication.version
        for publication in ModelRegistry(spark, awkward_dir).in_force(*time_range_us)
    ] == versions


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "job")
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_dir(master):
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
