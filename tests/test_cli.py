"""End-to-end tests for every CLI command, chained through output directories as in production."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from topictide.cli import build_parser, main
from topictide.jobs.compaction import open_compacted_table
from topictide.jobs.history import open_daily_series, open_loaded_series
from topictide.sources.registry import ModelRegistry
from topictide.sources.stores import SeriesStore, open_document_store


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
    )


def get_total_weight(table):
    return table.read().agg(F.sum("weight")).first()[0]


def test_individual_jobs_run_in_sequence(spark, awkward_dir, tmp_path, run, capsys):
    run(f"replay --posts {awkward_dir}/posts.parquet --target parquet:@feed")
    run(
        "ingest --source parquet:@feed --target @raw --terms #f1 #f10 --languages --checkpoint @at/ingest --once"
    )
    run("archive --source @raw --archive @archive --checkpoint @at/archive --once")
    run(
        "train --archive @archive --models @models --topics 2 --iterations 1 --mixes @mixes --quarantine @lines"
    )
    assert "topic_1" in capsys.readouterr().out

    store_args = "--documents @documents --weights @weights --quarantine @bad"
    run(
        f"classify --source @raw --models @models {store_args} --checkpoint @at/classify --once"
    )
    run(
        "hourly-series --source @weights --series @series --checkpoint @at/series --once"
    )
    streamed_weight = get_total_weight(SeriesStore(spark, tmp_path / "series"))
    run("rebuild-series --archive @archive --models @models --series @series")
    run("roll-up --series @series --daily @daily --since 1970-01-01")
    run(
        f"merge-loads --source @weights --series @loaded --through {dt.date.today() + dt.timedelta(days=2)}"
    )
    assert (
        get_total_weight(open_daily_series(spark, tmp_path / "daily"))
        == pytest.approx(streamed_weight)
        and streamed_weight > 50
    )
    assert get_total_weight(
        open_loaded_series(spark, tmp_path / "loaded")
    ) == pytest.approx(streamed_weight)
    run("trending --source @weights --state @trending --once")
    assert "weight_rank" in capsys.readouterr().out

    store = open_document_store(spark, tmp_path / "documents")
    run(
        "compact --source @archive --table @compacted --checkpoint @at/compact --reader-option maxFilesPerTrigger=1"
    )
    stored_count = store.read().count()
    assert (
        open_compacted_table(spark, tmp_path / "compacted").read().count()
        == stored_count
    )

    run("refine --archive @archive --models @models --iterations 1")
    run(
        "learn-online --source @raw --models @models --state @online --retention 0.5 --once"
    )
    run("rescore --documents @documents --models @models")
    run("expire --documents @documents --keep-days 10000")
    assert (
        0
        < store.read().filter("model_version = 3").count()
        == store.read().count()
        < stored_count
    )


def test_combined_pipelines_run_end_to_end(spark, awkward_dir, tmp_path, run):
    feed = f"parquet:{awkward_dir}/feed_messages.parquet"
    run(f"stream-layer --source {feed} --root @layer --signals @signals --once")
    training_args = "--archive @layer/archive --models @layer/models --iterations 1"
    run(
        f"retrain --source @signals {training_args} --threshold 100 --state @retraining --once"
    )
    run(f"stream-layer --source {feed} --root @layer --signals @signals --once")
    run(
        f"closed-loop --source {feed} --root @loop --signals @loop-signals --iterations 1 --once"
    )
    run(f"end-to-end --source {feed} --root @whole --models @layer/models")
    doc_counts = [
        open_document_store(spark, tmp_path / root / "documents").read().count()
        for root in ("layer", "loop", "whole")
    ]
    assert doc_counts[0] == doc_counts[1] > doc_counts[2] > 0
    assert ModelRegistry(spark, tmp_path / "layer" / "models").newest().version == 1


def test_plan_command_writes_output(spark, awkward_dir, tmp_path, run):
    run(f"plan --name describe_saved_topics --data {awkward_dir} --output @topics")
    assert (
        spark.read.parquet(str(tmp_path / "topics")).count() == 3 * (2 + 5 + 3) + 2 * 4
    )


def test_training_exits_with_error_on_empty_archive(tmp_path, run):
    (tmp_path / "archive").mkdir()
    with pytest.raises(SystemExit, match="holds no document"):
        run("train --archive @archive --models @models")


def test_streams_require_a_target_and_default_to_a_ten_second_trigger():
    with pytest.raises(SystemExit):
        build_parser().parse_args("ingest --source a --checkpoint b".split())
    assert (
        build_parser().parse_args("stream-layer --source a --root b".split()).interval
        == "10 seconds"
    )


def test_online_training_interval_defaults_to_one_hour_and_can_be_overridden():
    args = "learn-online --source a --models b --state c".split()
    assert build_parser().parse_args(args).interval == "1 hour"
    assert (
        build_parser().parse_args([*args, "--interval", "5 minutes"]).interval
        == "5 minutes"
    )
