"""The command line: one command per job.

A channel is ``kafka://BROKERS/TOPIC``, ``parquet:FOLDER`` or a plain folder of JSON lines, such as an archive.
An archive or the models are in a folder or, as ``objects:PATH``, on an object store.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictide import schemas
from topictide.functions.clock import SECOND_MS, day_start
from topictide.jobs.compaction import compact, open_compacted_table
from topictide.jobs.documents import RETENTION_DAYS, expire_documents, rescore_documents
from topictide.jobs.history import (
    open_daily_series,
    open_loaded_series,
    merge_daily_loads,
    rebuild_series,
    roll_up_series,
)
from topictide.jobs.lineage import LineageHistory
from topictide.jobs.training import (
    ArchiveTrainer,
    refine_newest_model,
    training_mix_table,
)
from topictide.operators.feed import RETRAIN_EVERY
from topictide.operators.lookup import WordLookupTable
from topictide.operators.messages import (
    filter_valid_rows,
    decode_corpus,
    decode_posts,
    decode_weights,
    encode_posts,
)
from topictide.operators.windows import SlidingWindow
from topictide.plans.catalog import all_plans
from topictide.session import build_session
from topictide.sources.archive import RECORDS, RawArchive
from topictide.sources.channels import (
    Channel,
    TextChannel,
    ParquetChannel,
    open_channel,
)
from topictide.sources.connectors import ExternalSink, search_index
from topictide.sources.object_store import (
    OBJECTS_PREFIX,
    ObjectRegistry,
    inventory,
    open_archive,
    open_registry,
)
from topictide.sources.stores import Quarantine, SeriesStore, open_document_store
from topictide.sources.word_lists import read_lexicon, read_stop_words
from topictide.streaming import learning
from topictide.streaming.application import Application
from topictide.streaming.classify import start_classifier
from topictide.streaming.corrections import DeduplicatedSums
from topictide.streaming.frequent import FrequentWords
from topictide.streaming.indexing import ActionFolder, start_indexing
from topictide.streaming.intake import (
    TRACKED_LANGUAGES,
    TRACKED_TERMS,
    start_ingest,
    start_intake,
)
from topictide.streaming.runner import (
    AVAILABLE_NOW,
    EVERY_HOUR,
    EVERY_TEN_SECONDS,
    Trigger,
)
from topictide.streaming.series import (
    mood_table,
    start_closing_series,
    start_hourly_mood,
    start_hourly_series,
)
from topictide.streaming.state import TopicStateStore, decayed_sum
from topictide.streaming.windows import (
    TrendingLeaderboard,
    open_pane_table,
    start_pane_query,
)
from topictide.topics.evaluation import term_probabilities
from topictide.topics.training import TrainingSettings

Command = Callable[[SparkSession, Namespace], None]

OPTIONS = {
    "source": {"help": "channel to read"},
    "target": {"help": "channel to publish to"},
    "weights": {"help": "channel for the topic weights"},
    "signals": {"help": "channel for the count signals"},
    "export": {"help": "channel for the changed points, in line protocol"},
    "checkpoint": {"help": "folder in which the job remembers how far it has read"},
    "root": {
        "help": "folder for all data sets and checkpoints that are not named otherwise"
    },
    "state": {"help": "folder for the job's checkpoint and its own tables"},
    "archive": {"help": "folder of the raw archive, or objects:PATH"},
    "models": {"help": "folder of the saved models, or objects:PATH"},
    "copy": {
        "metavar": "objects:PATH",
        "help": "object store that receives the models",
    },
    "writes": {"help": "Parquet file or folder of enriched posts"},
    "index": {"help": "name of the search index"},
    "actions": {"help": "folder for the index actions"},
    "documents": {"help": "folder of the document store"},
    "series": {"help": "folder of the hourly series"},
    "daily": {"help": "folder of the daily series"},
    "table": {"help": "folder of the compacted posts"},
    "posts": {"help": "Parquet file or folder of decoded posts"},
    "quarantine": {"help": "folder for the messages that cannot be used"},
    "mixes": {"help": "folder for the topic mix of every training document"},
    "search-index": {
        "metavar": "NODES/INDEX",
        "help": "Elasticsearch index that also receives the documents",
    },
    "lexicon": {
        "help": "sentiment lexicon as CSV or Parquet, instead of the built-in one"
    },
    "stop-words": {
        "nargs": "*",
        "default": (),
        "help": "files of comma-separated custom stop words",
    },
    "general-stop-words": {"help": "file to use instead of Spark's English stop words"},
    "terms": {
        "nargs": "+",
        "default": TRACKED_TERMS,
        "help": "tags, mentions, words or phrases to keep",
    },
    "languages": {
        "nargs": "*",
        "default": TRACKED_LANGUAGES,
        "help": "languages to keep; none means all",
    },
    "topics": {
        "type": int,
        "default": TrainingSettings.topic_count,
        "help": "number of topics",
    },
    "iterations": {
        "type": int,
        "default": TrainingSettings.iterations,
        "help": "passes over the documents",
    },
    "tolerance": {
        "type": float,
        "help": "stop early once a pass gains less log likelihood per word",
    },
    "vocabulary-size": {
        "type": int,
        "default": TrainingSettings.vocabulary_size,
        "help": "most terms in a model",
    },
    "token-pattern": {
        "default": TrainingSettings.token_pattern,
        "help": "Java regular expression for one token",
    },
    "seed": {
        "type": int,
        "default": TrainingSettings.seed,
        "help": "seed of the starting weights",
    },
    "threshold": {
        "type": int,
        "default": RETRAIN_EVERY,
        "help": "messages between two trainings",
    },
    "run-id": {
        "type": int,
        "default": 0,
        "help": "change this when the signalled count has started again from 0",
    },
    "retention": {
        "type": float,
        "default": 1.0,
        "help": "share of the old weights that each batch keeps",
    },
    "window-seconds": {
        "type": int,
        "default": SlidingWindow.length_seconds,
        "help": "length of the window",
    },
    "slide-seconds": {
        "type": int,
        "default": SlidingWindow.slide_seconds,
        "help": "time between two windows",
    },
    "lateness": {
        "default": "1 hour",
        "help": "how long an hour stays open after its end, in event time",
    },
    "half-life-seconds": {
        "type": int,
        "default": 3_600,
        "help": "age at which a weight counts half",
    },
    "keep-days": {
        "type": int,
        "default": RETENTION_DAYS,
        "help": "age at which a document expires",
    },
    "through": {
        "type": dt.date.fromisoformat,
        "help": "last UTC day to load, instead of yesterday",
    },
    "since": {
        "type": dt.date.fromisoformat,
        "help": "first UTC day to roll up, instead of all",
    },
    "interval": {
        "default": EVERY_TEN_SECONDS["processingTime"],
        "help": "time between two batches",
    },
    "once": {"action": "store_true", "help": "process what is there and end"},
    "reader-option": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "option for Spark's reader",
    },
    "name": {
        "choices": list(all_plans()),
        "metavar": "PLAN",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "folder of input tables"},
    "output": {"help": "new Parquet folder for the result, which is otherwise shown"},
}
STREAMING_OPTIONS = ("interval", "once", "reader-option")
STOP_WORD_OPTIONS = ("stop-words", "general-stop-words")
TRAINING_OPTIONS = (
    *STOP_WORD_OPTIONS,
    "topics",
    "iterations",
    "tolerance",
    "seed",
    "vocabulary-size",
    "token-pattern",
)
APPLICATION_OPTIONS = (
    "archive",
    "models",
    "signals",
    "weights",
    "lexicon",
    "search-index",
)

COMMANDS: dict[str, tuple[Command, Sequence[str], Sequence[str]]] = {}


def command(
    name: str, *required: str, optional: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register a function as a subcommand with options from ``OPTIONS``. Its docstring is the help text."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, required, optional)
        return handler

    return register


@command(
    "ingest",
    "source",
    "target",
    "checkpoint",
    optional=("terms", "languages", *STREAMING_OPTIONS),
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish the feed's posts that hold a tracked term."""
    target = open_channel(spark, args.target)
    query = start_ingest(
        _read_stream(spark, args),
        target,
        args.checkpoint,
        args.terms,
        args.languages,
        _build_trigger(args),
    )
    query.awaitTermination()


@command("replay", "posts", "target")
def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish decoded posts as raw messages, to backfill the stream."""
    open_channel(spark, args.target).publish(
        encode_posts(ParquetChannel(spark, args.posts, schemas.POSTS).read())
    )


@command("archive", "source", "archive", "checkpoint", optional=STREAMING_OPTIONS)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive every raw message."""
    target = open_archive(spark, args.archive)
    start_intake(
        _read_stream(spark, args), args.checkpoint, target, trigger=_build_trigger(args)
    ).awaitTermination()


@command(
    "train", "archive", "models", optional=("mixes", "quarantine", *TRAINING_OPTIONS)
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a topic model on the whole archive, publish it and show its top terms."""
    trainer = ArchiveTrainer(
        open_archive(spark, args.archive),
        _load_stop_words(spark, args),
        open_registry(spark, args.models),
        _build_training_settings(args),
        Quarantine(spark, args.quarantine) if args.quarantine else None,
        training_mix_table(spark, args.mixes) if args.mixes else None,
    )
    version = trainer.run()
    if version is None:
        raise SystemExit(
            f"the archive at {args.archive} holds no document; no model was published"
        )
    term_probabilities(trainer.registry.terms([version]), 3).orderBy(
        "topic", "term_rank"
    ).show(3 * args.topics)


@command(
    "retrain",
    "source",
    "archive",
    "models",
    "state",
    optional=("threshold", "run-id", *TRAINING_OPTIONS, *STREAMING_OPTIONS),
)
def retrain(spark: SparkSession, args: Namespace) -> None:
    """Watch the count signals and train a new model whenever enough messages have come."""
    raw_archive = open_archive(spark, args.archive)
    registry = open_registry(spark, args.models)
    learning.start_retraining(
        learning.as_signals(_read_stream(spark, args), args.run_id),
        ArchiveTrainer(
            raw_archive,
            _load_stop_words(spark, args),
            registry,
            _build_training_settings(args),
        ),
        learning.answer_table(spark, f"{args.state}/answers"),
        Quarantine(spark, f"{args.state}/quarantine"),
        f"{args.state}/checkpoint",
        args.threshold,
        trigger=_build_trigger(args),
    ).awaitTermination()


@command("refine", "archive", "models", optional=("iterations",))
def refine(spark: SparkSession, args: Namespace) -> None:
    """Refit the newest model to the archive, keeping its terms and topic numbers."""
    documents = filter_valid_rows(
        decode_corpus(open_archive(spark, args.archive).read())
    )
    refine_newest_model(documents, open_registry(spark, args.models), args.iterations)


@command(
    "learn-online",
    "source",
    "models",
    "state",
    optional=("retention", *STREAMING_OPTIONS),
)
def learn_online(spark: SparkSession, args: Namespace) -> None:
    """Update the newest model from every batch of raw messages."""
    learning.start_online_training(
        filter_valid_rows(decode_corpus(_read_stream(spark, args))),
        open_registry(spark, args.models),
        learning.occurrence_table(spark, f"{args.state}/occurrences"),
        f"{args.state}/checkpoint",
        args.retention,
        _build_trigger(args),
    ).awaitTermination()


@command(
    "classify",
    *("source", "models", "documents", "weights", "quarantine", "checkpoint"),
    optional=("lexicon", "search-index", *STREAMING_OPTIONS),
)
def classify(spark: SparkSession, args: Namespace) -> None:
    """Tag raw posts with sentiment and topics, store them and publish their topic weights."""
    start_classifier(
        _read_stream(spark, args),
        open_registry(spark, args.models),
        read_lexicon(spark, args.lexicon),
        open_document_store(spark, args.documents),
        open_channel(spark, args.weights),
        Quarantine(spark, args.quarantine),
        args.checkpoint,
        _build_search_sink(args),
        _build_trigger(args),
    ).awaitTermination()


@command(
    "index", "writes", "index", "actions", "checkpoint", optional=("interval", "once")
)
def index(spark: SparkSession, args: Namespace) -> None:
    """Export enriched posts as versioned actions for a search index."""
    writes = ParquetChannel(spark, args.writes, schemas.DOCUMENT_WRITES).stream()
    action_sink = ActionFolder(spark, args.actions, args.index)
    start_indexing(
        writes, action_sink, args.checkpoint, _build_trigger(args)
    ).awaitTermination()


@command(
    "stream-layer",
    "source",
    "root",
    optional=(*APPLICATION_OPTIONS, *STREAMING_OPTIONS),
)
def stream_layer(spark: SparkSession, args: Namespace) -> None:
    """Archive, count and classify raw messages."""
    _build_application(spark, args, _open_source(spark, args)).run_stream_layer(
        _build_trigger(args)
    )


@command(
    "closed-loop",
    "source",
    "root",
    optional=("threshold", *APPLICATION_OPTIONS, *TRAINING_OPTIONS, *STREAMING_OPTIONS),
)
def closed_loop(spark: SparkSession, args: Namespace) -> None:
    """Run the stream layer from a cold start and retrain its model as the archive grows."""
    _build_application(spark, args, _open_source(spark, args)).run_closed_loop(
        args.threshold, _build_trigger(args)
    )


@command(
    "end-to-end",
    "source",
    "root",
    optional=(
        "terms",
        "languages",
        "reader-option",
        *APPLICATION_OPTIONS,
        *TRAINING_OPTIONS,
    ),
)
def end_to_end(spark: SparkSession, args: Namespace) -> None:
    """Take what is new in the feed through every job, up to the hourly series."""
    _build_application(spark, args).run_end_to_end(
        _read_stream(spark, args), args.terms, args.languages
    )


@command(
    "hourly-series",
    "source",
    "series",
    "checkpoint",
    optional=("quarantine", "export", *STREAMING_OPTIONS),
)
def hourly_series(spark: SparkSession, args: Namespace) -> None:
    """Sum topic weights per event hour into a time series."""
    start_hourly_series(
        _read_stream(spark, args),
        SeriesStore(spark, args.series),
        Quarantine(spark, args.quarantine or f"{args.series}/quarantine"),
        args.checkpoint,
        _open_optional_channel(spark, args.export),
        _build_trigger(args),
    ).awaitTermination()


@command(
    "closing-series",
    "source",
    "series",
    "checkpoint",
    optional=("lateness", *STREAMING_OPTIONS),
)
def closing_series(spark: SparkSession, args: Namespace) -> None:
    """Sum topic weights per event hour, and close each hour once the stream has moved on."""
    series = SeriesStore(spark, args.series)
    query = start_closing_series(
        _read_weight_stream(spark, args),
        series,
        args.checkpoint,
        args.lateness,
        _build_trigger(args),
    )
    query.awaitTermination()


@command("deduplicated-series", "source", "state", optional=STREAMING_OPTIONS)
def deduplicated_series(spark: SparkSession, args: Namespace) -> None:
    """Sum topic weights per event hour, counting only the latest weights of each post."""
    sums = DeduplicatedSums(spark, args.state, keys=["id_str", "topic"])
    sums.start(
        _read_weight_stream(spark, args),
        f"{args.state}/checkpoint",
        _build_trigger(args),
    ).awaitTermination()


@command(
    "panes",
    "source",
    "state",
    optional=("window-seconds", "slide-seconds", *STREAMING_OPTIONS),
)
def panes(spark: SparkSession, args: Namespace) -> None:
    """Keep the short sums of topic weights from which running totals and all sliding windows are read."""
    table = open_pane_table(spark, f"{args.state}/panes")
    window = SlidingWindow(args.window_seconds, args.slide_seconds)
    start_pane_query(
        _read_weight_stream(spark, args),
        table,
        f"{args.state}/checkpoint",
        window,
        _build_trigger(args),
    ).awaitTermination()


@command(
    "trend-scores",
    "source",
    "state",
    optional=("half-life-seconds", *STREAMING_OPTIONS),
)
def trend_scores(spark: SparkSession, args: Namespace) -> None:
    """Keep a score per topic in which older weights fade."""
    state_store = TopicStateStore(
        spark, f"{args.state}/states", decayed_sum(args.half_life_seconds * SECOND_MS)
    )
    state_store.start(
        _read_weight_stream(spark, args),
        f"{args.state}/checkpoint",
        _build_trigger(args),
    ).awaitTermination()


@command("hourly-mood", "source", "state", optional=("lexicon", *STREAMING_OPTIONS))
def hourly_mood(spark: SparkSession, args: Namespace) -> None:
    """Keep the volume and sentiment of raw posts per event hour."""
    posts = filter_valid_rows(decode_posts(_read_stream(spark, args)))
    sentiment_table = mood_table(spark, f"{args.state}/hours")
    lexicon = read_lexicon(spark, args.lexicon)
    start_hourly_mood(
        posts,
        lexicon,
        sentiment_table,
        f"{args.state}/checkpoint",
        _build_trigger(args),
    ).awaitTermination()


@command(
    "frequent-words",
    "source",
    "state",
    optional=(*STOP_WORD_OPTIONS, *STREAMING_OPTIONS),
)
def frequent_words(spark: SparkSession, args: Namespace) -> None:
    """Track the most frequent words of raw posts, as candidates for the stop list."""
    posts = filter_valid_rows(decode_corpus(_read_stream(spark, args)))
    word_tracker = FrequentWords(
        spark, f"{args.state}/summary", _load_stop_words(spark, args)
    )
    word_tracker.start(
        posts, f"{args.state}/checkpoint", _build_trigger(args)
    ).awaitTermination()
    word_tracker.read().orderBy(F.desc("occurrences")).show()


@command(
    "trending",
    "source",
    "state",
    optional=("window-seconds", "slide-seconds", *STREAMING_OPTIONS),
)
def trending(spark: SparkSession, args: Namespace) -> None:
    """Keep a board of the heaviest topic hours among the weights that arrived lately."""
    leaderboard = TrendingLeaderboard(
        spark, args.state, SlidingWindow(args.window_seconds, args.slide_seconds)
    )
    leaderboard.start(
        _read_weight_stream(spark, args),
        f"{args.state}/checkpoint",
        _build_trigger(args),
    ).awaitTermination()
    leaderboard.read().orderBy("weight_rank").show()


@command("rebuild-series", "archive", "models", "series", optional=("quarantine",))
def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Recompute the hourly series from the archive with the newest model."""
    rebuild_series(
        open_archive(spark, args.archive),
        open_registry(spark, args.models).current(),
        SeriesStore(spark, args.series),
        Quarantine(spark, args.quarantine or f"{args.series}/skipped-lines"),
    )


@command("lineage-series", "archive", "models", "series")
def lineage_series(spark: SparkSession, args: Namespace) -> None:
    """Follow the topics through all published models and rebuild one hourly history per subject."""
    posts = filter_valid_rows(decode_posts(open_archive(spark, args.archive).read()))
    LineageHistory(spark, args.series).rebuild(posts, open_registry(spark, args.models))


@command("copy-models", "models", "copy")
def copy_models(spark: SparkSession, args: Namespace) -> None:
    """Copy saved models to an object store, with their versions and times."""
    ObjectRegistry(spark, args.copy.removeprefix(OBJECTS_PREFIX)).copy_from(
        open_registry(spark, args.models)
    )


@command("inventory", "archive", "models")
def list_inventory(spark: SparkSession, args: Namespace) -> None:
    """List the archived days and the published models that a reader finds."""
    items = inventory(
        open_archive(spark, args.archive), open_registry(spark, args.models)
    )
    for row in items.orderBy("kind", "item").toLocalIterator():
        print(*row, sep="\t")


@command("merge-loads", "source", "series", optional=("through", "reader-option"))
def merge_loads(spark: SparkSession, args: Namespace) -> None:
    """Add the weights of every complete day that is not loaded yet to an hourly series with a load history."""
    end_date = args.through or dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(
        days=1
    )
    for day in merge_daily_loads(
        _open_source(spark, args).read(),
        open_loaded_series(spark, args.series),
        end_date,
    ):
        print(f"merged {day}")


@command("roll-up", "series", "daily", optional=("since",))
def roll_up(spark: SparkSession, args: Namespace) -> None:
    """Roll the hourly series up into daily points."""
    hourly_points = SeriesStore(spark, args.series).read()
    if args.since:
        hourly_points = hourly_points.filter(
            F.col("hour_start") >= day_start(F.lit(args.since))
        )
    roll_up_series(hourly_points, open_daily_series(spark, args.daily))


@command("rescore", "documents", "models")
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Give all stored documents the topic mixes of the newest model."""
    rescore_documents(
        open_document_store(spark, args.documents),
        open_registry(spark, args.models).current(),
    )


@command("expire", "documents", optional=("keep-days",))
def expire(spark: SparkSession, args: Namespace) -> None:
    """Drop old documents from the store, and list the folders that it no longer uses."""
    store = open_document_store(spark, args.documents)
    expire_documents(store, args.keep_days)
    print(*store.unused_folders(), sep="\n")


@command("compact", "source", "table", "checkpoint", optional=("reader-option",))
def compact_posts(spark: SparkSession, args: Namespace) -> None:
    """Merge newly archived posts into a table by event day that has each post once."""
    compact(
        _read_stream(spark, args),
        open_compacted_table(spark, args.table),
        args.checkpoint,
    )


@command("plan", "name", "data", optional=("output",))
def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made plan over a data folder."""
    result = all_plans()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="topictide", description=__doc__)
    parser.set_defaults(
        **{
            name.replace("-", "_"): settings.get("default")
            for name, settings in OPTIONS.items()
        }
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )
        subparser.set_defaults(run=handler)
    subparsers.choices["learn-online"].set_defaults(
        interval=EVERY_HOUR["processingTime"]
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected command, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("topictide").setLevel(logging.INFO)
    args.run(spark or build_session(f"topictide {args.command}"), args)


def _open_source(spark: SparkSession, args: Namespace) -> Channel:
    options = dict(option.split("=", 1) for option in args.reader_option)
    channel = open_channel(spark, args.source, options)
    is_archive = isinstance(channel, TextChannel) and channel.folder.exists(RECORDS)
    return RawArchive(spark, args.source, options) if is_archive else channel


def _read_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return _open_source(spark, args).stream()


def _read_weight_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return filter_valid_rows(decode_weights(_read_stream(spark, args))).drop("payload")


def _load_stop_words(spark: SparkSession, args: Namespace) -> WordLookupTable:
    return read_stop_words(spark, args.stop_words, args.general_stop_words)


def _open_optional_channel(spark: SparkSession, address: str | None) -> Channel | None:
    return open_channel(spark, address) if address else None


def _build_trigger(args: Namespace) -> Trigger:
    return AVAILABLE_NOW if args.once else {"processingTime": args.interval}


def _build_training_settings(args: Namespace) -> TrainingSettings:
    return TrainingSettings(
        args.topics,
        args.iterations,
        args.seed,
        args.tolerance,
        args.vocabulary_size,
        args.token_pattern,
    )


def _build_search_sink(args: Namespace) -> ExternalSink | None:
    return (
        search_index(*args.search_index.rsplit("/", 1)) if args.search_index else None
    )


def _build_application(
    spark: SparkSession, args: Namespace, raw_channel: Channel | None = None
) -> Application:
    return Application(
        spark,
        args.root,
        _load_stop_words(spark, args),
        read_lexicon(spark, args.lexicon),
        _build_training_settings(args),
        raw_channel,
        _open_optional_channel(spark, args.signals),
        _open_optional_channel(spark, args.weights),
        args.models,
        _build_search_sink(args),
        args.archive,
    )
