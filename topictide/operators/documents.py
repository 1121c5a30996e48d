"""Deduplication of enriched posts and the reports built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictide.functions.clock import hour_start, utc_day
from topictide.functions.mixes import get_dominant_topic, to_ranking_weight
from topictide.operators.lookup import WordLookupTable
from topictide.operators.ordering import latest, top_n_per_group
from topictide.operators.words import explode_words, with_words
from topictide.session import materialize

WRITE_ORDER = ("written_at", "write_id")
UNKNOWN_TIME_ZONE = "unknown"
BINS_PER_UNIT = 4

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile within its group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def latest_documents(writes: DataFrame) -> DataFrame:
    """Return the latest record for each ``id_str``. Nulls are not filled in from earlier writes."""
    return latest(writes, ["id_str"], WRITE_ORDER)


def flatten_documents(documents: DataFrame, topic_count: int) -> DataFrame:
    """Flatten the three map columns into one column per key. A missing map or key yields null."""
    map_keys = {
        "user_info": ["screen_name", "time_zone"],
        "sentiment": ["polarity", "subjectivity"],
        "topic_distribution": [f"topic_{i}" for i in range(topic_count)],
    }
    columns = {
        key: F.col(map_col)[key] for map_col, keys in map_keys.items() for key in keys
    }
    return documents.withColumns(columns).drop(*map_keys)


def aggregate_hourly_topic_sentiment(documents: DataFrame) -> DataFrame:
    """Aggregate document count, weight and weighted mean sentiment per topic and hour, using positive weights only."""
    scored = documents.select(
        hour_start(F.col("timestamp_ms")).alias("hour_start"),
        *_sentiment_columns(),
        "topic_distribution",
    ).dropna(subset=["polarity", "subjectivity"])
    return (
        _explode_topic_weights(scored)
        .filter(F.col("weight") > 0)
        .groupBy("topic", "hour_start")
        .agg(
            F.count("*").alias("documents"),
            F.sum("weight").alias("weight"),
            _weighted_mean("polarity").alias("mean_polarity"),
            _weighted_mean("subjectivity").alias("mean_subjectivity"),
        )
    )


def aggregate_topics_by_time_zone(documents: DataFrame) -> DataFrame:
    """Aggregate document count, distinct authors, weight and weighted mean polarity per author time zone and topic."""
    time_zone = F.coalesce(
        F.nullif(F.col("user_info")["time_zone"], F.lit("")), F.lit(UNKNOWN_TIME_ZONE)
    )
    projected = documents.select(
        time_zone.alias("time_zone"),
        _author(),
        *_sentiment_columns(),
        "topic_distribution",
    )
    return (
        _explode_topic_weights(projected)
        .groupBy("time_zone", "topic")
        .agg(
            F.count("*").alias("documents"),
            F.count_distinct("screen_name").alias("authors"),
            F.sum("weight").alias("weight"),
            _weighted_mean("polarity").alias("mean_polarity"),
        )
    )


def get_top_authors(documents: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` authors by weight per topic, with each author's share of the topic's weight."""
    authors = materialize(
        _explode_topic_weights(documents.select(_author(), "topic_distribution"))
        .filter(F.col("screen_name").isNotNull() & (F.col("weight") > 0))
        .groupBy("topic", "screen_name")
        .agg(F.count("*").alias("documents"), F.sum("weight").alias("weight"))
    )
    totals = authors.groupBy("topic").agg(F.sum("weight").alias("total"))
    top_authors = top_n_per_group(
        authors,
        ["topic"],
        [to_ranking_weight("weight").desc(), "screen_name"],
        n,
        "author_rank",
    )
    return top_authors.join(totals, "topic").select(
        "topic",
        "author_rank",
        "screen_name",
        "documents",
        "weight",
        (F.col("weight") / F.col("total")).alias("share"),
    )


def get_representative_documents(documents: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` documents by topic weight per topic and day."""
    weights = _explode_topic_weights(
        documents.select(_event_day(), "id_str", "text", "topic_distribution")
    )
    ranked = top_n_per_group(
        weights.filter(F.col("weight") > 0),
        ["topic", "event_day"],
        [F.desc("weight"), "id_str"],
        n,
        "post_rank",
    )
    return ranked.select("topic", "event_day", "post_rank", "id_str", "weight", "text")


def get_daily_keywords(
    documents: DataFrame, stop_words: WordLookupTable, n: int = 10
) -> DataFrame:
    """Return the top ``n`` words per topic and day, weighting each occurrence by its document's topic weight."""
    words = with_words(documents, stop_words).select(
        _event_day(), "words", "topic_distribution"
    )
    word_weights = (
        explode_words(_explode_topic_weights(words).filter(F.col("weight") > 0))
        .groupBy("topic", "event_day", "word")
        .agg(F.sum("weight").alias("weight"))
    )
    ranked = top_n_per_group(
        word_weights,
        ["topic", "event_day"],
        [to_ranking_weight("weight").desc(), "word"],
        n,
        "word_rank",
    )
    return ranked.select("topic", "event_day", "word_rank", "word", "weight")


def build_sentiment_histogram(documents: DataFrame) -> DataFrame:
    """Count documents per dominant topic and sentiment bin pair. Bins are 0.25 wide and the last one includes 1."""
    scored = documents.select(_main_topic(), *_sentiment_columns()).dropna()
    bins = [
        F.least(F.floor(F.col(score) * BINS_PER_UNIT), F.lit(BINS_PER_UNIT - 1))
        .cast("int")
        .alias(f"{score}_bin")
        for score in ("polarity", "subjectivity")
    ]
    return scored.groupBy("topic", *bins).agg(F.count("*").alias("documents"))


def estimate_daily_authors(documents: DataFrame) -> DataFrame:
    """Count documents and estimate distinct authors with a HyperLogLog sketch, per dominant topic and day."""
    # Hash the screen names because the sketch ignores empty strings.
    author_hash = F.when(F.col("screen_name").isNotNull(), F.xxhash64("screen_name"))
    return (
        documents.select(_main_topic(), _event_day(), _author())
        .groupBy("topic", "event_day")
        .agg(
            F.count("*").alias("documents"),
            F.hll_sketch_estimate(F.hll_sketch_agg(author_hash, HLL_LG_CONFIG_K)).alias(
                "authors"
            ),
        )
    )


def estimate_daily_polarity(documents: DataFrame) -> DataFrame:
    """Count scored documents and estimate p10, p50 and p90 polarity per dominant topic and day."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = F.percentile_approx(
        "polarity", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        documents.select(_main_topic(), _event_day(), *_sentiment_columns())
        .filter(F.col("polarity").isNotNull())
        .groupBy("topic", "event_day")
        .agg(
            F.count("*").alias("documents"),
            *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def _explode_topic_weights(documents: DataFrame) -> DataFrame:
    """Explode ``topic_distribution`` into ``topic`` and ``weight`` rows, dropping null weights."""
    exploded = documents.select(
        "*", F.explode("topic_distribution").alias("topic", "weight")
    )
    return exploded.filter(F.col("weight").isNotNull()).drop("topic_distribution")


def _weighted_mean(score: str) -> Column:
    """Return the mean of the non-null scores weighted by ``weight``, or null if their total weight is zero."""
    return F.try_divide(
        F.sum(F.col("weight") * F.col(score)),
        F.sum(F.when(F.col(score).isNotNull(), F.col("weight"))),
    )


def _sentiment_columns() -> list[Column]:
    return [
        F.col("sentiment")[score].alias(score) for score in ("polarity", "subjectivity")
    ]


def _author() -> Column:
    return F.col("user_info")["screen_name"].alias("screen_name")


def _main_topic() -> Column:
    return get_dominant_topic(F.col("topic_distribution")).alias("topic")


def _event_day() -> Column:
    return utc_day(F.col("timestamp_ms")).alias("event_day")
