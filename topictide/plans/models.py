"""Query plans for applying and evaluating saved topic models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictide.jobs.history import rebuild_series
from topictide.jobs.lineage import LineageHistory
from topictide.operators.words import with_words
from topictide.plans.inputs import (
    ARRIVAL_MS,
    PUBLISHED_TERMS,
    build_feed_archive,
    sql_day,
    sql_tokens,
    sql_words,
    with_arrival_day,
    filter_posts_with_text,
    filter_posts_with_text_and_time,
)
from topictide.session import new_scratch_path
from topictide.sources.stores import Quarantine, SeriesStore
from topictide.sources.tables import Tables
from topictide.streaming.classify import (
    mix_table,
    start_scoring_by_arrival,
    start_vectorizer,
    term_count_table,
)
from topictide.streaming.runner import AVAILABLE_NOW
from topictide.topics.evaluation import (
    coherence,
    fit_measures,
    migration,
    term_probabilities,
    vocabulary_coverage,
)
from topictide.topics.model import explode_topic_mixture

RANKED_TERMS = f"""(
    SELECT model_version, 'topic_' || number AS topic, term_index, term, entry / sum(entry) OVER one_topic AS weight,
           CAST(row_number() OVER (one_topic ORDER BY entry DESC, term_index) AS INTEGER) AS term_rank
    FROM (SELECT *, unnest(weights) AS entry, unnest(range(len(weights))) AS number FROM {PUBLISHED_TERMS})
    WINDOW one_topic AS (PARTITION BY model_version, number))"""


def describe_saved_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three terms by weight for each topic in every published model."""
    top_terms = term_probabilities(Tables(spark, data_dir).models().terms(), 3)
    return top_terms.select(
        "model_version", "topic", "term_rank", "term_index", "term", "weight"
    )


DESCRIBE_SAVED_TOPICS_SQL = f"""
    SELECT model_version, topic, term_rank, term_index, term, weight FROM {RANKED_TERMS} WHERE term_rank <= 3"""


def infer_saved_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the topic mixture of each non-empty post using the latest published model."""
    tables = Tables(spark, data_dir)
    scored_posts = (
        tables.models()
        .current()
        .score(
            filter_posts_with_text(tables.read("posts")).select("delivery_id", "text")
        )
    )
    return explode_topic_mixture(scored_posts).select("delivery_id", "topic", "weight")


def vectorize_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize streamed posts with the latest model's vocabulary and return the stored term counts."""
    tables = Tables(spark, data_dir)
    work_dir = new_scratch_path(spark, "vectors")
    counts = term_count_table(spark, f"{work_dir}/counts")
    start_vectorizer(
        tables.stream("posts"),
        tables.models(),
        counts,
        f"{work_dir}/checkpoint",
        AVAILABLE_NOW,
    ).awaitTermination()
    return counts.read()


VECTORIZE_STREAM_SQL = f"""
    SELECT delivery_id, term_index, count(*) AS occurrences, model_version
    FROM {sql_tokens("posts")} JOIN model_terms ON word = term
    WHERE model_version = (
        SELECT model_version FROM model_versions WHERE published_at IS NOT NULL
        ORDER BY published_at DESC, model_version DESC LIMIT 1)
    GROUP BY ALL"""


def classify_with_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed post with the model active at its arrival. Return topic mixtures and model versions."""
    tables = Tables(spark, data_dir)
    work_dir = new_scratch_path(spark, "mixes")
    mixture_table = mix_table(spark, f"{work_dir}/mixes")
    posts = tables.stream("posts")
    start_scoring_by_arrival(
        posts, tables.models(), mixture_table, f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return explode_topic_mixture(mixture_table.read(), "mix").select(
        "delivery_id", "topic", "model_version", "weight"
    )


def rebuild_series_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the full hourly topic time series from the archived feed using the latest model."""
    tables = Tables(spark, data_dir)
    work_dir = new_scratch_path(spark, "rebuild")
    series = SeriesStore(spark, f"{work_dir}/series")
    quarantine = Quarantine(spark, f"{work_dir}/quarantine")
    rebuild_series(
        build_feed_archive(tables, f"{work_dir}/archive"),
        tables.models().current(),
        series,
        quarantine,
    )
    return series.read().select(
        "topic", "hour_start", "weight", "known_posts", "model_version"
    )


def model_perplexity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest model's perplexity per arrival day. Rising perplexity indicates a need to retrain."""
    tables = Tables(spark, data_dir)
    scored_posts = (
        tables.models()
        .current()
        .score(with_arrival_day(tables.read("posts")).select("arrival_day", "text"))
    )
    daily_metrics = (
        scored_posts.groupBy("arrival_day")
        .agg(*fit_measures())
        .filter(F.col("known_posts") > 0)
    )
    return daily_metrics.select(
        "arrival_day",
        "known_posts",
        "known_tokens",
        F.exp("log_perplexity").alias("perplexity"),
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-vocabulary words, and posts containing only such words, by published model and arrival day."""
    tables = Tables(spark, data_dir)
    posts = with_words(
        with_arrival_day(filter_posts_with_text(tables.read("posts"))),
        tables.stop_words(),
    )
    return vocabulary_coverage(posts, tables.models().terms(), "arrival_day")


VOCABULARY_DRIFT_SQL = f"""
    WITH versions AS (SELECT list(model_version) FROM model_versions WHERE published_at IS NOT NULL),
    trials AS (
        SELECT delivery_id, {sql_day(ARRIVAL_MS)} AS arrival_day, unnest((FROM versions)) AS model_version
        FROM posts WHERE text <> ''),
    judged AS (
        SELECT trials.model_version, arrival_day, delivery_id, count(word) AS words, count(term) AS known
        FROM trials LEFT JOIN {sql_words("posts")} USING (delivery_id)
             LEFT JOIN model_terms ON term = word AND model_terms.model_version = trials.model_version
        GROUP BY ALL)
    SELECT model_version, arrival_day, count(*) AS posts, CAST(sum(words) AS BIGINT) AS words,
           CAST(sum(words - known) AS BIGINT) AS unknown_words, count(*) FILTER (words > 0 AND known = 0) AS blind_posts
    FROM judged GROUP BY model_version, arrival_day"""


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each published topic's coherence from the co-occurrence of its top ten terms in the posts."""
    tables = Tables(spark, data_dir)
    return coherence(tables.read("posts"), tables.models().terms())


TOPIC_COHERENCE_SQL = f"""
    WITH leaders AS (SELECT * FROM {RANKED_TERMS} WHERE term_rank <= 10),
    holders AS (
        SELECT word AS term, list(DISTINCT delivery_id) AS ids FROM {sql_tokens("posts")}
        WHERE word IN (SELECT term FROM leaders) GROUP BY word),
    held AS (SELECT * FROM leaders LEFT JOIN holders USING (term)),
    scores AS (
        SELECT a.model_version, a.topic,
               CASE WHEN b.term IS NOT NULL
                    THEN ln((len(list_intersect(a.ids, coalesce(b.ids, []))) + 1) / len(a.ids)) END AS score
        FROM held a LEFT JOIN held b
             ON a.model_version = b.model_version AND a.topic = b.topic AND a.term_rank < b.term_rank)
    SELECT model_version, topic, count(score) AS pairs, coalesce(sum(score), 0) AS coherence FROM scores GROUP BY ALL"""


def topic_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match topics across the two latest published models by shared posts. Return no rows if only one is published."""
    tables = Tables(spark, data_dir)
    registry = tables.models()
    posts = filter_posts_with_text(tables.read("posts"))
    models = [registry.load(publication) for publication in registry.latest(2)]
    return migration(posts.filter(F.lit(len(models) == 2)), models[0], models[-1])


def topic_lineage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous hourly series per topic lineage across all published models, even when topic IDs change."""
    tables = Tables(spark, data_dir)
    history = LineageHistory(spark, new_scratch_path(spark, "lineage"))
    history.rebuild(
        filter_posts_with_text_and_time(tables.read("posts")), tables.models()
    )
    return history.points.read()
