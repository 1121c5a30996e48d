"""Query plans for document store maintenance and analytics on the enriched posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictide.jobs.documents import expire_documents, rescore_documents
from topictide.operators import documents
from topictide.operators.messages import decode_weights, encode_weights
from topictide.plans.inputs import DOCUMENTS, get_latest_documents, sql_words
from topictide.session import new_scratch_path
from topictide.sources.channels import TextChannel
from topictide.sources.layered import LayeredTable
from topictide.sources.stores import open_document_store
from topictide.sources.tables import Tables
from topictide.streaming.classify import start_document_upserts
from topictide.streaming.corrections import DeduplicatedSums, main_topic_entries
from topictide.streaming.indexing import ActionFolder, start_indexing
from topictide.streaming.runner import AVAILABLE_NOW

TOPIC_WEIGHTS = f"""(
    SELECT * FROM (
        SELECT *, unnest(map_keys(topic_distribution)) AS topic, unnest(map_values(topic_distribution)) AS share
        FROM {DOCUMENTS})
    WHERE share IS NOT NULL)"""

MAIN_TOPICS = f"""(
    SELECT * REPLACE (coalesce(topic, 'none') AS topic)
    FROM {DOCUMENTS} LEFT JOIN (
        SELECT id_str, first(topic ORDER BY share DESC, topic) AS topic FROM {TOPIC_WEIGHTS} WHERE share > 0
        GROUP BY id_str) USING (id_str))"""


def upsert_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed scored posts into a document store and return the documents with map columns flattened."""
    work_dir = new_scratch_path(spark, "store")
    store = open_document_store(spark, f"{work_dir}/documents")
    scored_posts = Tables(spark, data_dir).stream("scored_posts")
    start_document_upserts(
        scored_posts, store, f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    stored_df = store.read().drop("written_at", "model_version")
    return documents.flatten_documents(
        stored_df.select("id_str", *stored_df.drop("id_str").columns), topic_count=3
    )


UPSERT_DOCUMENT_STORE_SQL = f"""
    SELECT id_str, write_id, text, timestamp_ms, created_at, screen_name, time_zone, polarity, subjectivity,
           topic_distribution['topic_0'] AS topic_0, topic_distribution['topic_1'] AS topic_1,
           topic_distribution['topic_2'] AS topic_2
    FROM {DOCUMENTS}"""


def index_documents_for_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scored posts into versioned search index actions and return the resulting index contents."""
    work_dir = new_scratch_path(spark, "index")
    actions = ActionFolder(spark, f"{work_dir}/actions", "posts")
    scored_posts = Tables(spark, data_dir).stream("scored_posts")
    start_indexing(
        scored_posts, actions, f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return actions.contents()


def rescore_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore stored documents with the latest model and return the new and previous topic weights."""
    tables = Tables(spark, data_dir)
    store = _load_document_store(tables)
    previous_df = store.read().select(
        "id_str", F.col("topic_distribution").alias("old")
    )
    rescore_documents(store, tables.models().current())
    weights = (
        store.read()
        .join(previous_df, "id_str")
        .select("*", F.explode("topic_distribution").alias("topic", "weight"))
    )
    old_weight = F.try_element_at("old", "topic").alias("old_weight")
    polarity = F.col("sentiment.polarity")
    return weights.select(
        "id_str", "topic", "weight", "model_version", old_weight, polarity
    )


def expire_old_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a 14-day retention period to the document store and return the remaining documents."""
    store = _load_document_store(Tables(spark, data_dir))
    expire_documents(store)
    store.purge()
    return store.read().select(
        "id_str", "write_id", F.timestamp_millis("timestamp_ms").alias("event_time")
    )


EXPIRE_OLD_DOCUMENTS_SQL = f"""
    SELECT id_str, write_id, epoch_ms(timestamp_ms) AS event_time FROM {DOCUMENTS}
    WHERE (timestamp_ms + 14 * 86400000) * 1000 >= (SELECT epoch_us(max(written_at)) FROM scored_posts)"""


def publish_topic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON message per scored post and topic, then return the decoded messages."""
    sink = TextChannel(spark, new_scratch_path(spark, "weights"))
    sink.publish(encode_weights(Tables(spark, data_dir).read("scored_posts")))
    return decode_weights(sink.read()).select(
        "id_str", "timestamp_ms", "topic", "weight"
    )


PUBLISH_TOPIC_WEIGHTS_SQL = """
    SELECT id_str, timestamp_ms, unnest(map_keys(topic_distribution)) AS topic,
           unnest(map_values(topic_distribution)) AS weight
    FROM scored_posts"""


def dominant_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed documents by dominant topic and hour, adjusting the counts when a document is updated."""
    work_dir = new_scratch_path(spark, "dominant")
    counts = DeduplicatedSums(spark, work_dir, keys=["id_str"])
    # Each micro-batch scans the deduplication state, so process the backlog in a single batch.
    entries = main_topic_entries(
        Tables(spark, data_dir).source("scored_posts", split_backlog=False).stream()
    )
    counts.start(entries, f"{work_dir}/checkpoint", AVAILABLE_NOW).awaitTermination()
    return counts.read().select(
        "topic", "hour_start", F.col("entries").alias("documents")
    )


DOMINANT_TOPIC_COUNTS_SQL = (
    f"SELECT topic, hour_start, count(*) AS documents FROM {MAIN_TOPICS} GROUP BY ALL"
)


def topic_sentiment_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by topic and hour, weighting each document by its topic weight."""
    return documents.aggregate_hourly_topic_sentiment(
        get_latest_documents(Tables(spark, data_dir))
    )


TOPIC_SENTIMENT_HOURLY_SQL = f"""
    SELECT topic, hour_start, count(*) AS documents, sum(share) AS weight,
           sum(share * polarity) / sum(share) AS mean_polarity,
           sum(share * subjectivity) / sum(share) AS mean_subjectivity
    FROM {TOPIC_WEIGHTS} WHERE share > 0 AND polarity IS NOT NULL AND subjectivity IS NOT NULL GROUP BY ALL"""


def time_zone_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weight, document and author counts, and mean polarity by topic and author time zone."""
    return documents.aggregate_topics_by_time_zone(
        get_latest_documents(Tables(spark, data_dir))
    )


TIME_ZONE_TOPICS_SQL = f"""
    SELECT coalesce(nullif(time_zone, ''), 'unknown') AS time_zone, topic, count(*) AS documents,
           count(DISTINCT screen_name) AS authors, sum(share) AS weight,
           sum(share * polarity) / nullif(sum(share) FILTER (polarity IS NOT NULL), 0) AS mean_polarity
    FROM {TOPIC_WEIGHTS} GROUP BY 1, 2"""


def top_authors_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten authors by weight for each topic, with their share of the topic's total weight."""
    return documents.get_top_authors(get_latest_documents(Tables(spark, data_dir)))


TOP_AUTHORS_PER_TOPIC_SQL = f"""
    SELECT topic,
           CAST(row_number() OVER (PARTITION BY topic ORDER BY round(weight, 6) DESC, screen_name) AS INTEGER)
               AS author_rank,
           screen_name, documents, weight, weight / sum(weight) OVER (PARTITION BY topic) AS share
    FROM (SELECT topic, screen_name, count(*) AS documents, sum(share) AS weight
          FROM {TOPIC_WEIGHTS} WHERE share > 0 AND screen_name IS NOT NULL GROUP BY ALL)
    QUALIFY author_rank <= 10"""


def representative_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five posts by weight for each topic and day, to help interpret the topics."""
    return documents.get_representative_documents(
        get_latest_documents(Tables(spark, data_dir))
    )


REPRESENTATIVE_POSTS_SQL = f"""
    SELECT topic, event_day,
           CAST(row_number() OVER (PARTITION BY topic, event_day ORDER BY share DESC, id_str) AS INTEGER) AS post_rank,
           id_str, share AS weight, text
    FROM {TOPIC_WEIGHTS} WHERE share > 0 QUALIFY post_rank <= 5"""


def topic_keywords_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords for each topic and day, ranked by topic-weighted frequency."""
    tables = Tables(spark, data_dir)
    return documents.get_daily_keywords(
        get_latest_documents(tables), tables.stop_words()
    )


TOPIC_KEYWORDS_DAILY_SQL = f"""
    SELECT topic, event_day,
           CAST(row_number() OVER (PARTITION BY topic, event_day ORDER BY round(weight, 6) DESC, word) AS INTEGER)
               AS word_rank,
           word, weight
    FROM (SELECT topic, event_day, word, sum(share) AS weight
          FROM {sql_words(TOPIC_WEIGHTS)} WHERE share > 0 GROUP BY ALL)
    QUALIFY word_rank <= 10"""


def sentiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a polarity and subjectivity histogram per dominant topic to show variation that averages hide."""
    return documents.build_sentiment_histogram(
        get_latest_documents(Tables(spark, data_dir))
    )


SENTIMENT_HISTOGRAM_SQL = f"""
    SELECT topic, CAST(least(floor(polarity * 4), 3) AS INTEGER) AS polarity_bin,
           CAST(least(floor(subjectivity * 4), 3) AS INTEGER) AS subjectivity_bin, count(*) AS documents
    FROM {MAIN_TOPICS} WHERE polarity IS NOT NULL AND subjectivity IS NOT NULL GROUP BY ALL"""


def approx_topic_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct author counts by dominant topic and day."""
    return documents.estimate_daily_authors(
        get_latest_documents(Tables(spark, data_dir))
    )


def approx_polarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate lower, median and upper polarity quantiles by dominant topic and day."""
    return documents.estimate_daily_polarity(
        get_latest_documents(Tables(spark, data_dir))
    )


def _load_document_store(tables: Tables) -> LayeredTable:
    store = open_document_store(tables.spark, new_scratch_path(tables.spark, "store"))
    store.upsert(tables.read("scored_posts"))
    return store
