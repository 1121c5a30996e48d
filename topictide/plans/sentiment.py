"""Query plans for sentiment analysis by post, hour and tracked term."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictide.operators.sentiment import mood_means, with_sentiment
from topictide.operators.tracking import match_terms
from topictide.plans.inputs import (
    TIMED_POSTS,
    sql_hour,
    sql_tokens,
    filter_posts_with_text,
    filter_posts_with_text_and_time,
)
from topictide.session import new_scratch_path
from topictide.sources.tables import Tables
from topictide.streaming.runner import AVAILABLE_NOW
from topictide.streaming.series import mood_table, start_hourly_mood


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon match count, polarity and subjectivity of each non-empty post."""
    tables = Tables(spark, data_dir)
    scored_posts = with_sentiment(
        filter_posts_with_text(tables.read("posts")).select("delivery_id", "text"),
        tables.lexicon(),
    )
    return scored_posts.drop("text")


POST_SENTIMENT_SQL = f"""
    WITH placed AS (
        SELECT delivery_id, polarity, subjectivity, lag(intensity) OVER text AS boost,
               lag(word) OVER text IN ('not', 'no', 'never') AS after_negator,
               lag(word, 2) OVER text IN ('not', 'no', 'never') AS two_after_negator
        FROM {sql_tokens("posts")} LEFT JOIN sentiment_lexicon USING (word)
        WINDOW text AS (PARTITION BY delivery_id ORDER BY place)),
    hits AS (
        SELECT delivery_id,
               polarity * coalesce(boost, 1)
                   * CASE WHEN after_negator OR (boost IS NOT NULL AND two_after_negator) THEN -0.5 ELSE 1 END AS p,
               coalesce(subjectivity, 0) * coalesce(boost, 1) AS s
        FROM placed WHERE polarity IS NOT NULL),
    means AS (
        SELECT delivery_id, count(*) AS hits, avg(least(greatest(p, -1), 1)) AS p, avg(least(greatest(s, 0), 1)) AS s
        FROM hits GROUP BY delivery_id)
    SELECT delivery_id, coalesce(hits, 0) AS hits, coalesce(p, 0) AS polarity, coalesce(s, 0) AS subjectivity
    FROM posts LEFT JOIN means USING (delivery_id) WHERE text <> ''"""


def builtin_english_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts as in :func:`post_sentiment`, using the built-in general English lexicon."""
    posts = filter_posts_with_text(Tables(spark, data_dir).read("posts")).select(
        "delivery_id", "text"
    )
    return with_sentiment(posts).drop("text")


def hourly_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed post volume and sentiment by event hour and return the stored time series."""
    tables = Tables(spark, data_dir)
    work_dir = new_scratch_path(spark, "mood")
    sentiment_table = mood_table(spark, f"{work_dir}/hours")
    posts = filter_posts_with_text_and_time(tables.stream("posts"))
    start_hourly_mood(
        posts,
        tables.lexicon(),
        sentiment_table,
        f"{work_dir}/checkpoint",
        AVAILABLE_NOW,
    ).awaitTermination()
    return mood_means(sentiment_table.read())


HOURLY_SENTIMENT_STREAM_SQL = f"""
    SELECT {sql_hour("event_ms")} AS hour_start, count(*) AS posts,
           count(*) FILTER (polarity > 1e-9) AS positive_posts, count(*) FILTER (polarity < -1e-9) AS negative_posts,
           avg(polarity) AS mean_polarity, avg(subjectivity) AS mean_subjectivity
    FROM {TIMED_POSTS} JOIN ({POST_SENTIMENT_SQL}) USING (delivery_id) GROUP BY hour_start"""


def tracked_term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post and matching tracked term, applying each term's language filter."""
    tables = Tables(spark, data_dir)
    return match_terms(tables.read("posts"), tables.read("track_terms")).select(
        "delivery_id", "term", "id_str"
    )


TRACKED_TERM_MATCHES_SQL = """
    SELECT DISTINCT delivery_id, lower(term) AS term, id_str
    FROM posts JOIN track_terms ON contains(lower(text), lower(term))
    WHERE term <> '' AND (track_terms.lang IS NULL OR track_terms.lang = posts.lang)
      AND CASE WHEN contains(lower(text), lower(term)) THEN
          regexp_matches(lower(text), '(^|[^a-z0-9_])' || regexp_escape(lower(term)) || '($|[^a-z0-9_])') END"""


def tracked_term_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post count, distinct author count and mean sentiment by tracked term and day."""
    tables = Tables(spark, data_dir)
    posts = filter_posts_with_text_and_time(tables.read("posts")).select(
        "event_day", "user_id", "lang", "text"
    )
    return (
        match_terms(with_sentiment(posts, tables.lexicon()), tables.read("track_terms"))
        .groupBy("term", "event_day")
        .agg(
            F.count("*").alias("posts"),
            F.count_distinct("user_id").alias("authors"),
            F.avg("polarity").alias("mean_polarity"),
            F.avg("subjectivity").alias("mean_subjectivity"),
        )
    )


TRACKED_TERM_SENTIMENT_SQL = f"""
    SELECT term, event_day, count(*) AS posts, count(DISTINCT user_id) AS authors,
           avg(polarity) AS mean_polarity, avg(subjectivity) AS mean_subjectivity
    FROM {TIMED_POSTS} JOIN ({TRACKED_TERM_MATCHES_SQL}) USING (delivery_id)
         JOIN ({POST_SENTIMENT_SQL}) USING (delivery_id)
    GROUP BY term, event_day"""
