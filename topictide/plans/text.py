"""Text processing for posts: tokenization, vocabulary, count vectors and word trends."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictide.functions.text import tokens
from topictide.operators.word_trends import (
    estimate_vocabulary_growth,
    find_trending_words,
)
from topictide.operators.words import (
    TextFeatures,
    count_words,
    explode_words,
    with_words,
)
from topictide.plans.inputs import (
    TIMED_POSTS,
    sql_tokens,
    sql_words,
    with_arrival_day,
    filter_posts_with_text,
    filter_posts_with_text_and_time,
)
from topictide.session import new_scratch_path
from topictide.sources.tables import Tables
from topictide.streaming.frequent import FrequentWords
from topictide.streaming.runner import AVAILABLE_NOW
from topictide.topics.mllib import feature_pipeline


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each post and return one row per token, with its position."""
    posts_df = (
        Tables(spark, data_dir).read("posts").withColumn("words", tokens(F.col("text")))
    )
    return explode_words(posts_df).select(
        "delivery_id", F.col("place").alias("token_pos"), F.col("word").alias("token")
    )


TOKENIZE_POSTS_SQL = f"""
    SELECT delivery_id, CAST(place AS INTEGER) AS token_pos, word AS token FROM {sql_tokens("posts")}"""


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each post and renumber the remaining tokens consecutively."""
    tables = Tables(spark, data_dir)
    words_df = explode_words(with_words(tables.read("posts"), tables.stop_words()))
    return words_df.select("delivery_id", F.col("place").alias("word_pos"), "word")


REMOVE_STOP_WORDS_SQL = f"""
    SELECT delivery_id,
           CAST(row_number() OVER (PARTITION BY delivery_id ORDER BY place) - 1 AS INTEGER) AS word_pos, word
    FROM {sql_words("posts")}"""


def post_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token per post, including stop words."""
    posts_df = Tables(spark, data_dir).read("posts")
    return count_words(
        posts_df.select("delivery_id", tokens(F.col("text")).alias("words"))
    )


POST_WORD_COUNTS_SQL = f"SELECT delivery_id, word, count(*) AS occurrences FROM {sql_tokens('posts')} GROUP BY ALL"


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms in deterministic order, with their total counts and document frequencies."""
    tables = Tables(spark, data_dir)
    return TextFeatures.fit(tables.read("posts"), tables.stop_words()).vocabulary


FIT_VOCABULARY_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, term) - 1 AS INTEGER) AS term_index, *
    FROM (SELECT word AS term, count(*) AS occurrences, count(DISTINCT delivery_id) AS documents
          FROM {sql_words("posts")} GROUP BY word)
    QUALIFY term_index < 262144"""


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit text features on the posts and return the vocabulary term counts for each post."""
    tables = Tables(spark, data_dir)
    posts_df = tables.read("posts")
    features = TextFeatures.fit(posts_df, tables.stop_words())
    return features.count_terms(posts_df).select(
        "delivery_id", "term_index", "term", "occurrences"
    )


COUNT_VECTORS_SQL = f"""
    SELECT delivery_id, term_index, term, count(*) AS occurrences
    FROM {sql_tokens("posts")} JOIN ({FIT_VOCABULARY_SQL}) ON word = term GROUP BY ALL"""


def ml_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the fitted features as a Spark ML pipeline, and return each post's sparse vector entries."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark, "pipeline")
    posts_df = filter_posts_with_text(tables.read("posts"))
    feature_pipeline(TextFeatures.fit(posts_df, tables.stop_words())).save(path)
    vectors_df = (
        PipelineModel.load(path)
        .transform(posts_df)
        .select("delivery_id", F.unwrap_udt("vectors").alias("sparse"))
    )
    entries = F.arrays_zip("sparse.indices", "sparse.values").cast(
        "array<struct<term_index int, occurrences bigint>>"
    )
    return vectors_df.select("delivery_id", F.inline_outer(entries)).filter(
        F.col("term_index").isNotNull()
    )


ML_COUNT_VECTORS_SQL = (
    f"SELECT delivery_id, term_index, occurrences FROM ({COUNT_VECTORS_SQL})"
)


def rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's 20 fastest-rising words, which indicate topics the model does not cover yet."""
    tables = Tables(spark, data_dir)
    return find_trending_words(
        with_words(
            filter_posts_with_text_and_time(tables.read("posts")), tables.stop_words()
        ),
        "event_day",
    )


RISING_TERMS_SQL = f"""
    WITH usage AS (
        SELECT event_day, word, count(DISTINCT delivery_id) AS posts FROM {sql_words(TIMED_POSTS)} GROUP BY ALL),
    compared AS (
        SELECT today.*, coalesce(earlier.posts, 0) AS previous_posts
        FROM usage today LEFT JOIN usage earlier
             ON earlier.word = today.word AND earlier.event_day = today.event_day - 1)
    SELECT event_day,
           CAST(row_number() OVER (PARTITION BY event_day ORDER BY posts - previous_posts DESC, word) AS INTEGER)
               AS word_rank,
           word, posts, previous_posts
    FROM compared WHERE posts > previous_posts QUALIFY word_rank <= 20"""


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words in the post stream with a fixed-size sketch, to find stop word candidates."""
    tables = Tables(spark, data_dir)
    work_dir = new_scratch_path(spark, "frequent")
    frequent_words = FrequentWords(spark, f"{work_dir}/summary", tables.stop_words())
    frequent_words.start(
        tables.stream("posts"), f"{work_dir}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return frequent_words.read()


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct words per arrival day and cumulatively, to show when the vocabulary limit is reached."""
    tables = Tables(spark, data_dir)
    posts_df = with_words(with_arrival_day(tables.read("posts")), tables.stop_words())
    return estimate_vocabulary_growth(posts_df, "arrival_day")
