"""Word usage trends: trending words, vocabulary growth and heavy hitters. Input posts have a ``words`` array."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topictide.operators.ordering import top_n_per_group
from topictide.operators.words import explode_words

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def find_trending_words(posts: DataFrame, day_col: str, n: int = 20) -> DataFrame:
    """Return each day's top ``n`` words by day-over-day increase in post count."""
    daily_counts = (
        posts.select(day_col, F.explode(F.array_distinct("words")).alias("word"))
        .groupBy(day_col, "word")
        .agg(F.count("*").alias("posts"))
    )
    previous_day = (
        Window.partitionBy("word").orderBy(F.unix_date(day_col)).rangeBetween(-1, -1)
    )
    increase = F.col("posts") - F.col("previous_posts")
    trending = daily_counts.withColumn(
        "previous_posts", F.coalesce(F.sum("posts").over(previous_day), F.lit(0))
    ).filter(increase > 0)
    ranked = top_n_per_group(
        trending, [day_col], [increase.desc(), "word"], n, "word_rank"
    )
    return ranked.select(day_col, "word_rank", "word", "posts", "previous_posts")


def estimate_vocabulary_growth(posts: DataFrame, day_col: str) -> DataFrame:
    """Count word occurrences per day and estimate the daily and cumulative number of distinct words.

    Tasks shuffle fixed-size HyperLogLog sketches instead of words, and the cumulative union reads one sketch per day.
    """
    daily = (
        explode_words(posts)
        .groupBy(day_col)
        .agg(
            F.count("*").alias("words"),
            F.hll_sketch_agg(F.xxhash64("word"), HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    cumulative_window = Window.orderBy(day_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily.select(
        day_col,
        "words",
        F.hll_sketch_estimate("sketch").alias("day_terms"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "total_terms"
        ),
    )


def summarize_heavy_hitters(counts: DataFrame, num_counters: int) -> DataFrame:
    """Reduce rows of ``word`` and ``occurrences`` to a Misra-Gries summary of at most ``num_counters`` words.

    Summaries can be repeatedly merged with new counts and reduced again (Agarwal et al., 2012). Counts are never
    overestimated, and are underestimated by at most the total occurrences divided by ``num_counters + 1``.
    """
    merged = counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))
    top_words = merged.orderBy(F.desc("occurrences"), "word").limit(num_counters + 1)
    decrement = F.when(F.count("*") > num_counters, F.min("occurrences")).otherwise(0)
    return (
        top_words.agg(
            F.collect_list(F.struct("word", "occurrences")).alias("leaders"),
            decrement.alias("toll"),
        )
        .select(F.inline("leaders"), "toll")
        .select("word", (F.col("occurrences") - F.col("toll")).alias("occurrences"))
        .filter(F.col("occurrences") > 0)
    )
