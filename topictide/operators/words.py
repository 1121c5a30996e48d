"""Tokenization, stop word removal, word counts and vocabulary fitting."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictide.functions.arrays import bind
from topictide.functions.text import ASCII_TOKEN, tokens
from topictide.operators.lookup import WordLookupTable, broadcast_if_small
from topictide.operators.ordering import with_global_row_number
from topictide.session import cached

VOCABULARY_SIZE = 262_144


def parse_stop_words(lines: DataFrame, text_col: str = "line_text") -> WordLookupTable:
    """Parse stop words from comma-separated lines. Lines are trimmed and lowercased; entries are not trimmed."""
    line = F.lower(F.regexp_replace(text_col, r"(?U)\A\s+|\s+\z", ""))
    return WordLookupTable(
        lines.select(F.explode(F.split(line, ",")).alias("word")).filter(
            F.col("word") != ""
        )
    )


def with_words(
    posts: DataFrame, stop_words: WordLookupTable, token_pattern: str = ASCII_TOKEN
) -> DataFrame:
    """Tokenize ``text`` into ``words`` and remove stop words, preserving order and duplicates."""
    return stop_words.drop_listed(
        posts.withColumn("words", tokens(F.col("text"), token_pattern)), "words"
    )


def explode_words(posts: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``word`` with its 0-based index in ``place``. Drops posts without words."""
    # With a plain explode, the optimizer infers a non-empty array filter that would tokenize every text a second time.
    return posts.select("*", F.posexplode_outer("words").alias("place", "word")).filter(
        F.col("word").isNotNull()
    )


def count_words(posts: DataFrame) -> DataFrame:
    """Replace ``words`` with one row per distinct ``word`` and its ``occurrences`` in the post.

    Counts come from run-length encoding each post's sorted words, which avoids a shuffle.
    """

    def with_run_boundaries(words: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(words))
        boundaries = F.filter(
            indices, lambda i: ~F.get(words, i).eqNullSafe(F.get(words, i - 1))
        )
        return F.struct(words.alias("sorted"), boundaries.alias("bounds"))

    runs = posts.withColumn("words", bind(F.sort_array("words"), with_run_boundaries))
    runs = runs.select("*", F.posexplode_outer("words.bounds").alias("_run", "_start"))
    run_length = F.get("words.bounds", F.col("_run") + 1) - F.col("_start")
    # Without the condition, the optimizer would infer a null check on the words that tokenizes every text again.
    word = F.when(run_length > 0, F.get("words.sorted", "_start"))
    counts = runs.withColumns({"word": word, "occurrences": run_length.cast("bigint")})
    return counts.filter(F.col("word").isNotNull()).drop("words", "_run", "_start")


def fit_vocabulary(
    posts: DataFrame, vocab_size: int = VOCABULARY_SIZE, per: str | None = None
) -> DataFrame:
    """Assign 0-based indices to the ``vocab_size`` most frequent ``words``, optionally grouped by the ``per`` column.

    Ties are broken lexicographically, so the indices do not depend on how the posts are partitioned. The result has
    ``term_index``, ``term``, ``occurrences`` and ``documents``, the number of posts containing the term.
    """
    group_cols = [per] if per else []
    is_first_in_post = ~F.col("word").eqNullSafe(F.get("words", F.col("place") - 1))
    counts = (
        explode_words(posts.select(*group_cols, F.sort_array("words").alias("words")))
        .groupBy(*group_cols, F.col("word").alias("term"))
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_first_in_post).alias("documents"),
        )
    )
    with cached(counts):
        candidates = prune_infrequent_words(
            counts, vocab_size, F.col(per) if per else F.lit("all")
        )
        ranked = with_global_row_number(
            candidates, [*group_cols, F.desc("occurrences"), "term"], "rank"
        )
    if per:
        ranked = ranked.join(
            ranked.groupBy(per).agg(F.min("rank").alias("first_rank")), per
        )
    term_index = F.col("rank") - (F.col("first_rank") if per else 1)
    return ranked.filter(term_index < vocab_size).select(
        *group_cols,
        term_index.cast("int").alias("term_index"),
        "term",
        "occurrences",
        "documents",
    )


def count_terms(
    posts: DataFrame, vocabulary: DataFrame, token_pattern: str = ASCII_TOKEN
) -> DataFrame:
    """Build sparse count vectors in long format: one row per post and vocabulary term in its ``text``.

    Adds ``term_index``, ``term`` and ``occurrences``, and drops ``text``. Supports streaming posts.
    """
    counts = count_words(
        posts.withColumn("words", tokens(F.col("text"), token_pattern)).drop("text")
    )
    terms = broadcast_if_small(vocabulary.select("term_index", "term"), "term")
    return counts.withColumnRenamed("word", "term").join(terms, "term")


@dataclass(frozen=True)
class TextFeatures:
    """A token pattern, stop words and a fitted vocabulary, bundled so that new posts get consistent term indices."""

    stop_words: WordLookupTable
    vocabulary: DataFrame
    token_pattern: str = ASCII_TOKEN

    @classmethod
    def fit(
        cls,
        posts: DataFrame,
        stop_words: WordLookupTable,
        vocab_size: int = VOCABULARY_SIZE,
        token_pattern: str = ASCII_TOKEN,
    ) -> TextFeatures:
        """Fit the vocabulary on the ``text`` of the posts."""
        words = with_words(posts.select("text"), stop_words, token_pattern)
        return cls(stop_words, fit_vocabulary(words, vocab_size), token_pattern)

    def count_terms(self, posts: DataFrame) -> DataFrame:
        """Apply :func:`count_terms` to the posts. Stop words need no removal because the vocabulary excludes them."""
        return count_terms(posts, self.vocabulary, self.token_pattern)


def prune_infrequent_words(
    counts: DataFrame, vocab_size: int, group_col: Column
) -> DataFrame:
    """Drop words that cannot rank in their group's top ``vocab_size``, to avoid sorting them.

    Words are bucketed by the log2 of their count, so at most 64 rows per group are collected to the driver. A bucket
    is pruned once the higher buckets contain at least ``vocab_size`` words.
    """
    bucket = F.floor(F.log2("occurrences"))
    histogram = (
        counts.groupBy(group_col.alias("group"), bucket.alias("band")).count().collect()
    )
    cutoff_buckets, cumulative_counts = [], Counter()
    for group_key, bucket_id, word_count in sorted(histogram, reverse=True):
        if (
            cumulative_counts[group_key]
            < vocab_size
            <= cumulative_counts[group_key] + word_count
        ):
            cutoff_buckets.append(F.when(group_col == group_key, bucket_id))
        cumulative_counts[group_key] += word_count
    return counts.filter(bucket >= F.coalesce(*cutoff_buckets, F.lit(0)))
