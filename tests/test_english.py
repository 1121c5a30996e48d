"""Tests for the built-in English sentiment lexicon."""

import re

import pytest
from pyspark.sql import functions as F
from topictide.plans.sentiment import builtin_english_sentiment, post_sentiment

WORD_FORMS = {
    "happily": ("happy", "ly"),
    "worries": ("worry", "s"),
    "enjoyed": ("enjoy", "ed"),
    "loving": ("love", "ing"),
    "saddest": ("sad", "est"),
    "terribly": ("terrible", "ly"),
    "tragically": ("tragic", "ly"),
    "messes": ("mess", "s"),
}


def test_builtin_lexicon_agrees_with_independent_lexicon_on_strong_polarity(
    spark, medium_dir
):
    strong_polarity_df = post_sentiment(spark, medium_dir).filter(
        F.abs("polarity") >= 0.25
    )
    signs_df = strong_polarity_df.select(
        "delivery_id", F.signum("polarity").alias("sign")
    )
    joined_df = builtin_english_sentiment(spark, medium_dir).join(
        signs_df, "delivery_id"
    )
    agreement = [row.polarity * row.sign for row in joined_df.collect()]
    assert len(agreement) > 200
    assert sum(value > 0 for value in agreement) >= 0.8 * len(agreement)
    assert sum(value < 0 for value in agreement) <= 0.1 * len(agreement)
