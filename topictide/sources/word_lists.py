"""Readers for stop-word lists and sentiment lexicon files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from topictide import schemas
from topictide.operators.english import english_lexicon
from topictide.operators.lookup import WordLookupTable
from topictide.operators.words import parse_stop_words
from topictide.sources.files import HadoopDirectory

log = logging.getLogger(__name__)


def read_stop_words(
    spark: SparkSession, custom_paths: Sequence[str] = (), base_path: str | None = None
) -> WordLookupTable:
    """Read a base stop-word list (Spark's English list by default) and any custom lists.

    All files contain lines of comma-separated words. Missing custom lists are skipped with a warning.
    """
    if base_path:
        lines_df = spark.read.text(base_path)
    else:
        default_words = ",".join(StopWordsRemover.loadDefaultStopWords("english"))
        lines_df = spark.range(0, 1, 1, 1).select(F.lit(default_words).alias("value"))
    for path in custom_paths:
        if HadoopDirectory(spark, path).exists():
            lines_df = lines_df.union(spark.read.text(path))
        else:
            log.warning("there is no stop-word list at %s", path)
    return parse_stop_words(lines_df, "value")


def read_lexicon(spark: SparkSession, path: str | None = None) -> WordLookupTable:
    """Read a lexicon from Parquet or a CSV file with a header. Defaults to the built-in English lexicon."""
    if path is None:
        return english_lexicon(spark)
    reader = spark.read.schema(schemas.SENTIMENT_LEXICON)
    return WordLookupTable(
        reader.csv(path, header=True, mode="FAILFAST")
        if path.endswith(".csv")
        else reader.parquet(path)
    )
