"""Column expressions for topic labels and topic distributions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_TOPIC = "none"
RANK_DECIMALS = 6


def topic_label(topic_index: Column) -> Column:
    """Format a topic index as a label, such as ``topic_0``."""
    return F.concat(F.lit("topic_"), topic_index.cast("string"))


def to_topic_map(values: Column) -> Column:
    """Convert an array of per-topic values to a map keyed by topic label, including zeros."""
    return F.map_from_arrays(
        F.transform(values, lambda _, topic_index: topic_label(topic_index)), values
    )


def get_dominant_topic(distribution: Column) -> Column:
    """Return the key with the highest weight, or ``none`` if no weight is positive. Ties go to the smallest key."""
    positive_entries = F.filter(
        F.map_entries(distribution), lambda entry: entry["value"] > 0
    )
    sort_keys = F.transform(
        positive_entries,
        lambda entry: F.struct(-entry["value"], entry["key"].alias("key")),
    )
    return F.coalesce(F.array_min(sort_keys)["key"], F.lit(NO_TOPIC))


def to_ranking_weight(weight: Column | str) -> Column:
    """Round a summed weight for ranking, so that floating-point summation order does not break ties."""
    return F.round(weight, RANK_DECIMALS)
