"""Document store maintenance. Both jobs can run concurrently with the classifier's writes."""

from __future__ import annotations

from pyspark.sql import functions as F

from topictide.functions.clock import DAY_MS
from topictide.operators.enrichment import with_topic_distribution
from topictide.sources.layered import LayeredTable
from topictide.topics.model import TopicModel

RETENTION_DAYS = 14


def rescore_documents(store: LayeredTable, model: TopicModel) -> None:
    """Recompute every document's topic distribution with ``model``, so topic indices are consistent store-wide."""
    if (
        not store.read()
        .filter(~F.col("model_version").eqNullSafe(model.version))
        .isEmpty()
    ):
        store.rewrite(lambda df: with_topic_distribution(df, model))


def expire_documents(store: LayeredTable, retention_days: int = RETENTION_DAYS) -> None:
    """Drop superseded versions and documents posted more than ``retention_days`` before the store's latest write.

    Expiry is based only on a post's latest version, so dropping a document never exposes an older version.
    Fully expired day partitions are dropped whole, and unchanged partitions are not rewritten.
    """
    latest_write_us = store.writes().agg(F.unix_micros(F.max("written_at"))).first()[0]
    if latest_write_us is not None:
        store.merge(
            drop=F.col("timestamp_ms")
            < -(-latest_write_us // 1_000) - retention_days * DAY_MS
        )
