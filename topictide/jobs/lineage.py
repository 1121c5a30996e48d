"""Topic lineage tracking across model versions, since topic indices change with every retraining.

A topic inherits the lineage of a topic in the previous version if the two are mutual nearest neighbors. Otherwise
it starts a new lineage, identified by its own label and model version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topictide.functions.clock import hour_start
from topictide.functions.mixes import topic_label
from topictide.operators.ordering import with_global_row_number
from topictide.session import materialize_as_parquet
from topictide.sources.registry import ModelRegistry
from topictide.sources.stored import TransactionalTable
from topictide.streaming.classify import ArrivalScorer
from topictide.topics.model import explode_topic_mixture

SIMILARITY_DECIMALS = 9
ORIGIN_SCHEMA = "origin_version bigint, origin_topic string"


class LineageHistory:
    """Maintains two tables: the ``lineages`` of all published topics, and hourly ``points`` per lineage."""

    def __init__(self, spark: SparkSession, path: str):
        self.lineages = TransactionalTable(
            spark,
            f"{path}/lineages",
            f"model_version bigint, topic string, {ORIGIN_SCHEMA}",
        )
        point_fields = "hour_start timestamp, posts bigint, weight double"
        self.points = TransactionalTable(
            spark, f"{path}/points", f"{ORIGIN_SCHEMA}, {point_fields}"
        )

    def rebuild(self, posts: DataFrame, registry: ModelRegistry) -> None:
        """Overwrite both tables, scoring posts with the model active at arrival. ``timestamp_ms`` must be numeric."""
        self.lineages.replace(trace_lineages(registry.published(), registry.terms()))
        posts_with_hour = posts.select(
            "received_at", "text", hour_start(F.col("timestamp_ms")).alias("hour_start")
        )
        topic_totals = (
            explode_topic_mixture(ArrivalScorer(registry).score(posts_with_hour))
            .groupBy("model_version", "topic", "hour_start")
            .agg(F.count("*").alias("posts"), F.sum("weight").alias("weight"))
        )
        self.points.replace(
            topic_totals.join(self.lineages.read(), ["model_version", "topic"])
            .groupBy("origin_version", "origin_topic", "hour_start")
            .agg(F.sum("posts").alias("posts"), F.sum("weight").alias("weight"))
        )


def trace_lineages(published_models: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the ``origin_version`` and ``origin_topic`` of every topic in each published model version.

    Uses pointer jumping: each topic initially points to its predecessor or itself, and each self-join doubles the hops.
    """
    sort_columns = ["published_at", "model_version"]
    versions = with_global_row_number(
        published_models.select(*sort_columns), sort_columns, "place"
    )
    term_weights = terms.join(versions, "model_version").select(
        "place",
        "model_version",
        "term",
        F.posexplode("weights").alias("topic", "weight"),
    )
    term_weights = term_weights.select(
        "place", "term", F.struct("model_version", "topic").alias("node"), "weight"
    )
    nodes = term_weights.groupBy("node").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    linked_nodes = nodes.join(
        _match_predecessors(term_weights.join(nodes, "node")), "node", "left"
    )
    pointers = linked_nodes.select(
        "node", F.coalesce("predecessor", "node").alias("origin")
    )
    for _ in range(max(versions.count() - 2, 0).bit_length()):
        pointers = materialize_as_parquet(pointers, "lineages")
        pointers = (
            pointers.toDF("node", "via")
            .join(pointers.toDF("via", "origin"), "via")
            .drop("via")
        )
    return pointers.select(
        "node.model_version",
        topic_label(F.col("node.topic")).alias("topic"),
        F.col("origin.model_version").alias("origin_version"),
        topic_label(F.col("origin.topic")).alias("origin_topic"),
    )


def _match_predecessors(term_weights: DataFrame) -> DataFrame:
    """Match mutual nearest neighbors in consecutive versions by cosine similarity. Ties go to the lower topic index."""
    normalized = term_weights.select(
        "place", "term", "node", (F.col("weight") / F.col("norm")).alias("unit")
    )
    previous = normalized.withColumn("place", F.col("place") + 1).toDF(
        "place", "term", "predecessor", "earlier_unit"
    )
    similarity = F.round(
        F.sum(F.col("unit") * F.col("earlier_unit")), SIMILARITY_DECIMALS
    ).alias("similarity")
    pairs = (
        normalized.join(previous, ["place", "term"])
        .groupBy("node", "predecessor")
        .agg(similarity)
    )
    predecessor_rank, successor_rank = (
        F.row_number().over(
            Window.partitionBy(partition_key).orderBy(F.desc("similarity"), tiebreaker)
        )
        for partition_key, tiebreaker in (
            ("node", "predecessor"),
            ("predecessor", "node"),
        )
    )
    flagged_pairs = pairs.withColumn(
        "mutual", (predecessor_rank == 1) & (successor_rank == 1)
    )
    return flagged_pairs.filter(F.col("mutual") & (F.col("similarity") > 0)).select(
        "node", "predecessor"
    )
