"""Topic models too large to broadcast. Weights stay in a DataFrame and are joined to each post's tokens."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictide.operators.lookup import (
    ROW_KEY,
    broadcast_if_small,
    look_up_by_join,
    with_row_key,
)
from topictide.session import (
    create_local_dataframe,
    materialize,
    materialize_as_parquet,
)
from topictide.topics import kernel
from topictide.topics.model_set import ModelSet


class JoinedModels(ModelSet):
    """Produces the same results as broadcast models, but shuffles the tokens. Streaming requires micro-batches."""

    def __init__(self, terms: DataFrame, topic_counts: Mapping[int, int]):
        super().__init__(topic_counts)
        self._terms = materialize_as_parquet(
            terms.select("model_version", "term_index", "term", "weights"), "models"
        )

    def terms(self) -> DataFrame:
        return self._terms

    def score(
        self, posts: DataFrame, version: Column, tokens: Column, name: str
    ) -> DataFrame:
        @F.arrow_udf(kernel.SCORE_TYPE)
        def infer_topics(
            versions: pa.Array, totals: pa.Array, entries: pa.Array
        ) -> pa.Array:
            model_inputs = [
                inputs for _, inputs in _split_by_model(versions, totals, entries)
            ]
            return kernel.score_batch(
                pc.list_value_length(totals).to_numpy(), model_inputs
            )

        # The UDF is deterministic. Marking it otherwise stops the optimiser from duplicating it in filters.
        scores = infer_topics.asNondeterministic()("_version", "_totals", "_entries")
        return self._with_weights(with_row_key(posts), version, tokens).select(
            *posts.columns, scores.alias(name)
        )

    def encode(
        self,
        posts: DataFrame,
        version: Column,
        tokens: Column,
        keep_cols: Sequence[str] = (),
    ) -> DataFrame:
        return with_row_key(
            posts.select(
                *keep_cols,
                version.cast("bigint").alias("model_version"),
                tokens.alias("tokens"),
            )
        )

    def score_encoded(self, corpus: DataFrame, name: str) -> DataFrame:
        return self.score(
            corpus.drop(ROW_KEY), F.col("model_version"), F.col("tokens"), name
        )

    def train_pass(
        self, corpus: DataFrame, retention: float = 0.0
    ) -> tuple[ModelSet, float | None]:
        def compute_batch_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for model, (bags, weights, totals) in _split_by_model(*batch.columns):
                    stats = kernel.compute_term_stats(bags, weights, totals)
                    yield kernel.term_stats_to_batch(model, bags.term_ids, stats)

        weighted = self._with_weights(corpus, F.col("model_version"), F.col("tokens"))
        term_stats = materialize(
            self._sum_tallies(
                weighted.select("_version", "_totals", "_entries"), compute_batch_stats
            )
        )
        known_tokens = F.sum(F.aggregate("shares", F.lit(0.0), lambda acc, x: acc + x))
        log_likelihood = term_stats.agg(
            F.try_divide(F.sum("log_likelihood"), known_tokens)
        ).first()[0]

        def update_weight(weight: Column, topic: Column) -> Column:
            expected_count = F.coalesce(F.get("shares", topic), F.lit(0.0))
            return (
                retention * weight
                + (1 - retention) / F.size("weights")
                + expected_count
            )

        updates = term_stats.withColumnRenamed("term_id", "term_index")
        terms = self._terms.join(updates, ["model_version", "term_index"], "left")
        return (
            JoinedModels(
                terms.withColumn("weights", F.transform("weights", update_weight)),
                self.topic_counts,
            ),
            log_likelihood,
        )

    def _with_weights(
        self, posts: DataFrame, version: Column, tokens: Column
    ) -> DataFrame:
        """Add ``_version``, per-topic ``_totals`` and known-token ``_entries`` to posts that have a ``ROW_KEY``."""
        lookup_df = self._terms.select(
            F.concat_ws(" ", "model_version", "term").alias("word"),
            F.struct("term_index", "weights").alias("entry"),
        )
        # Include the version in the row key because a post may appear once per model.
        posts = posts.withColumn("_version", version.cast("bigint")).withColumn(
            ROW_KEY, F.struct(ROW_KEY, "_version")
        )
        join_keys = F.transform(
            tokens, lambda token: F.concat_ws(" ", "_version", token)
        )
        joined = look_up_by_join(posts, join_keys, lookup_df, "_entries").withColumn(
            "_entries", F.array_compact("_entries")
        )
        totals = broadcast_if_small(self._topic_totals(), F.to_json("_totals"))
        return joined.join(totals, "_version").drop(ROW_KEY)

    def _topic_totals(self) -> DataFrame:
        """Return one row per model with its total weight per topic. Output size is independent of vocabulary size."""
        counts = list(self.topic_counts.items())
        models = create_local_dataframe(
            self._terms.sparkSession, counts, "model_version bigint, topic_count int"
        )
        topics = range(max(self.topic_counts.values(), default=1))
        totals = F.array(
            *[
                F.coalesce(F.sum(F.get("weights", topic)), F.lit(0.0))
                for topic in topics
            ]
        )
        return (
            models.join(self._terms, "model_version", "left")
            .groupBy(F.col("model_version").alias("_version"), "topic_count")
            .agg(F.slice(totals, 1, F.col("topic_count")).alias("_totals"))
            .drop("topic_count")
        )


def _split_by_model(
    versions: pa.Array, totals: pa.Array, entries: pa.Array
) -> Iterator[tuple[int, tuple]]:
    """Yield the version and ``kernel.infer_topic_mixtures`` arguments for each model with known tokens in a batch."""
    row_versions = versions.to_numpy()
    for model in np.unique(row_versions):
        rows = np.flatnonzero(row_versions == model)
        entry_lists = entries.take(rows)
        topic_totals = totals[int(rows[0])].values.to_numpy()
        term_ids, weights = entry_lists.flatten().flatten()
        if len(term_ids):
            bags = kernel.build_bags_of_words(
                rows[pc.list_parent_indices(entry_lists).to_numpy()],
                term_ids.to_numpy(),
            )
            term_weights = weights.take(
                pc.index_in(pa.array(bags.term_ids, term_ids.type), value_set=term_ids)
            )
            yield int(model), (
                bags,
                term_weights.flatten().to_numpy().reshape(len(term_weights), -1).T,
                topic_totals,
            )
