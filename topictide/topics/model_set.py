"""Common interface for scoring and training a set of topic models, regardless of how their weights are stored."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM_STATS_SCHEMA = (
    "model_version bigint, term_id int, log_likelihood double, shares array<double>"
)


class ModelSet(ABC):
    """Topic models keyed by ``model_version``. Each post specifies its version, so one scan covers all models."""

    def __init__(self, topic_counts: Mapping[int, int]):
        self.topic_counts = dict(topic_counts)

    @abstractmethod
    def terms(self) -> DataFrame:
        """Return all models as rows of ``model_version``, ``term_index``, ``term`` and ``weights``."""

    @abstractmethod
    def score(
        self, posts: DataFrame, version: Column, tokens: Column, name: str
    ) -> DataFrame:
        """Add struct column ``name`` with each post's ``mix``, ``known_tokens`` and their ``log_likelihood``.

        The topic mixture sums to 1, or is all zeros if the post has no in-vocabulary tokens.
        """

    @abstractmethod
    def encode(
        self,
        posts: DataFrame,
        version: Column,
        tokens: Column,
        keep_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Encode posts for :meth:`train_pass`, adding ``model_version`` and passing through ``keep_cols``.

        An encoded post can be reused with any other model in the set that has the same vocabulary.
        """

    @abstractmethod
    def score_encoded(self, corpus: DataFrame, name: str) -> DataFrame:
        """Score posts that are already encoded. See :meth:`score` for the output schema."""

    @abstractmethod
    def train_pass(
        self, corpus: DataFrame, retention: float = 0.0
    ) -> tuple[ModelSet, float | None]:
        """Run one training pass. Return the updated models and the pre-update mean log likelihood per known token.

        Each topic-term weight becomes ``1/k + expected_count + retention * (old_weight - 1/k)``, where
        ``expected_count`` is the expected number of the term's occurrences assigned to the topic.
        """

    def release(self) -> None:
        """Release any data cached on the executors. The model set remains usable."""

    def _sum_tallies(
        self,
        corpus: DataFrame,
        stats_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    ) -> DataFrame:
        """Apply ``stats_fn`` to each partition and sum the results by model and term.

        The expected counts in ``shares`` are zero-padded to the largest topic count in the set.
        """
        max_topics = max(self.topic_counts.values(), default=1)
        expected_counts = [
            F.sum(F.coalesce(F.get("shares", topic), F.lit(0.0)))
            for topic in range(max_topics)
        ]
        return (
            corpus.mapInArrow(stats_fn, TERM_STATS_SCHEMA)
            .groupBy("model_version", "term_id")
            .agg(
                F.sum("log_likelihood").alias("log_likelihood"),
                F.array(*expected_counts).alias("shares"),
            )
        )
