"""High-level API that jobs use to load topic models and score posts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictide.functions.mixes import topic_label
from topictide.functions.text import ASCII_TOKEN, tokens
from topictide.operators.lookup import ROW_OVERHEAD_BYTES, WordLookupTable
from topictide.topics.broadcast import BroadcastModels
from topictide.topics.joined import JoinedModels
from topictide.topics.model_set import ModelSet

# Session config key for the broadcast threshold. Models whose total size in bytes exceeds it are joined instead.
BROADCAST_SETTING = "spark.topictide.modelBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 * 2**20


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum total size, in bytes, of models that may be broadcast at once."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def model_bytes(topic_count: int) -> Column:
    """Return an aggregate expression that estimates the in-memory size of a terms table in bytes."""
    return F.zeroifnull(
        F.sum(F.octet_length("term") + 8 * topic_count + ROW_OVERHEAD_BYTES)
    )


def load_models(terms: DataFrame, topic_counts: Mapping[int, int]) -> ModelSet:
    """Load models from a terms table, choosing the broadcast or join strategy based on their size."""
    size_bytes = terms.agg(model_bytes(max(topic_counts.values(), default=0))).first()[
        0
    ]
    if size_bytes <= get_broadcast_limit(terms.sparkSession):
        return BroadcastModels.collect(terms, topic_counts)
    return JoinedModels(terms, topic_counts)


@dataclass(frozen=True)
class TopicModel:
    """A single model in a ``ModelSet``, with its training-time tokenisation settings and optional training metrics."""

    models: ModelSet
    version: int
    token_pattern: str = ASCII_TOKEN
    stop_words: WordLookupTable | None = None
    iterations: int | None = None
    log_likelihood: float | None = None

    @property
    def topic_count(self) -> int:
        return self.models.topic_counts[self.version]

    def terms(self) -> DataFrame:
        """Return this model's terms as rows of ``model_version``, ``term_index``, ``term`` and ``weights``."""
        return self.models.terms().filter(F.col("model_version") == self.version)

    def tokens(self) -> Column:
        """Tokenise the ``text`` column with this model's token pattern."""
        return tokens(F.col("text"), self.token_pattern)

    def score(self, posts: DataFrame, name: str = "topics") -> DataFrame:
        """Add struct column ``name`` with the ``mix``, ``known_tokens`` and ``log_likelihood`` of each row's ``text``.

        The vocabulary is fixed by the model, so a text gets the same score alone, in any batch and in a stream.
        """
        return self.models.score(posts, F.lit(self.version), self.tokens(), name)


@dataclass(frozen=True, eq=False)
class ModelRouter:
    """Routes each row to a model and tokeniser using the ``version`` and ``token_pattern`` column expressions."""

    models: ModelSet
    version: Column
    token_pattern: Column

    def score(self, posts: DataFrame, name: str = "topics") -> DataFrame:
        """Score each row with its assigned model. See :meth:`TopicModel.score` for the output schema."""
        return self.models.score(
            posts, self.version, tokens(F.col("text"), self.token_pattern), name
        )


def explode_topic_mixture(
    scored_df: DataFrame, mixture_col: str = "topics.mix"
) -> DataFrame:
    """Explode topic mixtures into one row per post and topic, adding the ``topic`` label and its ``weight``."""
    exploded_df = scored_df.select(
        "*", F.posexplode(mixture_col).alias("topic", "weight")
    )
    return exploded_df.withColumn("topic", topic_label(F.col("topic")))
