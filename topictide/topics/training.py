"""Train topic models from scratch or from stored weights.

Every pass reads all posts without sampling. Posts are encoded once and are not shuffled. With broadcast models,
a pass shuffles only the per-term sums from a few tasks per core, regardless of the number of posts and files.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictide.functions.arrays import bind
from topictide.functions.text import ASCII_TOKEN, tokens
from topictide.operators.lookup import WordLookupTable
from topictide.operators.words import (
    VOCABULARY_SIZE,
    TextFeatures,
    fit_vocabulary,
    with_words,
)
from topictide.session import (
    cached,
    materialize,
    materialize_as_parquet,
    repartition_for_explode,
)
from topictide.topics.model import (
    TopicModel,
    get_broadcast_limit,
    load_models,
    model_bytes,
)
from topictide.topics.model_set import ModelSet

# The likelihood improves slowly while topics are still similar, which must not be mistaken for convergence.
EARLY_STOPPING_MIN_PASSES = 5

# Log-scale range of the initialization noise for the most frequent term, and the term rank at which it halves.
INIT_NOISE = 2.0
INIT_NOISE_RANK = 10

CANDIDATE_SCHEMA = "model_version bigint, topic_count int, seed bigint"


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for training a model from scratch.

    If ``tolerance`` is set, training stops early once a pass improves the mean log likelihood of in-vocabulary
    tokens by less than that value. In that case, ``iterations`` may be None to train until convergence.
    """

    topic_count: int = 3
    iterations: int | None = 5
    seed: int = 1
    tolerance: float | None = None
    vocabulary_size: int = VOCABULARY_SIZE
    token_pattern: str = ASCII_TOKEN

    def __post_init__(self) -> None:
        if self.iterations is None and not (self.tolerance or 0) > 0:
            raise ValueError(
                "training without a number of iterations needs a positive tolerance"
            )
        if (
            self.topic_count < 2
            or (self.iterations is not None and self.iterations < 1)
            or self.vocabulary_size < 1
        ):
            raise ValueError(
                "a model needs at least two topics, one iteration and one term"
            )


class Candidate(NamedTuple):
    """Hyperparameters that can vary between models trained together."""

    topic_count: int
    seed: int


class TrainingResult(NamedTuple):
    """The trained models, the number of passes run and the mean log likelihood from the last pass."""

    models: ModelSet
    iterations: int
    log_likelihood: float | None


def train(
    posts: DataFrame,
    stop_words: WordLookupTable,
    settings: TrainingSettings = TrainingSettings(),
) -> TopicModel:
    """Fit a vocabulary and topic model to the ``text`` column. Deterministic for the same texts and seed."""
    return train_candidates(
        posts, stop_words, [Candidate(settings.topic_count, settings.seed)], settings
    )[0]


def train_candidates(
    posts: DataFrame,
    stop_words: WordLookupTable,
    candidates: Sequence[Candidate],
    settings: TrainingSettings = TrainingSettings(),
) -> list[TopicModel]:
    """Train one model per candidate, sharing the vocabulary and passes. Each model's version is its list index."""
    models = _initialize_models(posts, stop_words, candidates, settings)
    topic_counts = models.topic_counts
    with cached(
        models.encode(posts, F.lit(0), tokens(F.col("text"), settings.token_pattern))
    ) as encoded:
        corpus = encoded.withColumn(
            "model_version", F.explode(F.lit(list(topic_counts)).cast("array<bigint>"))
        )
        result = _run_training_passes(
            models, corpus, settings.iterations, settings.tolerance
        )
    log_likelihood = result.log_likelihood if len(candidates) == 1 else None
    return [
        TopicModel(
            result.models,
            version,
            settings.token_pattern,
            stop_words,
            result.iterations,
            log_likelihood,
        )
        for version in topic_counts
    ]


@contextmanager
def trained_mixes(
    posts: DataFrame,
    stop_words: WordLookupTable,
    settings: TrainingSettings = TrainingSettings(),
) -> Iterator[DataFrame]:
    """Train a model on the posts and yield them with ``text`` replaced by their ``topics`` scores.

    Inside the ``with`` block, scoring reuses the cached, encoded training corpus to avoid rereading the text.
    """
    models = _initialize_models(
        posts, stop_words, [Candidate(settings.topic_count, settings.seed)], settings
    )
    passthrough_cols = posts.drop("text").columns
    with cached(
        models.encode(
            posts,
            F.lit(0),
            tokens(F.col("text"), settings.token_pattern),
            passthrough_cols,
        )
    ) as corpus:
        trained_models = _run_training_passes(
            models, corpus, settings.iterations, settings.tolerance
        ).models
        yield trained_models.score_encoded(corpus, "topics").select(
            *passthrough_cols, "topics"
        )


def train_models_per_group(
    posts: DataFrame,
    stop_words: WordLookupTable,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train a separate model and vocabulary for each ``model_version`` group and return their terms.

    Groups are trained together in batches sized to the broadcast limit. No group is forced into a single task, so
    skewed group sizes are fine. One size per group is collected to the driver, so use a low-cardinality grouping
    such as week or language.
    """
    words = with_words(
        posts.select("model_version", "text"), stop_words, settings.token_pattern
    )
    vocabularies = fit_vocabulary(words, settings.vocabulary_size, per="model_version")
    terms = vocabularies.withColumns(
        {"topic_count": F.lit(settings.topic_count), "seed": F.lit(settings.seed)}
    )
    terms = _with_initial_weights(terms, settings.topic_count).select(
        "model_version", "term_index", "term", "weights"
    )
    model_sizes = (
        terms.groupBy("model_version").agg(model_bytes(settings.topic_count)).collect()
    )

    trained_terms = terms.limit(0)
    batches = list(
        _batch_groups_by_size(
            sorted(model_sizes), get_broadcast_limit(posts.sparkSession)
        )
    )
    if len(batches) > 1:
        # Partition by group so that partition pruning limits each batch to its own posts.
        posts = materialize_as_parquet(
            posts.select("model_version", "text"),
            "groups",
            partition_by="model_version",
        )
    for groups in batches:
        version = F.col("model_version")
        models = load_models(
            terms.filter(version.isin(groups)),
            dict.fromkeys(groups, settings.topic_count),
        )
        batch_posts = posts.filter(version.isin(groups))
        with cached(
            models.encode(
                batch_posts, version, tokens(F.col("text"), settings.token_pattern)
            )
        ) as corpus:
            models = _run_training_passes(
                models, corpus, settings.iterations, settings.tolerance
            ).models
        trained_terms = trained_terms.unionByName(materialize(models.terms()))
        models.release()
    return trained_terms


def refit_model(model: TopicModel, posts: DataFrame, passes: int = 5) -> TopicModel:
    """Refit a model to the posts, warm-starting from its stored weights to keep topic indices stable."""
    with cached(
        model.models.encode(posts, F.lit(model.version), model.tokens())
    ) as corpus:
        return replace(
            model, **_run_training_passes(model.models, corpus, passes)._asdict()
        )


def update_model_incrementally(
    model: TopicModel, posts: DataFrame, retention: float = 1.0
) -> TopicModel | None:
    """Update a model from new posts in one pass, or return None if they contain no in-vocabulary tokens.

    The old weights act as the prior (streaming variational Bayes; Broderick et al., 2013). A ``retention``
    below 1 decays the contribution of earlier posts.
    """
    corpus = model.models.encode(posts, F.lit(model.version), model.tokens())
    models, log_likelihood = model.models.train_pass(corpus, retention)
    return (
        None
        if log_likelihood is None
        else replace(model, models=models, iterations=1, log_likelihood=log_likelihood)
    )


def compute_update_term_counts(
    before: TopicModel, after: TopicModel, retention: float = 1.0
) -> DataFrame:
    """Return ``occurrences`` per ``term`` for the posts passed to :func:`update_model_incrementally`.

    Each occurrence adds exactly 1 to the sum of its term's weights, so the posts do not need to be read again.
    """
    mass = F.aggregate("weights", F.lit(-1.0), lambda total, weight: total + weight)
    changes = (
        after.terms()
        .select("term", mass.alias("mass"))
        .union(before.terms().select("term", -retention * mass))
    )
    counts = changes.groupBy("term").agg(
        F.rint(F.sum("mass")).cast("bigint").alias("occurrences")
    )
    return counts.filter(F.col("occurrences") > 0)


def _initialize_models(
    posts: DataFrame,
    stop_words: WordLookupTable,
    candidates: Sequence[Candidate],
    settings: TrainingSettings,
) -> ModelSet:
    features = TextFeatures.fit(
        posts, stop_words, settings.vocabulary_size, settings.token_pattern
    )
    topic_counts = {
        version: candidate.topic_count for version, candidate in enumerate(candidates)
    }
    candidate_params = F.array(
        *[
            F.struct(*map(F.lit, (version, *candidate)))
            for version, candidate in enumerate(candidates)
        ]
    )
    vocabulary = (
        repartition_for_explode(features.vocabulary, "term")
        if len(candidates) > 1
        else features.vocabulary
    )
    terms = vocabulary.select(
        "*", F.inline(candidate_params.cast(f"array<struct<{CANDIDATE_SCHEMA}>>"))
    )
    return load_models(
        _with_initial_weights(terms, max(topic_counts.values())), topic_counts
    )


def _run_training_passes(
    models: ModelSet,
    corpus: DataFrame,
    max_passes: int | None,
    tolerance: float | None = None,
) -> TrainingResult:
    result = TrainingResult(models, 0, -math.inf)
    while max_passes is None or result.iterations < max_passes:
        trained_models, log_likelihood = result.models.train_pass(corpus)
        result.models.release()
        previous = result
        result = TrainingResult(trained_models, result.iterations + 1, log_likelihood)
        if log_likelihood is None:
            break
        can_stop_early = (
            tolerance is not None and result.iterations >= EARLY_STOPPING_MIN_PASSES
        )
        if can_stop_early and log_likelihood - previous.log_likelihood < tolerance:
            break
    return result


def _batch_groups_by_size(
    group_sizes: Sequence[tuple[int, int]], max_bytes: int
) -> Iterator[list[int]]:
    """Yield batches of consecutive groups that fit within ``max_bytes``. An oversized group gets its own batch."""
    batch, batch_bytes = [], 0
    for group, size in group_sizes:
        if batch and batch_bytes + size > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(group)
        batch_bytes += size
    if batch:
        yield batch


def _with_initial_weights(terms: DataFrame, max_topic_count: int) -> DataFrame:
    """Add initial ``weights`` by distributing each term's ``occurrences`` across its model's ``topic_count`` topics.

    The proportions come from a hash of the term, topic and ``seed``. Only frequent terms get substantial noise:
    they appear in enough posts to recover from a poor initialization, whereas a rare term would stay stuck in its
    initial topic.
    """
    noise_scale = INIT_NOISE * INIT_NOISE_RANK / (INIT_NOISE_RANK + F.col("term_index"))

    def sample_weight(topic: int) -> Column:
        uniform_sample = (
            F.pmod(
                F.xxhash64("term", F.lit(topic), F.col("seed").cast("bigint")),
                F.lit(2**20),
            )
            / 2**20
        )
        return F.exp(noise_scale * uniform_sample)

    def scale_weights(raw_weights: Column) -> Column:
        scale = F.col("occurrences") / F.aggregate(
            raw_weights, F.lit(0.0), lambda total, value: total + value
        )
        return bind(
            scale,
            lambda factor: F.transform(raw_weights, lambda value: 1 + factor * value),
        )

    return terms.withColumn(
        "weights",
        bind(
            F.slice(
                F.array(*map(sample_weight, range(max_topic_count))), 1, "topic_count"
            ),
            scale_weights,
        ),
    )
