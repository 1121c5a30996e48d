"""Topic models small enough to broadcast. Scoring needs no shuffle and supports batch and streaming DataFrames."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictide import schemas
from topictide.topics import kernel
from topictide.topics.model_set import ModelSet

TERMS_PER_TASK = 50_000

# Each training task shuffles one row per distinct term, so use only enough tasks to balance load across cores.
TALLIES_PER_CORE = 4

# A few posts need hundreds of iterations to converge, and that cost barely grows with batch size. Each task
# therefore buffers TOKENS_PER_FIT tokens per model before running inference, flushing early if the total
# across all models reaches TOKENS_WAITING.
TOKENS_PER_FIT = 2**19
TOKENS_WAITING = 2**23


class BroadcastModels(ModelSet):
    """Stores a vocabulary (``term_index``, ``term``) and an aligned topics-by-terms weight matrix per version."""

    def __init__(
        self,
        spark: SparkSession,
        vocabularies: Mapping[int, pa.Table],
        weights: Mapping[int, np.ndarray],
    ):
        super().__init__({version: len(matrix) for version, matrix in weights.items()})
        self.spark = spark
        self.vocabularies = vocabularies
        self.weights = weights

    @classmethod
    def collect(
        cls, terms: DataFrame, topic_counts: Mapping[int, int]
    ) -> BroadcastModels:
        """Collect a terms table to the driver. The caller must check its size first."""
        table = terms.select("model_version", "term_index", "term", "weights").toArrow()
        vocabularies, weights = {}, {}
        for version, topic_count in topic_counts.items():
            model_terms = table.filter(pc.field("model_version") == version).sort_by(
                "term_index"
            )
            vocabularies[version] = model_terms.select(
                ["term_index", "term"]
            ).combine_chunks()
            weights[version] = _lists_to_matrix(model_terms["weights"], topic_count)
        return cls(terms.sparkSession, vocabularies, weights)

    def terms(self) -> DataFrame:
        bc_vocabularies = self._shared_vocabularies
        bc_weights = self._shared_weights
        chunks = [
            (version, start)
            for version, vocabulary in self.vocabularies.items()
            for start in range(0, len(vocabulary), TERMS_PER_TASK)
        ]

        def generate_term_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for version, start in (
                chunks[chunk_id]
                for batch in batches
                for chunk_id in batch["id"].to_pylist()
            ):
                table = bc_vocabularies.value[version].slice(start, TERMS_PER_TASK)
                table = table.add_column(
                    0, "model_version", [np.full(len(table), version)]
                )
                matrix, _ = bc_weights.value[version]
                weight_lists = kernel.matrix_to_lists(
                    matrix[:, start : start + TERMS_PER_TASK]
                )
                yield from table.append_column("weights", [weight_lists]).to_batches()

        return self.spark.range(0, len(chunks), 1, max(len(chunks), 1)).mapInArrow(
            generate_term_batches, schemas.MODEL_TERMS
        )

    def score(
        self, posts: DataFrame, version: Column, tokens: Column, name: str
    ) -> DataFrame:
        bc_vocabularies = self._shared_vocabularies
        infer_udf = self._inference(
            lambda model, lists: _look_up_tokens(lists, bc_vocabularies.value[model])
        )
        return posts.withColumn(name, infer_udf(version.cast("bigint"), tokens))

    def encode(
        self,
        posts: DataFrame,
        version: Column,
        tokens: Column,
        keep_cols: Sequence[str] = (),
    ) -> DataFrame:
        bc_vocabularies = self._shared_vocabularies

        def encode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for model, rows, token_lists in _split_by_model(
                    batch["model_version"], batch["tokens"]
                ):
                    parent_idx, term_ids = _look_up_tokens(
                        token_lists, bc_vocabularies.value[model]
                    )
                    encoded = pa.ListArray.from_arrays(
                        np.searchsorted(parent_idx, np.arange(len(rows) + 1)), term_ids
                    )
                    yield batch.drop_columns("tokens").take(rows).append_column(
                        "term_ids", encoded
                    )

        tokenized = posts.select(
            *keep_cols,
            version.cast("bigint").alias("model_version"),
            tokens.alias("tokens"),
        )
        return tokenized.mapInArrow(
            encode_terms,
            f"{tokenized.drop('tokens').schema.toDDL()}, term_ids array<int>",
        )

    def score_encoded(self, corpus: DataFrame, name: str) -> DataFrame:
        infer_udf = self._inference(
            lambda _, term_lists: _flatten_encoded_tokens(term_lists)
        )
        return corpus.withColumn(name, infer_udf("model_version", "term_ids"))

    def train_pass(
        self, corpus: DataFrame, retention: float = 0.0
    ) -> tuple[ModelSet, float | None]:
        bc_weights = self._shared_weights

        def compute_partition_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            stats: dict[int, np.ndarray] = {}
            for model, bags in _iter_encoded_bags(batches):
                (matrix, totals), seen_ids = bc_weights.value[model], bags.term_ids
                if model not in stats:
                    stats[model] = np.zeros((matrix.shape[1], 1 + len(matrix)))
                stats[model][seen_ids] += kernel.compute_term_stats(
                    bags, matrix.take(seen_ids, axis=1), totals
                ).T
            for model, model_stats in stats.items():
                seen_ids = np.flatnonzero(model_stats.any(axis=1))
                yield kernel.term_stats_to_batch(
                    model, seen_ids, model_stats[seen_ids].T
                )

        corpus = corpus.coalesce(
            TALLIES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        # Safe to collect: with at most one row per term, the result is no larger than the models themselves.
        term_stats = self._sum_tallies(corpus, compute_partition_stats).toArrow()
        versions = term_stats["model_version"].to_numpy()
        term_ids = term_stats["term_id"].to_numpy()
        expected_counts = _lists_to_matrix(
            term_stats["shares"], max(self.topic_counts.values(), default=1)
        )
        weights = {}
        for version, matrix in self.weights.items():
            weights[version] = retention * matrix + (1 - retention) / len(matrix)
            weights[version][:, term_ids[versions == version]] += expected_counts[
                : len(matrix), versions == version
            ]
        log_likelihood = (
            float(term_stats["log_likelihood"].to_numpy().sum() / expected_counts.sum())
            if len(term_stats)
            else None
        )
        return BroadcastModels(self.spark, self.vocabularies, weights), log_likelihood

    def release(self) -> None:
        for name in ("_shared_vocabularies", "_shared_weights"):
            if name in vars(self):
                vars(self)[name].unpersist()

    def _inference(
        self, lookup_fn: Callable[[int, pa.Array], tuple[np.ndarray, np.ndarray]]
    ) -> Callable[..., Column]:
        """Build a scoring UDF. ``lookup_fn`` maps a model version and token lists to parent indices and term IDs."""
        bc_weights = self._shared_weights
        topic_counts = self.topic_counts

        @F.arrow_udf(kernel.SCORE_TYPE)
        def infer_topics(versions: pa.Array, token_lists: pa.Array) -> pa.Array:
            topics_per_row = np.zeros(len(versions), np.int64)
            model_inputs = []
            for model, rows, model_tokens in _split_by_model(versions, token_lists):
                topics_per_row[rows] = topic_counts[model]
                parent_idx, term_ids = lookup_fn(model, model_tokens)
                if len(term_ids):
                    bags, (matrix, totals) = (
                        kernel.build_bags_of_words(rows[parent_idx], term_ids),
                        bc_weights.value[model],
                    )
                    model_inputs.append(
                        (bags, matrix.take(bags.term_ids, axis=1), totals)
                    )
            return kernel.score_batch(topics_per_row, model_inputs)

        # The UDF is deterministic. Marking it otherwise stops the optimiser from duplicating it in filters.
        return infer_topics.asNondeterministic()

    @cached_property
    def _shared_vocabularies(self) -> Broadcast:
        return self.spark.sparkContext.broadcast(self.vocabularies)

    @cached_property
    def _shared_weights(self) -> Broadcast:
        """Broadcast variable mapping each version to its weight matrix and per-topic totals."""
        with_totals = {
            version: (matrix, matrix.sum(axis=1))
            for version, matrix in self.weights.items()
        }
        return self.spark.sparkContext.broadcast(with_totals)


def _lists_to_matrix(lists: pa.ChunkedArray, list_size: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one column per list."""
    return np.ascontiguousarray(
        pc.list_flatten(lists).to_numpy().reshape(len(lists), list_size).T
    )


def _split_by_model(
    versions: pa.Array, lists: pa.Array
) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    """Group a batch by model, yielding each model's version, row indices and lists."""
    row_versions = versions.to_numpy()
    for model in np.unique(row_versions):
        rows = np.flatnonzero(row_versions == model)
        yield int(model), rows, lists if len(rows) == len(lists) else lists.take(rows)


def _iter_encoded_bags(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, kernel.BagsOfWords]]:
    """Buffer encoded posts across batches and yield bags of words per model, skipping posts with no known tokens."""
    buffers = defaultdict(list)
    buffer_sizes = Counter()

    def flush_buffer(model: int) -> tuple[int, kernel.BagsOfWords]:
        del buffer_sizes[model]
        return model, kernel.build_bags_of_words(
            *_flatten_encoded_tokens(pa.concat_arrays(buffers.pop(model)))
        )

    for batch in batches:
        for model, _, term_lists in _split_by_model(
            batch["model_version"], batch["term_ids"]
        ):
            if token_count := len(term_lists.flatten()):
                buffers[model].append(term_lists)
                buffer_sizes[model] += token_count + len(term_lists)
                if (
                    buffer_sizes[model] >= TOKENS_PER_FIT
                    or buffer_sizes.total() >= TOKENS_WAITING
                ):
                    yield flush_buffer(max(buffer_sizes, key=buffer_sizes.get))
    yield from map(flush_buffer, list(buffers))


def _flatten_encoded_tokens(term_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return (
        pc.list_parent_indices(term_lists).to_numpy(),
        term_lists.flatten().to_numpy(),
    )


def _look_up_tokens(
    token_lists: pa.Array, vocabulary: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent list index and term ID of each in-vocabulary token."""
    tokens = token_lists.flatten().dictionary_encode()
    # The hash table is rebuilt for every batch, so use the batch's few distinct tokens as the build side.
    matches = pc.index_in(vocabulary["term"], value_set=tokens.dictionary)
    token_to_term_id = np.full(len(tokens.dictionary), -1, np.int32)
    token_to_term_id[matches.drop_null().to_numpy()] = np.flatnonzero(
        matches.is_valid().to_numpy()
    )
    term_ids = token_to_term_id[tokens.indices.to_numpy()]
    return (
        pc.list_parent_indices(token_lists).to_numpy()[term_ids >= 0],
        term_ids[term_ids >= 0],
    )
