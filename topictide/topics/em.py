"""Expectation-maximisation for LDA (Asuncion et al., 2009), matching Spark ML's initialisation and results.

Spark ML builds a post-term graph and shuffles every post's topic counts on each iteration. Here they are co-located
with the post's term counts, so only each task's per-term totals leave the executors. Arrays are topic-major.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from topictide.session import get_shared_dir
from topictide.topics.broadcast import TALLIES_PER_CORE

# Iterations between checkpoints, which truncate the lineage used to recompute lost partitions.
CHECKPOINT_INTERVAL = 25

# Parameters of the linear congruential generator specified by java.util.Random.
MULTIPLIER, INCREMENT, STATE_MASK = 0x5DEECE66D, 11, 2**48 - 1


class PostBatch(NamedTuple):
    """Sparse posts. Post i has ``sizes[i]`` entries in ``terms`` and ``counts``, and a column in ``topic_counts``."""

    sizes: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    topic_counts: np.ndarray | None = None


def fit_topics(
    vectors: DataFrame, term_count: int, topic_count: int, iterations: int, seed: int
) -> np.ndarray:
    """Fit LDA on sparse count ``vectors`` of length ``term_count`` and return the expected topic-term counts.

    The document and topic concentrations are both 1 + 1/k. Each iteration scans the full corpus.
    """
    sc = vectors.sparkSession.sparkContext
    shape = (topic_count, term_count)
    entries = vectors.select(F.inline(F.array(F.unwrap_udt("vectors")))).select(
        "indices", "values"
    )
    packed_rdd = entries.mapInArrow(
        _pack_sparse_vectors, "sizes binary, terms binary, counts binary"
    ).rdd
    initial_rdd = packed_rdd.mapPartitionsWithIndex(
        partial(_init_responsibilities, topic_count, seed)
    )
    state_rdd = initial_rdd.coalesce(
        TALLIES_PER_CORE * sc.defaultParallelism
    ).mapPartitions(partial(_accumulate_topic_counts, shape))
    cached = [state_rdd.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        term_totals = state_rdd.filter(_is_term_totals).treeReduce(operator.add)
        for iteration in range(1, iterations + 1):
            smoothed = term_totals + 1 / topic_count
            bc_term_probs = sc.broadcast(smoothed / smoothed.sum(axis=1, keepdims=True))
            state_rdd = state_rdd.mapPartitions(
                partial(_e_step, bc_term_probs)
            ).mapPartitions(partial(_accumulate_topic_counts, shape))
            cached += [bc_term_probs, state_rdd.persist(StorageLevel.MEMORY_AND_DISK)]
            if iteration % CHECKPOINT_INTERVAL == 0:
                get_shared_dir(vectors.sparkSession)
                state_rdd.checkpoint()
            term_totals = state_rdd.filter(_is_term_totals).treeReduce(operator.add)
            while len(cached) > 1:
                cached.pop(0).unpersist()
        return term_totals
    finally:
        for resource in cached:
            resource.unpersist()


def _pack_sparse_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one row of int32 buffers. Empty vectors contribute to no topic and are dropped."""
    for indices, values in (batch.columns for batch in batches):
        sizes = indices.value_lengths().to_numpy()
        if sizes.any():
            arrays = (
                sizes[sizes > 0],
                indices.flatten().to_numpy(),
                values.flatten().to_numpy(),
            )
            yield pa.record_batch(
                [[array.astype(np.int32).tobytes()] for array in arrays],
                list(PostBatch._fields[:3]),
            )


def _init_responsibilities(
    topic_count: int, seed: int, partition: int, rows: Iterable[Row]
) -> Iterator[tuple[PostBatch, np.ndarray]]:
    """Yield each batch in a partition with random, unnormalised topic responsibilities for its entries."""
    sample_uniform = _make_java_uniform_sampler(seed + partition)
    for row in rows:
        arrays = (np.frombuffer(column, np.int32) for column in row)
        posts = PostBatch(
            *(array.astype(np.min_scalar_type(array.max())) for array in arrays)
        )
        yield posts, sample_uniform(len(posts.terms) * topic_count).reshape(
            -1, topic_count
        ).T


def _make_java_uniform_sampler(seed: int) -> Callable[[int], np.ndarray]:
    """Create a stateful sampler that returns the next ``count`` values of Java's ``Random(seed).nextDouble()``."""
    state = np.uint64((seed ^ MULTIPLIER) & STATE_MASK)

    def sample_uniform(count: int) -> np.ndarray:
        nonlocal state
        powers = np.cumprod(np.full(2 * count, MULTIPLIER, np.uint64))
        states = (
            powers * state + (np.cumsum(powers) - powers + 1) * INCREMENT
        ) & STATE_MASK
        state = states[-1]
        return ((states[::2] >> 22 << 27) + (states[1::2] >> 21)) / 2**53

    return sample_uniform


def _e_step(
    chances: Broadcast, parts: Iterable[PostBatch | np.ndarray]
) -> Iterator[tuple[PostBatch, np.ndarray]]:
    """Yield each batch with unnormalised responsibilities: P(term | topic) times the post's smoothed topic count."""
    for posts in parts:
        if not _is_term_totals(posts):
            responsibilities = chances.value.take(posts.terms, axis=1)
            responsibilities *= (posts.topic_counts + 1 / len(responsibilities)).repeat(
                posts.sizes, axis=1
            )
            yield posts, responsibilities


def _accumulate_topic_counts(
    shape: tuple[int, int], leaning: Iterable[tuple[PostBatch, np.ndarray]]
) -> Iterator[PostBatch | np.ndarray]:
    """Compute expected counts from responsibilities. Yield the updated batches, then the topic-term totals."""
    term_totals = np.zeros(shape)
    for posts, responsibilities in leaning:
        expected_counts = responsibilities * (
            posts.counts / responsibilities.sum(axis=0)
        )
        terms = posts.terms.astype(np.intp)
        for totals_row, counts_row in zip(term_totals, expected_counts):
            totals_row += np.bincount(terms, counts_row, len(totals_row))
        offsets = np.cumsum(posts.sizes, dtype=np.int64) - posts.sizes
        yield posts._replace(
            topic_counts=np.add.reduceat(expected_counts, offsets, axis=1)
        )
    yield term_totals


def _is_term_totals(part: PostBatch | np.ndarray) -> bool:
    return isinstance(part, np.ndarray)
