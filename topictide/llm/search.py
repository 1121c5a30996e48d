"""Exact top-k inner product search using exhaustive term-at-a-time scoring.

Queries and candidates are hash-partitioned into blocks, and each task processes one block of each. It builds a
posting list per dimension from its candidates. For each non-zero query term, the weighted postings are accumulated
into a dense score array, from which the block's top k are selected. Spark then merges the per-block results. Scoring
uses integer arithmetic, so scores and ties are independent of the partitioning.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictide.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
)
from topictide.llm.scratch import ScratchTable
from topictide.operators.ordering import top_n_per_group
from topictide.session import repartition_for_explode

TILE_COLUMNS = ("query_block", "candidate_block")
HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, computed as ``floor(scale * embedding)``, for each valid embedding.

    Rows with a null ID, a null embedding, or a null or non-finite component are dropped. Rows are deduplicated by ID
    and vector, so an ID retains all of its distinct vectors. Other columns are not read.
    """
    components = F.col("embedding").cast("array<double>")
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        components, lambda value: F.abs(value) < math.inf
    )
    vector = F.transform(components, lambda value: F.floor(value * scale))
    quantized_df = embeddings.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )
    return ScratchTable(quantized_df.distinct()).rows


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    components_per_block: int = 2**20,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from :func:`quantize`. A query never matches its own ID, and ties go to the smaller ID. If
    there are fewer than ``k`` candidates, all are returned. Shorter vectors are treated as zero-padded, and scores
    are clamped to the int64 range. Each block holds about ``components_per_block`` vector components.

    If an ID has multiple vectors, all are scored, both as queries and as candidates. Each pair of IDs is counted
    once, with its maximum score.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        index = _PostingLists(candidate_rows)
        hits = [np.zeros((3, 0), np.int64)]
        for query_id, vector in zip(
            query_rows["vec_id"].to_pylist(), query_rows["vector"]
        ):
            ids, scores = index.best(vector.values.to_numpy(), k, query_id)
            hits.append(np.stack([np.full_like(ids, query_id), ids, scores]))
        return pa.table(
            list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"]
        )

    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_query_blocks = _compute_block_count(queries, components_per_block)
    num_candidate_blocks = max(
        _compute_block_count(candidates, components_per_block),
        math.ceil(2 * parallelism / num_query_blocks),
    )
    query_tiles = _partition_by_tile(
        queries,
        _assign_block(num_query_blocks),
        _explode_block_ids(num_candidate_blocks),
    )
    candidate_tiles = _partition_by_tile(
        candidates,
        _explode_block_ids(num_query_blocks),
        _assign_block(num_candidate_blocks),
    )
    hits = (
        query_tiles.groupBy(*TILE_COLUMNS)
        .cogroup(candidate_tiles.groupBy(*TILE_COLUMNS))
        .applyInArrow(search_tile, HIT_SCHEMA)
    )
    pair_scores = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked_df = top_n_per_group(
        pair_scores, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


class _PostingLists:
    """Inverted index over a block of candidates, mapping each dimension to its non-zero rows and their weights."""

    def __init__(self, candidates: pa.Table):
        candidates = candidates.sort_by("vec_id")
        vectors = candidates["vector"].combine_chunks()
        weights = vectors.flatten().to_numpy()
        offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
        row_indices = offsets_to_segment_ids(offsets)
        terms = np.arange(len(row_indices)) - offsets[row_indices]
        nonzero_indices = np.flatnonzero(weights)
        nonzero_indices = nonzero_indices[
            np.argsort(terms[nonzero_indices], kind="stable")
        ]
        indices_by_term = np.split(
            nonzero_indices, find_run_starts(terms[nonzero_indices])
        )[1:]
        self.ids = candidates["vec_id"].to_numpy()
        self.id_starts = find_run_starts(self.ids)
        self.postings = {
            int(terms[indices[0]]): (row_indices[indices], weights[indices])
            for indices in indices_by_term
        }
        self.heaviest = np.abs(weights.astype(float)).max(initial=0)

    def best(
        self, query: np.ndarray, k: int, query_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` IDs and scores, using each ID's maximum score so that it appears at most once."""
        ids = self.ids[self.id_starts]
        scores = np.maximum.reduceat(self._scores(query), self.id_starts)
        is_other_id = ids != query_id
        ids = ids[is_other_id]
        scores = scores[is_other_id]
        if len(ids) <= k:
            return ids, scores
        kth_score = np.partition(scores, -k)[-k]
        top_indices = np.concatenate(
            [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
        )[:k]
        return ids[top_indices], scores[top_indices]

    def _scores(self, query: np.ndarray) -> np.ndarray:
        """Compute inner products in int64, falling back to arbitrary-precision integers if overflow is possible."""
        dtype = (
            np.int64
            if self.heaviest * np.abs(query.astype(float)).sum() < 2.0**62
            else object
        )
        scores = np.zeros(len(self.ids), dtype)
        for term in self.postings.keys() & np.flatnonzero(query).tolist():
            row_indices, weights = self.postings[term]
            np.add.at(
                scores,
                row_indices,
                weights.astype(dtype, copy=False) * int(query[term]),
            )
        return (
            scores
            if dtype is np.int64
            else scores.clip(-(2**63), 2**63 - 1).astype(np.int64)
        )


def _compute_block_count(vectors: DataFrame, components_per_block: int) -> int:
    return (
        vectors.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    ) // components_per_block + 1


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _partition_by_tile(
    vectors: DataFrame, query_block: Column, candidate_block: Column
) -> DataFrame:
    tiled_df = vectors.select(
        "vec_id",
        "vector",
        query_block.alias(TILE_COLUMNS[0]),
        candidate_block.alias(TILE_COLUMNS[1]),
    )
    return repartition_for_explode(tiled_df.toDF(*tiled_df.columns), *TILE_COLUMNS)
