"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. Two fingerprints within Hamming
distance r match in at least one of r + 1 bit bands. Each fingerprint is therefore assigned to one shard per band, and
shares a shard with each of its neighbours. A shard is indexed by one tree, or several if it is large, and its
fingerprints are matched across all of them, so no near-duplicate pair is missed.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictide.functions.arrays import bind
from topictide.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    release_memory,
)
from topictide.llm.bk_tree import BKTree
from topictide.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_local_components,
)
from topictide.llm.rows import (
    KEY_COLUMN_NAMES,
    KEY_SCHEMA,
    nest_columns,
    unnest_columns,
    build_key_columns,
    salted_join,
    text_or_empty,
)
from topictide.llm.scratch import ScratchTable
from topictide.operators.ordering import top_n_per_group

TREE_SCHEMA = "shard bigint, part bigint, values array<bigint>, edges array<bigint>, children array<bigint>"
BYTES_PER_NODE = 24
ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class TreeSizes:
    """Size limits that do not affect results. Trees are broadcast if all fit in ``broadcast_bytes``, else shuffled."""

    nodes_per_shard: int = 512
    nodes_per_tree: int = 1024
    broadcast_bytes: int = 32 * 2**20


def hash_shingles(text: Column, shingle_words: int) -> Column:
    """Return the XXH64 hash of each shingle of ``shingle_words`` words, after lowercasing ASCII letters.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """

    def hash_word_shingles(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return F.xxhash64(
                F.concat_ws(
                    " ",
                    *(F.get(words, start + offset) for offset in range(shingle_words)),
                )
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        return F.when(F.size(words) > 0, F.transform(starts, hash_shingle)).otherwise(
            F.array().cast("array<bigint>")
        )

    lowercase_text = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return bind(
        F.regexp_extract_all(lowercase_text, F.lit(r"\S+"), 0), hash_word_shingles
    )


def compute_simhashes(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ID, key and 64-bit ``fingerprint``, made of the bits set in over half of its shingle hashes."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(offset, ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), ROWS_PER_BATCH)
        ):
            yield chunk.drop_columns("hashes").append_column(
                "fingerprint", _compute_majority_bits(chunk["hashes"])
            )
        release_memory()

    hashes = hash_shingles(text_or_empty(), shingle_words).alias("hashes")
    hashed_df = docs.select(
        F.col("doc_id").cast("bigint"), *build_key_columns(), hashes
    )
    return hashed_df.mapInArrow(
        compute_fingerprints, f"doc_id bigint, {KEY_SCHEMA}, fingerprint bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    sizes: TreeSizes = TreeSizes(),
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row. Only the ID and text are read.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    minimum ID in the connected component. Null and blank texts have fingerprint 0 and are matched like any other.
    Rows with a null ID can still connect other rows; ``component_id`` is null only if all IDs in the component are.
    """
    members = _assign_groups(docs, shingle_words, max_distance, sizes)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return salted_join(members, component_ids, "root", KEY_COLUMN_NAMES).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    sizes: TreeSizes = TreeSizes(),
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest ID, ordering nulls last."""
    min_key = F.min(F.struct(F.col("doc_id").isNull(), *KEY_COLUMN_NAMES)).alias(
        "first"
    )
    representatives = (
        _assign_groups(docs, shingle_words, max_distance, sizes)
        .groupBy("root")
        .agg(min_key)
    )
    matched_df = nest_columns(docs, *build_key_columns()).join(
        representatives.select(*(f"first.{name}" for name in KEY_COLUMN_NAMES)),
        list(KEY_COLUMN_NAMES),
        "semi",
    )
    return unnest_columns(
        top_n_per_group(matched_df, KEY_COLUMN_NAMES, KEY_COLUMN_NAMES, 1, "copy"), {}
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, sizes: TreeSizes = TreeSizes()
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within Hamming distance ``max_distance``.

    The input must be materialised and contain distinct ``fingerprint`` values.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be 0 to 63 bits")

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in zip(*batch.columns)):
            probes, *tree_arrays = (field.values.to_numpy() for field in row)
            nodes, parents = find_local_components(
                *BKTree(*tree_arrays).search(probes, max_distance)
            )
            yield pa.record_batch({"node": nodes, "parent": parents})

    num_nodes = fingerprints.count() * (max_distance + 1)
    trees = ScratchTable(
        _build_shard_trees(
            fingerprints,
            max_distance + 1,
            num_nodes // sizes.nodes_per_shard + 1,
            sizes,
        )
    ).rows
    probes = trees.select(
        "shard", F.col("part").alias("probe_part"), F.col("values").alias("probes")
    )
    trees_to_join = (
        F.broadcast(trees)
        if num_nodes * BYTES_PER_NODE <= sizes.broadcast_bytes
        else trees
    )
    probe_tree_pairs = probes.join(trees_to_join, "shard").filter(
        F.col("part") <= F.col("probe_part")
    )
    return probe_tree_pairs.select("probes", *BKTree._fields).mapInArrow(
        search_trees, EDGE_SCHEMA
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, sizes: TreeSizes
) -> DataFrame:
    """Return each row's ID, key and fingerprint, with the minimum fingerprint of its group as ``root``."""
    with ScratchTable(compute_simhashes(docs, shingle_words)) as doc_fingerprints:
        with ScratchTable(
            doc_fingerprints.select("fingerprint").distinct()
        ) as distinct_fingerprints:
            components = connected_components(
                find_hamming_edges(distinct_fingerprints, max_distance, sizes)
            )
        joined_df = salted_join(
            doc_fingerprints,
            components.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            KEY_COLUMN_NAMES,
        )
        return ScratchTable(
            joined_df.select(
                *doc_fingerprints.columns,
                F.coalesce("parent", "fingerprint").alias("root"),
            )
        ).rows


def _build_shard_trees(
    fingerprints: DataFrame, num_bands: int, num_shards: int, sizes: TreeSizes
) -> DataFrame:
    def assign_shard(band: int) -> Column:
        start = 64 * band // num_bands
        end = 64 * (band + 1) // num_bands
        band_bits = F.shiftrightunsigned(
            F.shiftleft("fingerprint", start), 64 - (end - start)
        )
        return F.pmod(F.xxhash64(F.lit(band), band_bits), F.lit(num_shards))

    def build_tree(members: pa.Table) -> pa.Table:
        tree = BKTree.build(np.sort(members["fingerprint"].to_numpy()))
        arrays = {
            name: pa.array([array], pa.list_(pa.int64()))
            for name, array in tree._asdict().items()
        }
        return pa.table(
            {"shard": members["shard"][:1], "part": members["part"][:1], **arrays}
        )

    shard_ids = F.array_distinct(F.array(*map(assign_shard, range(num_bands))))
    members = fingerprints.select("fingerprint", F.explode(shard_ids).alias("shard"))
    oversized_shards = (
        members.groupBy("shard").count().filter(F.col("count") > sizes.nodes_per_tree)
    )
    num_parts = F.coalesce(F.ceil(F.col("count") / sizes.nodes_per_tree), F.lit(1))
    partitioned_df = members.join(ScratchTable(oversized_shards).rows, "shard", "left")
    partitioned_df = partitioned_df.withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), num_parts)
    )
    return partitioned_df.groupBy("shard", "part").applyInArrow(build_tree, TREE_SCHEMA)


def _compute_majority_bits(hash_lists: pa.Array) -> pa.Array:
    """Compute the bitwise majority of each text's hashes, deriving bit counts from a histogram per byte position."""
    lengths = hash_lists.value_lengths().to_numpy()
    bin_offsets = offsets_to_segment_ids(lengths_to_offsets(lengths)) << 8
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    majority_bytes = []
    for byte_values in hash_lists.flatten().to_numpy().view(np.uint8).reshape(-1, 8).T:
        bit_counts = (
            np.bincount(bin_offsets | byte_values, minlength=len(lengths) << 8).reshape(
                -1, 256
            )
            @ byte_to_bits
        )
        majority_bytes.append(np.packbits(2 * bit_counts > lengths[:, None], axis=1))
    return pa.array(np.concatenate(majority_bytes, axis=1).reshape(-1).view(np.int64))
