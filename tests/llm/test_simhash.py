"""Tests for SimHash fingerprints, BK-trees and connected components against an all-pairs Python reference."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.helpers import (
    create_df,
    get_physical_plan,
    collect_records,
    session_settings,
)
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from topictide.llm.bk_tree import BKTree
from topictide.llm.components import EDGE_SCHEMA, _small_star, connected_components
from topictide.llm.simhash import (
    TreeSizes,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)


def compute_reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_groups(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset[int]]:
    groups = {value: frozenset([value]) for value in fingerprints}
    for left, right in itertools.combinations(fingerprints, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return groups


def generate_similar_fingerprints(count: int) -> list[int]:
    """Generate signed 64-bit fingerprints by flipping a few bits of previously generated ones."""
    rng = random.Random(0)
    values = [0, 2**64 - 1, 2**63]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted({value - 2**63 for value in values})


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_finds_exactly_the_values_within_radius(radius):
    values = generate_similar_fingerprints(150)
    queries, matches = BKTree.build(np.array(values)).search(np.array(values), radius)
    expected = [
        (left, right)
        for left in values
        for right in values
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]
    assert sorted(zip(queries.tolist(), matches.tolist())) == expected


@pytest.mark.parametrize(("distance", "broadcast_bytes"), [(2, 2**20), (3, 0)])
def test_splitting_shards_preserves_connected_components(
    spark, distance, broadcast_bytes
):
    values = generate_similar_fingerprints(500)
    fingerprints_df = create_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges_df = find_hamming_edges(
        fingerprints_df, distance, TreeSizes(20, 16, broadcast_bytes)
    )
    assert not any(
        join in get_physical_plan(edges_df) for join in ("Cartesian", "NestedLoop")
    )
    expected = {
        value: min(group)
        for value, group in compute_reference_groups(set(values), distance).items()
        if value > min(group)
    }
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected.items()
    )


def test_long_randomly_ordered_path_forms_one_component(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges_df = create_df(
        spark,
        [(max(pair), min(pair)) for pair in itertools.pairwise(nodes)],
        EDGE_SCHEMA,
    )
    assert sorted(map(tuple, connected_components(edges_df).collect())) == [
        (node, 0) for node in range(1, 300)
    ]


def test_hub_node_with_highest_id_does_not_skew_partitions(spark):
    edges_df = spark.range(4000).select(
        F.lit(4000).cast("bigint").alias("node"), F.col("id").alias("parent")
    )
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        partition_sizes = Counter(
            row.task
            for row in _small_star(edges_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 2000
    assert sorted(map(tuple, connected_components(edges_df).collect())) == [
        (node, 0) for node in range(1, 4001)
    ]


def test_groups_and_deduplicates_edge_case_rows(spark):
    base = prose(20, 1500)
    rows = [
        *make_edge_case_rows(),
        (None, base),
        (1, base.replace("ka", "KA").replace(" ", " \n")),
        (2, "a b c d"),
        (3, "A b"),
    ]
    rows += [(100 + seed, f"{base} {prose(seed, seed)}") for seed in range(40)]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "root", "copy"
    )
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    groups = compute_reference_groups(set(fingerprints), 2)
    doc_fingerprints = [
        (doc_id, value) for (doc_id, _), value in zip(rows, fingerprints)
    ]
    canonical_ids = {
        group: min(
            (
                doc_id
                for doc_id, value in doc_fingerprints
                if value in group and doc_id is not None
            ),
            default=None,
        )
        for group in groups.values()
    }

    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in find_near_duplicate_groups(docs).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((*pair, canonical_ids[groups[pair[1]]]) for pair in doc_fingerprints), key=repr
    )
    assert max(map(len, canonical_ids)) > 3

    deduplicated = collect_records(drop_near_duplicates(docs))
    assert list(deduplicated[0]) == docs.columns and all(
        row[name] == "mine" for row in deduplicated for name in INTERNAL_COLUMN_NAMES
    )
    assert (
        len(deduplicated) == len(canonical_ids)
        and {
            groups[compute_reference_simhash(row["text"])]: row["doc_id"]
            for row in deduplicated
        }
        == canonical_ids
    )


def test_empty_table(spark):
    assert collect_records(find_near_duplicate_groups(documents(spark, []))) == []
