"""Tests for SimHash fingerprints and near-duplicate clusters against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from airshed.llm import jobs
from airshed.llm.hamming_join import find_spanning_edges
from airshed.llm.simhash import find_near_duplicates
from tests.comparison import assert_same_rows, create_df, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lower_ascii,
    generate_text,
)


def reference_fingerprint(text: str | None) -> int:
    words = lower_ascii(text).split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[n : n + 4]), 42)
            for n in shingle_starts
        ],
        "u8",
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(members) for node, members in components.items()}


def reference_clusters(fingerprints, max_distance: int) -> dict:
    values = np.array(sorted(set(fingerprints)), "u8")
    near_pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    return find_connected_components(values.tolist(), values[near_pairs].tolist())


def reference_near_dedup(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    clusters = reference_clusters([simhash for _, simhash in fingerprints], 4)
    min_doc_ids = {}
    for doc_id, simhash in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(clusters[simhash], doc_id)
    return [
        (doc_id, f"{simhash:016x}", min_doc_ids.get(clusters[simhash]))
        for doc_id, simhash in fingerprints
    ]


def test_job_matches_all_pairs_reference(spark, sample_tables, sample_documents):
    result_df = jobs.simhash_groups(spark, sample_tables).drop("kept")
    expected = reference_near_dedup(
        collect_rows(sample_documents.select("doc_id", "text"))
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_edge_cases_and_empty_input(spark, odd_documents, no_documents):
    result_df = jobs.simhash_groups(spark, {"documents": odd_documents}).drop("kept")
    assert_same_rows(collect_rows(result_df), reference_near_dedup(EDGE_CASE_ROWS))
    assert find_near_duplicates(no_documents).isEmpty()


def test_near_duplicate_is_clustered_with_original(spark):
    text = generate_text(1, 4000)
    rows = [(5, text), (3, f"{text} One more."), (9, generate_text(2, 4000))]
    result_df = find_near_duplicates(create_documents_df(spark, rows)).select(
        "doc_id", "component_id", "kept"
    )
    assert sorted(collect_rows(result_df)) == [
        (3, 3, True),
        (5, 3, False),
        (9, 9, True),
    ]


@pytest.mark.parametrize(
    ("distance", "subtrie_keys"), [(4, 50_000), (4, 60), (7, 400), (0, 400)]
)
def test_trie_join_preserves_connected_components(spark, distance, subtrie_keys):
    rng = random.Random(distance)
    values = {0, 1, 2**63, 2**64 - 1}

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(400):
        value = rng.getrandbits(64)
        values |= {
            value,
            flip_random_bits(value, distance),
            flip_random_bits(value, distance + 1),
        }
    cluster_center = rng.getrandbits(64)
    values |= {flip_random_bits(cluster_center, rng.randint(2, 7)) for _ in range(600)}

    signed_values = np.array(list(values), "u8").view("i8").tolist()
    fingerprints_df = create_df(spark, zip(signed_values), "fingerprint long")
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in collect_rows(
            find_spanning_edges(fingerprints_df, distance, subtrie_keys)
        )
    ]
    assert find_connected_components(values, edges) == reference_clusters(
        values, distance
    )


def test_edge_count_is_bounded_for_dense_cluster(spark):
    cluster_df = spark.range(1024).toDF("fingerprint")
    assert 1023 <= find_spanning_edges(cluster_df, 4).count() <= 5 * 1023
