"""Tests for no-random-access (NRA) top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from airshed.llm import jobs
from airshed.llm.corpus import read_corpus_table
from airshed.llm.top_k import find_top_k, top_inner_products
from tests.comparison import assert_same_rows, create_df, collect_rows
from tests.llm.made_up import assert_matches_sql, with_conflicting_columns

VECTOR_DDL = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k):
    for query_id, query_vector in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def test_job_matches_sql_definition(spark, sample_tables):
    embeddings_df = read_corpus_table(spark, sample_tables, "embeddings")
    result_df = jobs.nearest_embeddings(spark, sample_tables)
    assert_matches_sql(result_df, "nearest_embeddings", embeddings=embeddings_df)


@pytest.mark.parametrize("largest", [1, 10**9])
def test_multiple_blocks_with_ties_and_heavily_duplicated_vector(spark, largest):
    rng = random.Random(largest)
    rows = [
        (
            n,
            (
                [largest] * 4
                if n % 3 == 0
                else [rng.randint(-largest, largest) for _ in range(4)]
            ),
        )
        for n in range(300)
    ]
    result_df = top_inner_products(
        create_df(spark, rows[::4], VECTOR_DDL),
        create_df(spark, rows, VECTOR_DDL),
        7,
        40,
    )
    assert_same_rows(collect_rows(result_df), reference_top_k(rows[::4], rows, 7))


def test_edge_cases_and_empty_input(spark):
    invalid_rows = [
        (50, None),
        (100, [1.0, None]),
        (150, [math.nan]),
        (5, [-math.inf]),
        (None, [9.0]),
    ]
    valid_rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0, 1.0]),
    ]
    embeddings_df = create_df(
        spark, invalid_rows + valid_rows, "vec_id long, embedding array<float>"
    )
    result_df = jobs.nearest_embeddings(
        spark, {"embeddings": with_conflicting_columns(embeddings_df)}
    )
    assert sorted(collect_rows(result_df)) == [
        (0, 1, 1, 32768),
        (0, 2, 1, 32768),
        (0, 3, 2, 0),
        (0, 4, 3, -256),
    ]
    assert jobs.nearest_embeddings(
        spark, {"embeddings": embeddings_df.filter("vec_id = 0")}
    ).isEmpty()
    assert jobs.nearest_embeddings(
        spark, {"embeddings": embeddings_df.limit(0)}
    ).isEmpty()


def test_scan_stops_early_once_top_k_is_final():
    vectors = np.random.default_rng(0).integers(-5, 6, (2000, 8)).astype(float)
    vectors[[10, 500, 1500]] += 100
    top_indices, scan_depths = find_top_k(
        np.ones((1, 8)), vectors, 3, np.array([-1]), np.arange(2000)
    )
    assert sorted(top_indices[0]) == [10, 500, 1500]
    assert scan_depths[0] < len(vectors) / 10
