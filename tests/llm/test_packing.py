"""Tests for bin completion against exhaustive search and sequence packing against the tokenizer."""

from __future__ import annotations

import functools
import itertools
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from airshed.llm import jobs
from airshed.llm.bin_completion import (
    best_fit_decreasing,
    pack_by_bin_completion,
    bin_count_lower_bound,
)
from airshed.llm.packing import (
    TASKS_PER_CORE,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from airshed.llm.tokens import unpack_token_ids, tokenize, resolve_tokenizer_path
from tests.comparison import assert_same_rows, create_df, collect_rows
from tests.llm.made_up import EDGE_CASE_ROWS, create_documents_df


def compute_optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @functools.cache
    def solve(items: frozenset[int]) -> tuple[int, int]:
        """Return the minimum bin count for these items and the minimum load of the last bin."""
        candidates = [(0, capacity)] if not items else []
        for item in items:
            num_bins, load = solve(items - {item})
            fits = load + sizes[item] <= capacity
            candidates.append(
                (num_bins, load + sizes[item]) if fits else (num_bins + 1, sizes[item])
            )
        return min(candidates)

    return solve(frozenset(range(len(sizes))))[0]


def count_sequences(packed_df, capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous and within capacity."""
    end_offsets = {}
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == end_offsets.get(sequence_id, 0)
        end_offsets[sequence_id] = offset + length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 30), max_size=9)
    | st.lists(st.integers(6, 15), min_size=7, max_size=10)
)
def test_bin_completion_is_optimal(sizes):
    bins = pack_by_bin_completion(sizes, 30)
    assert sorted(itertools.chain(*bins)) == sorted(sizes)
    assert all(sum(items) <= 30 for items in bins)
    assert (
        bin_count_lower_bound(sizes, 30)
        <= len(bins)
        == compute_optimal_bin_count(sizes, 30)
    )


def test_bin_completion_finds_perfect_packings_missed_by_best_fit():
    rng, best_fit_misses = random.Random(1), 0
    for _ in range(100):
        pairs = [(rng.randint(26, 40), rng.randint(26, 34)) for _ in range(6)]
        sizes = [size for a, b in pairs for size in (a, b, 100 - a - b)]
        assert len(pack_by_bin_completion(sizes, 100)) == 6
        best_fit_misses += len(best_fit_decreasing(sizes, 100)) > 6
    assert best_fit_misses > 50


@pytest.mark.parametrize("steps", [0, 500, 100_000])
def test_step_limited_search_packs_all_items(steps):
    sizes = random.Random(2).choices(range(400, 900), k=3000)
    bins = pack_by_bin_completion(sizes, 2048, steps)
    best_fit_bins = best_fit_decreasing(sizes, 2048)
    assert sorted(itertools.chain(*bins)) == sorted(sizes)
    assert max(map(sum, bins)) <= 2048
    assert len(bins) < len(best_fit_bins) if steps else len(bins) == len(best_fit_bins)


def test_job_output_matches_reference_tokenizer(
    spark, sample_documents, odd_documents, no_documents
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER_FILE))
    expected = []
    for doc_id, text in [
        *EDGE_CASE_ROWS,
        *collect_rows(sample_documents.select("doc_id", "text")),
    ]:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [0, *reversed(range(len(ids), 0, -2048))]
        for chunk_index, (start, end) in enumerate(itertools.pairwise(boundaries)):
            expected.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )

    documents_df = odd_documents.unionByName(sample_documents, allowMissingColumns=True)
    packed_df = jobs.packed_pieces(spark, {"documents": documents_df})
    assert_same_rows(collect_rows(packed_df.drop("sequence_id", "offset")), expected)
    assert count_sequences(packed_df, 2048) == bin_count_lower_bound(
        [row[3] for row in expected], 2048
    )
    assert jobs.packed_pieces(spark, {"documents": no_documents}).isEmpty()


def test_non_byte_level_tokenizer_receives_unsplit_text(spark):
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Some  TEXT, twice some text"
    ids_df = create_documents_df(spark, [(1, text)]).select(
        unpack_token_ids(tokenize(spark, "text", tokenizer_path))
    )
    expected = (
        Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids
    )
    assert ids_df.first()[0] == expected


def test_leftover_chunks_are_repacked_across_pools(spark):
    lengths = [1] * 1000 + random.Random(3).choices(range(1, 50), k=2000)
    chunks_df = create_df(
        spark,
        [(n, "a", "b") for n in lengths],
        "length int, number string, pool string",
    )
    packed_df = pack_chunks(chunks_df, capacity=100, pool_pieces=300)
    assert count_sequences(packed_df, 100) == bin_count_lower_bound(lengths, 100)
    assert_same_rows(
        collect_rows(packed_df.select(*chunks_df.columns)), collect_rows(chunks_df)
    )


def test_pools_in_same_task_get_distinct_sequence_ids(spark):
    num_chunks = 20 * 3 * TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    chunks_df = spark.range(num_chunks).selectExpr("id", "id % 49 + 1 as length")
    packed_df = pack_chunks(chunks_df, capacity=100, pool_pieces=20)
    lengths = [length for _, length in collect_rows(chunks_df)]
    assert count_sequences(packed_df, 100) <= 1.05 * bin_count_lower_bound(lengths, 100)
    assert_same_rows(
        collect_rows(packed_df.select("id", "length")), collect_rows(chunks_df)
    )


def test_placements_of_small_pools_are_written_to_one_file(spark):
    chunks_df = spark.range(1200, numPartitions=1).selectExpr(
        "id", "id % 49 + 1 as length"
    )
    packed_df = pack_chunks(chunks_df, capacity=100, pool_pieces=150)
    folders = [
        file.rpartition("/")[0] for file in packed_df.inputFiles() if "/places-" in file
    ]
    assert len(folders) == len(set(folders)) > 0
    assert_same_rows(
        collect_rows(packed_df.select("id", "length")), collect_rows(chunks_df)
    )


def test_sequences_concatenate_chunk_token_ids(spark):
    rows = [(1, range(1, 12)), (2, [20]), (3, range(30, 34))]
    rows = [(doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in rows]
    chunks_df = chunk_documents(
        create_df(spark, [*rows, (4, None)], "doc_id long, ids binary"), 5, end_id=99
    )
    sequences_df = assemble_sequences(pack_chunks(chunks_df, 5)).select(
        unpack_token_ids("ids"), "doc_ids", "offsets"
    )
    assert sorted(collect_rows(sequences_df)) == [
        ([3, 4, 5, 6, 7], [1], [0]),
        ([8, 9, 10, 11, 99], [1], [0]),
        ([20, 99, 1, 2, 99], [2, 1, 4], [0, 2, 4]),
        ([30, 31, 32, 33, 99], [3], [0]),
    ]


def test_chunk_exceeding_capacity_raises(spark):
    with pytest.raises(PySparkException, match="from 1 to 5"):
        pack_chunks(create_df(spark, [(6,)], "length int"), 5)
