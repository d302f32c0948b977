"""Tests for exact deduplication and its extendible hash index."""

from __future__ import annotations

import re

import pytest

from airshed.llm import jobs
from airshed.llm.exact_dedup import KEY_BITS, HashIndex, find_exact_duplicates
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.made_up import assert_matches_sql, create_documents_df, generate_text

HOT_KEY_TEXT = generate_text(7, 30)
ROWS = [
    (n, HOT_KEY_TEXT.upper() if n % 3 == 0 else f"Text {n % 400}") for n in range(900)
]


@pytest.fixture(scope="module")
def index_folder(spark, tmp_path_factory):
    """Build an index with small bucket and lane limits, and 8-bit keys so most texts collide."""
    folder = str(tmp_path_factory.mktemp("index"))
    HashIndex.build(
        create_documents_df(spark, ROWS),
        folder,
        bucket_keys=6,
        lane_bytes=8000,
        key_bits=8,
    )
    return folder


def test_job_matches_sql_definition(spark, sample_tables, sample_documents):
    groups_df = jobs.exact_copy_groups(spark, sample_tables)
    assert_matches_sql(groups_df, "exact_copy_groups", documents=sample_documents)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(groups_df))


def test_edge_cases_and_empty_input(odd_documents, no_documents):
    assert_matches_sql(
        find_exact_duplicates(odd_documents),
        "exact_copy_groups",
        documents=odd_documents,
    )
    assert find_exact_duplicates(no_documents).isEmpty()


def test_matching_is_case_insensitive_for_ascii_only(spark):
    rows = enumerate(["Café", "cAFé", "CAFÉ", "café ", None, ""])
    groups_df = find_exact_duplicates(create_documents_df(spark, rows)).orderBy(
        "doc_id"
    )
    assert [row.keep_id for row in groups_df.collect()] == [1, 1, 2, 3, 5, 5]


def test_hash_collisions_are_chained_and_hot_key_is_salted(spark, index_folder):
    index = HashIndex.open(spark, index_folder, key_bits=8)
    assert_matches_sql(
        index.groups(), "exact_copy_groups", documents=create_documents_df(spark, ROWS)
    )
    max_chain_length, max_copies = index.buckets.selectExpr(
        "max(link) + 1", "max(copies)"
    ).first()
    assert max_chain_length > 2
    assert max_copies < len(ROWS) / 3 / 5


def test_only_overflowing_buckets_are_split(spark, index_folder):
    index = HashIndex.open(spark, index_folder, key_bits=8)
    slots = sorted(collect_rows(index.directory))
    entries = set(collect_rows(index.buckets.select("bucket", "key")))
    assert [slot for slot, _, _ in slots] == list(range(len(slots)))
    assert len({depth for _, _, depth in slots}) > 1
    for _, bucket, depth in slots:
        width = 1 << KEY_BITS - depth
        bucket_keys = {key for key_bucket, key in entries if key_bucket == bucket}
        assert bucket_keys == {
            key for _, key in entries if bucket <= key < bucket + width
        }
        assert (
            len(bucket_keys)
            <= 6
            < sum(key // (2 * width) == bucket // (2 * width) for _, key in entries)
        )
        assert (
            sum(slot_bucket == bucket for _, slot_bucket, _ in slots)
            == len(slots) >> depth
        )


def test_incremental_batch_doubles_directory_and_extends_existing_groups(
    spark, index_folder, tmp_path
):
    new_rows = [ROWS[-3], *((n, f"text {n - 800}") for n in range(1000, 3000))]
    base_index = HashIndex.open(spark, index_folder, key_bits=8)
    HashIndex.build(
        create_documents_df(spark, new_rows), tmp_path, base=base_index, bucket_keys=3
    )
    index = HashIndex.open(spark, index_folder, str(tmp_path), key_bits=8)
    assert index.depth() > base_index.depth()
    assert_matches_sql(
        index.groups(),
        "exact_copy_groups",
        documents=create_documents_df(spark, ROWS + new_rows),
    )
    matches_df = index.find(
        create_documents_df(spark, [(1, "text 1"), (2, "text 201"), (3, "text 9999")])
    )
    assert dict(collect_rows(matches_df)) == {1: 401, 2: 1001, 3: None}


def test_persisted_index_finds_duplicates_of_new_documents(spark, index_folder):
    new_df = create_documents_df(
        spark, [(1, "TEXT 1"), (2, "text 400"), (3, HOT_KEY_TEXT.upper()), (4, None)]
    )
    matches_df = HashIndex.open(spark, index_folder, key_bits=8).find(new_df)
    assert dict(collect_rows(matches_df)) == {1: 401, 2: None, 3: 897, 4: None}
