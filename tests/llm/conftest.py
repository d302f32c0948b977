"""Shared corpus fixtures: sample, edge-case and empty document DataFrames."""

from __future__ import annotations

import pytest

from airshed.llm.corpus import read_corpus_table
from tests.llm import made_up


@pytest.fixture(scope="session")
def sample_documents(spark, sample_tables):
    return read_corpus_table(spark, sample_tables, "documents")


@pytest.fixture(scope="session")
def odd_documents(spark):
    return made_up.with_conflicting_columns(
        made_up.create_documents_df(spark, made_up.EDGE_CASE_ROWS)
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return made_up.create_documents_df(spark, [])
