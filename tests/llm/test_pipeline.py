"""Tests for the corpus pipeline, where each stage reads the previous stage's output."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

import corpus_pipeline
from airshed.llm.corpus import read_corpus_table
from tests.comparison import assert_same_rows, create_df, collect_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    create_documents_df,
    lower_ascii,
    generate_text,
)
from tests.llm.test_simhash import reference_near_dedup


def test_pipeline_applies_every_stage(spark, sample_tables, sample_documents, tmp_path):
    chunks_df = corpus_pipeline.run(spark, sample_tables, tmp_path)
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == sample_documents.dtypes for df in stage_dfs)
    filtered, exact_deduped, near_deduped, pseudonymised = (
        dict(collect_rows(df.select("doc_id", "text"))) for df in stage_dfs
    )

    labels = collect_rows(
        read_corpus_table(spark, sample_tables, "labels").select("doc_id", "quality")
    )
    assert sum(
        (doc_id in filtered) == quality for doc_id, quality in labels
    ) >= 0.98 * len(labels)
    assert exact_deduped.keys() == set(
        {lower_ascii(filtered[n]): n for n in sorted(filtered)}.values()
    )
    assert near_deduped.keys() == {
        component for _, _, component in reference_near_dedup(exact_deduped.items())
    }
    assert (
        sample_documents.count()
        > len(filtered)
        > len(exact_deduped)
        > len(near_deduped)
    )
    assert pseudonymised.keys() == near_deduped.keys() and pseudonymised != near_deduped
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()
    assert {
        doc_id for (doc_id,) in collect_rows(chunks_df.select("doc_id"))
    } == pseudonymised.keys()


@pytest.mark.parametrize(
    ("stage", "lost_ids"),
    [
        (corpus_pipeline.drop_low_quality, [0, 1, 2, None]),
        (corpus_pipeline.drop_exact_copies, [0, 100, 100, None, None]),
        (corpus_pipeline.drop_near_copies, [1, 2, 100, 100, None, None]),
        (corpus_pipeline.pseudonymise, []),
    ],
)
def test_edge_cases_and_empty_input(
    spark, odd_documents, no_documents, stage, lost_ids
):
    source = {
        "labels": create_df(spark, [(100, 1), (101, 1)], "doc_id long, quality int")
    }
    result_df = stage(spark, odd_documents, source)
    assert result_df.dtypes == odd_documents.dtypes
    rows = collect_rows(result_df)
    assert all(
        row[:2] in EDGE_CASE_ROWS and list(row[2:]) == CONFLICTING_COLUMN_NAMES
        for row in rows
    )
    ids = sorted([*(row[0] for row in rows), *lost_ids], key=str)
    assert ids == sorted((doc_id for doc_id, _ in EDGE_CASE_ROWS), key=str)
    assert stage(spark, no_documents, source).isEmpty()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_task_retries_do_not_change_output(spark, name):
    @udf("string", useArrow=False)
    def fail_first_attempt(text):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")
        return text

    # The email addresses are synthetic.
    documents_df = create_documents_df(
        spark,
        [(n, f"{generate_text(n % 7)} user{n % 2}@example.org") for n in range(20)],
    )
    source = {
        "labels": create_df(
            spark, [(n, n % 2) for n in range(7)], "doc_id long, quality int"
        )
    }
    stage = dict(corpus_pipeline.STAGES)[name]
    retried_df = stage(
        spark, documents_df.withColumn("text", fail_first_attempt("text")), source
    )
    assert_same_rows(
        collect_rows(retried_df), collect_rows(stage(spark, documents_df, source))
    )


def test_all_edge_case_rows_are_packed(spark, odd_documents, no_documents):
    chunks_df = corpus_pipeline.pack_sequences(spark, odd_documents, {})
    assert chunks_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS)
    assert corpus_pipeline.pack_sequences(spark, no_documents, {}).isEmpty()
