"""Tests for the quality classifier against held-out labels and a row-by-row k-NN reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, when

from airshed.llm import jobs
from airshed.llm.corpus import is_held_out, read_corpus_table
from airshed.llm.quality import SHARPNESS, QualityModel
from airshed.llm.terms import count_terms
from tests.comparison import assert_same_rows, create_df, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABEL_DDL = "doc_id long, label int"


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted text: repeated lines, uppercase with symbols, or digits."""
    words = generate_text(seed, 60).split()
    digits = " ".join(f"{len(word) * seed * 7919 % 10**6}" for word in words)
    return ["\n".join([" ".join(words[:6])] * 20), " >> ".join(words).upper(), digits][
        seed % 3
    ]


def compute_term_counts(*texts: str) -> np.ndarray:
    return count_terms(pa.array([text.encode() for text in texts], pa.large_binary()))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_corrupted_text(n) if n % 4 == 0 else generate_text(n))
        for n in range(200, 500)
    ]
    duplicates = [(n, generate_text(1)) for n in range(500, 700)]
    labels = [(n, int(n % 4 > 0 or n >= 500)) for n in range(200, 700)]
    edge_case_labels = [(None, 1), (3, None), (201, 1), (9999, 0)]
    return QualityModel.fit(
        with_conflicting_columns(
            create_documents_df(spark, rows + duplicates + EDGE_CASE_ROWS)
        ),
        create_df(spark, labels + edge_case_labels, LABEL_DDL),
        max_examples=200,
    )


def test_predicts_held_out_labels_without_leakage(
    spark, sample_tables, sample_documents
):
    labels_df = read_corpus_table(spark, sample_tables, "labels")
    scores_df = jobs.quality_scores(spark, sample_tables)
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    recall_df = held_out_df.groupBy("quality").agg(
        avg(expr("int(quality = predicted)"))
    )
    assert min(recall for _, recall in recall_df.collect()) >= 0.9

    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    documents_df = sample_documents.select("doc_id", "text").repartition(3)
    rescored_df = jobs.quality_scores(
        spark,
        {
            "documents": documents_df,
            "labels": labels_df.withColumn("quality", flipped_label),
        },
    )
    assert_same_rows(collect_rows(rescored_df), collect_rows(scores_df))


def test_unseen_texts_are_scored_by_weighted_knn_vote(spark, model):
    rows = [
        (n, generate_corrupted_text(n) if n % 2 else generate_text(n))
        for n in range(1000, 1030)
    ]
    scores = dict(
        collect_rows(
            create_documents_df(spark, rows).select("doc_id", model.score(spark))
        )
    )
    assert len(model.examples) == len(np.unique(model.examples, axis=0)) == 200
    for doc_id, text in rows:
        vector = model.embed(compute_term_counts(text))[0]
        ranked_examples = sorted(
            (float(vector @ example), label)
            for example, label in zip(model.examples, model.labels)
        )
        similarities, labels = np.array(ranked_examples[-model.neighbours :]).T
        assert scores[doc_id] == pytest.approx(
            np.average(labels, weights=similarities**SHARPNESS), abs=1e-8
        )
        assert (scores[doc_id] > 0.5) == (doc_id % 2 == 0)


def test_term_counts_cover_full_text_and_are_batch_independent():
    texts = ["a a", "a a a b", "", "x", generate_text(1, 50_000)]
    assert np.array_equal(
        compute_term_counts(*texts),
        np.vstack([compute_term_counts(text) for text in texts]),
    )
    assert compute_term_counts(texts[-1])[0, -4:].sum() == 50_000


def test_edge_cases_empty_labels_and_empty_input(
    spark, model, odd_documents, no_documents
):
    scores = collect_rows(odd_documents.select("text", model.score(spark)))
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= score <= 1 if (text or "").strip() else score == 0
        for text, score in scores
    )

    untrained_model = QualityModel.fit(no_documents, create_df(spark, [], LABEL_DDL))
    assert set(collect_rows(odd_documents.select(untrained_model.score(spark)))) == {
        (0.0,),
        (0.5,),
    }
    assert no_documents.select(model.score(spark)).isEmpty()
