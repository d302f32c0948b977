"""A k-nearest-neighbours (k-NN) classifier for text quality.

Texts are compared using latent semantic analysis (LSA; Deerwester et al., 1990): their TF-IDF
vectors are projected onto the top singular vectors of the labelled examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast

from airshed.functions import ColumnOrName
from airshed.llm.batches import (
    limit_arrow_batch_size,
    map_bytes,
    cache_per_worker,
    iter_slices,
)
from airshed.llm.corpus import average_labels, text_hash, text_or_empty
from airshed.llm.terms import (
    NUM_TERMS,
    has_words,
    l2_normalize,
    count_terms,
    compute_tfidf,
)
from airshed.sources.scratch import materialize

MAX_EXAMPLES = 8192
DIMENSIONS = 64
NUM_NEIGHBOURS = 9
# All prose is somewhat similar, so votes are weighted by a high power of the cosine similarity.
SHARPNESS = 16

# Rows per block of the cosine similarity matrix, which has one column per example.
TEXTS_PER_BLOCK = 96
SCORE_DECIMALS = 9

_TERM_COUNT_DTYPE = np.dtype([("term", "<u2"), ("count", "<u4")])


class QualityModel(NamedTuple):
    """Labelled LSA embeddings, plus the IDF weights and projection needed to embed new texts.

    The model size depends only on `max_examples` and `dimensions` (5 MB by default), so it can be
    broadcast regardless of corpus size.
    """

    rarity: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        dimensions: int = DIMENSIONS,
        neighbours: int = NUM_NEIGHBOURS,
    ) -> QualityModel:
        """Fit the model on `labels` (`doc_id`, and `label` 1 for good or 0 for bad).

        IDF is computed over all documents. The training examples are the distinct labelled texts,
        limited to the `max_examples` with the smallest hashes. Duplicate texts are merged into one
        example with their mean label. Null labels, labels with a null or unknown id, and all other
        columns are ignored.
        """
        idf = _compute_idf(documents)
        counts, example_labels = _sample_examples(documents, labels, max_examples)
        tfidf = compute_tfidf(counts, idf.astype(np.float32))
        projection = _randomized_svd(tfidf, dimensions)
        embeddings = l2_normalize((tfidf @ projection).astype(np.float64))
        return cls(
            idf, projection.astype(np.float64), embeddings, example_labels, neighbours
        )

    def score(self, spark: SparkSession, text: ColumnOrName = "text") -> Column:
        """Score each full text from 0 to 1 as the similarity-weighted mean label of its neighbours.

        Cosine similarity is computed against every example, and examples tied with the k-th
        neighbour also vote. A text that is null or has no words scores 0. A text with no similar
        examples, such as when the model was fitted without labels, scores 0.5.
        """
        get_model = cache_per_worker(spark, QualityModel, *self)

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(get_model().vote(count_terms(texts)))

        return map_bytes(text, score_batch, "double", slice_rows=TEXTS_PER_BLOCK)

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Convert a term count matrix to L2-normalized LSA embeddings."""
        return l2_normalize(compute_tfidf(counts, self.rarity) @ self.projection)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """Return the weighted k-NN score for each row of a term count matrix."""
        scores = np.full(len(counts), 0.5)
        if k := min(self.neighbours, len(self.labels)):
            similarities = self.embed(counts) @ self.examples.T
            kth_similarity = np.partition(similarities, -k, axis=1)[:, [-k]]
            text_idx, example_idx = np.nonzero(
                similarities > np.maximum(kth_similarity - 10.0**-SCORE_DECIMALS, 0)
            )
            weights = similarities[text_idx, example_idx] ** SHARPNESS
            total_weight = np.bincount(text_idx, weights, len(counts))
            positive_weight = np.bincount(
                text_idx, weights * self.labels[example_idx], len(counts)
            )
            np.divide(positive_weight, total_weight, out=scores, where=total_weight > 0)
        return np.where(has_words(counts), scores.round(SCORE_DECIMALS), 0.0)


def _compute_idf(documents: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term."""

    def count_doc_freq(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last slot holds the total document count.
        doc_freq = np.zeros(NUM_TERMS + 1, np.int64)
        for batch in batches:
            for texts in iter_slices(
                batch[0].cast(pa.large_binary()), most_rows=TEXTS_PER_BLOCK
            ):
                doc_freq += np.append(
                    np.count_nonzero(count_terms(texts), axis=0), len(texts)
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freq), "having": doc_freq[doc_freq > 0]}
        )

    limit_arrow_batch_size(documents.sparkSession)
    texts_df = documents.select(text_or_empty().cast("binary").alias("text"))
    doc_freq = np.zeros(NUM_TERMS + 1)
    totals_df = (
        texts_df.mapInArrow(count_doc_freq, "term long, having long")
        .groupBy("term")
        .sum("having")
    )
    for term, total in totals_df.collect():
        doc_freq[term] = total
    return 1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq[:-1]))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample training examples without shuffling text, and return their term counts and labels."""
    hashed_df = documents.select("doc_id", "text", text_hash().alias("lot"))
    sampled_df = materialize(
        hashed_df.join(average_labels(labels), "doc_id")
        .groupBy("lot")
        .agg(F.min("doc_id").alias("doc_id"), avg("label").alias("label"))
        .orderBy("lot")
        .limit(max_examples),
        "examples",
    )
    rows = (
        hashed_df.join(broadcast(sampled_df), ["doc_id", "lot"])
        .select(
            "lot",
            "label",
            map_bytes(
                "text", _encode_sparse_counts, "binary", slice_rows=TEXTS_PER_BLOCK
            ),
        )
        .dropDuplicates(["lot"])
        .collect()
    )
    rows.sort()
    counts = np.zeros((len(rows), NUM_TERMS), np.float32)
    for row_counts, (_, _, packed) in zip(counts, rows):
        entries = np.frombuffer(packed, _TERM_COUNT_DTYPE)
        row_counts[entries["term"]] = entries["count"]
    return counts, np.array([row.label for row in rows])


def _encode_sparse_counts(texts: pa.LargeBinaryArray) -> pa.BinaryArray:
    sparse_rows = (
        np.rec.fromarrays([np.flatnonzero(row), row[row > 0]], _TERM_COUNT_DTYPE)
        for row in count_terms(texts)
    )
    return pa.array([entries.tobytes() for entries in sparse_rows], pa.binary())


def _randomized_svd(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors using randomized SVD (Halko et al., 2011)."""
    if not len(matrix):
        return np.zeros((NUM_TERMS, 0), matrix.dtype)
    right_basis = np.random.default_rng(0).standard_normal(
        (NUM_TERMS, dimensions + 16), matrix.dtype
    )
    for _ in range(3):
        left_basis = np.linalg.qr(matrix @ right_basis).Q
        right_basis = np.linalg.qr(matrix.T @ left_basis).Q
    return (
        right_basis
        @ np.linalg.svd(matrix @ right_basis, full_matrices=False).Vh[:dimensions].T
    )
