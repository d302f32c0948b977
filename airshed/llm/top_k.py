"""Exact top-k inner product search using the No Random Access (NRA) algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2003). Each dimension
has a list of the candidates, sorted by their component in that dimension. The lists are scanned
from both ends, since a query's weight may have either sign, and all unread values lie between the
two cursors. This gives a lower and an upper bound for every score. A query terminates once no
other candidate's upper bound reaches the lower bounds of its current top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from airshed.functions import ColumnOrName

BLOCK_ROWS = 4096
# Number of queries per block whose score bounds are held in memory at once.
QUERY_BATCH_SIZE = 128
# Fraction of each list left unread at the first termination checks; each later check divides it by
# four. Vectors with a few large components terminate early, and evenly spread ones late.
UNREAD_FRACTIONS = (15 / 16, 1 / 2)


def quantize(embedding: ColumnOrName, scale: int = 256) -> Column:
    """Map each component to floor(scale * x); return null if any is null or non-finite."""
    all_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return when(
        all_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query, excluding those with the query's id.

    Both inputs have an integer `vec_id` and a `vector` of integers. Returns `query_id`, `rank`
    (1-based), `vec_id` and `score`; ties go to the smaller `vec_id`. Both sides are hash-partitioned
    into blocks of about `block_rows` rows, each task searches one candidate block for one query
    block, and the per-block results are merged.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Duplicate candidates count separately, while queries are deduplicated by id, keeping the
    smallest vector. Other columns are ignored, and the result is empty if either input is. A score
    that overflows 64 bits fails the job.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    # A result holds at most k identical rows, so cap duplicates at k to limit block skew.
    copies = explode(sequence(lit(1), least("count", lit(k))))
    candidates = _filter_valid_vectors(candidates)
    num_query_blocks, num_candidate_blocks = (
        max(math.ceil(df.count() / block_rows), 1) for df in (queries, candidates)
    )
    candidates = (
        candidates.groupBy("vec_id", "vector").count().withColumn("count", copies)
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k)

    block_counts = {
        "query_block": num_query_blocks,
        "candidate_block": num_candidate_blocks,
    }
    block_top_k = (
        _replicate_to_blocks(queries, "query_block", block_counts)
        .cogroup(_replicate_to_blocks(candidates, "candidate_block", block_counts))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = block_top_k.select(
        "query_id", row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "cast(vec_id as long) vec_id", "cast(vector as array<long>) vector"
    )
    return typed_df.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _replicate_to_blocks(
    df: DataFrame, block_col: str, block_counts: dict[str, int]
) -> GroupedData:
    """Hash each row to one `block_col` block and replicate it to all blocks of the other side."""
    for name, num_blocks in block_counts.items():
        hashed_block = pmod(F.hash("vec_id", "vector"), lit(num_blocks))
        all_blocks = explode(sequence(lit(0), lit(num_blocks - 1)))
        df = df.withColumn(name, hashed_block if name == block_col else all_blocks)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        math.prod(block_counts.values()), max(*block_counts.values(), 16 * parallelism)
    )
    return (
        df.select("vec_id", "vector", *block_counts)
        .repartition(num_partitions, *block_counts)
        .groupBy(*block_counts)
    )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    empty_columns = {
        name: np.zeros(0, np.int64) for name in ("query_id", "vec_id", "score")
    }
    if not len(queries) or not len(candidates):
        return pa.table(empty_columns)
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    matrix = _as_matrix(
        pa.chunked_array(queries["vector"].chunks + candidates["vector"].chunks)
    )
    weights, vectors = np.split(matrix, [len(queries)])

    top_indices, _ = find_top_k(weights, vectors, k, query_ids, candidate_ids)
    query_idx, slot_idx = np.nonzero(candidate_ids[top_indices] != query_ids[:, None])
    candidate_idx = top_indices[query_idx, slot_idx]
    # The search only bounds the scores; full vectors are read here to get exact ones for the top k.
    scores = (weights[query_idx] * vectors[candidate_idx]).sum(axis=1).astype(np.int64)
    return pa.table(
        [query_ids[query_idx], candidate_ids[candidate_idx], scores],
        list(empty_columns),
    )


def _as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Build a zero-padded matrix: float64 if it holds every bound exactly, else Python integers."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    max_abs = max(int(matrix.max()), -int(matrix.min()))
    return matrix.astype(np.float64 if 8 * matrix.size * max_abs**2 < 2**53 else object)


def find_top_k(
    weights: np.ndarray,
    vectors: np.ndarray,
    k: int,
    query_ids: np.ndarray,
    candidate_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the top k `vectors` and the scan depth for each row of `weights`.

    The scan depth is the number of entries read per list. Ties go to the lower index. Candidates
    with the query's own id are included only if there are too few others.
    """
    num_vectors = len(vectors)
    k = min(k, num_vectors)
    top_indices = np.zeros((len(weights), k), np.int64)
    depths = np.zeros(len(weights), np.int64)
    pending = np.arange(len(weights))
    for depth, low, high in _scan_sorted_lists(vectors):
        bound_sums = (low + high).T
        widths = (high - low).T
        unresolved = []
        for start in range(0, len(pending), QUERY_BATCH_SIZE):
            batch = pending[start : start + QUERY_BATCH_SIZE]
            # Break ties by scaling the scores and subtracting the row index, so bounds are distinct.
            scaled_weights = weights[batch] * num_vectors
            midpoint = scaled_weights @ bound_sums - np.arange(num_vectors)
            midpoint[query_ids[batch, None] == candidate_ids] = -math.inf
            margin = np.abs(scaled_weights) @ widths
            lower = midpoint - margin
            upper = np.add(midpoint, margin, out=midpoint)

            batch_top_k = np.argpartition(lower, -k, axis=1)[:, -k:]
            np.put_along_axis(upper, batch_top_k, -math.inf, axis=1)
            is_unresolved = upper.max(axis=1) > np.take_along_axis(
                lower, batch_top_k, axis=1
            ).min(axis=1)
            top_indices[batch], depths[batch] = batch_top_k, depth
            unresolved.append(batch[is_unresolved])
        if not len(pending := np.concatenate(unresolved)):
            break
    return top_indices, depths


def _scan_sorted_lists(
    vectors: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scan all lists in steps, yielding the depth and each component's lower and upper bounds."""
    num_vectors = len(vectors)
    dimensions = np.arange(vectors.shape[1])
    order = np.argsort(vectors, axis=0)
    values = np.take_along_axis(vectors, order, axis=0)
    known = np.zeros_like(vectors)
    seen = np.zeros(vectors.shape, bool)
    fractions = iter(UNREAD_FRACTIONS)
    unread_fraction = 1.0
    cursor = 0
    while 2 * cursor < num_vectors:
        unread_fraction = next(fractions, unread_fraction / 4)
        next_cursor = max(
            math.ceil(num_vectors * (1 - unread_fraction) / 2), cursor + 1
        )
        for span in (
            slice(cursor, next_cursor),
            slice(num_vectors - next_cursor, num_vectors - cursor),
        ):
            known[order[span], dimensions], seen[order[span], dimensions] = (
                values[span],
                True,
            )
        cursor = next_cursor
        low = np.where(seen, known, values[cursor - 1])
        high = np.where(seen, known, values[-cursor])
        yield min(2 * cursor, num_vectors), low, high
