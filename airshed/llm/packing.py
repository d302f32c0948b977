"""Pack tokenized documents into training sequences, splitting only those that are too long."""

from __future__ import annotations

import functools
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    substring,
    when,
)

from airshed.llm.bin_completion import MAX_SEARCH_STEPS, pack_by_bin_completion
from airshed.llm.tokens import ID_BYTES, ID_DTYPE, token_count
from airshed.sources.scratch import materialize

SEQUENCE_LENGTH = 2048
CHUNKS_PER_POOL = 8192
# Packing a pool takes under a second, so large corpora process many pools per task.
POOLS_PER_TASK = 256
TASKS_PER_CORE = 4

_PLACEMENT_SCHEMA = (
    "number long, length long, sequence_id long, offset long, emptiest boolean"
)


def chunk_documents(
    documents: DataFrame, capacity: int = SEQUENCE_LENGTH, end_id: int = 0
) -> DataFrame:
    """Append `end_id` to each document's binary `ids` and split into chunks of up to `capacity`.

    Returns `doc_id`, `piece` (the zero-based chunk index), `start`, `length` and `ids`. Only a
    document's first chunk can be shorter than `capacity`. Null or empty `ids` produce one chunk
    containing only `end_id`. Each row is treated as a separate document, even if its `doc_id` is
    null or duplicated. Other columns are ignored.
    """
    terminated_ids = concat(
        coalesce("ids", lit(b"")), lit(np.array(end_id, ID_DTYPE).tobytes())
    )
    last_chunk_index = floor((token_count("ids") - 1) / capacity).cast("int")
    end = token_count("ids") - (last_chunk_index - col("piece")).cast("long") * capacity
    start = greatest(end - capacity, lit(0))
    chunk_token_ids = substring(
        "ids", col("start") * ID_BYTES + 1, col("length") * ID_BYTES
    )
    return (
        documents.select("doc_id", terminated_ids.alias("ids"))
        .withColumn("piece", explode(F.sequence(lit(0), last_chunk_index)))
        .withColumns({"start": start, "length": end - start})
        .select("doc_id", "piece", "start", "length", chunk_token_ids.alias("ids"))
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pool_pieces: int = CHUNKS_PER_POOL,
    search_steps: int = MAX_SEARCH_STEPS,
) -> DataFrame:
    """Bin-pack chunks by `length`, adding a `sequence_id` and an `offset` (contiguous from 0).

    Chunks are hash-partitioned into pools of about `pool_pieces` rows, so each pool reflects the
    length distribution of the corpus. Each pool is packed by bin completion in at most
    `search_steps` steps. The chunks in each pool's least-filled sequence are then combined and
    repacked, until one pool remains. The search uses only the lengths.

    Every row is assigned, including duplicates. A length outside 1 to `capacity` fails the job. All
    input columns are preserved, except that existing `sequence_id` and `offset` columns are
    replaced. Empty input returns no rows.
    """
    chunks = chunks.drop("sequence_id", "offset")
    is_valid_length = col("length").between(1, capacity)
    length = when(is_valid_length, col("length").cast("long")).otherwise(
        raise_error(f"the length of a piece must be from 1 to {capacity}")
    )
    indexed_chunks = materialize(
        chunks.select(
            monotonically_increasing_id().alias("number"),
            length.alias("length"),
            struct("*").alias("piece"),
        ),
        "pieces",
    )
    partial_chunks = indexed_chunks.filter(col("length") < capacity)
    placements = _assign_placements(partial_chunks, capacity, pool_pieces, search_steps)
    full_chunks = indexed_chunks.filter(col("length") == capacity)
    return (
        partial_chunks.join(placements, "number")
        .select("piece.*", "sequence_id", "offset")
        .union(full_chunks.select("piece.*", "number", lit(0).cast("long")))
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per `sequence_id` with `ids`, `doc_ids`, `offsets`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _assign_placements(
    pending_chunks: DataFrame, capacity: int, pool_pieces: int, search_steps: int
) -> DataFrame:
    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, capacity, search_steps)

    min_tasks = (
        TASKS_PER_CORE * pending_chunks.sparkSession.sparkContext.defaultParallelism
    )
    finalized_dfs, prev_n_pools = [], math.inf
    while True:
        n_pools = max(math.ceil(pending_chunks.count() / pool_pieces), 1)
        pooled_chunks = pending_chunks.selectExpr(
            "number", "length", f"pmod(xxhash64(number), {n_pools}) as pool"
        )
        # Pools are small but CPU-intensive, so Spark must not coalesce the partitions by size.
        n_tasks = min(n_pools, max(min_tasks, math.ceil(n_pools / POOLS_PER_TASK)))
        placements = (
            pooled_chunks.repartition(n_tasks, "pool")
            .groupBy("pool")
            .applyInArrow(pack, _PLACEMENT_SCHEMA)
        )
        if n_pools == 1 or 2 * n_pools > prev_n_pools:
            all_placements = functools.reduce(
                DataFrame.union, finalized_dfs, placements
            )
            return all_placements.select("number", "sequence_id", "offset")
        # The placements are small too, so rebalance to avoid writing one small file per task.
        placements = materialize(placements.hint("rebalance"), "places")
        finalized_dfs.append(placements.filter("not emptiest"))
        pending_chunks = placements.filter("emptiest")
        prev_n_pools = n_pools


def _pack_pool(pool: pa.Table, capacity: int, search_steps: int) -> pa.Table:
    """Pack one pool. Each sequence takes the ID of its first chunk, so IDs are globally unique."""
    pool = pool.select(["number", "length"]).sort_by("number")
    chunk_ids = pool["number"].to_numpy()
    lengths = pool["length"].to_numpy().tolist()
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)

    sequence_ids = np.zeros_like(chunk_ids)
    offsets = np.zeros_like(chunk_ids)
    for sequence in sorted(
        pack_by_bin_completion(lengths, capacity, search_steps), key=sum, reverse=True
    ):
        rows = [rows_by_length[length].pop() for length in sequence]
        sequence_ids[rows], offsets[rows] = chunk_ids[rows[0]], np.cumsum(
            (0, *sequence[:-1])
        )
    least_filled_mask = sequence_ids == chunk_ids[rows[0]]
    return pa.table(
        [*pool.columns, sequence_ids, offsets, least_filled_mask],
        [*pool.column_names, "sequence_id", "offset", "emptiest"],
    )
