"""Finds 64-bit fingerprints within a given Hamming distance using a self-join of binary tries.

The join traverses pairs of trie nodes and counts the bits in which their paths differ. A pair that
exceeds the error budget is pruned along with its descendants. Spark expands the top levels as a
DataFrame of node pairs until every pair is small enough for a single task to traverse the rest.

Allowing the full budget from the root would prune almost nothing in the dense top levels, so the
budget increases with depth. Split the bits into budget + 1 blocks: by the cycle lemma, any two
fingerprints within the budget have a starting block such that, reading cyclically from there, the
first block has no errors, the first two have at most one, and so on. One trie is built for each
starting block, and together they find every pair.
"""

from __future__ import annotations

import functools
import itertools
import math
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
)

from airshed.operators.joins import broadcast_if_small
from airshed.sources.scratch import materialize

FINGERPRINT_BITS = 64
MAX_SUBTRIE_KEYS = 50_000
# Number of trie levels Spark expands in each pass over the fingerprints.
STRIDE = 4
SUBTRIE_PAIRS_PER_TASK = 32
# Maximum number of node pairs a task expands at once, which bounds its memory usage.
FRONTIER_PAIRS = 2**15


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_subtrie_keys: int = MAX_SUBTRIE_KEYS
) -> DataFrame:
    """Return edges (`node`, `other`) spanning the connected components of the similarity graph.

    Two fingerprints are adjacent if they differ in at most `max_distance` bits. The `fingerprint`
    column must contain distinct longs. Each task reduces its matches to one edge per fingerprint,
    so a dense cluster does not emit all of its pairs. Regardless of skew, a task holds at most two
    subtries of `max_subtrie_keys` keys at a time.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS or max_subtrie_keys < 2**STRIDE:
        raise ValueError(
            f"the distance must be below {FINGERPRINT_BITS}, and subtries hold {2**STRIDE} keys"
        )
    block_starts = _block_starts(max_distance)
    rotations = array(
        *(_rotate_left(col("fingerprint"), start) for start in block_starts)
    )
    keys = fingerprints.select(posexplode(rotations).alias("trie", "key"))
    pairs, subtries = _find_subtrie_pairs(keys, block_starts, max_subtrie_keys)

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trie_index, left, right in zip(*batch.columns):
                yield _join_subtries(left, right, block_starts, trie_index.as_py())

    num_partitions = max(
        fingerprints.sparkSession.sparkContext.defaultParallelism,
        math.ceil(pairs.count() / SUBTRIE_PAIRS_PER_TASK),
    )
    pairs_with_left_keys = pairs.selectExpr(
        "trie", "left.node as left", "right.node as right"
    ).join(subtries.toDF("trie", "left", "left_keys"), ["trie", "left"])
    right_subtries = subtries.toDF("trie", "right", "right_keys")
    return (
        pairs_with_left_keys.filter("left != right")
        .join(right_subtries, ["trie", "right"])
        .unionByName(
            pairs_with_left_keys.filter("left = right"), allowMissingColumns=True
        )
        .repartition(num_partitions, "trie", "left", "right")
        .select("trie", "left_keys", "right_keys")
        .mapInArrow(join_partition, "node long, other long")
    )


def _block_starts(max_distance: int) -> list[int]:
    return [
        FINGERPRINT_BITS * block // (max_distance + 1)
        for block in range(max_distance + 1)
    ]


def _block_ends(block_starts: list[int], trie_index: int) -> list[int]:
    """Return the trie depths up to which 0, 1, 2, ... bit errors are allowed."""
    return sorted(
        (start - block_starts[trie_index]) % FINGERPRINT_BITS or FINGERPRINT_BITS
        for start in block_starts
    )


def _rotate_left(bits: Column, shift: int) -> Column:
    return shiftleft(bits, shift).bitwiseOR(
        shiftrightunsigned(bits, (FINGERPRINT_BITS - shift) % FINGERPRINT_BITS)
    )


def _find_subtrie_pairs(
    keys: DataFrame, block_starts: list[int], max_subtrie_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Return the subtrie pairs within the size limit and error budget, and each subtrie's keys.

    A node's id is a 1 bit followed by its path. Each node carries masks of the bits that are set
    (`ones`) or clear (`zeros`) in all of its keys, including the path bits.
    """
    root = "named_struct('node', 1L, 'size', 0L, 'ones', 0L, 'zeros', 0L)"
    pairs = keys.sparkSession.range(len(block_starts), numPartitions=1).selectExpr(
        "int(id) as trie", f"{root} as left", f"{root} as right"
    )
    assigned_keys = []
    for depth in itertools.count(STRIDE, STRIDE):
        keys = keys.withColumn(
            "node", shiftrightunsigned("key", FINGERPRINT_BITS - depth) + (1 << depth)
        )
        aggregates = (count("*"), bit_and("key"), bitwise_not(bit_or("key")))
        nodes = keys.groupBy("trie", "node").agg(*aggregates)
        nodes = materialize(
            nodes.toDF("trie", "node", "size", "ones", "zeros"), "trie-nodes"
        )
        pairs = materialize(
            _expand_node_pairs(pairs, nodes, block_starts), "node-pairs"
        )
        oversized_nodes = nodes.filter(col("size") > max_subtrie_keys).select(
            "trie", "node"
        )
        if oversized_nodes.isEmpty():
            break
        oversized_nodes = broadcast_if_small(
            materialize(oversized_nodes, "crowded-nodes")
        )
        assigned_keys.append(keys.join(oversized_nodes, ["trie", "node"], "anti"))
        keys = keys.join(oversized_nodes, ["trie", "node"], "semi")
    all_keys = functools.reduce(DataFrame.unionByName, assigned_keys, keys)
    return pairs, all_keys.groupBy("trie", "node").agg(collect_list("key"))


def _expand_node_pairs(
    pairs: DataFrame, nodes: DataFrame, block_starts: list[int]
) -> DataFrame:
    """Expand each non-leaf node into its children and prune pairs that exceed the error budget."""
    children = nodes.selectExpr(
        "trie",
        f"shiftright(node, {STRIDE}) as parent",
        "struct(node, size, ones, zeros) as child",
    )
    pairs = pairs.withColumn("mirrored", col("left.node") == col("right.node"))
    for side in ("left", "right"):
        pairs = (
            pairs.withColumn("parent", col(f"{side}.node"))
            .join(children, ["trie", "parent"], "left")
            .withColumn(side, coalesce("child", side))
            .drop("parent", "child")
        )
    differing_bits = expr("(left.ones & right.zeros) | (left.zeros & right.ones)")
    within_budget = lit(False)
    for trie_index in range(len(block_starts)):
        prefix_conditions = (
            bit_count(shiftrightunsigned(differing_bits, FINGERPRINT_BITS - end))
            <= max_errors
            for max_errors, end in enumerate(_block_ends(block_starts, trie_index))
        )
        within_budget |= functools.reduce(
            operator.and_, prefix_conditions, col("trie") == trie_index
        )
    return (
        pairs.filter(within_budget)
        .filter(
            "not mirrored or left.node < right.node or left.node = right.node and left.size > 1"
        )
        .drop("mirrored")
    )


def _join_subtries(
    left: pa.ListScalar, right: pa.ListScalar, block_starts: list[int], trie_index: int
) -> pa.RecordBatch:
    """Join two subtries, or self-join one, and return edges from keys to their component roots."""
    subtries = (left, right) if right.is_valid else (left,)
    sides = [np.sort(side.values.to_numpy().view(np.uint64)) for side in subtries]
    keys = np.concatenate(sides)
    root_pair = np.array(
        [[0], [len(sides[0])], [len(keys) - len(sides[-1])], [len(keys)], [0]]
    )
    max_errors = np.searchsorted(
        _block_ends(block_starts, trie_index), np.arange(FINGERPRINT_BITS), "right"
    )
    parent = np.arange(len(keys))
    for edges in _iter_matching_pairs(keys, root_pair, max_errors):
        parent = _union_components(parent, edges)
    rotation = block_starts[trie_index]
    fingerprints = (
        keys >> np.uint64(rotation) | keys << np.uint64(-rotation % FINGERPRINT_BITS)
    ).view(np.int64)
    non_roots = np.flatnonzero(parent != np.arange(len(keys)))
    return pa.record_batch(
        {"node": fingerprints[non_roots], "other": fingerprints[parent[non_roots]]}
    )


def _iter_matching_pairs(
    keys: np.ndarray, root_pair: np.ndarray, max_errors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield index pairs of matching keys, allowing up to `max_errors[depth]` errors at each depth.

    The sorted keys form an implicit trie: a node is a range of keys, split into children where the
    next bit changes to 1. A frontier has one column per node pair, holding both ranges and the
    accumulated error count.
    """
    zero_counts_by_depth: dict[int, np.ndarray] = {}
    frontiers = [(0, root_pair)]
    while frontiers:
        depth, pairs = frontiers.pop()
        # When both nodes hold a single key, compute the Hamming distance without descending further.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left_idx, right_idx = leaves = pairs[[0, 2]][:, is_leaf_pair]
        yield leaves[
            :,
            (left_idx != right_idx)
            & (np.bitwise_count(keys[left_idx] ^ keys[right_idx]) <= max_errors[-1]),
        ]
        if is_leaf_pair.all():
            continue

        if depth not in zero_counts_by_depth:
            is_zero = (
                keys >> np.uint64(FINGERPRINT_BITS - 1 - depth) & np.uint64(1) == 0
            )
            zero_counts_by_depth[depth] = np.append(0, np.cumsum(is_zero)).astype(
                np.int32
            )
        zero_counts = zero_counts_by_depth[depth]
        left, left_end, right, right_end, errors = pairs[:, ~is_leaf_pair]
        left_split = left + zero_counts[left_end] - zero_counts[left]
        right_split = right + zero_counts[right_end] - zero_counts[right]
        children = np.hstack(
            [
                (left, left_split, right, right_split, errors),
                (left_split, left_end, right_split, right_end, errors),
                (left, left_split, right_split, right_end, errors + 1),
                (left_split, left_end, right, right_split, errors + 1),
            ]
        )
        left, left_end, right, right_end, errors = children
        is_valid = (left < left_end) & (right < right_end) & (left <= right)
        children = children[:, is_valid & (errors <= max_errors[depth])]
        for start in range(0, children.shape[1], FRONTIER_PAIRS):
            frontiers.append((depth + 1, children[:, start : start + FRONTIER_PAIRS]))


def _union_components(parent: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge components along `edges` (union-find), mapping each index to its component's minimum."""
    while (edges := (roots := parent[edges])[:, roots[0] != roots[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent
