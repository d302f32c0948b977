"""Connected components of one large graph, and shortest paths in many small ones."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from airshed.sources.scratch import materialize

# With a fixed seed, a high-degree node takes its neighbours' minimum hash in one pass and absorbs
# them all in the next. Long chains, however, need reseeding to keep contracting.
PASSES_PER_SEED = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected `edges` (`node`, `other`) with a `component`.

    Each label is one of the component's nodes. Nodes without an edge to another node are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): every node merges into the member of its neighbourhood whose id has the
    smallest seeded hash. Passes repeat until no edges remain, and their number is logarithmic in
    the size of the largest component.
    """
    edges = materialize(_deduplicate_edges(edges), "edges")
    leader_maps = []
    while not edges.isEmpty():
        leader_map = materialize(
            _choose_leaders(edges, len(leader_maps) // PASSES_PER_SEED), "leaders"
        )
        edges = materialize(
            _deduplicate_edges(_contract_edges(edges, leader_map)), "edges"
        )
        leader_maps.append(leader_map)

    labels = (leader_maps.pop() if leader_maps else edges).toDF("node", "component")
    for leader_map in reversed(leader_maps):
        labels = leader_map.join(
            labels.toDF("leader", "component"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return labels


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column by joining on `node`. An isolated node is its own component."""
    labelled_df = nodes.join(connected_components(edges), "node", "left")
    return labelled_df.withColumn("component", coalesce("component", "node"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.selectExpr(
        "least(node, other) as node", "greatest(node, other) as other"
    )
    return canonical_edges.where("node != other").distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_priority(col_name: str) -> Column:
        return struct(
            xxhash64(lit(seed), col_name).alias("lot"), col(col_name).alias("node")
        )

    endpoints = edges.select(
        least(hash_priority("node"), hash_priority("other")).alias("best"),
        explode(array("node", "other")).alias("member"),
    )
    return endpoints.groupBy("member").agg(F.min("best")["node"]).toDF("node", "leader")


def _contract_edges(edges: DataFrame, leader_map: DataFrame) -> DataFrame:
    return (
        edges.join(leader_map, "node")
        .join(leader_map.toDF("other", "other_leader"), "other")
        .selectExpr("leader as node", "other_leader as other")
    )


def find_nearest_sources(edges: DataFrame, graph_col: str) -> DataFrame:
    """Run a multi-source breadth-first search on many small graphs, one per value of `graph_col`.

    `edges` holds the directed edges (`node`, `other`); a row with a null `node` marks `other` as a
    source. Returns `graph_col`, `node`, `hops` and `source` for every reachable node, with ties
    going to the smallest source. Each graph must fit in one task.
    """
    schema = edges.selectExpr(graph_col, "node", "0 as hops", "node as source").schema

    def run_bfs(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        adjacency: dict[object, list] = {}
        for node, neighbour in zip(edges_pdf["node"], edges_pdf["other"]):
            adjacency.setdefault(None if pd.isna(node) else node, []).append(neighbour)
        queue = [(source, 0, source) for source in sorted(set(adjacency.get(None, [])))]
        visited = {source for source, _, _ in queue}
        # The queue stays ordered by (hops, source), so the first visit to a node is optimal.
        for node, hops, source in queue:
            unvisited = set(adjacency.get(node, [])) - visited
            visited |= unvisited
            queue.extend((neighbour, hops + 1, source) for neighbour in unvisited)
        graph_id = edges_pdf[graph_col].iloc[0]
        return pd.DataFrame(
            [(graph_id, *visit) for visit in queue], columns=schema.names
        )

    return (
        edges.select(graph_col, "node", "other")
        .groupBy(graph_col)
        .applyInPandas(run_bfs, schema)
    )
