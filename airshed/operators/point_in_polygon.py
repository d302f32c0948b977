"""Point-in-polygon lookup using ray casting and an equi-join on a grid index.

Each cell lists its candidate shapes, keeping only the edges that an eastward ray from inside the
cell can cross. A point therefore joins to one row and tests only a few edges, however detailed
the boundary. Points are never duplicated or aggregated, so this also works on streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    lit,
    nanvl,
    posexplode,
    struct,
)

from airshed.operators.derived import with_pushdown_barrier
from airshed.operators.joins import broadcast_if_small

# Grid resolution. Cells are wide and short because ray casting cost depends only on cell height.
# Powers of two keep the arithmetic exact for points on a cell boundary.
COLUMNS_PER_DEGREE = 1
ROWS_PER_DEGREE = 16

# Positive if the point lies west of the edge's line, and 0 if it is collinear with the edge.
_CROSS_PRODUCT_SQL = (
    "(e.x2 - e.x1) * (point_y - e.y1) - (e.y2 - e.y1) * (point_x - e.x1)"
)
# Ray casting over the edges. The state is 0 for outside, 1 for inside and 2 for on the boundary.
_CONTAINS_POINT_SQL = f"""
    aggregate(candidate.edges, 0, (state, e) -> case
        when point_y < e.y1 or point_y > e.y2 or state = 2 then state
        when {_CROSS_PRODUCT_SQL} > 0 then if(point_y < e.y2, 1 - state, state)
        when {_CROSS_PRODUCT_SQL} = 0 and point_x >= least(e.x1, e.x2) and point_x <= greatest(e.x1, e.x2)
            then 2
        else state end) > 0
"""


def explode_edges(shapes_df: DataFrame) -> DataFrame:
    """Explode `rings` into one row per edge, with start vertex `tail` and end vertex `head`."""
    other_cols = [name for name in shapes_df.columns if name != "rings"]
    rings_df = shapes_df.select(*other_cols, explode("rings").alias("ring"))
    vertices_df = rings_df.select(
        "*", posexplode("ring").alias("index", "head")
    ).filter("index > 0")
    return vertices_df.selectExpr(*other_cols, "ring[index - 1] as tail", "head")


def with_enclosing_shape(
    points_df: DataFrame, x: Column, y: Column, shapes_df: DataFrame, into: str
) -> DataFrame:
    """Add a struct with the attributes of the shape containing each point, or null if none does.

    `shapes_df` must have a `rings` column. A shape contains a point that lies on one of its rings
    or inside an odd number of them (the even-odd rule). If several shapes match, the one whose
    other columns sort first is used.
    """
    join_condition = expr(
        f"cell_x = floor(point_x * {COLUMNS_PER_DEGREE})"
        f" and cell_y = floor(point_y * {ROWS_PER_DEGREE})"
    )
    enclosing_shape_sql = (
        f"array_min(filter(cell_shapes, candidate -> {_CONTAINS_POINT_SQL}).shape)"
    )
    # Convert NaN to null: it would map to cell 0, and Spark treats it as greater than any number.
    x, y = (nanvl(coordinate.cast("double"), lit(None)) for coordinate in (x, y))
    located_df = (
        points_df.withColumns({"point_x": x, "point_y": y})
        .join(
            broadcast_if_small(_build_grid_index(shapes_df), shapes_df),
            join_condition,
            "left",
        )
        .withColumn(into, expr(enclosing_shape_sql))
        .drop("point_x", "point_y", "cell_x", "cell_y", "cell_shapes")
    )
    return with_pushdown_barrier(located_df, into)


def _build_grid_index(shapes_df: DataFrame) -> DataFrame:
    labelled_df = shapes_df.select(
        struct(*shapes_df.drop("rings").columns).alias("shape"), "rings"
    )
    # Orient edges northward so adjacent shapes get an identical cross product for a shared edge.
    northward_edge = expr("""if(tail.y <= head.y,
              struct(tail.x as x1, tail.y as y1, head.x as x2, head.y as y2),
              struct(head.x as x1, head.y as y1, tail.x as x2, tail.y as y2))""")
    edges_df = (
        explode_edges(labelled_df)
        .select("shape", northward_edge.alias("edge"))
        .withColumn("cell_y", _explode_cells("edge.y1", "edge.y2", ROWS_PER_DEGREE))
    )
    # Edges are small but CPU-intensive, so fix the partition count to prevent AQE coalescing.
    num_partitions = shapes_df.sparkSession.sparkContext.defaultParallelism
    bands_df = (
        edges_df.repartition(num_partitions, "cell_y")
        .groupBy("cell_y", "shape")
        .agg(collect_list("edge").alias("edges"))
    )
    min_x_sql, max_x_sql = (
        f"{func}(concat(edges.x1, edges.x2))" for func in ("array_min", "array_max")
    )
    candidate_edges = expr(
        f"filter(edges, e -> greatest(e.x1, e.x2) * {COLUMNS_PER_DEGREE} >= cell_x)"
    )
    return (
        bands_df.withColumn(
            "cell_x", _explode_cells(min_x_sql, max_x_sql, COLUMNS_PER_DEGREE)
        )
        .groupBy("cell_y", "cell_x")
        .agg(
            collect_list(struct("shape", candidate_edges.alias("edges"))).alias(
                "cell_shapes"
            )
        )
    )


def _explode_cells(min_sql: str, max_sql: str, cells_per_degree: int) -> Column:
    return expr(
        f"explode(sequence(floor({min_sql} * {cells_per_degree}), floor({max_sql} * {cells_per_degree})))"
    )
