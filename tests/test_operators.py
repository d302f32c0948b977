"""Check operators against brute-force results, lowering thresholds to exercise large-data paths."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics
from collections.abc import Iterable

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from airshed import jobs
from airshed.functions.geo import EARTH_RADIUS_KM
from airshed.operators import graphs, joins, rollup
from airshed.operators.counting import CountedInput, RowCountError
from airshed.operators.linkage import cluster_events
from airshed.operators.order_statistics import with_descending_rank, with_median
from airshed.operators.point_in_polygon import with_enclosing_shape
from airshed.operators.runs import with_run_number
from airshed.sources.schemas import TABLE_SCHEMAS
from tests import made_up
from tests.comparison import (
    assert_matches_reference,
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
)
from tests.made_up_rows import make_fire

POINT_DDL = "id int, latitude double, longitude double"


def great_circle_km(point_a: tuple, point_b: tuple) -> float:
    """Return the haversine distance between two tuples that end in (latitude, longitude)."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a[-2:], *point_b[-2:]))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    haversine = math.sin((lat_a - lat_b) / 2) ** 2 + lon_term
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(haversine))


def generate_clustered_points(
    seed: int, count: int, spread_degrees: float
) -> list[tuple]:
    """Generate point clusters on the antimeridian, at the North Pole and inland.

    Every third point lies exactly on its cluster's origin, producing duplicate coordinates.
    """
    rng = random.Random(seed)
    points = []
    for point_id in range(count):
        latitude, longitude = rng.choice([(0, 180), (90, 0), (38, -120)])
        if point_id % 3:
            latitude -= rng.uniform(0, spread_degrees)
            longitude += rng.uniform(-1, 1) * (180 if latitude > 80 else spread_degrees)
        points.append((point_id, float(latitude), (longitude + 180.0) % 360 - 180))
    return points


def group_by_label(labeled_members: Iterable[tuple]) -> set[frozenset]:
    members_by_label = {}
    for member, label in labeled_members:
        members_by_label.setdefault(label, set()).add(member)
    return set(map(frozenset, members_by_label.values()))


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        merged = frozenset(edge).union(
            *(component_by_node.get(node, ()) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_rollup_is_exact_for_high_cardinality_county_day(spark):
    constant_cols = dict.fromkeys(
        [*rollup.READING_COLUMNS, "first_max_value"], lit("7")
    )
    varying_exprs = {
        "site_num": "id % 50000",
        "latitude": "id % 3",
        "arithmetic_mean": "id % 2",
    }
    readings_df = spark.range(200_000).withColumns(
        constant_cols
        | {name: F.expr(expr).cast("string") for name, expr in varying_exprs.items()}
    )
    (county_day,) = jobs.daily_county_rollup(
        spark, {"daily_readings": readings_df}
    ).collect()
    assert county_day[-6:] == (50_000, 1.0, 7.0, 0.5, 7.0, 200_000)


def test_row_count_mismatch_raises(spark):
    counted_input = CountedInput(spark.range(10))
    assert len(counted_input.rows.collect()) == 10
    counted_input.confirm(10)
    for wrong_count in (0, 9):
        with pytest.raises(RowCountError, match="10 records were read"):
            counted_input.confirm(wrong_count)


def test_point_in_polygon_includes_boundaries_and_excludes_holes(spark):
    expected_codes = {
        (-0.3, -0.3): "01001",
        (0.0, 0.0): "01001",
        (0.5, 0.3): "01009",
        (1.0, 1.0): "02005",
        (0.2, 0.2): "01510",
        (0.125, 0.2): "01009",
        (0.75, -0.25): None,
        (0.625, -0.25): "02001",
        (2.1, 0.1): "02001",
        (3.5, 0.5): "02007",
        (3.5, 1.25): "02007",
        (4.0, 1.0): None,
        (3.5, 2.0): None,
        (math.nan, 0.3): None,
        (0.3, math.nan): None,
        (1e300, 0.3): None,
        (None, 0.3): None,
    }
    polygons = [
        (shape["stcountyfp"], shape["rings"]) for shape in made_up.county_shapes()
    ]
    shapes_df = create_df(
        spark, polygons, f"code string, rings {TABLE_SCHEMAS['county_shapes']['rings']}"
    )
    points_df = create_df(
        spark,
        [(n, *point) for n, point in enumerate(expected_codes)],
        "n int, x double, y double",
    )
    located_df = with_enclosing_shape(points_df, col("x"), col("y"), shapes_df, "shape")
    assert sorted(collect_rows(located_df.select("n", "shape.code"))) == list(
        enumerate(expected_codes.values())
    )


def test_duplicate_fire_pairs_for_hot_key_are_spread_across_partitions(spark, tmp_path):
    shared_fields = {"fire_name": "Same", "latitude": "0.3", "longitude": "0.3"}
    fires = [
        make_fire(fire_id, "01009", None, "2019-07-01", **shared_fields)
        for fire_id in range(1500)
    ]
    pairs_df = jobs.fire_duplicate_reports(
        spark, made_up.write_tables(tmp_path, {"wildfires": fires})
    )
    partition_sizes = [
        count for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1500 * 1499 / 2
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_transitively_linked_fires_form_one_complex(spark, tmp_path):
    fires = [
        make_fire(
            fire_id,
            "01009",
            None,
            "2019-07-01",
            latitude="0",
            longitude=f"{fire_id * 0.015:.3f}",
        )
        for fire_id in range(1, 501)
    ]
    complexes_df = jobs.fire_complexes(
        spark, made_up.write_tables(tmp_path, {"wildfires": fires})
    )
    assert set(collect_rows(complexes_df.select("complex_id", "complex_fires"))) == {
        (1, 500)
    }


@pytest.mark.parametrize("comparisons_per_pair", [2, 10**6])
def test_cluster_events_matches_brute_force(spark, comparisons_per_pair):
    rng = random.Random(5)
    start_date = dt.date(2019, 12, 30)
    events = [
        (start_date + dt.timedelta(days=rng.choice([0, 1, 3, 4, 7])), *point)
        for point in generate_clustered_points(5, 500, 0.08)
    ]
    clustered_df = cluster_events(
        create_df(spark, events, f"start date, {POINT_DDL}"),
        "start",
        2.0,
        1,
        comparisons_per_pair,
    )
    edges = (
        (a[1], b[1])
        for a, b in itertools.combinations_with_replacement(events, 2)
        if abs((a[0] - b[0]).days) <= 1 and great_circle_km(a, b) <= 2
    )
    assert group_by_label(
        collect_rows(clustered_df.select("id", "component"))
    ) == find_connected_components(edges)


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1200)]
    cycle = [(2000 + node, 2000 + (node + 1) % 5) for node in range(5)]
    edges = [*path, *star, *cycle, *cycle, (3001, 3000)]
    components_df = graphs.connected_components(
        create_df(spark, [*edges, (4000, 4000)], "node int, other int")
    )
    assert group_by_label(collect_rows(components_df)) == find_connected_components(
        edges
    )


def test_nearest_source_breaks_ties_by_smallest_id(spark):
    path = [("b", "x"), ("x", "y"), ("y", "z"), ("z", "w"), ("w", "a"), ("far", "away")]
    edges = [*path, *(edge[::-1] for edge in path), (None, "a"), (None, "b")]
    edges_df = create_df(
        spark, [(1, *edge) for edge in edges], "day int, node string, other string"
    )
    nearest_sources = collect_rows(
        graphs.find_nearest_sources(edges_df, "day").drop("day")
    )
    assert sorted(nearest_sources) == [
        ("a", 0, "a"),
        ("b", 0, "b"),
        ("w", 1, "a"),
        ("x", 1, "b"),
        ("y", 2, "b"),
        ("z", 2, "a"),
    ]


def test_medians_and_ranks_across_value_ranges(spark):
    rng = random.Random(6)
    values_by_key = {
        "wide": [rng.choice([0.0, -1e9, 1e-9, rng.gauss(0, 50)]) for _ in range(300)],
        "narrow": [35 + rng.random() / 1e6 for _ in range(101)],
        None: [1.0, 2.0],
    }
    rows = [(key, value) for key, group in values_by_key.items() for value in group]
    df = create_df(spark, [*rows, ("blank", None)], "key string, value double")
    histogram_df = df.groupBy("key", "value").count()
    medians_df = with_median(
        df.select("key").distinct(), histogram_df, ["key"], "value", "count", "m"
    )
    expected_medians = {
        key: statistics.median(group) for key, group in values_by_key.items()
    }
    assert dict(collect_rows(medians_df)) == expected_medians | {"blank": None}

    ranked_df = with_descending_rank(df, ["key"], col("value"), "rank")
    expected_ranks = [
        (key, value, 1 + sum(other > value for other in values_by_key[key]))
        for key, value in rows
    ]
    assert_same_rows(collect_rows(ranked_df), [*expected_ranks, ("blank", None, None)])


def test_run_number_increments_on_gap_or_value_change(spark):
    intervals = [
        (1, 9, "a", 1),
        (2, 3, "a", 1),
        (10, 10, "a", 1),
        (11, 11, "b", 2),
        (13, 13, "b", 3),
    ]
    intervals_df = create_df(
        spark, intervals, "start int, end int, value string, expected long"
    )
    runs_df = with_run_number(
        intervals_df.withColumn("series", lit(1)),
        ["series"],
        col("start"),
        end=col("end"),
        constant=["value"],
    )
    assert all(row.run == row.expected for row in runs_df.collect())


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_df(spark, [(None, 1), ("a", 1), ("b", 1)], "key string, old int")
    right_df = create_df(spark, [(None, 2), ("b", 3), ("c", 4)], "key string, new int")
    joined_rows = collect_rows(joins.join_null_safe(left_df, right_df, ["key"], "left"))
    assert_same_rows(joined_rows, [(None, 1, 2), ("a", 1, None), ("b", 1, 3)])


def test_prefixes_match_literally_and_longest_first(spark):
    prefix_rows = [
        ("ab", "short"),
        ("ab_c", "long"),
        ("ab_", "short"),
        ("a%", "percent"),
    ]
    texts_df = create_df(
        spark, [("ab_cd",), ("abxc",), ("a",), ("AB",), (None,)], "text string"
    )
    prefixes_df = create_df(spark, prefix_rows, "prefix string, value string")
    matched_df = joins.with_prefix_matches(
        texts_df, "text", prefixes_df, "prefix", "value", "found"
    )
    expected = {
        "ab_cd": ["long", "short"],
        "abxc": ["short"],
        "a": [],
        "AB": [],
        None: [],
    }
    assert dict(collect_rows(matched_df)) == expected


def test_join_aggregates_uses_skew_join_for_hot_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    skewed_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "if(id % 20 = 0, id, 1) as key"
    )
    joined_df = joins.join_aggregates(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    )
    assert sum(row["count"] == 38_000 for row in joined_df.collect()) == 38_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_large_lookups_fall_back_to_shuffle_join(
    spark, odd_tables, settings, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    result_df = jobs.smoke_episodes(spark, odd_tables)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_reference(result_df, "smoke_episodes", odd_tables)
