"""Smoke spread across county borders, computed on the county adjacency graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, struct, unix_date

from airshed.operators.graphs import find_nearest_sources, with_component
from airshed.operators.runs import with_run_number
from airshed.plans.counties.shapes import read_county_neighbours
from airshed.plans.exposure.smoke_days import (
    DEFAULT_SMOKE_RULE,
    SmokeRule,
    build_exposure_days,
)
from airshed.plans.readings.county_days import COUNTY_DAY_KEY
from airshed.sources.scratch import materialize
from airshed.sources.tables import Source


def regional_smoke_events(
    spark: SparkSession, source: Source, *, rule: SmokeRule = DEFAULT_SMOKE_RULE
) -> DataFrame:
    """Group high-PM2.5 county days into events and summarize those that include a smoke day.

    An event is a connected component of county days adjacent in space or time. Each run of
    consecutive high days in a county is one node, so only edges between counties are needed.
    """
    high_days = build_exposure_days(spark, source, rule).filter("is_high")
    runs = with_run_number(high_days, ["stcountyfp"], unix_date("record_date"))
    county_days = materialize(
        runs.withColumn("node", concat_ws(" ", "run", "stcountyfp")), "high-days"
    )
    event_counties = (
        with_component(county_days, _build_neighbour_edges(county_days, source))
        .groupBy("component", "stcountyfp", "pop")
        .agg(
            F.min("record_date").alias("first_date"),
            F.max("record_date").alias("last_date"),
            count("*").alias("days"),
            count_if("is_smoke").alias("smoke_days"),
            F.max("pm25").alias("peak_pm25"),
        )
    )
    origin = F.min(struct("first_date", "stcountyfp"))
    events = event_counties.groupBy("component").agg(
        origin["first_date"].alias("first_date"),
        origin["stcountyfp"].alias("first_county"),
        F.max("last_date").alias("last_date"),
        count("*").alias("counties"),
        F.sum("days").alias("county_days"),
        F.sum("smoke_days").alias("smoke_days"),
        F.max("peak_pm25").alias("peak_pm25"),
        F.sum("pop").alias("exposed_pop"),
        F.sum(col("pop") * col("days")).alias("person_days"),
    )
    return events.filter("smoke_days > 0").drop("component")


def smoke_reach_hops(
    spark: SparkSession, source: Source, *, rule: SmokeRule = DEFAULT_SMOKE_RULE
) -> DataFrame:
    """Compute each day's hop distance from smoke-day counties through high-PM2.5 neighbours.

    This identifies people exposed to smoke from another county's fire. Dates are searched in
    parallel, and each date's graph is no larger than the county adjacency graph.
    """
    high_days = build_exposure_days(spark, source, rule).filter("is_high")
    county_days = materialize(
        high_days.withColumn("node", col("stcountyfp")), "high-days"
    )
    source_nodes = county_days.filter("is_smoke").select(
        "record_date", col("node").alias("other")
    )
    edges = _build_neighbour_edges(county_days, source).join(
        source_nodes, "record_date", "semi"
    )
    reachable_nodes = find_nearest_sources(
        edges.unionByName(source_nodes, allowMissingColumns=True), "record_date"
    )
    return reachable_nodes.join(county_days, ["record_date", "node"]).select(
        *COUNTY_DAY_KEY, "hops", col("source").alias("source_stcountyfp"), "pm25", "pop"
    )


def _build_neighbour_edges(county_days: DataFrame, source: Source) -> DataFrame:
    """Build (`node`, `other`) edges between neighbouring counties on the same date."""
    nodes = county_days.select(*COUNTY_DAY_KEY, "node")
    neighbour_nodes = nodes.toDF("neighbour_stcountyfp", "record_date", "other")
    return (
        nodes.join(
            read_county_neighbours(county_days.sparkSession, source), "stcountyfp"
        )
        .join(neighbour_nodes, ["neighbour_stcountyfp", "record_date"])
        .select("record_date", "node", "other")
    )
