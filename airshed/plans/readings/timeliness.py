"""Arrival latency metrics, used to decide how long to wait before publishing a period's figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, to_date, year

from airshed.functions.parsing import parse_iso_date
from airshed.functions.statistics import null_unless, total
from airshed.plans.fires.typed import parse_start_date
from airshed.plans.readings.parameters import CADENCES, Cadence
from airshed.sources.tables import Source, read_table

PERCENTILES = {"median_days": 50, "p95_days": 95, "p99_days": 99}


def arrival_delays(
    spark: SparkSession, source: Source, *, wait_days: int = 60
) -> DataFrame:
    """Measure the latency in days between event and arrival, per feed and year.

    A `feed` is a category of readings, or the fire reports. `late_share` is the fraction of rows
    that arrived more than `wait_days` after the event. Rows with a missing date are excluded.
    """
    reports = read_table(
        spark, source, "wildfires", "fire_year", "discovery_doy", "reported_at"
    )
    arrivals = reports.select(
        lit("wildfires").alias("table_name"),
        lit("fire_reports").alias("feed"),
        parse_start_date().alias("event_date"),
        to_date("reported_at").alias("arrival_date"),
        lit(1).alias("rows"),
    )
    for cadence in CADENCES:
        arrivals = arrivals.unionByName(_count_reading_arrivals(spark, source, cadence))

    # Latencies are whole days, so exact percentiles can be computed from a small histogram.
    group_keys = ("table_name", "feed", "year")
    latency_days = datediff("arrival_date", "event_date")
    histogram = (
        arrivals.withColumns({"year": year("event_date"), "days": latency_days})
        .groupBy(*group_keys, "days")
        .agg(F.sum("rows").alias("rows"))
        .filter("days is not null")
    )
    window = Window.partitionBy(*group_keys)
    return (
        histogram.withColumn("arrived", F.sum("rows").over(window.orderBy("days")))
        .withColumn("expected", F.sum("rows").over(window))
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            *(
                _compute_latency_percentile(percentile).alias(name)
                for name, percentile in PERCENTILES.items()
            ),
            F.max("days").alias("max_days"),
            (total("rows", col("days") > wait_days) / F.sum("rows")).alias(
                "late_share"
            ),
        )
    )


def _count_reading_arrivals(
    spark: SparkSession, source: Source, cadence: Cadence
) -> DataFrame:
    columns = ("category", "date_local", "landed_at")
    counts = (
        read_table(spark, source, cadence.table, *columns).groupBy(*columns).count()
    )
    return counts.select(
        lit(cadence.table).alias("table_name"),
        col("category").alias("feed"),
        parse_iso_date("date_local").alias("event_date"),
        to_date("landed_at").alias("arrival_date"),
        col("count").alias("rows"),
    )


def _compute_latency_percentile(percentile: int) -> Column:
    return F.min(
        null_unless("days", col("arrived") * 100 >= col("expected") * percentile)
    )
