"""Seasonal and daily aggregates of fire counts and burned area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    year,
)

from airshed.functions.statistics import null_unless, total
from airshed.operators.order_statistics import with_median
from airshed.plans.fires.typed import read_dated_fires
from airshed.sources.scratch import materialize
from airshed.sources.tables import Source

# Each level's name lists the columns that it groups by.
SEASON_GROUPING_LEVELS = ["year", "year_state", "year_cause", "year_state_cause"]


def fire_season_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate fires and acres by year, state and cause, with subtotals and yearly change."""
    group_keys = ["level", "year", "state", "cause"]
    level = col("level")
    size_counts_df = materialize(
        read_dated_fires(spark, source)
        .withColumn("year", year("start_date"))
        .withColumn("level", explode(lit(SEASON_GROUPING_LEVELS)))
        .withColumns(
            {
                name: null_unless(name, level.contains(name))
                for name in ("state", "cause")
            }
        )
        .groupBy(*group_keys, "acres")
        .agg(count("*").alias("fires"), count_if("is_large").alias("large_fires")),
        "fire-sizes",
    )
    totals_df = size_counts_df.groupBy(*group_keys).agg(
        F.sum("fires").alias("fires"),
        F.sum("large_fires").alias("large_fires"),
        total(col("acres") * col("fires")).alias("acres"),
    )
    prev_year_window = (
        Window.partitionBy("level", "state", "cause")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    return with_median(
        totals_df, size_counts_df, group_keys, "acres", "fires", "median_acres"
    ).withColumn("fires_change", col("fires") - F.max("fires").over(prev_year_window))


def active_fires_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Count active fires per state and day, from discovery through containment.

    A fire without a containment date is counted on its start date only.
    """
    # Pre-aggregate fires with the same date range before exploding it into one row per day.
    date_ranges_df = (
        read_dated_fires(spark, source)
        .groupBy(
            "state", "start_date", coalesce("end_date", "start_date").alias("end_date")
        )
        .agg(
            count("*").alias("fires"),
            count_if("is_large").alias("large_fires"),
            total("acres").alias("acres"),
        )
    )
    return (
        date_ranges_df.withColumn(
            "active_date", explode(sequence("start_date", "end_date"))
        )
        .groupBy("state", "active_date")
        .agg(
            F.sum("fires").alias("active_fires"),
            F.sum("large_fires").alias("active_large_fires"),
            total("fires", col("start_date") == col("active_date")).alias("new_fires"),
            F.sum("acres").alias("active_acres"),
        )
    )
