"""Fire ignition rates by weather conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor

from airshed.functions.statistics import total
from airshed.plans.fires.locations import read_geocoded_fires
from airshed.plans.readings.county_days import COUNTY_DAY_KEY, compute_county_day_means
from airshed.plans.readings.parameters import WEATHER
from airshed.sources.tables import Source


def fire_weather_rates(
    spark: SparkSession,
    source: Source,
    *,
    temperature_step: float = 5.0,
    humidity_step: float = 20.0,
) -> DataFrame:
    """Compute fire ignition rates per temperature and humidity bin.

    Bins are labeled by their lower bound. Each bin covers the county-days with both measurements,
    with or without a fire, and the fires of all sizes that started on those county-days.
    """
    bin_widths = {"temperature": temperature_step, "humidity": humidity_step}
    if min(bin_widths.values()) <= 0:
        raise ValueError(f"the steps must be above 0, but are {bin_widths}")
    weather_df = compute_county_day_means(
        spark, source, {name: WEATHER[name] for name in bin_widths}
    ).dropna()
    ignitions_df = (
        read_geocoded_fires(spark, source)
        .groupBy("stcountyfp", col("start_date").alias("record_date"))
        .agg(
            count("*").alias("fires"),
            count_if("is_large").alias("large_fires"),
            F.sum("acres").alias("acres"),
        )
    )
    bin_columns = (
        (floor(col(name) / width) * float(width)).alias(f"{name}_from")
        for name, width in bin_widths.items()
    )
    return (
        weather_df.join(ignitions_df, COUNTY_DAY_KEY, "left")
        .groupBy(*bin_columns)
        .agg(
            count("*").alias("county_days"),
            count("fires").alias("days_with_fire"),
            *(total(name).alias(name) for name in ("fires", "large_fires", "acres")),
            (count("fires") / count("*")).alias("fire_chance"),
        )
    )
