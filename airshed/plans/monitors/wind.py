"""Daily wind speed and direction per county."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    arrays_zip,
    atan2,
    avg,
    col,
    cos,
    count,
    degrees,
    hypot,
    inline,
    pmod,
    radians,
    sin,
)

from airshed.functions.counties import county_code
from airshed.functions.statistics import null_unless, round_for_comparison
from airshed.plans.monitors.days import read_monitor_days
from airshed.plans.readings.measurements import SITE_KEY
from airshed.plans.readings.parameters import WIND_DIRECTION, WIND_SPEED
from airshed.sources.tables import Source

# Below this magnitude, the day's wind vectors cancel out and the mean direction is undefined.
CALM_SPEED_THRESHOLD = 1e-6


def county_wind_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the vector average of hourly wind for each county and day.

    An arithmetic mean of compass directions is meaningless: 350 and 10 degrees would give south.
    `wind_direction` is where the wind comes from, in degrees clockwise from north.
    """
    parameter_code = col("parameter_code")
    hourly_wind_df = (
        read_monitor_days(spark, source, WIND_SPEED, WIND_DIRECTION)
        .groupBy("record_date", *SITE_KEY, "poc")
        .agg(
            any_value(null_unless("samples", parameter_code == WIND_SPEED), True).alias(
                "speed"
            ),
            any_value(
                null_unless("samples", parameter_code == WIND_DIRECTION), True
            ).alias("direction"),
        )
        .select(*SITE_KEY, "record_date", inline(arrays_zip("speed", "direction")))
        .filter("speed >= 0 and direction between 0 and 360")
    )
    east_component = avg(col("speed") * sin(radians("direction")))
    north_component = avg(col("speed") * cos(radians("direction")))
    vector_speed = round_for_comparison(hypot(east_component, north_component))
    direction = (
        round_for_comparison(pmod(degrees(atan2(east_component, north_component)), 360))
        % 360
    )
    return hourly_wind_df.groupBy(county_code().alias("stcountyfp"), "record_date").agg(
        count("*").alias("pairs"),
        avg("speed").alias("mean_speed"),
        vector_speed.alias("vector_speed"),
        null_unless(direction, vector_speed >= CALM_SPEED_THRESHOLD).alias(
            "wind_direction"
        ),
    )
