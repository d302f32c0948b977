"""NowCast: an estimate of current air quality from recent hours, for warnings during a fire."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    date_sub,
    greatest,
    lit,
    try_divide,
    when,
)

from airshed.functions.dates import HOURS_PER_DAY, add_hours
from airshed.operators.derived import with_pushdown_barrier
from airshed.plans.monitors.days import (
    compute_county_hourly_pm25,
    explode_valid_samples,
)
from airshed.sources.tables import Source

# The published method for particulate matter: a 12-hour lookback with a weight factor >= 0.5.
NOWCAST_HOURS = 12
MIN_WEIGHT_FACTOR = 0.5


def county_pm25_nowcast(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the hourly PM2.5 NowCast per county, which tracks a plume faster than a plain mean.

    A value from n hours ago is weighted by `weight` to the power n, where `weight` is the min/max
    ratio of the last 12 hours, at least `MIN_WEIGHT_FACTOR`. Stable conditions are therefore
    averaged, while recent hours dominate when conditions change. Each estimate requires a value
    for that hour and for at least one of the previous two. Negative values are clamped to 0.
    """
    county_window = Window.partitionBy("stcountyfp").orderBy("record_date")
    has_previous_day = F.lag("record_date").over(county_window) == date_sub(
        "record_date", 1
    )
    null_samples = array_repeat(lit(None).cast("double"), HOURS_PER_DAY)
    previous_day_samples = when(
        has_previous_day, F.lag("samples").over(county_window)
    ).otherwise(null_samples)
    county_days_df = compute_county_hourly_pm25(spark, source).withColumn(
        "two_days", concat(previous_day_samples, "samples")
    )

    lag_exprs = (
        f"two_days[hour + {HOURS_PER_DAY - lag}]" for lag in range(NOWCAST_HOURS)
    )
    recent_values = array(
        *(F.expr(f"if({expr} < 0, 0d, {expr})") for expr in lag_exprs)
    )
    min_max_ratio = coalesce(
        try_divide(array_min("recent"), array_max("recent")), lit(1.0)
    )
    hourly_df = (
        with_pushdown_barrier(
            explode_valid_samples(county_days_df).withColumn("recent", recent_values),
            "recent",
        )
        .filter("recent[1] is not null or recent[2] is not null")
        .withColumn("weight", greatest(min_max_ratio, lit(MIN_WEIGHT_FACTOR)))
    )
    weighted_sum = total_weight = lit(0.0)
    for lag in reversed(range(NOWCAST_HOURS)):
        weighted_sum = weighted_sum * col("weight") + F.expr(
            f"zeroifnull(recent[{lag}])"
        )
        total_weight = total_weight * col("weight") + F.expr(
            f"int(recent[{lag}] is not null)"
        )
    return hourly_df.select(
        "stcountyfp",
        add_hours("record_date", col("hour")).alias("sample_time"),
        col("sample_value").alias("pm25"),
        "weight",
        (weighted_sum / total_weight).alias("nowcast_pm25"),
    )
