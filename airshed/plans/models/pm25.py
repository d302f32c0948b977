"""County PM2.5 models: a next-day forecast and a no-fire counterfactual."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    least,
    lit,
    log1p,
    month,
    percentile,
    quarter,
    sqrt,
    unix_date,
    when,
    zeroifnull,
)

from airshed.functions.counties import extract_state_code
from airshed.functions.statistics import null_unless
from airshed.plans.exposure.smoke_days import DEFAULT_SMOKE_RULE, with_recent_fires
from airshed.plans.models import learning
from airshed.plans.models.learning import HOLDOUT_START, PlausibleRanges, to_log_scale
from airshed.plans.readings.county_days import COUNTY_DAY_KEY, compute_county_day_means
from airshed.plans.readings.parameters import PM25, WEATHER
from airshed.sources.output import Destination, Output
from airshed.sources.scratch import materialize
from airshed.sources.tables import Source

# Window sizes, in days, of the forecast's trailing mean features.
TRAILING_DAYS = (7, 30)
# Number of training days at which a group's median gets a shrinkage weight of 0.5.
SHRINKAGE_PRIOR_DAYS = 20


def pm25_next_day_forecast(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    holdout_start: dt.date = HOLDOUT_START,
    plausible: PlausibleRanges = PlausibleRanges(),
) -> DataFrame:
    """Forecast PM2.5 for each county day from `holdout_start` on, using data up to the day before.

    Features are recent PM2.5, weather, burned area and seasonality. The forecast's RMSE is logged
    alongside that of a persistence baseline, which repeats the previous day's value.
    """
    run = Output(spark, output)
    county_window = Window.partitionBy("stcountyfp").orderBy("day")
    log_pm25 = col("level")
    features = [
        log_pm25,
        *(
            avg(log_pm25).over(county_window.rangeBetween(1 - days, 0))
            for days in TRAILING_DAYS
        ),
        log1p("acres"),
        log1p("acres") * log_pm25,
        *learning.build_seasonal_features("record_date"),
        *learning.build_weather_features(plausible),
    ]
    day_pairs = materialize(
        build_weather_and_fire_days(spark, source)
        .withColumns({"day": unix_date("record_date"), "level": to_log_scale("pm25")})
        .select(
            "stcountyfp",
            date_add("record_date", 1).alias("record_date"),
            F.max("pm25").over(county_window.rangeBetween(1, 1)).alias("pm25"),
            col("pm25").alias("previous_pm25"),
            learning.assemble_features(features),
        )
        .filter("pm25 is not null"),
        "day-pairs",
    )
    is_before_holdout = col("record_date") < holdout_start
    train_df = day_pairs.filter(is_before_holdout).withColumn(
        "label", to_log_scale("pm25")
    )
    baseline = to_log_scale("previous_pm25")
    predictions = learning.with_regression_prediction(
        day_pairs.filter(~is_before_holdout), train_df, fallback=baseline
    )
    forecasts = run.write(
        "pm25_forecasts",
        predictions.select(
            *COUNTY_DAY_KEY,
            "pm25",
            "previous_pm25",
            _prediction_to_pm25("forecast_pm25", plausible),
        ),
    )

    metrics = forecasts.agg(
        count("*").alias("county_days"),
        sqrt(avg(_compute_log_error("forecast_pm25") ** 2)).alias("forecast_rmse"),
        sqrt(avg(_compute_log_error("previous_pm25") ** 2)).alias("previous_day_rmse"),
    )
    run.audit("pm25_forecasts_quality", metrics)
    return forecasts


def pm25_no_fire_model(
    spark: SparkSession,
    source: Source,
    *,
    holdout_start: dt.date = HOLDOUT_START,
    plausible: PlausibleRanges = PlausibleRanges(),
    max_example_ratio: float = math.inf,
) -> DataFrame:
    """Estimate counterfactual PM2.5 without local fires, and attribute the excess to smoke.

    The model is trained on days before `holdout_start` with no recent fire, and predicts the
    holdout days from weather, the county's median level, and the county's and state's seasonal
    deviations from it. Where much smoke drifts in from fires elsewhere, set `max_example_ratio`
    to cap training labels at that multiple of the county median.
    """
    is_before_holdout = col("record_date") < holdout_start
    is_training = is_before_holdout & (col("fires") == 0)
    county_window = Window.partitionBy("stcountyfp")
    seasonal_windows = (
        Window.partitionBy("stcountyfp", quarter("record_date")),
        Window.partitionBy(extract_state_code("stcountyfp"), month("record_date")),
    )
    deviation = col("example") - col("usual")
    features = [
        _compute_shrinkage_weight(county_window),
        _compute_shrinkage_weight(county_window) * col("usual"),
        *(
            _compute_shrinkage_weight(window) * _compute_median(deviation, window)
            for window in seasonal_windows
        ),
        *learning.build_seasonal_features("record_date"),
        *learning.build_weather_features(plausible),
    ]
    county_days = materialize(
        build_weather_and_fire_days(spark, source)
        .withColumn("example", null_unless(to_log_scale("pm25"), is_training))
        .withColumn("usual", _compute_median(col("example"), county_window))
        .select(
            *COUNTY_DAY_KEY,
            "pm25",
            "fires",
            "usual",
            learning.assemble_features(features),
        ),
        "county-days",
    )
    label = least(to_log_scale("pm25"), col("usual") + math.log(max_example_ratio))
    train_df = county_days.filter(is_training).withColumn("label", label)
    excess = col("pm25") - col("expected_pm25")
    attributed = when((col("fires") > 0) & (excess > 0), excess).otherwise(0.0)
    return (
        learning.with_regression_prediction(
            county_days.filter(~is_before_holdout), train_df, fallback=lit(0.0)
        )
        .select(
            *COUNTY_DAY_KEY,
            "pm25",
            "fires",
            _prediction_to_pm25("expected_pm25", plausible),
        )
        .withColumn("attributed_pm25", attributed)
    )


def build_weather_and_fire_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return county days that have PM2.5, with their weather, recent `fires` and burned `acres`."""
    county_days = compute_county_day_means(
        spark, source, {"pm25": PM25, **WEATHER}
    ).filter("pm25 is not null")
    return with_recent_fires(county_days, source, DEFAULT_SMOKE_RULE.window_days)


def _compute_median(value: Column, window: WindowSpec) -> Column:
    """Return the exact median, or 0 if all null. Window size is bounded by counties times dates."""
    return zeroifnull(percentile(value, 0.5).over(window))


def _compute_shrinkage_weight(window: WindowSpec) -> Column:
    example_count = count("example").over(window)
    return example_count / (example_count + SHRINKAGE_PRIOR_DAYS)


def _prediction_to_pm25(name: str, plausible: PlausibleRanges) -> Column:
    return learning.from_log_scale("prediction", plausible.highest_pm25).alias(name)


def _compute_log_error(estimate_col: str) -> Column:
    return to_log_scale(estimate_col) - to_log_scale("pm25")
