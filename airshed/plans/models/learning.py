"""Shared model utilities: feature engineering, Spark ML training and the holdout period.

The models are linear. They train in a few passes over any amount of data and, unlike tree models
that sample rows, give results that do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    cos,
    dayofyear,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sin,
    when,
    zeroifnull,
)

from airshed.functions import ColumnOrName, as_column
from airshed.functions.statistics import null_unless
from airshed.plans.readings.parameters import WEATHER

# Models are trained on data before this date and evaluated on data on or after it.
HOLDOUT_START = dt.date(2020, 1, 1)

# Just enough L2 regularization to keep collinear features from making the fit singular.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class PlausibleRanges:
    """Plausible (minimum, typical, maximum) weather values, and the cap on predicted PM2.5.

    Out-of-range weather values are assumed to be instrument faults and treated as missing.
    """

    temperature: tuple[float, float, float] = (-150.0, 15.0, 150.0)
    wind_speed: tuple[float, float, float] = (0.0, 3.0, 250.0)
    pressure: tuple[float, float, float] = (300.0, 1000.0, 1100.0)
    humidity: tuple[float, float, float] = (0.0, 50.0, 110.0)
    highest_pm25: float = 10_000.0


def to_log_scale(value: ColumnOrName) -> Column:
    """Apply a log1p transform so that smoke peaks do not dominate the fit.

    Negative values are clipped to 0 first.
    """
    value = as_column(value)
    return log1p(when(value < 0, 0.0).otherwise(value))


def from_log_scale(log_value: ColumnOrName, max_value: float) -> Column:
    """Invert `to_log_scale` to get PM2.5, clipped to the range from 0 to `max_value`."""
    return least(expm1(greatest(log_value, lit(0.0))), lit(max_value))


def build_seasonal_features(date: ColumnOrName) -> list[Column]:
    """Encode the day of year as annual and semiannual Fourier terms."""
    angle = dayofyear(date) * (2 * math.pi / 365.25)
    return [trig_fn(angle * harmonic) for harmonic in (1, 2) for trig_fn in (sin, cos)]


def build_nullable_features(*values: Column) -> list[Column]:
    """Encode each nullable column as a zero-imputed value and a missing-value indicator."""
    return [
        feature for value in values for feature in (zeroifnull(value), value.isNull())
    ]


def build_weather_features(plausible: PlausibleRanges) -> list[Column]:
    """Encode each weather column of a county day as its deviation from the typical value."""
    ranges = {name: getattr(plausible, name) for name in WEATHER}
    deviations = (
        null_unless(col(name) - typical, col(name).between(lower, upper))
        for name, (lower, typical, upper) in ranges.items()
    )
    return build_nullable_features(*deviations)


def assemble_features(features: Sequence[Column]) -> Column:
    """Assemble the `features` array column that the models below expect."""
    return array(*(feature.cast("double") for feature in features)).alias("features")


def with_regression_prediction(
    df: DataFrame, train_df: DataFrame, fallback: Column
) -> DataFrame:
    """Add a linear regression `prediction` of `label`, or `fallback` if `train_df` is empty."""
    if train_df.isEmpty():
        return df.withColumn("prediction", fallback)
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
        _vectorize_features(train_df)
    )
    return model.transform(_vectorize_features(df))


def with_predicted_probability(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add a logistic regression `score`, P(`label` = 1), or 0.5 if `train_df` is empty."""
    if train_df.isEmpty():
        return df.withColumn("score", lit(0.5))
    estimator = LogisticRegression(family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4)
    model = estimator.fit(_vectorize_features(train_df))
    # Send only the weights to the executors. The model's training summary references the session,
    # which cannot be serialized once any of its jobs has observed a metric.
    weights = model.coefficients.toArray().tolist()
    terms = (col("features")[index] * weight for index, weight in enumerate(weights))
    log_odds = sum(terms, lit(model.intercept))
    return df.withColumn("score", 1 / (1 + exp(-log_odds)))


def evaluate_classifier(scored_df: DataFrame) -> DataFrame:
    """Return one row with the `positives`, `negatives` and `area_under_roc` of labelled rows."""
    labelled_df = scored_df.filter("label is not null")
    counts = labelled_df.selectExpr(
        "count_if(label = 1) positives", "count_if(label = 0) negatives"
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = evaluator.evaluate(labelled_df) if all(counts.first()) else None
    return counts.withColumn("area_under_roc", lit(auc).cast("double"))


def _vectorize_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))
