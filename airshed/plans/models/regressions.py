"""Least-squares regressions computed in a single pass from sums of cross-products."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    log1p,
    regr_slope,
    regr_sxy,
    sqrt,
    var_pop,
    when,
)

from airshed.functions.statistics import null_unless, total
from airshed.plans.models.pm25 import build_weather_and_fire_days
from airshed.plans.readings.county_days import compute_site_day_means
from airshed.plans.readings.parameters import PM25_OTHER_METHOD, PM25_STANDARD_METHOD
from airshed.sources.tables import Source

EFFECT_TERMS = ("log_acres", "temperature", "wind_speed", "humidity")
# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-10


def smoke_effect_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Regress PM2.5 on burned area and weather, with county fixed effects.

    Uses the within estimator: variables are demeaned per county, so the county intercepts never
    have to be fitted. All coefficients are null if the data cannot identify them.
    """
    variables = (*EFFECT_TERMS, "pm25")
    variable_pairs = list(itertools.combinations_with_replacement(variables, 2))
    county_stats_df = (
        build_weather_and_fire_days(spark, source)
        .withColumn("log_acres", log1p("acres"))
        .dropna(subset=list(variables))
        .groupBy("stcountyfp")
        .agg(
            count("*").alias("days"),
            *(regr_sxy(a, b).alias(f"{a}_{b}") for a, b in variable_pairs),
        )
    )
    county_day_count, county_count, *cross_product_sums = county_stats_df.agg(
        total("days"), count("*"), *(total(f"{a}_{b}") for a, b in variable_pairs)
    ).first()

    cross_products = np.zeros((len(variables), len(variables)))
    cross_products[np.triu_indices(len(variables))] = cross_product_sums
    coefficients = _solve_normal_equations(
        cross_products + np.triu(cross_products, 1).T
    )
    coefficient_table = pa.table(
        {"term": EFFECT_TERMS, "coefficient": pa.array(coefficients, pa.float64())}
    )
    sample_sizes = {"county_days": county_day_count, "counties": county_count}
    return spark.createDataFrame(coefficient_table).withColumns(
        {name: lit(size).cast("long") for name, size in sample_sizes.items()}
    )


def pm25_method_calibration(
    spark: SparkSession, source: Source, *, min_pairs: int = 30
) -> DataFrame:
    """Fit a linear calibration from other-method to standard-method PM2.5 for each state.

    The fit uses site-days measured by both methods and requires at least `min_pairs` of them.
    `rmse` is the residual error after calibration, and `raw_rmse` is the error before it.
    """
    method_codes = {"x": [PM25_OTHER_METHOD], "y": [PM25_STANDARD_METHOD]}
    slope = null_unless(regr_slope("y", "x"), count("*") >= min_pairs)
    residual_variance = var_pop("y") - slope * covar_pop("y", "x")
    return (
        compute_site_day_means(spark, source, method_codes)
        .dropna()
        .groupBy("state_code")
        .agg(
            count("*").alias("pairs"),
            slope.alias("slope"),
            (avg("y") - slope * avg("x")).alias("intercept"),
            sqrt(when(residual_variance < 0, 0.0).otherwise(residual_variance)).alias(
                "rmse"
            ),
            sqrt(avg((col("y") - col("x")) ** 2)).alias("raw_rmse"),
        )
    )


def _solve_normal_equations(cross_products: np.ndarray) -> list[float | None]:
    """Solve for the coefficients of a cross-product matrix whose last variable is the response."""
    xtx = cross_products[:-1, :-1]
    xty = cross_products[:-1, -1]
    scale = np.sqrt(np.diag(xtx))
    if np.isfinite(cross_products).all() and scale.all():
        correlations = xtx / np.outer(scale, scale)
        if np.linalg.eigvalsh(correlations)[0] > _SINGULARITY_TOLERANCE:
            return (np.linalg.solve(correlations, xty / scale) / scale).tolist()
    return [None] * len(scale)
