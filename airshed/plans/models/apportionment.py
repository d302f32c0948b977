"""Apportion PM2.5 between wood smoke and other sources using a chemical mass balance.

Wood smoke is high in potassium and organic carbon, and low in sulphate. Both source profiles (the
mass of each component per unit of PM2.5) are estimated from the readings:

- Other sources: the median composition of baseline days, whose potassium-to-sulphate ratio is at
  or below the median.
- Smoke: the median composition of the excess over baseline on plume days, which have a ratio in
  the top quantile and PM2.5 above a multiple of the baseline.

A site day's smoke share is the least-squares mixture of the two profiles for its composition.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    greatest,
    least,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    zeroifnull,
)

from airshed.functions.statistics import null_unless
from airshed.plans.readings.county_days import compute_site_day_means
from airshed.plans.readings.measurements import SITE_KEY
from airshed.plans.readings.parameters import PM25, PM25_COMPONENTS
from airshed.sources.output import Destination, Output
from airshed.sources.scratch import materialize
from airshed.sources.tables import Source

PLUME_RATIO_QUANTILE = 0.9
PLUME_PM25_FACTOR = 2.0


@dataclass(frozen=True)
class ComponentSignature:
    """A component's mass per unit of PM2.5 in smoke and in emissions from other sources."""

    component: str
    smoke: float
    other: float


def smoke_source_apportionment(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Split PM2.5 into smoke and other sources for each site day with a measured component.

    `misfit` is the relative error of the best-fit mixture; large values suggest a third source or a
    faulty instrument. The split is null if none of a day's components has a profile, for example
    when the readings contain no plume days. The fitted profiles are logged.
    """
    run = Output(spark, output)
    component_count = array_size(array_compact(array(*PM25_COMPONENTS)))
    site_days = materialize(
        compute_site_day_means(spark, source, {"pm25": PM25, **PM25_COMPONENTS})
        .withColumn("components", component_count)
        .filter("pm25 > 0 and components > 0"),
        "site-days",
    )
    signatures = fit_signatures(site_days)
    if signatures:
        profiles = spark.createDataFrame(
            pa.Table.from_pylist([vars(s) for s in signatures])
        )
        run.audit("source_profiles", profiles)

    share = col("smoke_share")
    apportioned = site_days.withColumn(
        "smoke_share", _estimate_smoke_share(signatures)
    ).select(
        *SITE_KEY,
        "record_date",
        "pm25",
        "components",
        share,
        (col("pm25") * share).alias("smoke_pm25"),
        (col("pm25") * (1 - share)).alias("other_pm25"),
        _compute_rms_error(signatures, share).alias("misfit"),
    )
    return run.write("pm25_by_source", apportioned)


def fit_signatures(site_days: DataFrame) -> list[ComponentSignature]:
    """Estimate a signature for each component measured on both plume and baseline days."""
    ratio = try_divide("potassium", "sulphate")
    pm25 = col("pm25")
    thresholds = site_days.agg(
        percentile_approx(ratio, [0.5, PLUME_RATIO_QUANTILE])
    ).first()[0]
    if thresholds is None:
        return []
    baseline = _compute_medians(
        site_days.filter(ratio <= thresholds[0]),
        {name: col(name) for name in ("pm25", *PM25_COMPONENTS)}
        | {f"{name}_share": col(name) / pm25 for name in PM25_COMPONENTS},
    )
    plume_days = site_days.filter(
        (ratio > thresholds[1]) & (pm25 > PLUME_PM25_FACTOR * baseline["pm25"])
    )
    excess_pm25 = pm25 - baseline["pm25"]
    smoke_profile = _compute_medians(
        plume_days,
        {name: (col(name) - baseline[name]) / excess_pm25 for name in PM25_COMPONENTS},
    )
    return [
        ComponentSignature(
            name, max(smoke_profile[name], 0.0), baseline[f"{name}_share"]
        )
        for name in PM25_COMPONENTS
        if smoke_profile[name] is not None and baseline[f"{name}_share"] > 0
    ]


def _compute_medians(
    df: DataFrame, columns: dict[str, Column]
) -> dict[str, float | None]:
    medians = (
        percentile_approx(column, 0.5).alias(name) for name, column in columns.items()
    )
    return df.agg(*medians).first().asDict()


def _compute_deviations(signature: ComponentSignature) -> tuple[Column, Column]:
    """Return the observed and pure-smoke deviations from other sources; both null if unmeasured.

    Both are normalized by the component's mean share, so trace elements weigh as much as carbon.
    """
    mean_share = (signature.smoke + signature.other) / 2
    observed = (col(signature.component) / col("pm25") - signature.other) / mean_share
    smoke = lit((signature.smoke - signature.other) / mean_share)
    return observed, null_unless(smoke, observed.isNotNull())


def _estimate_smoke_share(signatures: list[ComponentSignature]) -> Column:
    deviations = [_compute_deviations(signature) for signature in signatures]
    dot_product = _sum_null_safe([observed * smoke for observed, smoke in deviations])
    squared_norm = _sum_null_safe([smoke * smoke for _, smoke in deviations])
    share = least(greatest(try_divide(dot_product, squared_norm), lit(0.0)), lit(1.0))
    return null_unless(share, squared_norm > 0)


def _compute_rms_error(signatures: list[ComponentSignature], share: Column) -> Column:
    squared_errors = [
        (observed - share * smoke) ** 2
        for observed, smoke in map(_compute_deviations, signatures)
    ]
    component_count = _sum_null_safe(
        [error.isNotNull().cast("int") for error in squared_errors]
    )
    return sqrt(try_divide(_sum_null_safe(squared_errors), component_count))


def _sum_null_safe(terms: list[Column]) -> Column:
    return sum((zeroifnull(term) for term in terms), lit(0.0))
