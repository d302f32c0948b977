"""Approximate aggregations over all readings, using fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
    year,
)

from airshed.functions.parsing import parse_iso_date, parse_double
from airshed.operators.derived import filter_derived_not_null
from airshed.plans.readings.measurements import SITE_KEY, union_cadences
from airshed.plans.readings.parameters import HOURLY
from airshed.sources.tables import Source, read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
# The relative rank error of a quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def hourly_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper percentiles of hourly samples per parameter, state and year.

    The rank error is at most 0.2%. Counts, minimums and maximums are exact.
    """
    keys = ("parameter_code", "state_code")
    samples = read_table(
        spark, source, HOURLY.table, *keys, "date_local", HOURLY.mean
    ).select(
        *keys,
        year(parse_iso_date("date_local")).alias("year"),
        parse_double(HOURLY.mean).alias("value"),
    )
    quantiles = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        filter_derived_not_null(samples.dropna(subset=list(keys)), "year", "value")
        .groupBy(*keys, "year")
        .agg(
            count("*").alias("samples"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def site_days_distinct_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the network's distinct site days per parameter and year, with subtotals.

    Distinct counts are not additive, but HyperLogLog sketches are mergeable. One sketch is built
    per parameter and year, and the subtotals are computed by merging those sketches.
    """
    columns = (*SITE_KEY, "parameter_code", "date_local")
    readings = union_cadences(
        lambda cadence: read_table(spark, source, cadence.table, *columns)
    )
    site_day_hash = xxhash64(*SITE_KEY, "date_local")
    sketches = (
        filter_derived_not_null(
            readings.dropna().withColumn("year", year(parse_iso_date("date_local"))),
            "year",
        )
        .groupBy("parameter_code", "year")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(site_day_hash, HLL_PRECISION_BITS).alias("sketch"),
        )
    )
    grouping_levels = lit(["parameter_year", "parameter", "year", "total"])
    return (
        sketches.cube("parameter_code", "year")
        .agg(
            grouping_levels[grouping_id().cast("int")].alias("level"),
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("site_days"),
        )
        .select("level", "parameter_code", "year", "row_count", "site_days")
    )
