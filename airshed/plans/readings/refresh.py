"""Incrementally refreshes the county-day table from daily readings, including late-arriving files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, when, zeroifnull

from airshed.functions.statistics import null_unless
from airshed.operators import rollup
from airshed.operators.joins import broadcast_if_small, join_null_safe, filter_by_keys
from airshed.operators.rollup import GROUP_KEYS
from airshed.plans.readings.deliveries import (
    DELIVERY_KEY,
    PUBLICATION_CUTOFF,
    arrived_before,
    register_new_deliveries,
)
from airshed.plans.readings.parameters import DAILY
from airshed.plans.readings.stored_county_days import (
    TABLES_BY_CATEGORY_AND_YEAR,
    PARAMETER_DAY_KEY,
)
from airshed.sources.output import Destination, Output
from airshed.sources.scratch import materialize
from airshed.sources.store import Store
from airshed.sources.tables import Source, read_in_small_tasks


def county_day_refresh(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    cutoff: dt.datetime = PUBLICATION_CUTOFF,
) -> DataFrame:
    """Refresh the county-day table from daily readings and report the changes since `cutoff`.

    Files that arrived before `cutoff` are applied first, followed by the later ones. Files applied
    by a previous run are skipped. Returns the full table with `change_kind` (`inserted`, `updated`
    or `unchanged`) and `previous_rec_count`, the record count as of `cutoff`.
    """
    columns = (*rollup.READING_COLUMNS, DAILY.mean, DAILY.peak, *DELIVERY_KEY)
    readings = read_in_small_tasks(spark, source, DAILY.table, *columns)
    store = Store(readings.sparkSession, Output(spark, output).folder)
    is_before_cutoff = arrived_before(cutoff)
    apply_daily_files(store, readings.filter(is_before_cutoff))
    apply_daily_files(store, readings.filter(~is_before_cutoff))

    site_days = store.read(TABLES_BY_CATEGORY_AND_YEAR.site_days)
    county_days = TABLES_BY_CATEGORY_AND_YEAR.read(store)
    rows_before = col("rows_before")
    change_kind = (
        when(rows_before.isNull(), "inserted")
        .when(rows_before == col("rec_count"), "unchanged")
        .otherwise("updated")
    )
    return _with_early_row_count(county_days, site_days, is_before_cutoff).select(
        *county_days.columns,
        change_kind.alias("change_kind"),
        zeroifnull(rows_before).alias("previous_rec_count"),
    )


def apply_daily_files(store: Store, readings: DataFrame) -> None:
    """Apply daily readings from files the store has not processed yet, in a single commit."""
    if (new_readings := register_new_deliveries(store, readings)) is None:
        return
    site_days = rollup.summaries_to_site_days(new_readings, DAILY.mean, DAILY.peak)
    # Each file covers only a few dates, so its rows are already clustered by year.
    TABLES_BY_CATEGORY_AND_YEAR.add(store, site_days, regroup=False)
    store.commit()


def _with_early_row_count(
    county_days: DataFrame, site_days: DataFrame, is_before_cutoff: Column
) -> DataFrame:
    """Add `rows_before`, each county day's count of pre-cutoff readings, or null if it has none.

    Only `PARAMETER_DAY_KEY` groups with readings on both sides of the cutoff need aggregating. In
    any other group, either all of a county's readings arrived before the cutoff or none did.
    """
    arrival_flags = site_days.groupBy(*PARAMETER_DAY_KEY).agg(
        bool_and(is_before_cutoff).alias("all_early"),
        (bool_or(is_before_cutoff) & ~bool_and(is_before_cutoff)).alias("mixed"),
    )
    day_flags = broadcast_if_small(materialize(arrival_flags, "arrivals_by_day"))
    early_site_days = filter_by_keys(
        site_days.filter(is_before_cutoff),
        day_flags.filter("mixed").select(*PARAMETER_DAY_KEY),
    )
    early_counts = early_site_days.groupBy(*GROUP_KEYS).agg(
        F.sum("rec_count").alias("rows_before")
    )
    flagged = join_null_safe(county_days, day_flags, PARAMETER_DAY_KEY, "left")
    mixed_with_counts = join_null_safe(
        flagged.filter("mixed"), early_counts, GROUP_KEYS, "left"
    )
    unmixed = flagged.filter("mixed is not true")
    unmixed_with_counts = unmixed.withColumn(
        "rows_before", null_unless("rec_count", "all_early")
    )
    return mixed_with_counts.unionByName(unmixed_with_counts).drop("all_early", "mixed")
