"""Upsert of resent files and revised values into one current sample per monitor and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, to_date

from airshed.functions.dates import add_hours
from airshed.plans.monitors.days import (
    DELIVERED_DAYS,
    MONITOR_DAY_KEY,
    MONITOR_DDL,
    merge_simultaneous_deliveries,
    keep_latest_samples,
    build_hourly_array,
    to_delivered_days,
)
from airshed.plans.readings.deliveries import (
    PUBLICATION_CUTOFF,
    arrived_before,
    register_new_deliveries,
)
from airshed.plans.readings.measurements import MONITOR_KEY, any_null, has_sample_time
from airshed.plans.readings.parameters import HOURLY
from airshed.sources.cells import (
    MONTH_BUCKET_COLUMNS,
    define_month_bucket_table,
    with_month_bucket,
)
from airshed.sources.output import Destination, Output
from airshed.sources.schemas import table_ddl
from airshed.sources.store import Store, StoredTable
from airshed.sources.tables import Source, read_in_small_tasks
from airshed.threads import run_concurrently

CURRENT_SAMPLES = define_month_bucket_table(
    "current_samples",
    f"{MONITOR_DDL}, sample_time timestamp_ntz, sample_value double,"
    " landed_at timestamp_ntz, deliveries bigint",
)
QUARANTINE = StoredTable("quarantine", table_ddl(HOURLY.table))


def hourly_revision_upsert(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    cutoff: dt.datetime = PUBLICATION_CUTOFF,
) -> DataFrame:
    """Upsert hourly deliveries into a stored table with one current sample per monitor and hour.

    The sample with the latest `landed_at` is kept, even if unparseable; ties go to the largest
    value. Files that landed before `cutoff` are merged and committed first, followed by the rest.
    Merges are idempotent and order-independent.
    """
    output_dir = Output(spark, output).folder
    readings_df = read_in_small_tasks(spark, source, HOURLY.table)
    store = Store(readings_df.sparkSession, output_dir)
    merge_hourly_files(store, readings_df.filter(arrived_before(cutoff)))
    merge_hourly_files(store, readings_df.filter(~arrived_before(cutoff)))
    return Store(spark, output_dir).read(CURRENT_SAMPLES).drop(*MONTH_BUCKET_COLUMNS)


def merge_hourly_files(store: Store, readings_df: DataFrame) -> None:
    """Merge hourly readings from files the store has not yet applied, in a single commit.

    Only the affected monitor-days are recomputed, and only their month/bucket partitions are
    rewritten. Rows without a valid key are quarantined unchanged.
    """
    if (new_readings_df := register_new_deliveries(store, readings_df)) is None:
        return
    bucketed_df = with_month_bucket(
        to_delivered_days(new_readings_df), store, "record_date", MONITOR_KEY
    )
    (appended_df, affected_partitions), _ = run_concurrently(
        store.spark,
        lambda: store.append(DELIVERED_DAYS, bucketed_df),
        lambda: store.append(
            QUARANTINE,
            new_readings_df.filter(any_null(*MONITOR_KEY) | ~has_sample_time()),
        ),
    )
    delivered_days_df = store.read(DELIVERED_DAYS, affected_partitions).join(
        appended_df, list(MONITOR_DAY_KEY), "semi"
    )
    updated_days_df = keep_latest_samples(
        merge_simultaneous_deliveries(delivered_days_df),
        build_hourly_array("max({landed_at})").alias("landed_at"),
        build_hourly_array("count({landed_at})").alias("deliveries"),
    )
    # Rebalance by month and bucket before exploding, to avoid shuffling individual samples.
    rebalanced_df = with_month_bucket(
        updated_days_df, store, "record_date", MONITOR_KEY
    ).hint("rebalance", *MONTH_BUCKET_COLUMNS)
    existing_df = store.read(CURRENT_SAMPLES, affected_partitions)
    unchanged_df = (
        existing_df.withColumn("record_date", to_date("sample_time"))
        .join(appended_df, list(MONITOR_DAY_KEY), "anti")
        .select(*existing_df.columns)
    )
    merged_df = unchanged_df.hint("rebalance", *MONTH_BUCKET_COLUMNS).union(
        _explode_hours(rebalanced_df).select(*existing_df.columns)
    )
    store.replace(CURRENT_SAMPLES, merged_df, regroup=False)
    store.commit()


def _explode_hours(packed_df: DataFrame) -> DataFrame:
    """Explode packed days into one row per reported hour."""
    exploded_samples = posexplode("samples").alias("hour", "sample_value")
    hour = col("hour")
    return (
        packed_df.select("*", exploded_samples)
        .withColumns({name: col(name)[hour] for name in ("landed_at", "deliveries")})
        .filter("deliveries > 0")
        .withColumn("sample_time", add_hours("record_date", hour))
    )
