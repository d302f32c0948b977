"""Alerts for sites with sustained high hourly PM2.5.

A late sample can extend an episode or merge two, regardless of their age. Spark's session windows
would require a watermark and drop such samples. Instead, episodes are stored in a table, and each
batch merges its hours with the episodes that overlap them or lie within the maximum gap.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnotnull, lit

from airshed.functions.dates import epoch_hours
from airshed.operators.runs import with_run_number
from airshed.plans.readings.measurements import SITE_KEY
from airshed.plans.readings.parameters import HIGH_PM25_THRESHOLD, HOURLY
from airshed.sources.cells import (
    MONTH_BUCKET_COLUMNS,
    define_month_bucket_table,
    cell_of,
    with_month_bucket,
)
from airshed.sources.output import Destination, Output
from airshed.sources.schemas import table_ddl
from airshed.sources.scratch import materialize
from airshed.sources.store import Store
from airshed.sources.tables import Source
from airshed.streaming.arrivals import BACKLOG_BATCHES, apply_stream_to_store
from airshed.streaming.readings import read_pm25_sample_stream

# High hours that are at most this far apart belong to the same episode.
MAX_GAP_HOURS = 2

_SITE_DDL = table_ddl(HOURLY.table, *SITE_KEY)
# One row per site, hour and batch, used to detect hours already seen in an earlier batch.
HIGH_HOURS = define_month_bucket_table(
    "high_hours", f"{_SITE_DDL}, sample_time timestamp_ntz, peak_pm25 double"
)
# Episodes of any length, partitioned by the month of their last hour.
EPISODES = define_month_bucket_table(
    "spells",
    f"{_SITE_DDL}, first_hour timestamp_ntz, last_hour timestamp_ntz,"
    " high_hours bigint, peak_pm25 double",
)


def stream_pm25_alerts(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    threshold: float = HIGH_PM25_THRESHOLD,
    min_hours: int = 3,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Create, extend and merge alerts for site episodes with at least `min_hours` high hours."""
    run = Output(spark, output)
    samples = read_pm25_sample_stream(run, source, batches, "site_num")
    high_samples_df = samples.filter(isnotnull("site_num") & (col("value") > threshold))
    peaks_df = high_samples_df.select(
        *SITE_KEY, "sample_time", col("value").alias("peak_pm25")
    )
    store = apply_stream_to_store(run, peaks_df, _merge_into_episodes)
    return (
        store.read(EPISODES)
        .filter(col("high_hours") >= min_hours)
        .drop(*MONTH_BUCKET_COLUMNS)
    )


def _merge_into_episodes(store: Store, samples: DataFrame) -> None:
    hour_key = [*SITE_KEY, "sample_time"]
    peaks_df = samples.groupBy(*hour_key).agg(_max_peak_pm25())
    snapshot = store.snapshot()
    appended_df, affected_partitions = store.append(
        HIGH_HOURS, with_month_bucket(peaks_df, store, "sample_time", SITE_KEY)
    )
    if not affected_partitions:
        return

    # Treat each hour as its own episode. A duplicate hour can raise the peak but is not recounted.
    existing_hours_df = snapshot.read(HIGH_HOURS, affected_partitions).join(
        appended_df, hour_key, "semi"
    )
    hour_intervals_df = (
        appended_df.withColumn("is_new", lit(True))
        .unionByName(existing_hours_df.withColumn("is_new", lit(False)))
        .groupBy(*hour_key)
        .agg(bool_and("is_new").cast("long").alias("high_hours"), _max_peak_pm25())
        .withColumn("first_hour", col("sample_time"))
        .withColumnRenamed("sample_time", "last_hour")
    )

    # An overlapping episode can end in any later month, so only earlier months can be pruned.
    min_month_by_bucket = {
        bucket: month - 1
        for month, bucket in sorted(map(cell_of, affected_partitions), reverse=True)
    }
    stored_partitions = {name: cell_of(name) for name in store.partitions(EPISODES)}
    candidate_partitions = [
        name
        for name, (month, bucket) in stored_partitions.items()
        if month >= min_month_by_bucket.get(bucket, math.inf)
    ]
    start = epoch_hours("first_hour")
    end = epoch_hours("last_hour")
    merge_ranges_df = appended_df.groupBy(*SITE_KEY, "month").agg(
        (F.min(epoch_hours("sample_time")) - MAX_GAP_HOURS).alias("reach_start"),
        (F.max(epoch_hours("sample_time")) + MAX_GAP_HOURS).alias("reach_end"),
    )
    overlapping_df = (
        store.read(EPISODES, candidate_partitions)
        .join(merge_ranges_df.drop("month"), list(SITE_KEY))
        .filter((start <= col("reach_end")) & (end >= col("reach_start")))
        .select(*hour_intervals_df.columns, *MONTH_BUCKET_COLUMNS)
        .distinct()
    )
    overlapping_df = materialize(overlapping_df, "reached-spells")
    intervals_df = hour_intervals_df.unionByName(
        overlapping_df.drop(*MONTH_BUCKET_COLUMNS)
    )
    episodes_df = (
        with_run_number(intervals_df, SITE_KEY, start, end=end, max_step=MAX_GAP_HOURS)
        .groupBy(*SITE_KEY, "run")
        .agg(
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
            F.sum("high_hours").alias("high_hours"),
            _max_peak_pm25(),
        )
    )
    episodes_df = materialize(
        with_month_bucket(episodes_df.drop("run"), store, "last_hour", SITE_KEY),
        "spells",
    )
    store.upsert(
        EPISODES,
        episodes_df,
        overlapping_df.unionByName(episodes_df),
        [*SITE_KEY, "first_hour"],
    )


def _max_peak_pm25() -> Column:
    return F.max("peak_pm25").alias("peak_pm25")
