"""Detect monitors that have stopped reporting, which gaps between samples cannot reveal."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit, to_date

from airshed.plans.monitors.days import MONITOR_DDL
from airshed.plans.readings.measurements import MONITOR_KEY
from airshed.sources.output import Destination, Output
from airshed.sources.store import Store, StoredTable
from airshed.sources.tables import Source
from airshed.streaming.arrivals import BACKLOG_BATCHES, run_available_now
from airshed.streaming.readings import read_pm25_sample_stream

MONITORS = StoredTable(
    "monitors",
    f"{MONITOR_DDL}, samples bigint, last_sample_time timestamp_ntz, last_landed_at timestamp_ntz",
)


def stream_monitor_silence(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    max_silent_days: int = 30,
    as_of: dt.date | str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Track each PM2.5 monitor's last valid sample, and flag monitors that stopped reporting.

    `silent_days` counts from that sample to `as_of`, which defaults to the latest sample date
    across all monitors, so a delayed file does not flag any as silent. The streaming state is
    bounded at one row per monitor, so no watermark is needed.
    """
    run = Output(spark, output)
    samples_df = read_pm25_sample_stream(
        run, source, batches, "site_num", "poc", "landed_at"
    )
    running_stats_df = (
        samples_df.dropna(subset=list(MONITOR_KEY))
        .groupBy(*MONITOR_KEY)
        .agg(
            count("*").alias("samples"),
            F.max("sample_time").alias("last_sample_time"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    writer = running_stats_df.writeStream.outputMode("update")
    run_available_now(
        run,
        writer.foreachBatch(
            lambda updates_df, _: _upsert_monitors(updates_df, run.folder)
        ),
    )

    monitors_df = Store(spark, run.folder).read(MONITORS)
    as_of_date = as_of or monitors_df.agg(to_date(F.max("last_sample_time"))).first()[0]
    silent_days = datediff(lit(as_of_date), to_date("last_sample_time"))
    return monitors_df.withColumns(
        {"silent_days": silent_days, "is_silent": silent_days > max_silent_days}
    )


def _upsert_monitors(updates_df: DataFrame, folder: str) -> None:
    """Upsert monitor statistics. They never decrease, so replaying a batch is idempotent."""
    store = Store(updates_df.sparkSession, folder)
    max_aggs = (
        F.max(name).alias(name) for name in updates_df.drop(*MONITOR_KEY).columns
    )
    combined_df = updates_df.unionByName(store.read(MONITORS))
    store.replace(MONITORS, combined_df.groupBy(*MONITOR_KEY).agg(*max_aggs))
    store.commit()
