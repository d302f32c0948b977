"""Streaming jobs that cleanse fire reports and match them with incoming readings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from airshed.operators.joins import join_aggregates
from airshed.plans.exposure.smoke_days import (
    DEFAULT_SMOKE_RULE,
    SmokeRule,
    with_candidate_start_dates,
)
from airshed.plans.fires.cleanse import (
    INPUT_COLUMNS,
    to_cleansed_fires,
    to_county_fires,
    with_county_key,
)
from airshed.plans.fires.typed import LARGEST_SMALL_CLASS, is_above_size_class
from airshed.plans.readings.parameters import DAILY
from airshed.sources.cells import (
    MONTH_BUCKET_COLUMNS,
    define_month_bucket_table,
    expand_to_adjacent_months,
    with_month_bucket,
)
from airshed.sources.output import Destination, Output
from airshed.sources.scratch import materialize
from airshed.sources.store import Store
from airshed.sources.tables import Source
from airshed.streaming.arrivals import (
    BACKLOG_BATCHES,
    run_available_now,
    read_table_stream,
    apply_stream_to_store,
)
from airshed.streaming.readings import read_pm25_stream

_SHORTEST_MONTH_DAYS = 28

# Holds both sides of the join: fire starts (with a `fod_id`) and high-PM2.5 county days.
EVENTS = define_month_bucket_table(
    "events", "stcountyfp string, date date, fod_id bigint, pm25 double"
)
MATCHES = define_month_bucket_table(
    "matches",
    "fod_id bigint, stcountyfp string, start_date date,"
    " first_high_date date, high_days bigint, peak_pm25 double",
)


def stream_fire_cleanse(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    above_class: str = LARGEST_SMALL_CLASS,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Cleanse fire reports as they arrive, and append them to the table of cleansed fires.

    Cleansing uses only stream-static joins, so it is stateless, and Spark's file sink writes each
    batch exactly once.
    """
    run = Output(spark, output)
    reports_df = read_table_stream(
        run, source, "wildfires", *INPUT_COLUMNS, batches=batches
    )
    keyed_df = with_county_key(
        reports_df.filter(is_above_size_class(above_class)), source
    )
    cleansed_df = to_cleansed_fires(keyed_df, source)
    location = run.path("fire_cleansed")
    run_available_now(
        run, cleansed_df.writeStream.format("parquet").option("path", location)
    )
    return spark.read.schema(cleansed_df.schema).parquet(location)


def stream_fire_smoke_match(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    rule: SmokeRule = DEFAULT_SMOKE_RULE,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Match large fires with high PM2.5 readings in their county, regardless of arrival order.

    A stream-stream join would keep every reading in state indefinitely and pair it with each fire.
    Instead, both streams feed one events table, from which the affected matches are recomputed.
    """
    run = Output(spark, output)
    reports_df = read_table_stream(
        run, source, "wildfires", *INPUT_COLUMNS, batches=batches
    )
    fires_df = to_county_fires(reports_df, source).selectExpr(
        "stcountyfp", "start_date date", "fod_id"
    )
    high_readings_df = (
        read_pm25_stream(run, source, DAILY, batches)
        .filter(col("value") > rule.threshold)
        .selectExpr("stcountyfp", "record_date date", "value pm25")
    )
    events_df = fires_df.filter("date is not null").unionByName(
        high_readings_df, allowMissingColumns=True
    )
    store = apply_stream_to_store(
        run,
        events_df,
        lambda store, batch_df: _update_matches(store, batch_df, rule.window_days),
    )
    return store.read(MATCHES).drop(*MONTH_BUCKET_COLUMNS)


def _update_matches(store: Store, batch_df: DataFrame, window_days: int) -> None:
    events_df = batch_df.groupBy("stcountyfp", "date", "fod_id").agg(
        F.max("pm25").alias("pm25")
    )
    appended_df, affected_partitions = store.append(
        EVENTS, with_month_bucket(events_df, store, "date", ["stcountyfp"])
    )
    window_months = math.ceil(window_days / _SHORTEST_MONTH_DAYS)
    candidate_events_df = store.read(
        EVENTS,
        expand_to_adjacent_months(
            affected_partitions, before=window_months, after=window_months
        ),
    )

    # A new event affects fires that started in its county within the lookback window.
    join_keys = ["stcountyfp", "start_date"]
    affected_starts_df = with_candidate_start_dates(
        appended_df.withColumnRenamed("date", "record_date"), window_days
    )
    fires_df = candidate_events_df.filter("fod_id is not null").withColumnRenamed(
        "date", "start_date"
    )
    high_days_df = (
        candidate_events_df.filter("fod_id is null")
        .join(appended_df.select("stcountyfp").distinct(), "stcountyfp", "semi")
        .groupBy("stcountyfp", col("date").alias("record_date"))
        .agg(F.max("pm25").alias("pm25"))
    )
    smoke_stats_df = (
        with_candidate_start_dates(high_days_df, window_days)
        .groupBy(*join_keys)
        .agg(
            F.min("record_date").alias("first_high_date"),
            count("*").alias("high_days"),
            F.max("pm25").alias("peak_pm25"),
        )
    )
    affected_fires_df = fires_df.join(
        affected_starts_df.select(*join_keys).distinct(), join_keys, "semi"
    )
    matches_df = materialize(
        join_aggregates(affected_fires_df, smoke_stats_df, join_keys), "matches"
    )
    store.upsert(MATCHES, matches_df, matches_df, join_keys)
