"""County-day rollups: one dataset per category, with one row per parameter, date and county."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, try_divide

from airshed.functions.counties import MISSING_CODE, county_code
from airshed.functions.keys import infer_cadence
from airshed.functions.statistics import total
from airshed.operators import rollup
from airshed.operators.counting import CountedInput
from airshed.plans.landing.categories import read_category_map
from airshed.plans.readings.measurements import MEASUREMENT_COLUMNS, union_cadences
from airshed.plans.readings.parameters import DAILY, HOURLY, Cadence
from airshed.sources.output import Destination, Output
from airshed.sources.tables import Source, read_in_small_tasks, read_table

COUNTY_DAYS = "county_days"


def daily_county_rollup(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Aggregate daily site summaries to county days and write them partitioned by category.

    `mean` is the average of the site means, and `max` is the highest site maximum. Duplicates and
    revisions are included, so `rec_count` sums to the input row count.
    """
    run = Output(spark, output)
    run.require_new(COUNTY_DAYS)
    counted_input = CountedInput(_read(spark, source, DAILY))
    return publish_county_days(run, _roll_up_daily(counted_input.rows), counted_input)


def hourly_county_rollup(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Aggregate hourly site samples to county days and write them partitioned by category.

    `mean` and `max` are computed over all samples of the day, weighted equally.
    """
    run = Output(spark, output)
    run.require_new(COUNTY_DAYS)
    counted_input = CountedInput(_read(spark, source, HOURLY))
    site_days = rollup.aggregate_site_days(counted_input.rows, HOURLY.mean, HOURLY.peak)
    return publish_county_days(run, rollup.to_county_days(site_days), counted_input)


def daily_rollup_by_sample_kind(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate daily summaries to county days, grouped by sample duration and event type.

    The standard rollup averages 1-hour and 24-hour instruments together, and mixes rows that
    include an exceptional event with rows that exclude it.
    """
    extra_keys = ("sample_duration", "event_type")
    return _roll_up_daily(_read(spark, source, DAILY, *extra_keys), *extra_keys).drop(
        *rollup.LABEL_COLUMNS
    )


def rollup_reduction_audit(
    spark: SparkSession, source: Source, output: Destination = None
) -> DataFrame:
    """Record the input and output row counts of each category's rollup in the audit log.

    Mapped categories without readings are reported with zero counts, to expose missing feeds.
    """
    run = Output(spark, output)
    readings = union_cadences(
        lambda cadence: read_table(
            spark, source, cadence.table, "category", *MEASUREMENT_COLUMNS
        )
    )
    county_days = readings.groupBy(
        "cadence",
        "category",
        "parameter_code",
        "date_local",
        county_code(missing=MISSING_CODE),
    ).agg(count("*").alias("rec_count"))
    mapped_categories = read_category_map(spark, source).select("category")
    expected_keys = mapped_categories.withColumn(
        "cadence", infer_cadence("category")
    ).dropna()
    counts = compute_row_counts(county_days, expected_keys, "cadence", "category")
    reduction = try_divide("rows_in", "rows_out")
    return run.audit("reduction_audit", counts.withColumn("reduction", reduction))


def publish_county_days(
    run: Output,
    county_days: DataFrame,
    counted_input: CountedInput,
    categories: DataFrame | None = None,
) -> DataFrame:
    """Write one dataset per category, audit the row counts, and return the written rows.

    Every category in `categories` gets a dataset and an audit record, even if it has no rows. All
    categories are computed together, so their audit records show the same duration. The job fails
    if the audited input counts do not sum to the record count of `counted_input`.
    """
    written = run.write(COUNTY_DAYS, county_days, ["category"])
    counts = run.audit(
        "rollup_audit", compute_row_counts(written, categories, "category")
    )
    audit_rows = counts.collect()
    counted_input.confirm(sum(row.rows_in for row in audit_rows))
    empty_categories = [row.category for row in audit_rows if not row.rows_out]
    run.write_empty_folders(COUNTY_DAYS, written, "category", empty_categories)
    return written


def compute_row_counts(
    county_days: DataFrame, expected_keys: DataFrame | None, *keys: str
) -> DataFrame:
    """Return `rows_in` and `rows_out` per `keys`, with zeros for `expected_keys` that have no rows."""
    record_counts = county_days.select(*keys, "rec_count")
    if expected_keys is not None:
        record_counts = record_counts.unionByName(
            expected_keys.select(*keys), allowMissingColumns=True
        )
    return record_counts.groupBy(*keys).agg(
        total("rec_count").alias("rows_in"), count("rec_count").alias("rows_out")
    )


def _roll_up_daily(summaries: DataFrame, *extra_keys: str) -> DataFrame:
    return rollup.to_county_days(
        rollup.summaries_to_site_days(summaries, DAILY.mean, DAILY.peak), extra_keys
    )


def _read(
    spark: SparkSession, source: Source, cadence: Cadence, *extra_columns: str
) -> DataFrame:
    columns = (*rollup.READING_COLUMNS, cadence.mean, cadence.peak, *extra_columns)
    return read_in_small_tasks(spark, source, cadence.table, *columns)
