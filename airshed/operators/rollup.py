"""Two-stage rollup of readings to one row per category, parameter, date and county.

The first stage produces site days: partial aggregates per site, position and day. Unlike final
county days, these can be stored and merged with later deliveries. The second stage rolls them up
to county days, which requires the distinct sites, latitudes and longitudes of each.

Distinct values are never collected into sets. Each value becomes one row per county and month,
with a bitmask of the days it occurs on. These rows are shuffled by key and value, so deduplication
is spread across all tasks even if one county has a third of all sites. Only then are the distinct
values of each county month grouped and counted per day. The input is scanned once, and the query
plan is the same at every data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    try_divide,
)

from airshed.functions.counties import MISSING_CODE, county_code
from airshed.functions.geo import POSITION_COLUMNS
from airshed.functions.parsing import parse_float32
from airshed.functions.statistics import null_unless, total
from airshed.operators.grouping import group_by_hash

GROUP_KEYS = ("category", "pcode", "record_date", "stcountyfp")
LABEL_COLUMNS = ("state_code", "county_code", "state_long", "county")
# Required input columns, in addition to the measures.
READING_COLUMNS = (
    "category",
    "parameter_code",
    "date_local",
    "state_code",
    "county_code",
    "state_name",
    "county_name",
    "site_num",
    "latitude",
    "longitude",
)

# Column groups deduplicated separately per county day. Only the first carries the measures.
_DETAIL_COLUMN_GROUPS = (
    ("day",),
    LABEL_COLUMNS,
    ("site_num",),
    ("latitude",),
    ("longitude",),
)
_MERGE_FUNCTIONS = {"total": F.sum, "measured": F.sum, "max": F.max, "rec_count": F.sum}
# Dates remain strings. A date not ending in 01 to 31 is treated as day 0 of its own month.
_DAY_NUMBERS = range(32)

_STRING_COLUMNS_DDL = ", ".join(f"{name} string" for name in GROUP_KEYS + LABEL_COLUMNS)
SITE_DAY_DDL = (
    f"{_STRING_COLUMNS_DDL}, site_num string, latitude float, longitude float,"
    " total double, measured bigint, max float, rec_count bigint"
)
COUNTY_DAY_DDL = (
    f"{_STRING_COLUMNS_DDL}, site_count bigint, latitude float, longitude float,"
    " mean double, max float, rec_count bigint"
)


def aggregate_site_days(readings: DataFrame, mean_col: str, max_col: str) -> DataFrame:
    """Aggregate raw readings to site days.

    Map-side aggregation means only one row in 24 of hourly data is shuffled. Measures and
    coordinates are parsed as 32-bit floats. Keys remain strings, and null is a valid key.
    """
    aggregated_df = (
        _cast_to_float32(readings, mean_col, max_col)
        .groupBy(*READING_COLUMNS)
        .agg(
            F.sum(mean_col).alias("total"),
            count(mean_col).alias("measured"),
            F.max(max_col).alias("max"),
            count("*").alias("rec_count"),
        )
    )
    return _with_site_day_keys(aggregated_df)


def summaries_to_site_days(
    summaries_df: DataFrame, mean_col: str, max_col: str
) -> DataFrame:
    """Convert daily summaries to site days, like `aggregate_site_days` does for raw readings.

    Each summary is already a site day, so no shuffle is needed.
    """
    measures = {
        "total": col(mean_col).cast("double"),
        "measured": isnotnull(mean_col).cast("long"),
        "max": col(max_col),
        "rec_count": lit(1).cast("long"),
    }
    return _with_site_day_keys(
        _cast_to_float32(summaries_df, mean_col, max_col).withColumns(measures)
    )


def to_county_days(site_days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up site days from one or more deliveries by `GROUP_KEYS` and the extra columns `by`.

    `site_count` counts distinct sites, and `latitude` and `longitude` are each the mean of their
    own distinct values. If a county's `LABEL_COLUMNS` have several spellings, the minimum is used.
    """
    keys = [*GROUP_KEYS, *by]
    month_keys = ["month" if key == "record_date" else key for key in keys]
    site_aggs = {"site_count": count("site_num")}
    for name in POSITION_COLUMNS:
        site_aggs |= {f"{name}_total": F.sum(name), f"{name}_count": count(name)}
    # Pre-aggregate values with the same day bitmask before exploding to one row per day.
    partials_df = (
        _get_distinct_part_values(_with_month_and_day(site_days), month_keys)
        .repartition(*month_keys)
        .groupBy(*month_keys, "days", *LABEL_COLUMNS)
        .agg(
            *(agg.alias(name) for name, agg in site_aggs.items()),
            *_build_merge_aggregations(),
        )
        .withColumn("day", explode(lit(list(_DAY_NUMBERS))))
        .filter("bit_get(days, day) = 1")
    )
    detail_aggs = (
        *(F.min(name).alias(name) for name in LABEL_COLUMNS),
        *(total(name).alias(name) for name in site_aggs),
    )
    mean_coordinates = (
        try_divide(f"{name}_total", f"{name}_count").cast("float").alias(name)
        for name in POSITION_COLUMNS
    )
    return (
        group_by_hash(
            partials_df,
            [*month_keys, "day"],
            *detail_aggs,
            *_build_merge_aggregations(),
        )
        .withColumn(
            "record_date", expr("month || if(day = 0, '', lpad(string(day), 2, '0'))")
        )
        .select(
            *keys,
            *LABEL_COLUMNS,
            "site_count",
            *mean_coordinates,
            try_divide("total", "measured").alias("mean"),
            "max",
            "rec_count",
        )
    )


def _with_month_and_day(site_days: DataFrame) -> DataFrame:
    """Split `record_date` into its `day` suffix and the remaining `month` prefix."""
    valid_days_sql = ", ".join(f"'{day:02}'" for day in _DAY_NUMBERS[1:])
    suffix_sql = "right(record_date, 2)"
    return site_days.withColumn(
        "day",
        expr(
            f"if({suffix_sql} in ({valid_days_sql}), try_cast({suffix_sql} as int), 0)"
        ),
    ).withColumn(
        "month",
        expr("if(day = 0, record_date, left(record_date, length(record_date) - 2))"),
    )


def _get_distinct_part_values(
    site_days: DataFrame, month_keys: Sequence[str]
) -> DataFrame:
    """Return one row per distinct value of each of `_DETAIL_COLUMN_GROUPS`, with a `days` bitmask."""
    part_by_detail_col = {
        name: part for part, names in enumerate(_DETAIL_COLUMN_GROUPS) for name in names
    }
    part_by_col = part_by_detail_col | dict.fromkeys(_MERGE_FUNCTIONS, 0)
    return (
        site_days.select(
            *month_keys, *part_by_col, expr("shiftleft(1L, day)").alias("days")
        )
        .withColumn("part", explode(lit(list(range(len(_DETAIL_COLUMN_GROUPS))))))
        .withColumns(
            {
                name: null_unless(name, col("part") == part)
                for name, part in part_by_col.items()
            }
        )
        .groupBy(*month_keys, *part_by_detail_col)
        .agg(bit_or("days").alias("days"), *_build_merge_aggregations())
    )


def _cast_to_float32(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns(
        {name: parse_float32(name, keep_nan=True) for name in columns}
    )


def _with_site_day_keys(df: DataFrame) -> DataFrame:
    column_mapping = {
        "parameter_code": "pcode",
        "date_local": "record_date",
        "state_name": "state_long",
        "county_name": "county",
    }
    keyed_df = df.withColumn("stcountyfp", county_code(missing=MISSING_CODE))
    return _cast_to_float32(keyed_df, *POSITION_COLUMNS).withColumnsRenamed(
        column_mapping
    )


def _build_merge_aggregations() -> list[Column]:
    return [merge_fn(name).alias(name) for name, merge_fn in _MERGE_FUNCTIONS.items()]
