"""An incrementally maintained county-day table that supports late-arriving readings.

County-day aggregates cannot be updated directly, because distinct site counts are not additive.
The store therefore also keeps site days, from which the affected county days are recomputed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import year
from pyspark.sql.types import StructType

from airshed.functions.parsing import parse_iso_date
from airshed.operators import rollup
from airshed.operators.joins import broadcast_if_small, join_null_safe, filter_by_keys
from airshed.operators.rollup import GROUP_KEYS
from airshed.sources.cells import define_month_bucket_table, with_month_bucket
from airshed.sources.scratch import materialize
from airshed.sources.store import Store, StoredTable

# Cardinality is bounded by the number of dates and parameters, however many sites and counties report.
PARAMETER_DAY_KEY = ("category", "pcode", "record_date")


@dataclass(frozen=True)
class CountyDayTables:
    """The site-day and county-day tables, and the function that adds their partition columns.

    Set `narrow_by_day` when partitions span many more days than a delivery does. Existing rows
    are then shuffled only if their `PARAMETER_DAY_KEY` matches a new site day.
    """

    site_days: StoredTable
    county_days: StoredTable
    with_partition: Callable[[DataFrame, Store], DataFrame]
    narrow_by_day: bool = False

    def read(self, store: Store) -> DataFrame:
        """Read the current county-day table."""
        return store.read(self.county_days).to(
            StructType.fromDDL(rollup.COUNTY_DAY_DDL)
        )

    def add(
        self, store: Store, site_days: DataFrame, *, regroup: bool = True
    ) -> DataFrame:
        """Append site days and upsert their county days. Returns the appended rows as stored.

        Only partitions with new site days are read and overwritten, and within them only the
        affected county days are recomputed.
        """
        snapshot = store.snapshot()
        partitioned = self.with_partition(site_days, store)
        appended, affected_partitions = store.append(
            self.site_days, partitioned, regroup=regroup
        )
        changed_keys = self.with_partition(
            appended.select(*GROUP_KEYS).distinct(), store
        )
        existing = snapshot.read(self.site_days, affected_partitions)
        overlap = (
            _find_overlapping_days(existing, appended) if self.narrow_by_day else None
        )
        matched = join_null_safe(
            filter_by_keys(existing, overlap),
            filter_by_keys(changed_keys, overlap),
            GROUP_KEYS,
            "semi",
        )
        updated = self.with_partition(
            rollup.to_county_days(matched.unionByName(appended)), store
        )
        store.upsert(
            self.county_days, updated, changed_keys, GROUP_KEYS, overlap=overlap
        )
        return appended


def _find_overlapping_days(existing: DataFrame, appended: DataFrame) -> DataFrame:
    existing_keys, new_keys = (
        df.select(*PARAMETER_DAY_KEY).distinct() for df in (existing, appended)
    )
    # Malformed dates have unbounded cardinality, so materialize and check the size before broadcasting.
    return broadcast_if_small(
        materialize(existing_keys.intersect(new_keys), "shared_days")
    )


def _with_year(days: DataFrame, _: Store) -> DataFrame:
    return days.withColumn("year", year(parse_iso_date("record_date")))


def _with_month_bucket(days: DataFrame, store: Store) -> DataFrame:
    with_date = days.withColumn("date", parse_iso_date("record_date"))
    return with_month_bucket(with_date, store, "date", ["pcode", "stcountyfp"]).drop(
        "date"
    )


# For infrequent deliveries whose arrival time is retained.
TABLES_BY_CATEGORY_AND_YEAR = CountyDayTables(
    StoredTable(
        "site_days",
        f"{rollup.SITE_DAY_DDL}, landed_at timestamp_ntz, year int",
        ("year",),
    ),
    StoredTable(
        "county_days", f"{rollup.COUNTY_DAY_DDL}, year int", ("category", "year")
    ),
    _with_year,
    narrow_by_day=True,
)
# For frequent, small updates.
TABLES_BY_MONTH_BUCKET = CountyDayTables(
    define_month_bucket_table("site_days", rollup.SITE_DAY_DDL),
    define_month_bucket_table("county_days", rollup.COUNTY_DAY_DDL),
    _with_month_bucket,
)
