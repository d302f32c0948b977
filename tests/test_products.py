"""Test that analyses return the same results from precomputed products as from raw tables."""

from __future__ import annotations

import pytest

from airshed import jobs
from airshed.sources.tables import MissingTableError
from airshed.threads import run_concurrently
from tests.comparison import assert_matches_reference


@pytest.fixture(scope="module")
def products(spark, odd_tables, tmp_path_factory):
    """Return a source with the three precomputed products but no raw readings or fire reports."""
    products_dir = tmp_path_factory.mktemp("products")
    # The threshold used to write the county-day table must not affect downstream jobs.
    county_days_df = jobs.pm25_county_day(spark, odd_tables, threshold=0)
    run_concurrently(
        spark,
        lambda: county_days_df.write.parquet(str(products_dir / "days")),
        lambda: jobs.fire_cleanse(spark, odd_tables, products_dir),
        lambda: jobs.hourly_revision_upsert(spark, odd_tables, products_dir / "hours"),
    )
    return {
        "pm25_county_day": products_dir / "days",
        "fire_cleansed": products_dir / "fire_cleansed",
        "merged_hourly": products_dir / "hours",
        "county_population": odd_tables / "county_population.parquet",
    }


@pytest.mark.parametrize(
    "name",
    [
        "county_day_exposure",
        "exposed_person_hours",
        "exposure_sensitivity",
        "fire_exposure_ranking",
        "fire_hot_counties",
        "monitor_completeness",
    ],
)
def test_analysis_from_products_matches_reference(spark, products, odd_tables, name):
    assert_matches_reference(jobs.JOBS[name](spark, products), name, odd_tables)


def test_empty_merged_hourly_directory_raises(spark, tmp_path):
    with pytest.raises(MissingTableError, match="delivered_days"):
        jobs.monitor_completeness(spark, {"merged_hourly": tmp_path})
