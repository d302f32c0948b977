"""Test the physical plan properties that jobs need to scale to large inputs."""

from __future__ import annotations

import re

import pytest

from airshed import jobs
from tests.comparison import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(settings):
    truncation_keys = (
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    )
    settings(dict.fromkeys(truncation_keys, 10_000))


@pytest.mark.parametrize(
    "job",
    [
        jobs.category_parameter_profile,
        jobs.exposure_downwind,
        jobs.exposure_sensitivity,
        jobs.fire_county_resolve,
        jobs.fire_duplicate_reports,
        jobs.landing_reconcile,
        jobs.monitor_outages,
        jobs.pm25_county_interpolation,
    ],
)
def test_plan_avoids_non_equi_joins_python_udfs_and_single_partition(
    spark, sample_tables, job
):
    plan = get_physical_plan(job(spark, sample_tables))
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas|SinglePartition", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_tables):
    plan = get_physical_plan(jobs.pm25_county_day(spark, sample_tables))
    assert "In(parameter_code, [88101,88502])" in plan
    assert "remark" not in plan and "latitude" not in plan
    assert "payload" not in get_physical_plan(
        jobs.landing_reconcile(spark, sample_tables)
    )


def test_expensive_expressions_are_evaluated_once(spark, sample_tables):
    plan = get_physical_plan(jobs.smoke_episodes(spark, sample_tables))
    assert plan.count("RLIKE(date_local") == 1
    assert plan.count("filter(cell_shapes") == 1


def test_rollup_scans_once_and_pre_aggregates_before_shuffling_by_site(
    spark, sample_tables
):
    plan = get_physical_plan(jobs.daily_rollup_by_sample_kind(spark, sample_tables))
    assert plan.count("FileScan") == 1 and "collect_set" not in plan
    _, _, first_shuffle = plan.split("Exchange")
    assert (
        "site_num" in first_shuffle.splitlines()[0] and "partial_sum" in first_shuffle
    )


def test_reverse_geocode_broadcasts_shapes_without_shuffling_fires(
    spark, sample_tables
):
    plan = get_physical_plan(jobs.fire_reverse_geocode(spark, sample_tables))
    fires_plan, _, shapes_plan = plan.partition("BroadcastExchange")
    assert (
        "fod_id" in fires_plan
        and "Exchange" not in fires_plan
        and "rings" in shapes_plan
    )
