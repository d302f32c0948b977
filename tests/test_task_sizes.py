"""Test that task counts scale with input size and that shuffle volume stays low."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, input_file_name, lit

from airshed import jobs, sizing
from airshed.operators import rollup
from airshed.sources.schemas import READING_HEADERS, TABLE_SCHEMAS, table_ddl
from airshed.sources.store import Store
from airshed.sources.tables import create_local_df
from tests.comparison import get_physical_plan

SITES, DAYS = 120, 28
# Synthetic data: every site in a single county reports daily for one month.
READING_EXPRS = {
    "state_code": "'01'",
    "county_code": "'001'",
    "site_num": f"id div {DAYS}",
    "parameter_code": "88101",
    "latitude": f"40 + (id div {DAYS}) / 128",
    "longitude": f"-110 - (id div {DAYS}) / 128",
    "date_local": f"date'2019-02-01' + int(id % {DAYS})",
    "time_local": "'05:00'",
    "category": "'pm25'",
    "landed_at": "'2019-03-01'",
    # Incompressible padding, so that a small number of rows takes up 12 MB.
    "remark": "array_join(transform(sequence(1, 56), n -> sha2(id || ' ' || n, 256)), '')",
}


@pytest.fixture(scope="module")
def one_county(spark, tmp_path_factory) -> dict:
    base_dir = tmp_path_factory.mktemp("county")
    table_paths = {
        name: base_dir / name for name in ("daily_readings", "hourly_readings")
    }
    for table, path in table_paths.items():
        select_exprs = (
            f"cast({READING_EXPRS.get(c, 1)} as {dtype}) {c}"
            for c, dtype in TABLE_SCHEMAS[table].items()
        )
        spark.range(SITES * DAYS, numPartitions=24).selectExpr(
            *select_exprs
        ).write.save(str(path))
    return table_paths | {
        "zip_counties": create_local_df(spark, [("01001",)], "stcountyfp string")
    }


@pytest.fixture(autouse=True)
def no_task_for_idle_cores(settings):
    """Make the task count depend on input size rather than core count, as on a busy cluster."""
    settings({"spark.sql.files.minPartitionNum": 1})


def test_small_task_session_inherits_caller_conf_without_mutating_it(spark, settings):
    caller_conf = {
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    settings(caller_conf | {"spark.sql.session.timeZone": "Asia/Tokyo"})
    original_conf = spark.conf.getAll
    small_conf, large_conf = (
        sizing.get_small_task_session(spark, size).conf for size in (10, 10**9)
    )
    assert (
        spark.conf.getAll == original_conf
        and SparkSession.active().conf.getAll == original_conf
    )
    assert [small_conf.get(key) for key in caller_conf] == ["1024", "-1"]
    assert small_conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert [
        conf.get("spark.sql.shuffle.partitions") for conf in (small_conf, large_conf)
    ] == ["4", "1024"]


def test_validation_bounds_rows_sorted_per_task(spark, one_county, tmp_path):
    verdict_counts = jobs.readings_validate_load(spark, one_county, tmp_path).collect()
    assert [(row.verdict, row.row_count) for row in verdict_counts] == [
        ("ok", SITES * DAYS)
    ] * 2
    for table in ("daily_readings", "hourly_readings"):
        rows_per_file_df = (
            spark.read.parquet(str(tmp_path / table)).groupBy(input_file_name()).count()
        )
        assert rows_per_file_df.agg(F.max("count")).first()[0] <= SITES * DAYS / 6


@pytest.fixture
def many_years(spark, empty_tables) -> dict:
    """Return a source whose bucket has one synthetic reading a year for 30 years in two categories."""
    columns = [
        name for name in TABLE_SCHEMAS["daily_readings"] if name in READING_HEADERS
    ]
    constant_fields = {
        "state_code": "01",
        "county_code": "001",
        "parameter_code": "88101",
    }
    rows = [
        READING_HEADERS,
        *(constant_fields | {"date_local": f"{y}-07-04"} for y in range(1990, 2020)),
    ]
    csv_bytes = "\n".join(
        ",".join(row.get(name, "1") for name in columns) for row in rows
    ).encode()
    files = [
        {
            "object_key": f"input/AQ_DATA_UNZIP/{name}_daily_summary/all.csv",
            "payload": csv_bytes,
        }
        for name in ("pm25_frm", "pm25_nonfrm")
    ]
    metadata_cols = {
        "size_bytes": lit(len(csv_bytes)),
        "modified_at": lit("2020-01-01"),
    }
    objects_df = spark.createDataFrame(files, table_ddl("stored_objects")).withColumns(
        metadata_cols
    )
    return {name: empty_tables / f"{name}.parquet" for name in TABLE_SCHEMAS} | {
        "stored_objects": objects_df
    }


@pytest.fixture
def rollup_tasks(monkeypatch) -> list[int]:
    """Record the partition count of the site-day input to each rollup."""
    partition_counts = []
    original_to_county_days = rollup.to_county_days

    def spy_to_county_days(site_days_df: DataFrame, *group_cols) -> DataFrame:
        partition_counts.append(site_days_df.rdd.getNumPartitions())
        return original_to_county_days(site_days_df, *group_cols)

    monkeypatch.setattr(rollup, "to_county_days", spy_to_county_days)
    return partition_counts


def test_county_day_pipeline_distributes_site_days_across_tasks(
    spark, many_years, rollup_tasks
):
    county_days = jobs.catalog_to_county_day(spark, many_years).collect()
    assert [row.rec_count for row in county_days] == [1] * 60
    assert min(rollup_tasks) >= 4


def test_exposure_pipeline_distributes_site_days_across_tasks(
    spark, many_years, rollup_tasks
):
    national_rows = (
        jobs.catalog_to_exposure(spark, many_years)
        .filter("level = 'national'")
        .collect()
    )
    assert [row.measured_days for row in national_rows] == [1] * 30
    assert min(rollup_tasks) >= 4


def count_max_stage_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the highest task count of any of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in job_infos for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def test_upsert_distributes_samples_across_tasks(spark, one_county):
    def run_upsert() -> None:
        assert jobs.hourly_revision_upsert(spark, one_county).count() == SITES * DAYS

    assert count_max_stage_tasks(spark, run_upsert) >= 6


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total shuffle records written for `df`, which must already have been collected."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))

    return sum(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def test_rollup_shuffles_per_site_month_not_per_site_day(spark, one_county):
    readings_df = spark.read.parquet(str(one_county["daily_readings"]))
    site_days_df = rollup.summaries_to_site_days(
        readings_df, "arithmetic_mean", "first_max_value"
    )
    county_days_df = rollup.to_county_days(site_days_df)
    actual = [(row.site_count, row.latitude) for row in county_days_df.collect()]
    assert actual == [(SITES, 40 + (SITES - 1) / 256)] * DAYS
    assert 0 < count_shuffled_rows(county_days_df) < SITES * DAYS / 2


def test_refresh_groups_distinct_date_strings_separately(spark, one_county):
    # Synthetic data: valid dates, plus malformed ones that share a prefix or suffix.
    dates = [
        None,
        "",
        "1",
        "01",
        "é31",
        "2019-02-",
        "2019-02-1",
        "2019-02- 1",
        "7/4/2019",
    ]
    dates += [f"2019-02-{day:02}" for day in (0, 1, 31, 32)]
    site_days = [
        (date, str(site)) for n, date in enumerate(dates, 1) for site in range(n)
    ]
    keys_df = create_local_df(
        spark, site_days * 2, "date_local string, site_num string"
    )
    template_df = spark.read.parquet(str(one_county["daily_readings"]))
    template_df = template_df.filter(
        "site_num = '0' and date_local = '2019-02-01'"
    ).drop(*keys_df.columns)
    rows = jobs.county_day_refresh(
        spark, {"daily_readings": keys_df.crossJoin(template_df)}
    ).collect()
    actual = sorted((row.site_count, row.rec_count, row.record_date) for row in rows)
    assert actual == [(n, 2 * n, date) for n, date in enumerate(dates, 1)]


def test_refresh_shuffles_only_days_with_late_arriving_data(
    spark, one_county, monkeypatch
):
    readings_df = spark.read.parquet(str(one_county["daily_readings"]))
    on_time_df = readings_df.withColumn("county_code", col("site_num"))
    late_df = on_time_df.filter("site_num = '0' and date_local = '2019-02-01'")
    late_df = late_df.withColumn("landed_at", expr("timestamp_ntz'2020-01-01'"))
    written_dfs, original_replace = [], Store.replace

    def spy_replace(store, table, rows, **options) -> None:
        written_dfs.append(rows)
        original_replace(store, table, rows, **options)

    monkeypatch.setattr(Store, "replace", spy_replace)
    refreshed_df = jobs.county_day_refresh(
        spark, {"daily_readings": on_time_df.union(late_df)}
    )
    for df in (written_dfs[-1], refreshed_df):
        assert len(df.collect()) == SITES * DAYS
        assert 0 < count_shuffled_rows(df) < SITES * DAYS / 4


def test_collocated_precision_uses_one_shuffle_and_many_tasks(spark, one_county):
    precision_df = jobs.collocated_monitor_precision(spark, one_county)
    _, pre_shuffle_plan = get_physical_plan(precision_df).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert count_max_stage_tasks(spark, precision_df.collect) >= 12


@pytest.mark.parametrize("job", [jobs.daily_county_rollup, jobs.hourly_county_rollup])
def test_rollup_distributes_readings_across_tasks(spark, one_county, job):
    def run_rollup() -> None:
        assert [row.site_count for row in job(spark, one_county).collect()] == [
            SITES
        ] * DAYS

    assert count_max_stage_tasks(spark, run_rollup) >= 6


def test_rollup_by_sample_kind_shuffles_fewer_rows_than_it_reads(spark, one_county):
    county_days_df = jobs.daily_rollup_by_sample_kind(spark, one_county)
    assert [row.rec_count for row in county_days_df.collect()] == [SITES] * DAYS
    assert 0 < count_shuffled_rows(county_days_df) < SITES * DAYS / 2
