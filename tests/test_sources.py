"""Test table readers, output writers and the store used by incremental jobs."""

from __future__ import annotations

import csv
import gzip
import os
import shutil
import time
import types
from pathlib import Path

import pytest

from airshed import jobs
from airshed.sources import cells, scratch
from airshed.sources.output import Output
from airshed.sources.schemas import TABLE_SCHEMAS
from airshed.sources.store import Store, StoredTable
from airshed.sources.tables import MissingColumnsError, MissingTableError, read_table
from tests import made_up, made_up_bucket
from tests.comparison import assert_matches_reference, create_df, collect_rows

NUMBERS_TABLE = StoredTable("numbers", "value int, part string", ("part",))


def write_csv(path: Path, headers: dict[str, str], rows: list[dict]) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [headers.values(), *(map(row.get, headers) for row in rows)]
        )
    return path


def replace_empty_with_null(rows: list[dict]) -> list[dict]:
    """Replace empty strings with None, since CSV cannot distinguish them from nulls."""
    return [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]


def test_fire_cleanse_reads_csv_and_logs_counts(spark, tmp_path):
    dataset = made_up.country()
    tables = {
        name: replace_empty_with_null(dataset[name])
        for name in ("wildfires", "zip_counties")
    }
    made_up.write_tables(tmp_path, {**tables, "county_shapes": made_up.county_shapes()})
    source = {"county_shapes": tmp_path / "county_shapes.parquet"}
    for name, rows in tables.items():
        headers = {
            column: column.upper()
            for column in TABLE_SCHEMAS[name]
            if column != "reported_at"
        }
        source[name] = write_csv(tmp_path / f"{name}.csv", headers, rows)
    output_dir = tmp_path / "out"
    assert_matches_reference(
        jobs.fire_cleanse(spark, source, output_dir), "fire_cleanse", tmp_path
    )

    (metrics,) = spark.read.parquet(str(output_dir / "cleanse_log")).collect()
    assert metrics.with_county + metrics.missing_county == metrics.large_fires
    assert 0 < metrics.geocode_errors < metrics.fetched <= metrics.missing_county
    assert metrics.seconds > 0
    with pytest.raises(FileExistsError):
        jobs.fire_cleanse(spark, source, output_dir)


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    content = made_up_bucket.make_daily_csv(1, 2)
    files = {
        "co/a.csv": content,
        "co/_swapped.csv": content.replace(
            b"Latitude,Longitude", b"Longitude,Latitude"
        ),
        "co/empty.csv": b"",
        "no/exported.csv": b"Extra,latitude,category\nx,5.5,lead\n",
        "no/packed.csv.gz": gzip.compress(content),
        "other/lacking.csv": b"Longitude\n1\n",
    }
    made_up_bucket.write_files(tmp_path, files)

    def read_glob(pattern: str) -> list[tuple]:
        source = {"daily_readings": f"{tmp_path}/{pattern}"}
        columns = ("category", "latitude")
        return sorted(
            collect_rows(read_table(spark, source, "daily_readings", *columns))
        )

    assert read_glob("{co,n[a-z]}/*.csv") == [
        ("co", "0.1"),
        ("co", "0.3"),
        ("lead", "5.5"),
    ]
    assert read_glob("??/*.csv.gz") == [("no", "0.3")]
    with pytest.raises(
        MissingColumnsError, match="lacking.csv lacks the required columns: Latitude"
    ):
        read_glob("*/*.csv")
    with pytest.raises(MissingTableError, match="no file matches"):
        read_glob("*.csv")


def test_catalog_uses_first_column_as_file_name(spark, tmp_path):
    (tmp_path / "list.csv").write_text("Name,Rows\na.zip,3\n")
    source = {"file_catalog": tmp_path / "list.csv"}
    assert collect_rows(read_table(spark, source, "file_catalog", "file_name")) == [
        ("a.zip",)
    ]


def test_errors_name_missing_columns_and_tables(spark, odd_tables):
    readings_df = read_table(spark, odd_tables, "daily_readings").drop(
        "site_num", "latitude"
    )
    with pytest.raises(MissingColumnsError, match="site_num, latitude"):
        jobs.daily_county_rollup(spark, {"daily_readings": readings_df})
    with pytest.raises(MissingTableError, match="wildfires"):
        jobs.fire_typed_load(spark, {})


def test_rollup_partitions_by_category_and_never_overwrites(
    spark, odd_tables, tmp_path
):
    jobs.daily_county_rollup(spark, odd_tables, tmp_path)
    readings = made_up.country()["daily_readings"]
    categories = {row["category"] for row in readings}
    assert len(list((tmp_path / "county_days").glob("category=*"))) == len(categories)
    audit_rows = spark.read.parquet(str(tmp_path / "rollup_audit")).collect()
    assert {row.category for row in audit_rows} == categories
    assert sum(row.rows_in for row in audit_rows) == len(readings)
    with pytest.raises(FileExistsError):
        jobs.daily_county_rollup(spark, odd_tables, tmp_path)


def test_validation_splits_rows_into_valid_and_quarantined(spark, odd_tables, tmp_path):
    jobs.readings_validate_load(spark, odd_tables, tmp_path)
    raw_df = read_table(spark, odd_tables, "hourly_readings")
    valid_df = spark.read.parquet(str(tmp_path / "hourly_readings"))
    quarantined_df = spark.read.parquet(str(tmp_path / "hourly_quarantine"))
    assert valid_df.count() + quarantined_df.count() == raw_df.count()
    assert quarantined_df.drop("verdict").exceptAll(raw_df).isEmpty()
    expected_dtypes = {
        ("sample_measurement", "double"),
        ("sample_time", "timestamp_ntz"),
        ("year", "int"),
    }
    assert expected_dtypes < set(valid_df.dtypes)
    assert valid_df.filter(
        "sample_measurement is null or sample_time is null"
    ).isEmpty()


def test_repair_idempotently_splits_rows_into_recovered_and_quarantined(
    spark, odd_tables, tmp_path
):
    for _ in range(2):
        verdicts_df = jobs.quarantine_repair(spark, odd_tables, tmp_path).filter(
            "cadence = 'daily'"
        )
    recovered_df = spark.read.parquet(str(tmp_path / "daily_recovered"))
    quarantined_df = spark.read.parquet(str(tmp_path / "daily_quarantine"))
    assert (
        recovered_df.filter("mended").count()
        == verdicts_df.filter("verdict = 'ok'").count()
        > 0
    )
    assert recovered_df.count() + quarantined_df.count() == verdicts_df.count()
    raw_df = read_table(spark, odd_tables, "daily_readings")
    assert quarantined_df.drop("verdict").exceptAll(raw_df).isEmpty()


def test_each_run_appends_to_audit_log(spark, tmp_path):
    for row_count in (1, 2):
        Output(spark, tmp_path).audit(
            "log", create_df(spark, [(row_count,)], "rows int")
        )
    log_df = spark.read.parquet(str(tmp_path / "log"))
    assert sorted(collect_rows(log_df.select("rows"))) == [(1,), (2,)]
    assert {"run_at", "seconds"} < set(log_df.columns)


def test_store_commits_are_atomic(spark, tmp_path):
    def make_numbers_df(*rows):
        return create_df(spark, rows, NUMBERS_TABLE.schema)

    def read_committed_rows():
        return sorted(collect_rows(Store(spark, str(tmp_path)).read(NUMBERS_TABLE)))

    store = Store(spark, str(tmp_path))
    store.append(NUMBERS_TABLE, make_numbers_df((1, "a"), (2, "b/*"), (3, None)))
    assert read_committed_rows() == []
    store.commit()

    stale_writer = Store(spark, str(tmp_path))
    concurrent_writer = Store(spark, str(tmp_path))
    stale_writer.replace(NUMBERS_TABLE, make_numbers_df((9, "a")))
    concurrent_writer.replace(NUMBERS_TABLE, make_numbers_df((4, "a")))
    assert read_committed_rows() == [(1, "a"), (2, "b/*"), (3, None)]
    concurrent_writer.commit()
    with pytest.raises(FileExistsError):
        stale_writer.commit()
    assert read_committed_rows() == [(2, "b/*"), (3, None), (4, "a")]


def test_appends_are_compacted_and_unused_folders_are_safe_to_delete(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("airshed.sources.store.MAX_WRITES_PER_PARTITION", 2)
    rows = [(1, "a"), (2, "b"), (3, "a"), (4, "a")]
    store = Store(spark, str(tmp_path))
    for batch in (rows[:2], rows[2:3], rows[3:]):
        appended_df, _ = store.append(
            NUMBERS_TABLE, create_df(spark, batch, NUMBERS_TABLE.schema)
        )
        assert sorted(collect_rows(appended_df)) == batch
        store.commit()
    store.append(NUMBERS_TABLE, create_df(spark, [(5, "b")], NUMBERS_TABLE.schema))

    reader = Store(spark, str(tmp_path))
    assert len(reader.table("numbers").inputFiles()) == 2
    assert len(reader.unused_folders()) == 3
    for folder in reader.unused_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert sorted(collect_rows(reader.table("numbers"))) == rows
    store.commit()
    assert sorted(collect_rows(store.read(NUMBERS_TABLE))) == [*rows, (5, "b")]
    with pytest.raises(MissingTableError, match="numbers"):
        reader.table("letters")


def test_adjacent_month_partitions_cross_year_boundary_within_bucket():
    def make_partition_paths(*months: int) -> set[str]:
        return {f"month={month}/bucket=3" for month in months}

    assert cells.expand_to_adjacent_months(
        make_partition_paths(202001), before=1
    ) == make_partition_paths(201912, 202001)
    assert cells.expand_to_adjacent_months(
        make_partition_paths(201912), after=2
    ) == make_partition_paths(201912, 202001, 202002)


def test_materialize_writes_to_checkpoint_dir(spark):
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_checkpoint_dir_is_required_on_cluster():
    fake_context = types.SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_session = types.SimpleNamespace(conf={}, sparkContext=fake_context)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.new_scratch_path(fake_session, "numbers")
