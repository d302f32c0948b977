"""Test incremental jobs for late and out-of-order data, crash recovery and idempotency."""

from __future__ import annotations

import contextlib
import datetime as dt
import json
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from airshed import jobs
from airshed.plans.monitors import revisions
from airshed.plans.readings import deliveries
from airshed.sources.output import Output
from airshed.sources.schemas import TABLE_SCHEMAS
from airshed.sources.store import Store
from airshed.sources.tables import read_table
from airshed.streaming import arrivals
from tests import made_up, made_up_bucket
from tests.comparison import assert_matches_reference, assert_same_rows, collect_rows
from tests.made_up_rows import sample, summary
from tests.plain_landing import ARCHIVES, EXPANDED


@contextlib.contextmanager
def stopped_at_commit(monkeypatch, *, after: bool):
    """Simulate a crash in the enclosed job just before or just after its next commit."""
    original_commit = Store.commit

    def failing_commit(store, label=None):
        if after:
            original_commit(store, label)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        (InterruptedError, StreamingQueryException)
    ):
        patch.setattr(Store, "commit", failing_commit)
        yield


def read_current_folders(store_path: Path) -> dict[str, dict[str, list[str]]]:
    return json.loads(max(store_path.glob("_current/*.json")).read_text())["tables"]


def test_refresh_overwrites_only_affected_partitions(spark, tmp_path, monkeypatch):
    readings = made_up.country()["daily_readings"]
    row_2020 = next(row for row in readings if row["date_local"] == "2020-01-02")
    late_rows = [
        row_2020 | {"arithmetic_mean": "77", "landed_at": dt.datetime(2021, 1, 1)}
    ]
    tables = tmp_path / "tables"
    output = tmp_path / "out"
    made_up.write_tables(tables, {"daily_readings": readings, "hourly_readings": []})
    jobs.county_day_refresh(spark, tables, output)
    before = read_current_folders(output)["county_days"]

    made_up.write_tables(tables, {"daily_readings": readings + late_rows})
    with stopped_at_commit(monkeypatch, after=False):
        jobs.county_day_refresh(spark, tables, output)
    assert read_current_folders(output)["county_days"] == before

    for _ in range(2):
        refreshed_df = jobs.county_day_refresh(spark, tables, output)
        after = read_current_folders(output)["county_days"]
        overwritten = [
            partition for partition in after if after[partition] != before[partition]
        ]
        assert overwritten == [f"category={row_2020['category']}/year=2020"]
    assert_matches_reference(refreshed_df, "county_day_refresh", tables)


def test_refresh_classifies_changes_with_null_keys_and_duplicates_at_any_cutoff(
    spark, tmp_path
):
    early, late = "2019-03-01", "2020-03-01"
    # Synthetic data: duplicate readings, and readings with null or empty keys.
    null_keys = dict.fromkeys(("parameter_code", "date_local", "county_code"))
    readings = [
        *(
            summary("01001", "2019-02-01", 1, landed_at)
            for landed_at in (early, early, late)
        ),
        summary("01003", "2019-02-01", 1, early),
        summary("01005", "2019-02-01", 1, late),
        *(summary("01001", "2019-02-02", 1, early) for _ in range(2)),
        summary("01001", "2019-02-03", 1, late),
        summary("01001", "", 1, early),
        summary("01001", "2019-02-04", 1, late, category=""),
        *(
            summary("01001", "", 1, landed_at, **null_keys)
            for landed_at in (early, late)
        ),
    ]
    tables = made_up.write_tables(tmp_path / "tables", {"daily_readings": readings})

    def collect_changes(**options) -> list[tuple]:
        changes_df = jobs.county_day_refresh(spark, tables, tmp_path / "out", **options)
        columns = (
            "record_date",
            "stcountyfp",
            "change_kind",
            "previous_rec_count",
            "rec_count",
        )
        return sorted(collect_rows(changes_df.select(*columns)), key=str)

    expected = [
        ("", "01001", "unchanged", 1, 1),
        ("2019-02-01", "01001", "updated", 2, 3),
        ("2019-02-01", "01003", "unchanged", 1, 1),
        ("2019-02-01", "01005", "inserted", 0, 1),
        ("2019-02-02", "01001", "unchanged", 2, 2),
        ("2019-02-03", "01001", "inserted", 0, 1),
        ("2019-02-04", "01001", "inserted", 0, 1),
        (None, "01*", "updated", 1, 2),
    ]
    assert collect_changes() == expected
    all_inserted = [
        (date, county, "inserted", 0, count) for date, county, *_, count in expected
    ]
    assert collect_changes(cutoff=dt.datetime(2019, 1, 1)) == all_inserted


def test_ledger_detects_new_files_regardless_of_landing_time(
    spark, odd_tables, tmp_path
):
    store = Store(spark, tmp_path)
    readings_df = read_table(spark, odd_tables, "hourly_readings")
    is_late = "landed_at > '2019-12-01'"
    late_df = deliveries.register_new_deliveries(store, readings_df.filter(is_late))
    remaining_df = deliveries.register_new_deliveries(store, readings_df)
    assert remaining_df.filter(is_late).isEmpty()
    assert late_df.count() + remaining_df.count() == readings_df.count()
    assert deliveries.register_new_deliveries(store, readings_df) is None


def test_upsert_is_order_independent_and_idempotent(
    spark, odd_tables, tmp_path, monkeypatch
):
    readings_df = read_table(spark, odd_tables, "hourly_readings")
    is_late = "landed_at > '2019-12-01'"
    revisions.merge_hourly_files(
        Store(spark, str(tmp_path)), readings_df.filter(is_late)
    )
    with stopped_at_commit(monkeypatch, after=False):
        revisions.merge_hourly_files(Store(spark, str(tmp_path)), readings_df)
    current_df = jobs.hourly_revision_upsert(spark, odd_tables, tmp_path)
    assert_matches_reference(current_df, "hourly_revision_upsert", odd_tables)

    committed = read_current_folders(tmp_path)
    jobs.hourly_revision_upsert(spark, odd_tables, tmp_path)
    assert read_current_folders(tmp_path) == committed
    quarantined_df = Store(spark, str(tmp_path)).read(revisions.QUARANTINE)
    assert quarantined_df.filter("time_local = '24:00'").count() > 0
    assert quarantined_df.exceptAll(readings_df).isEmpty()


def test_stream_rejects_input_rewritten_with_fewer_rows(spark, tmp_path):
    samples = [sample("01009", "2019-07-10", hour, 50) for hour in (1, 2)]
    made_up.write_tables(tmp_path, {"hourly_readings": samples})
    jobs.stream_pm25_rolling_mean(spark, tmp_path, tmp_path / "out", batches=1)
    made_up.write_tables(tmp_path, {"hourly_readings": samples[:1]})
    with pytest.raises(arrivals.RewrittenInputError):
        jobs.stream_pm25_rolling_mean(spark, tmp_path, tmp_path / "out")


def test_micro_batch_respects_max_bytes(spark, tmp_path, settings):
    for hour in range(4):
        path = tmp_path / f"in/{hour}.parquet"
        made_up.write_rows(
            path, "hourly_readings", [sample("01009", "2019-07-10", hour, 50)]
        )
    settings({arrivals.MAX_BATCH_BYTES_CONF_KEY: int(2.5 * path.stat().st_size)})
    run_output = Output(spark, tmp_path / "out")
    batch_sizes = []
    stream_df = arrivals.read_table_stream(
        run_output, {"hourly_readings": path.parent}, "hourly_readings", batches=1
    )
    arrivals.run_available_now(
        run_output,
        stream_df.writeStream.foreachBatch(
            lambda df, _: batch_sizes.append(df.count())
        ),
    )
    assert batch_sizes == [2, 2]


def test_each_micro_batch_is_logged_exactly_once(
    spark, odd_tables, tmp_path, monkeypatch
):
    for after in (False, True):
        with stopped_at_commit(monkeypatch, after=after):
            jobs.stream_hourly_county_rollup(spark, odd_tables, tmp_path, batches=2)
    jobs.stream_hourly_county_rollup(spark, odd_tables, tmp_path, batches=2)
    batch_log = (
        spark.read.parquet(str(tmp_path / "batch_log")).orderBy("batch").collect()
    )
    assert [entry.batch for entry in batch_log] == [0, 1]
    assert sum(entry.rows_in for entry in batch_log) == len(
        made_up.country()["hourly_readings"]
    )
    assert all(0 < entry.rows_out < entry.rows_in for entry in batch_log)


def test_replayed_fire_batch_is_written_exactly_once(spark, odd_tables, tmp_path):
    source = {table: odd_tables / f"{table}.parquet" for table in TABLE_SCHEMAS}
    source["wildfires"], output = tmp_path / "wildfires", tmp_path / "out"
    fires = made_up.country()["wildfires"]
    made_up.write_rows(tmp_path / "wildfires/0.parquet", "wildfires", fires[:200])
    jobs.stream_fire_cleanse(spark, source, output)
    # Simulate a crash before Spark recorded the batch in the checkpoint's commit log.
    for commit_file in (output / "_checkpoint/commits").iterdir():
        commit_file.unlink()

    made_up.write_rows(tmp_path / "wildfires/1.parquet", "wildfires", fires[200:])
    cleansed_df = jobs.stream_fire_cleanse(spark, source, output)
    assert_matches_reference(cleansed_df, "stream_fire_cleanse", odd_tables)


def test_landed_archives_are_extracted_exactly_once(
    spark, odd_tables, tmp_path, monkeypatch
):
    bucket = tmp_path / "bucket"
    output = tmp_path / "out"
    source = {
        "category_map": odd_tables / "category_map.parquet",
        "stored_objects": bucket,
    }

    def write_archive(name: str, payload: bytes) -> None:
        made_up_bucket.write_files(bucket, {ARCHIVES + name: payload})

    def run_ingest() -> list[tuple]:
        manifest_df = jobs.stream_archive_ingest(
            spark, source, output, target=str(bucket)
        )
        return collect_rows(manifest_df.select("archive_key", "status", "members"))

    write_archive("hourly_WIND_1.zip", made_up_bucket.make_zip(("a.csv", b"first")))
    with stopped_at_commit(monkeypatch, after=False):
        run_ingest()
    write_archive(
        "hourly_WIND_2.zip",
        made_up_bucket.make_zip(("a.csv", b"second"), ("b.csv", b"")),
    )
    write_archive("hourly_WIND_3.zip", made_up_bucket.ERROR_PAGE)
    write_archive("hourly_WIND_4.zip", b"")
    write_archive("_hidden.zip", made_up_bucket.make_zip())
    expected = [
        (f"{ARCHIVES}_hidden.zip", "unrouted", None),
        (f"{ARCHIVES}hourly_WIND_4.zip", "rejected", None),
        (f"{ARCHIVES}hourly_WIND_1.zip", "expanded", 1),
        (f"{ARCHIVES}hourly_WIND_2.zip", "expanded", 2),
        (f"{ARCHIVES}hourly_WIND_3.zip", "rejected", None),
    ]
    assert_same_rows(run_ingest(), expected)
    members = (bucket / EXPANDED / "wind_hourly_summary").iterdir()
    assert {path.name: path.read_bytes() for path in members} == {
        "a.csv": b"first",
        "b.csv": b"",
    }

    manifest_paths = sorted(output.glob("manifest/*"))
    assert_same_rows(run_ingest(), expected)
    assert sorted(output.glob("manifest/*")) == manifest_paths
