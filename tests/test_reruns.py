"""Test reruns on a changed bucket: polling, category rebuilds, corrections and the full pipeline."""

from __future__ import annotations

import contextlib
import datetime as dt
import os

import pytest

from airshed import jobs
from airshed.plans.exposure import chain
from airshed.plans.landing import corrections, sync
from airshed.sources.objects import execute_writes
from airshed.sources.schemas import TABLE_SCHEMAS
from tests import made_up
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up_bucket import make_daily_csv, make_hourly_csv, write_files, make_zip
from tests.made_up_rows import make_fire
from tests.plain_landing import ARCHIVES, EXPANDED
from tests.test_landing import snapshot_files, read_log_rows

DUST = "pm25_frm_daily_summary"
WIND = "wind_hourly_summary"
LEAD = "lead_hourly_summary"


@contextlib.contextmanager
def stopped_at(monkeypatch, module, function: str, after=lambda *_: None):
    def interrupt(*args):
        after(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, function, interrupt)
        yield


def get_table_paths(folder, **tables) -> dict:
    made_up.write_tables(folder, dict.fromkeys(TABLE_SCHEMAS, ()) | tables)
    return {
        name: folder / f"{name}.parquet"
        for name in TABLE_SCHEMAS
        if name != "category_map"
    }


def stored(key: str, content: bytes, day: int = 1) -> dict:
    modified_at = dt.datetime(2020, 1, day)
    return {
        "object_key": key,
        "size_bytes": len(content),
        "modified_at": modified_at,
        "payload": content,
    }


def make_http_response(file_name: str, content: bytes) -> dict:
    return {"file_name": file_name, "http_status": 200, "payload": content}


def test_poll_detects_changes_and_logs_each_file_once_after_interruption(
    spark, tmp_path, monkeypatch
):
    file_names = ["a.zip", ' b,"2".zip', "c.zip"]
    output_dir = tmp_path / "out"
    source = get_table_paths(
        tmp_path,
        stored_objects=[stored(f"{ARCHIVES}old.zip", b"old")],
        published_files=[
            make_http_response(name, name.encode()) for name in file_names
        ],
    ) | {"file_catalog": tmp_path / "list.csv"}
    initial_catalog = (
        'Any,Header\nold.zip,2020-01-01\na.zip,2020-01-01\n" b,""2"".zip",soon\n,\n'
    )
    source["file_catalog"].write_text(initial_catalog)
    original_fetch = sync.fetch_files

    def fetch_one_file(requested_df, *args):
        execute_writes(
            original_fetch(requested_df.filter("file_name = 'a.zip'"), *args)
        )

    with stopped_at(monkeypatch, sync, "fetch_files", fetch_one_file):
        jobs.catalog_poll(spark, source, output_dir)
    assert {
        row.change_kind
        for row in jobs.catalog_poll(spark, source, output_dir).collect()
    } == {"new"}

    source["file_catalog"].write_text(
        f"{initial_catalog}a.zip,2020-02-02\nc.zip,2020-02-02\ngone.zip,\n"
    )
    january = dt.date(2020, 1, 1)
    february = dt.date(2020, 2, 2)
    assert sorted(collect_rows(jobs.catalog_poll(spark, source, output_dir))) == [
        (' b,"2".zip', None, None, "unchanged", "stored", 1),
        ("a.zip", january, february, "republished", "stored", 1),
        ("c.zip", None, february, "new", "stored", 2),
        ("gone.zip", None, None, "new", "no_reply", None),
        ("old.zip", january, january, "unchanged", "existed", None),
    ]
    log_df = spark.read.parquet(str(output_dir / "sync_log")).filter(
        "outcome = 'stored'"
    )
    assert_same_rows(
        collect_rows(log_df.select("file_name", "size_bytes")),
        [(n, len(n)) for n in file_names],
    )
    assert all(
        (output_dir / "bucket" / ARCHIVES / name).read_text() == name
        for name in file_names
    )


def test_rerun_rebuilds_only_changed_or_requested_categories(spark, tmp_path):
    bucket_dir = tmp_path / "bucket"
    output_dir = tmp_path / "out"

    def rerun(files: dict[str, bytes], *categories: str) -> list[tuple]:
        write_files(
            bucket_dir, {EXPANDED + key: content for key, content in files.items()}
        )
        report_df = jobs.category_rerun(
            spark, {"stored_objects": bucket_dir}, output_dir, categories=categories
        )
        return sorted(collect_rows(report_df))

    initial_files = {
        f"{DUST}/a.csv": make_daily_csv(1, 5, 6),
        f"{WIND}/a.csv": make_hourly_csv(1, 1, 2, 3),
    }
    assert rerun(
        initial_files | {"annual/a.csv": make_daily_csv(1, 5), "daily.txt": b""}
    ) == [
        (DUST, "created", 1, 0, 2, 0, 1),
        (WIND, "created", 1, 0, 3, 0, 1),
    ]
    wind_snapshot = snapshot_files(output_dir / f"county_days/category={WIND}")
    new_files = {
        f"{DUST}/_b.csv": make_daily_csv(2, 7),
        f"{DUST}/c.csv": b"",
        f"{WIND}/x.txt": b"",
        f"{LEAD}/": b"",
    }
    assert rerun(new_files) == [
        (LEAD, "created", 0, 0, 0, 0, 0),
        (DUST, "rebuilt", 3, 1, 3, 1, 2),
        (WIND, "kept", 1, 0, 3, 1, 1),
    ]
    assert snapshot_files(output_dir / f"county_days/category={WIND}") == wind_snapshot
    assert rerun({}, WIND) == [(WIND, "rebuilt", 1, 0, 3, 1, 1)]
    for category, row_count in {DUST: 2, WIND: 1, LEAD: 0}.items():
        assert (
            spark.read.parquet(
                str(output_dir / f"county_days/category={category}")
            ).count()
            == row_count
        )
    assert (
        len(read_log_rows(spark, output_dir / "category_log", "category", "seconds"))
        == 5
    )


@pytest.mark.parametrize("real_files", [False, True])
def test_corrections_update_files_and_datasets_after_interruption(
    spark, tmp_path, monkeypatch, real_files
):
    old_csv = make_daily_csv(1, 10)
    new_csv = make_daily_csv(1, 20, 40)
    withdrawn_csv = make_daily_csv(2, 7)
    wind_csv = make_hourly_csv(1, 3)
    objects = [
        stored(f"{ARCHIVES}daily_88101_z.zip", make_zip(("a.csv", old_csv))),
        stored(
            f"{ARCHIVES}daily_88101_a.zip",
            make_zip(("a.csv", new_csv), ("unexpanded.csv", old_csv)),
            2,
        ),
        stored(
            f"{ARCHIVES}daily_88101_x.zip",
            make_zip(("a.csv", withdrawn_csv), ("b.csv", withdrawn_csv)),
            3,
        ),
        stored(f"{ARCHIVES}hourly_WIND.zip", make_zip(("w.csv", wind_csv))),
        stored(f"{EXPANDED}{DUST}/a.csv", old_csv),
        stored(f"{EXPANDED}{DUST}/b.csv", withdrawn_csv),
        stored(f"{EXPANDED}{DUST}/own.csv", make_daily_csv(3, 1)),
        stored(f"{EXPANDED}{WIND}/w.csv", wind_csv),
    ]
    catalog_rows = [
        {"file_name": name}
        for name in ("daily_88101_z.zip", " daily_88101_a.zip", "hourly_WIND.zip")
    ]
    source = get_table_paths(
        tmp_path, stored_objects=objects, file_catalog=catalog_rows
    )
    output_dir = tmp_path / "out"
    if real_files:
        source["stored_objects"] = output_dir / "bucket"
        for row in objects:
            write_files(output_dir / "bucket", {row["object_key"]: row["payload"]})
            os.utime(
                output_dir / "bucket" / row["object_key"],
                (row["modified_at"].timestamp(),) * 2,
            )

    def apply_corrections() -> list[tuple]:
        result_df = jobs.archive_corrections_apply(spark, source, output_dir)
        return sorted(collect_rows(result_df.drop("category", "pcode", "stcountyfp")))

    with stopped_at(monkeypatch, corrections, "unpack_members"):
        apply_corrections()
    wind_snapshot = snapshot_files(output_dir / f"county_days/category={WIND}")
    assert apply_corrections() == [
        ("2019-09-01", 1, 10.0, 2, 2, 30.0, 80.0),
        ("2019-09-02", 1, 7.0, 0, 0, None, None),
        ("2019-09-03", 1, 1.0, 1, 1, 1.0, 2.0),
        ("2020-01-01", 1, 3.0, 1, 1, 3.0, 3.0),
    ]
    assert snapshot_files(output_dir / f"county_days/category={WIND}") == wind_snapshot
    assert (output_dir / "bucket" / EXPANDED / DUST / "a.csv").read_bytes() == new_csv
    assert {
        data for data, _ in snapshot_files(output_dir / "bucket/set_aside").values()
    } == {old_csv, withdrawn_csv}
    assert read_log_rows(
        spark, output_dir / "correction_log", "archive_key", "reason"
    ) == {
        (f"{ARCHIVES}daily_88101_a.zip", "reissued"),
        (f"{ARCHIVES}daily_88101_x.zip", "withdrawn"),
    }

    snapshots = snapshot_files(output_dir / "bucket"), snapshot_files(
        output_dir / "county_days"
    )
    assert all(row[1:3] == (row[3], row[5]) for row in apply_corrections())
    assert (
        snapshot_files(output_dir / "bucket"),
        snapshot_files(output_dir / "county_days"),
    ) == snapshots


def test_pipeline_resumes_without_recomputing_completed_outputs(
    spark, tmp_path, monkeypatch
):
    # The fire starts on the 2nd, so of the days above 35 only the 2nd and 9th count as smoke days.
    means_by_day = {1: [90], 2: [30, 30, 48], 3: [35.00001], 9: [36], 10: [90]}
    archive = make_zip(
        *(
            (f"{day}.csv", make_daily_csv(day, *means))
            for day, means in means_by_day.items()
        )
    )
    source = tmp_path / "tables"
    output_dir = tmp_path / "out"
    source = get_table_paths(
        source,
        file_catalog=[{"file_name": "daily_88101_a.zip"}],
        published_files=[make_http_response("daily_88101_a.zip", archive)],
        wildfires=[
            make_fire(fire_id, "01009", "Orm County", "2019-09-02")
            for fire_id in (1, 2)
        ],
        county_population=[{"stcountyfp": "01009", "pop": 100}],
        **{name: made_up.country()[name] for name in ("zip_counties", "county_shapes")},
    )
    with stopped_at(monkeypatch, chain, "_exposure"):
        jobs.catalog_to_exposure(spark, source, output_dir)
    snapshots = {
        name: snapshot_files(output_dir / name)
        for name in ("county_days", "fire_cleansed")
    }
    assert all(snapshots.values()) and not (output_dir / "exposure").exists()

    expected = [
        ("national", None, 2019, 5, 2, 100, 200),
        ("state", "01", 2019, 5, 2, 100, 200),
    ]
    assert_same_rows(
        collect_rows(jobs.catalog_to_exposure(spark, source, output_dir)), expected
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(str(output_dir / "exposure"))), expected
    )
    assert {name: snapshot_files(output_dir / name) for name in snapshots} == snapshots
