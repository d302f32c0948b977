"""Test the landing jobs against a pure-Python reference, on real files, and across restarts."""

from __future__ import annotations

import hashlib
import io
import itertools
import os
import urllib.error
import urllib.request
from pathlib import Path

import pytest

from airshed import jobs
from airshed.plans.landing.categories import read_category_map
from airshed.sources import publisher
from airshed.sources.bucket import Bucket
from airshed.sources.csv_files import (
    BLOCK_DDL,
    count_fields,
    parse_records,
    read_blocks,
)
from airshed.sources.objects import list_folder, put_object
from airshed.sources.schemas import TABLE_SCHEMAS
from tests import made_up, made_up_bucket
from tests.comparison import assert_same_rows, create_df, collect_rows
from tests.plain_landing import (
    ARCHIVES,
    EXPANDED,
    ReferenceLandingZone,
    parse_csv_lines,
)


@pytest.fixture(params=["odd_tables", "sample_tables"])
def tables(request) -> Path:
    return request.getfixturevalue(request.param)


@pytest.fixture
def on_disk(odd_tables, tmp_path) -> dict[str, Path]:
    """Return the edge-case table paths, with `stored_objects` backed by real files on disk."""
    bucket = made_up_bucket.write_files(tmp_path / "bucket", made_up_bucket.objects())
    return {name: odd_tables / f"{name}.parquet" for name in TABLE_SCHEMAS} | {
        "stored_objects": bucket
    }


def snapshot_files(folder: Path) -> dict[str, tuple[bytes, int]]:
    """Map each file's relative path to its contents and modification time."""
    return {
        str(path.relative_to(folder)): (path.read_bytes(), path.stat().st_mtime_ns)
        for path in folder.rglob("*")
        if path.is_file()
    }


def read_log_rows(spark, folder: Path, *columns: str) -> set[tuple]:
    return set(collect_rows(spark.read.parquet(str(folder)).select(*columns)))


def test_archive_expand_logs_and_writes_every_member(spark, tables, tmp_path):
    reference = ReferenceLandingZone(tables)
    expected = reference.expand()
    assert_same_rows(
        collect_rows(jobs.archive_expand(spark, tables, tmp_path / "out")), expected
    )

    written = {
        row[3]: reference.objects[row[3]] for row in expected if row[4] == "written"
    }
    expected_files = snapshot_files(
        made_up_bucket.write_files(tmp_path / "wanted", written)
    )
    actual_files = snapshot_files(tmp_path / "out/bucket")
    assert {name: actual_files[name][0] for name in actual_files} == {
        name: expected_files[name][0] for name in expected_files
    }


def test_repaired_archives_are_stored_once_and_then_expanded(spark, tables, tmp_path):
    reference = ReferenceLandingZone(tables)
    expected = reference.repair()
    assert "repaired" in {outcome for _, _, outcome, _ in expected}
    assert_same_rows(
        collect_rows(jobs.archive_repair(spark, tables, tmp_path)), expected
    )
    repaired = {key: reference.objects[key] for *_, key in expected if key}
    assert {
        key: data for key, (data, _) in snapshot_files(tmp_path / "bucket").items()
    } == repaired

    assert_same_rows(
        collect_rows(jobs.archive_repair(spark, tables, tmp_path)), reference.repair()
    )
    assert_same_rows(
        collect_rows(jobs.archive_expand(spark, tables, tmp_path)), reference.expand()
    )


def test_csv_parsing_matches_stdlib_csv_module(spark):
    unquoted = ["", " ", "a", " a ", "#", "\\", "µ", "null"]
    quoted = ['""', '" "', '"a,b"', '""""', '"a""b"', '"a"","', '"\\"', '","']
    unterminated = ['"', '"a,b', '"a""', '"a"",b', '" ']
    fields = itertools.product(
        unquoted + quoted, unquoted + quoted, unquoted + quoted + unterminated
    )
    lines = [
        *map(",".join, fields),
        *filter(None, unquoted + quoted + unterminated),
        "a,b,c,d,e,f",
    ]
    blocks_df = create_df(spark, [(["X", "Y", "Z"], lines)], BLOCK_DDL)
    records_df = parse_records(
        blocks_df, {"x": "X", "y": "Y", "z": "Z"}, widest_header=4
    )
    counts_df = blocks_df.selectExpr("explode(lines) line").select(count_fields("line"))
    for line, (_, *actual), (count,) in zip(
        lines, collect_rows(records_df), collect_rows(counts_df), strict=True
    ):
        (expected,) = parse_csv_lines(line.encode())
        assert count == len(expected), line
        assert actual == [field or None for field in [*expected, "", ""][:3]], line


@pytest.mark.parametrize(
    ("job", "plain_job"),
    [
        (jobs.csv_header_check, ReferenceLandingZone.header_check),
        (jobs.archive_refetch_list, ReferenceLandingZone.refetch_list),
        (jobs.archive_direct_load, ReferenceLandingZone.typed_records),
        (jobs.stream_archive_ingest, ReferenceLandingZone.manifest),
    ],
)
def test_job_matches_python_reference(spark, tables, job, plain_job):
    assert_same_rows(
        collect_rows(job(spark, tables)), plain_job(ReferenceLandingZone(tables))
    )


def test_category_map_falls_back_to_default_routes(spark, sample_tables):
    default_df, provided_df = (
        read_category_map(spark, source) for source in ({}, sample_tables)
    )
    assert_same_rows(collect_rows(default_df), collect_rows(provided_df))


def test_catalog_sync_stores_each_response_once(spark, on_disk, odd_tables, tmp_path):
    bucket = on_disk["stored_objects"]
    before = snapshot_files(bucket)
    first_run = jobs.catalog_sync(
        spark, on_disk, tmp_path / "out", target=str(bucket)
    ).collect()
    after = snapshot_files(bucket)
    responses = ReferenceLandingZone(odd_tables).replies
    stored = {
        row.object_key: responses[row.file_name]
        for row in first_run
        if row.outcome == "stored"
    }
    assert len(stored) == 4
    assert {key: after[key][0] for key in after.keys() - before.keys()} == stored
    assert before.items() <= after.items()

    second_run = jobs.catalog_sync(spark, on_disk, tmp_path / "out", target=str(bucket))
    assert collect_rows(second_run.select("file_name", "outcome")) == [
        (" daily_88101_a.zip", "no_reply")
    ]
    assert snapshot_files(bucket) == after
    assert (
        spark.read.parquet(str(tmp_path / "out/sync_log")).count() == len(first_run) + 1
    )


def test_archive_expand_on_disk_prevents_path_traversal_and_is_idempotent(
    spark, on_disk, odd_tables, tmp_path
):
    bucket = on_disk["stored_objects"]
    output = tmp_path / "out"
    before = snapshot_files(bucket)
    first_run = jobs.archive_expand(spark, on_disk, output, target=str(bucket))
    assert_same_rows(collect_rows(first_run), ReferenceLandingZone(odd_tables).expand())
    after = snapshot_files(bucket)
    assert before.items() <= after.items()
    assert all(name.count("/") > 2 for name in after.keys() - before.keys())
    assert read_log_rows(
        spark, output / "rejected_archives", "archive_key", "reason"
    ) == {
        (f"{ARCHIVES}daily_88101_page.zip", "not_zip"),
        (f"{ARCHIVES}daily_88101_zero.zip", "not_zip"),
        (f"{ARCHIVES}daily_88101_cut.zip", "damaged"),
        (f"{ARCHIVES}daily_88101_flip.zip", "damaged"),
    }

    second_run = jobs.archive_expand(spark, on_disk, output, target=str(bucket))
    assert {row.outcome for row in second_run.collect()} == {"existed"}
    assert snapshot_files(bucket) == after


def test_scheduled_pipeline_reads_only_changed_files(spark, tmp_path):
    bucket = tmp_path / "bucket"
    output = tmp_path / "out"
    made_up.write_tables(tmp_path, {"file_catalog": [], "published_files": []})
    source = {
        name: tmp_path / f"{name}.parquet"
        for name in ("file_catalog", "published_files")
    }

    def write_archive(name: str, *values: int) -> None:
        archive = made_up_bucket.make_zip(
            (f"{name}.csv", made_up_bucket.make_daily_csv(1, *values))
        )
        made_up_bucket.write_files(
            bucket, {f"{ARCHIVES}daily_88101_{name}.zip": archive}
        )

    def run_and_count_records() -> int:
        inputs = source | {"stored_objects": bucket}
        county_days_df = jobs.catalog_to_county_day(
            spark, inputs, output, target=str(bucket)
        )
        written_df = spark.read.parquet(
            str(output / "county_days/category=pm25_frm_daily_summary")
        )
        returned_df = county_days_df.filter("category = 'pm25_frm_daily_summary'").drop(
            "category"
        )
        assert_same_rows(
            collect_rows(written_df.drop("year")), collect_rows(returned_df)
        )
        return sum(row.rec_count for row in written_df.filter("year = 2019").collect())

    other_files = {
        "wind_hourly_summary/w.csv": made_up_bucket.make_hourly_csv(1, 5),
        "pm25_frm_daily_summary/old.csv": made_up_bucket.make_daily_csv(1, 5).replace(
            b"2019", b"2018"
        ),
        "lead_hourly_summary/": b"",
    }
    made_up_bucket.write_files(
        bucket, {EXPANDED + key: data for key, data in other_files.items()}
    )
    write_archive("a", 10, 20)
    assert run_and_count_records() == 2
    assert spark.read.parquet(
        str(output / "county_days/category=lead_hourly_summary")
    ).isEmpty()
    other_year = output / "county_days/category=pm25_frm_daily_summary/year=2018"
    other_category = output / "county_days/category=wind_hourly_summary"
    snapshots = {
        folder: snapshot_files(folder) for folder in (other_year, other_category)
    }

    # Blank the files but preserve their size and mtime, so any re-read would change the results.
    member = bucket / EXPANDED / "pm25_frm_daily_summary/a.csv"
    for path in (member, bucket / ARCHIVES / "daily_88101_a.zip"):
        file_stat = path.stat()
        path.write_bytes(b"\n" * file_stat.st_size)
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    write_archive("b", 30, 40, 50)
    assert run_and_count_records() == 5
    assert all(
        files and snapshot_files(folder) == files for folder, files in snapshots.items()
    )
    assert read_log_rows(spark, output / "rejected_archives", "archive_key") == set()

    member.write_bytes(made_up_bucket.make_daily_csv(1, 60))
    assert run_and_count_records() == 4
    assert snapshot_files(other_category) == snapshots[other_category]


def test_flat_folder_listing_is_complete_and_parallel(spark, tmp_path):
    names = ["_x.csv", ".x.csv", "%41.csv", *(f"{i}.zip" for i in range(200))]
    (tmp_path / "in").mkdir()
    for name in [*names, f".{'a' * 32}.part"]:
        (tmp_path / "in" / name).touch()
    objects_df = Bucket(spark, {"stored_objects": tmp_path}).objects("in/")
    assert sorted(row.object_key for row in objects_df.collect()) == sorted(
        f"in/{n}" for n in names
    )
    partition_ids_df = (
        list_folder(spark, f"file:{tmp_path}/in")
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partition_ids_df.count() >= min(spark.sparkContext.defaultParallelism, 2)


def test_repair_preserves_statuses_and_removes_archive_from_refetch_list(
    spark, on_disk, tmp_path
):
    def collect_reports() -> tuple[set, set]:
        statuses_df = jobs.landing_reconcile(spark, on_disk).select(
            "file_name", "status"
        )
        refetch_df = jobs.archive_refetch_list(spark, on_disk, tmp_path / "out").select(
            "file_name"
        )
        return set(collect_rows(statuses_df)), set(collect_rows(refetch_df))

    statuses, refetch = collect_reports()
    jobs.archive_repair(
        spark, on_disk, tmp_path / "out", target=str(on_disk["stored_objects"])
    )
    refetch.remove(("daily_88101_page.zip",))
    assert collect_reports() == (statuses, refetch)


def test_read_blocks_returns_each_line_once_across_splits(spark, tmp_path):
    content = made_up_bucket.make_daily_csv(1, *range(200)).replace(b"7\n", b"7\r\n\n")
    bucket = made_up_bucket.write_files(tmp_path, {"csv/long.csv": content})
    files_df = Bucket(spark, {"stored_objects": bucket}).objects("csv/")
    blocks = read_blocks(files_df, split_bytes=97).collect()
    lines = sorted(line for block in blocks for line in block.lines)
    assert len(blocks) > 100
    assert lines == sorted(filter(None, content.decode().splitlines()[1:]))


def test_put_object_is_atomic_and_does_not_overwrite(tmp_path):
    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            raise ConnectionError

    with pytest.raises(ConnectionError):
        put_object(f"file:{tmp_path}", "a/b.csv", FailingStream())
    assert not (tmp_path / "a/b.csv").exists()
    for content in (b"first", b"second"):
        put_object(f"file:{tmp_path}", "a/b.csv", io.BytesIO(content))
    assert (tmp_path / "a/b.csv").read_bytes() == b"first"


def test_store_downloads_writes_files_and_returns_metadata(spark, tmp_path):
    site = made_up_bucket.write_files(tmp_path / "site", {"a b.zip": b"PK bytes"})
    rows = [("a b.zip", "in/a b.zip"), ("absent.zip", "in/absent.zip")]
    requests_df = create_df(spark, rows, "file_name string, object_key string")
    stored_df = publisher.store_downloads(
        requests_df, site.as_uri(), f"file:{tmp_path}/bucket"
    )
    digest = hashlib.sha256(b"PK bytes").hexdigest()
    assert collect_rows(stored_df.drop("http_status")) == [("a b.zip", 8, digest)]
    assert (tmp_path / "bucket/in/a b.zip").read_bytes() == b"PK bytes"


def test_download_stores_http_error_response(tmp_path, monkeypatch):
    def raise_not_found(url, timeout):
        raise urllib.error.HTTPError(
            url, 404, "", None, io.BytesIO(made_up_bucket.ERROR_PAGE)
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_not_found)
    file_entry = {"file_name": "a.zip", "object_key": "a.zip"}
    # Placeholder URL; urlopen is patched, so no request is sent.
    (response,) = publisher.download_file(
        file_entry, "https://publisher.example", f"file:{tmp_path}"
    )
    assert response["http_status"] == 404
    assert (tmp_path / "a.zip").read_bytes() == made_up_bucket.ERROR_PAGE
