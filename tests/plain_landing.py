"""Sequential pure-Python reference implementation of the landing jobs, to verify Spark results."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from airshed.plans.definitions import build_sql_definition
from airshed.sources.schemas import READING_HEADERS
from tests import made_up
from tests.comparison import connect_duckdb

ARCHIVES = "input/AQ_DATA/"
EXPANDED = "input/AQ_DATA_UNZIP/"
SHARED_HEADERS = {
    "State Code",
    "County Code",
    "State Name",
    "County Name",
    "Site Num",
    "Latitude",
    "Longitude",
    "Date Local",
    "Parameter Code",
    "Parameter Name",
}
MEASUREMENT_HEADERS = {
    "daily": ("Arithmetic Mean", "1st Max Value"),
    "hourly": ("Sample Measurement",) * 2,
}


class ReferenceLandingZone:
    """In-memory bucket whose `sync`, `repair`, `expand` and `correct` mirror the Spark jobs."""

    def __init__(self, tables: Path):
        def read_rows(table_name: str) -> list[dict]:
            return pq.read_table(tables / f"{table_name}.parquet").to_pylist()

        self.stored = {row["object_key"]: row for row in read_rows("stored_objects")}
        self.objects = {key: row["payload"] for key, row in self.stored.items()}
        self.routes = {
            row["file_prefix"]: row["category"] for row in read_rows("category_map")
        }
        self.replies = {
            row["file_name"]: row["payload"] for row in read_rows("published_files")
        }
        self.catalog = read_rows("file_catalog")

    def sync(self) -> None:
        for name in {row["file_name"] for row in self.catalog} & self.replies.keys():
            self.objects.setdefault(ARCHIVES + name, self.replies[name])

    def repair(self) -> list[tuple]:
        log = []
        for name, reason, *_ in self.refetch_list():
            repaired_key = f"repaired/{ARCHIVES}{name}"
            if reason == "stale" or repaired_key in self.objects:
                continue
            if name not in self.replies:
                log.append((name, reason, "no_reply", None))
            elif extract_archive(self.replies[name]) is None:
                log.append((name, reason, "still_broken", None))
            else:
                self.objects[repaired_key] = self.objects[ARCHIVES + name] = (
                    self.replies[name]
                )
                log.append((name, reason, "repaired", repaired_key))
        return log

    def expand(self) -> list[tuple]:
        log = []
        for category, key, name, content in list(self._members()):
            target_key = f"{EXPANDED}{category}/{name}"
            outcome = "existed" if target_key in self.objects else "written"
            self.objects.setdefault(target_key, content)
            digest = hashlib.sha256(content).hexdigest()
            log.append((category, key, name, target_key, outcome, len(content), digest))
        return log

    def correct(self) -> None:
        catalog_keys = {
            ARCHIVES + row["file_name"].strip(" ")
            for row in self.catalog
            if row["file_name"]
        }
        candidates_by_target = {}
        for category, key, name, content in self._members():
            candidate = (
                key in catalog_keys,
                self.stored[key]["modified_at"],
                key,
                content,
            )
            candidates_by_target.setdefault(f"{EXPANDED}{category}/{name}", []).append(
                candidate
            )
        for target_key in candidates_by_target.keys() & self.objects.keys():
            in_catalog, *_, self.objects[target_key] = max(
                candidates_by_target[target_key]
            )
            if not in_catalog:
                del self.objects[target_key]

    def header_check(self) -> Iterator[tuple]:
        for key, category, cadence in self._csv_files():
            header, *records = parse_csv_lines(self.objects[key]) or [[]]
            missing_headers = _find_missing_headers(header, cadence)
            ragged_count = sum(len(record) != len(header) for record in records)
            header_result = (
                len(header),
                ",".join(missing_headers),
                not missing_headers,
            )
            yield key, category, cadence, *header_result, len(records), ragged_count

    def county_days(self, temp_dir: Path) -> list[tuple]:
        """Run the daily and hourly rollup SQL over the records from files with valid headers."""
        readings = {"daily_readings": [], "hourly_readings": []}
        for key, category, cadence in self._csv_files():
            for record in _parse_records(self.objects[key], cadence):
                row = {
                    column: record.get(header)
                    for column, header in READING_HEADERS.items()
                }
                readings[f"{cadence}_readings"].append(row | {"category": category})
        with connect_duckdb(made_up.write_tables(temp_dir, readings)) as connection:
            rollup_queries = (
                build_sql_definition(f"{cadence}_county_rollup")
                for cadence in MEASUREMENT_HEADERS
            )
            return [
                row
                for query in rollup_queries
                for row in connection.sql(query).fetchall()
            ]

    def refetch_list(self) -> Iterator[tuple]:
        for key, row in self.stored.items():
            if key.startswith(ARCHIVES) and key.endswith(".zip"):
                name = key.removeprefix(ARCHIVES)
                catalog_entries = (
                    entry for entry in self.catalog if entry["file_name"] == name
                )
                published_dates = filter(
                    None,
                    (_parse_date(entry["published_on"]) for entry in catalog_entries),
                )
                last_published = max(published_dates, default=None)
                reasons = {
                    "not_zip": not row["payload"].startswith(b"PK"),
                    "damaged": extract_archive(row["payload"]) is None,
                    "stale": last_published
                    and last_published > row["modified_at"].date(),
                }
                if reason := next(filter(reasons.get, reasons), None):
                    yield name, reason, row["size_bytes"], row[
                        "modified_at"
                    ], last_published

    def typed_records(self) -> Iterator[tuple]:
        for category, key, name, content in self._members():
            if name.endswith(".csv") and (cadence := _get_cadence(category)):
                for record_number, record in enumerate(
                    _parse_records(content, cadence), 1
                ):
                    county_fips = (record["State Code"] or "*") + (
                        record["County Code"] or "*"
                    )
                    numeric_headers = (
                        "Latitude",
                        "Longitude",
                        *MEASUREMENT_HEADERS[cadence],
                    )
                    yield (
                        *(category, key, name, record_number),
                        *(record["Parameter Code"], county_fips, record["Site Num"]),
                        *(_parse_date(record["Date Local"]), record.get("Time Local")),
                        *(_parse_float32(record[header]) for header in numeric_headers),
                    )

    def manifest(self) -> Iterator[tuple]:
        for key, payload in self.objects.items():
            if not key.startswith(ARCHIVES) or key.endswith("/"):
                continue
            matching_prefixes = [
                prefix for prefix in self.routes if key.startswith(ARCHIVES + prefix)
            ]
            category = self.routes.get(max(matching_prefixes, key=len, default=None))
            if category is None or (entries := extract_archive(payload)) is None:
                yield key, category, "rejected" if category else "unrouted", None, None
            else:
                sizes = [
                    len(content) for name, content in entries if not name.endswith("/")
                ]
                yield key, category, "expanded", len(sizes), sum(sizes)

    def _members(self) -> Iterator[tuple[str, str, str, bytes]]:
        for key in sorted(self.objects):
            categories = {
                category
                for prefix, category in self.routes.items()
                if key.startswith(ARCHIVES + prefix)
            }
            for category in categories:
                for name, content in dict(
                    extract_archive(self.objects[key]) or []
                ).items():
                    yield category, key, name, content

    def _csv_files(self) -> Iterator[tuple[str, str, str]]:
        for key in self.objects:
            if match := re.fullmatch(rf"{EXPANDED}([^/]+)/[^/]*\.csv", key):
                if cadence := _get_cadence(match[1]):
                    yield key, match[1], cadence


def extract_archive(payload: bytes) -> list[tuple[str, bytes]] | None:
    """Return a ZIP archive's (name, content) entries, or None if any part of it is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(payload)) as archive:
            return [
                (entry.filename, archive.read(entry)) for entry in archive.infolist()
            ]
    except (zipfile.BadZipFile, zlib.error, EOFError):
        return None


def parse_csv_lines(payload: bytes) -> list[list[str]]:
    text = payload.decode("utf-8-sig", errors="replace")
    lines = (line.removesuffix("\r") for line in text.split("\n"))
    return [next(csv.reader([line])) for line in lines if line]


def _parse_records(payload: bytes, cadence: str) -> Iterator[dict[str, str | None]]:
    header, *records = parse_csv_lines(payload) or [[]]
    for fields in [] if _find_missing_headers(header, cadence) else records:
        padded_fields = fields + [""] * len(header)
        yield {name: padded_fields[header.index(name)] or None for name in header}


def _find_missing_headers(header: list[str], cadence: str) -> list[str]:
    return sorted({*SHARED_HEADERS, *MEASUREMENT_HEADERS[cadence]} - set(header))


def _get_cadence(category: str) -> str | None:
    return next(
        (cadence for cadence in MEASUREMENT_HEADERS if cadence in category), None
    )


def _parse_date(text: str | None) -> dt.date | None:
    try:
        return (
            dt.date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def _parse_float32(text: str | None) -> float | None:
    is_number = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "")
    return float(np.float32(text)) if is_number else None
