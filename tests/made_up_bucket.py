"""Synthetic file catalog, publisher responses and bucket contents, with deliberate defects."""

from __future__ import annotations

import datetime as dt
import io
import warnings
import zipfile
from pathlib import Path

from airshed.plans.landing.layout import ARCHIVE_FOLDER, EXTRACTED_FOLDER
from airshed.sources.objects import put_object

STORED_AT = dt.datetime(2020, 3, 1, 12)
ERROR_PAGE = b"<html>Not found</html>"

_SHARED_HEADER = (
    "State Code,County Code,Site Num,Parameter Code,Latitude,Longitude,Parameter Name,"
    "Date Local,State Name,County Name"
)
DAILY_HEADER = f"{_SHARED_HEADER},Arithmetic Mean,1st Max Value"
HOURLY_HEADER = f"{_SHARED_HEADER},Time Local,Sample Measurement"

EDGE_CASE_CSV_LINES = [
    '"01","009","0001","88101",0.3,0.4,"Fine, ""small"" dust","2019-09-01","A","Orm, Upper",8,9',
    '01,"",0001,88101, 0.3 ,NaN,Dust,7/4/2019,A,,n/a,NaN',
    "",
    " ",
    "01,009,0002,88101",
    "01,009,0003,88101,0.3,0.5,Dust,2019-09-01,A,Orm,1e1,12,surplus,fields",
    '01,009,0004,88101,0.31,0.4,Dust,2019-09-02,A,"Open quote,5,6',
    "#01,009,0001,88101,0.3,0.4,Back\\slash,2018-02-30,A,Peña ,4,5",
    ",,,,,,,,,,,",
]


def make_daily_csv(day: int, *values: float) -> bytes:
    lines = (
        f"01,009,{site:04},88101,0.3,0.{site},Dust,2019-09-{day:02},A,Orm,{value},{2 * value}"
        for site, value in enumerate(values, 1)
    )
    return "\n".join([DAILY_HEADER, *lines, ""]).encode()


def make_hourly_csv(day: int, *values: float) -> bytes:
    lines = (
        f"02,001,0001,70201,-0.2,0.9,Wind,2020-01-{day:02},B,Orm,{hour:02}:00,{value}"
        for hour, value in enumerate(values)
    )
    return "\n".join([HOURLY_HEADER, *lines]).encode()


def make_zip(*members: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, method)
    return buffer.getvalue()


def objects() -> dict[str, bytes]:
    """Return the bucket contents left by an interrupted run, keyed by object key."""
    edge_case_csv = (
        "\r\n".join(["﻿", DAILY_HEADER, *EDGE_CASE_CSV_LINES]).encode()
        + b"\r\n01,\xff9,7"
    )
    reordered_csv = b"\n".join(
        b",".join([b"Extra", *reversed(line.split(b",")), b"Latitude"])
        for line in make_daily_csv(3, 5, 6).splitlines()
    )
    uncompressed_zip = make_zip(
        ("ok.csv", b""), ("flip.csv", make_daily_csv(9, 1)), method=zipfile.ZIP_STORED
    )
    archives = {
        "": b"",
        "daily_88101_a.zip": make_zip(
            ("half.csv", make_daily_csv(1, 3)), ("shared.csv", make_daily_csv(2, 4))
        ),
        "daily_88101_b.zip": make_zip(
            ("shared.csv", make_daily_csv(2, 99)),
            ("twice.csv", make_daily_csv(4, 1)),
            ("twice.csv", make_daily_csv(4, 2, 3)),
            ("docs/", b""),
            ("docs/inner.csv", make_daily_csv(5, 7)),
            ("../outside.csv", make_daily_csv(5, 8)),
            ("_odd 100%: [1].csv", edge_case_csv),
            ("empty.csv", b""),
            ("notes.txt", b"no readings"),
        ),
        "daily_88101_x1.zip": make_zip(
            ("both.csv", reordered_csv), ("short.csv", b"State Code\n01\n")
        ),
        "hourly_WIND_a.zip": make_zip(("wind.csv", make_hourly_csv(1, 2, 3, 4))),
        "daily_88101_none.zip": make_zip(),
        "daily_88101_page.zip": ERROR_PAGE,
        "daily_88101_zero.zip": b"",
        "daily_88101_cut.zip": make_zip(("cut.csv", make_daily_csv(9, 1)))[:-30],
        "daily_88101_flip.zip": uncompressed_zip.replace(b"Dust", b"Rust"),
        "DAILY_88101_unrouted.zip": make_zip(("unrouted.csv", make_daily_csv(9, 1))),
        "readme.txt": b"not an archive",
    }
    extracted_files = {
        "pm25_frm_daily_summary/half.csv": make_daily_csv(1, 30, 31),
        "pm25_frm_daily_summary/odd.csv": edge_case_csv,
        "pm25_frm_daily_summary/reordered.csv": reordered_csv,
        "pm25_frm_daily_summary/header_only.csv": DAILY_HEADER.encode(),
        "pm25_frm_daily_summary/nothing.csv": b"",
        "pm25_frm_daily_summary/wrong_cadence.csv": make_hourly_csv(2, 1),
        "pm25_frm_daily_summary/upper.CSV": make_daily_csv(6, 1),
        "pm25_frm_daily_summary/old/nested.csv": make_daily_csv(6, 1),
        "wind_hourly_summary/gust.csv": make_hourly_csv(1, 8, 9),
        "hourly_and_daily/mixed.csv": make_daily_csv(7, 2),
        "annual/year.csv": make_daily_csv(7, 2),
        "lead_hourly_summary/": b"",
    }
    return {
        **{ARCHIVE_FOLDER + name: content for name, content in archives.items()},
        **{
            EXTRACTED_FOLDER + name: content
            for name, content in extracted_files.items()
        },
        "input/elsewhere/daily_88101_c.zip": make_zip(
            ("elsewhere.csv", make_daily_csv(9, 1))
        ),
    }


def tables() -> dict[str, list[dict]]:
    responses = {
        "daily_88101_0.zip": (
            200,
            make_zip(("shared.csv", make_daily_csv(2, 50)), ("half.csv", b"late")),
        ),
        "hourly_WIND_b.zip": (200, make_zip(("breeze.csv", make_hourly_csv(2, 1, 1)))),
        "daily_88101_gone.zip": (404, ERROR_PAGE),
        "daily_88101_blank.zip": (200, b""),
        "daily_88101_page.zip": (200, make_zip(("repaired.csv", make_daily_csv(8, 1)))),
        "daily_88101_cut.zip": (503, ERROR_PAGE),
        "daily_88101_unlisted.zip": (
            200,
            make_zip(("unlisted.csv", make_daily_csv(8, 1))),
        ),
    }
    catalog = [(name, "2020-01-05") for name in responses if "unlisted" not in name] * 2
    catalog += [
        ("daily_88101_a.zip", "2020-03-01"),
        ("daily_88101_b.zip", "2020-03-02"),
        ("daily_88101_b.zip", "2021-02-30"),
        (" daily_88101_a.zip", None),
        ("", None),
        (None, "soon"),
    ]
    category_by_prefix = {
        "daily_88101": "pm25_frm_daily_summary",
        "daily_88101_x": "extra_daily_summary",
        "daily_88101_x1": "extra_daily_summary",
        "hourly_WIND": "wind_hourly_summary",
        "hourly_LEAD": "lead_hourly_summary",
        "daily_88_01": "literal_daily_summary",
        "annual": "annual",
    }
    return {
        "file_catalog": [
            {"file_name": name, "published_on": published_on}
            for name, published_on in catalog
        ],
        "category_map": [
            {"file_prefix": prefix, "category": category}
            for prefix, category in category_by_prefix.items()
        ],
        "published_files": [
            {"file_name": name, "http_status": status, "payload": payload}
            for name, (status, payload) in responses.items()
        ],
        "stored_objects": [
            {
                "object_key": key,
                "size_bytes": len(payload),
                "modified_at": STORED_AT,
                "payload": payload,
            }
            for key, payload in objects().items()
        ],
    }


def write_files(folder: Path, contents: dict[str, bytes]) -> Path:
    """Write each object to a local file under `folder`."""
    for key, content in contents.items():
        put_object(f"file:{folder}", key, io.BytesIO(content))
    return folder
