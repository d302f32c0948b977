"""Synthetic input tables for a small fictional country, covering all known edge cases.

The country straddles the equator and the prime meridian. Its readings and fires span a year
boundary, a daylight saving time transition and the publication cutoff. To simulate data skew, one
county-day holds a third of all daily summaries.
"""

from __future__ import annotations

import datetime as dt
import functools
import itertools
import random
import unicodedata
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from airshed.sources.schemas import TABLE_SCHEMAS
from tests import made_up_bucket

Row = dict[str, object]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    TABLE_SCHEMAS["county_shapes"]["rings"]: pa.list_(
        pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()}))
    ),
}

STATES = {"01": "AA", "02": "BB"}
# A 3x3 grid of half-degree squares, ordered west to east, then south to north within each column.
SQUARE_COUNTIES = {
    "01001": "Tor Parish",
    "01003": "San Orm Alto County",
    "01005": "San Orm Bajo County",
    "01007": "Peña Municipio",
    "01009": "Orm County",
    "01011": "Kel City and Borough",
    "02001": "Orm County",
    "02003": "Vash Census Area",
    "02005": "Lone",
}
CATEGORIES = {
    "88101": "pm25_frm",
    "88502": "pm25_nonfrm",
    "70201": "wind",
    "70202": "wind",
}
# Typical (min, max) measurement for each parameter code.
VALUE_RANGES = {
    "88101": (2, 30),
    "88502": (2, 30),
    "81102": (5, 700),
    "44201": (0, 0.25),
    "42101": (0, 20),
    "70101": (-5, 30),
    "70201": (0, 9),
    "70202": (0, 360),
    "70401": (20, 90),
}

EDGE_CASE_NUMBERS = [
    None,
    "NaN",
    "n/a",
    "<0.5",
    "12,5",
    " 7.5 ",
    "-3",
    "3.5e1",
    "12f",
    "Infinity",
    "+.5",
]
EDGE_CASE_READING_VALUES = {
    "state_code": [None, "1", ""],
    "county_code": [None, "9", "999"],
    "site_num": [None, "1"],
    "parameter_code": [None, "88101 "],
    "poc": [None, "2"],
    "latitude": [None, "NaN", "91", " 0.25", "0.250", "north", "1e39"],
    "longitude": [None, "NaN", "-181", "0.5", "179.9"],
    "date_local": [
        None,
        "7/4/2019",
        "2019-02-30",
        "2019-9-29",
        " 2019-09-29",
        "1500-03-01",
    ],
    "time_local": [None, "24:00", "7:00", "07:30"],
    "sample_measurement": EDGE_CASE_NUMBERS,
    "arithmetic_mean": EDGE_CASE_NUMBERS,
    "first_max_value": EDGE_CASE_NUMBERS,
    "sample_duration": [None, "8 HOUR"],
    "event_type": [None, "Excluded"],
    "units_of_measure": [None, "ppb"],
    "county_name": [None, "ORM"],
    "category": ["wind_daily_summary", "a/b=c %41 daily"],
}
EDGE_CASE_FIRE_VALUES = {
    "fire_name": [None, "  ", " élan ", "ÉLAN"],
    "fire_year": [None, "0", " 2019 ", "2019.0", "10000", "MMXIX", "9999", "1"],
    "discovery_doy": [
        None,
        "0",
        "-5",
        "500",
        "272.9",
        "2147483647",
        "2147483648",
        "1e2",
    ],
    "cont_doy": [None, "0", "366", "367", "3"],
    "stat_cause_descr": [None, "Undetermined"],
    "fire_size": [*EDGE_CASE_NUMBERS, "0"],
    "fire_size_class": [None, "c", " A", ""],
    "latitude": [None, "NaN", "0", "0.5", "-0.0", "95", "1e30", "x"],
    "longitude": [None, "NaN", "0", "0.5", "180", "1"],
    "state": [None, "aa", "ZZ", " AA"],
    "fips_name": [
        "NA",
        "",
        "Orm  County",
        " ORM county ",
        "Orm city",
        "San Orm",
        "Kel",
        unicodedata.normalize("NFD", "PEÑA"),
    ],
}


def write_tables(folder: Path, tables: Mapping[str, Iterable[Row]]) -> Path:
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return folder


def write_rows(path: Path, table_name: str, rows: Iterable[Row]) -> None:
    """Write an input table's rows to a single Parquet file, filling missing columns with null."""
    schema = pa.schema(
        {
            name: ARROW_TYPES[data_type]
            for name, data_type in TABLE_SCHEMAS[table_name].items()
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


@functools.cache
def country() -> dict[str, list[Row]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        "county_shapes": county_shapes(),
        "zip_counties": _make_zip_counties(),
        "county_population": _make_county_population(),
        "county_deaths": _make_county_deaths(),
        "daily_readings": _generate_daily_readings(rng),
        "hourly_readings": _generate_hourly_readings(rng),
        "wildfires": _generate_wildfires(rng),
        **made_up_bucket.tables(),
    }


def make_ring(*vertices: tuple[float, float]) -> list[Row]:
    return [{"x": float(x), "y": float(y)} for x, y in (*vertices, vertices[0])]


def make_square(west: float, south: float, side: float) -> list[Row]:
    east, north = west + side, south + side
    return make_ring((west, south), (east, south), (east, north), (west, north))


def county_shapes() -> list[Row]:
    rings_by_fips = {
        fips: [make_square(*_get_county_origin(fips), 0.5)] for fips in SQUARE_COUNTIES
    }
    city_ring = make_square(0.125, 0.125, 0.125)
    rings_by_fips["01009"].append(city_ring[::-1])
    rings_by_fips["01510"] = [city_ring]
    rings_by_fips["02001"] += [
        make_square(0.625, -0.375, 0.25)[::-1],
        make_square(2, 0, 0.25),
    ]
    rings_by_fips["02007"] = [
        make_ring((3, 0), (5, 0), (5, 2), (4, 0.5), (4, 0.5), (3, 2))
    ]
    county_names = {**SQUARE_COUNTIES, "01510": "Orm city", "02007": "NA"}
    return [
        {
            "stcountyfp": fips,
            "state": STATES[fips[:2]],
            "county": county_names[fips],
            "rings": rings,
        }
        for fips, rings in rings_by_fips.items()
    ]


def _get_county_origin(fips: str) -> tuple[float, float]:
    column, row = divmod(list(SQUARE_COUNTIES).index(fips), 3)
    return column / 2 - 0.5, row / 2 - 0.5


def _make_zip_counties() -> list[Row]:
    counties = [
        (name, STATES[fips[:2]], fips) for fips, name in SQUARE_COUNTIES.items()
    ] * 2
    counties += [
        ("Orm city", "AA", "01510"),
        ("Orm City", "AA", "01009"),
        ("Lone County", "BB", None),
        ("TOR  PARISH", "aa", "01001"),
        (None, "BB", "02099"),
        ("Orm County", None, "03001"),
    ]
    return [
        {
            "zip": f"{index % 20:05}",
            "countyname": name,
            "state": state,
            "stcountyfp": fips,
        }
        for index, (name, state, fips) in enumerate(counties)
    ]


def _make_county_population() -> list[Row]:
    populations = {
        "01001": 0,
        "01003": None,
        "01005": 700,
        "01007": 700,
        "01009": 5_000_000_000,
    }
    populations |= {"02001": 1200, "02003": 40, "09999": 5}
    return [{"stcountyfp": fips, "pop": pop} for fips, pop in populations.items()]


def _make_county_deaths() -> list[Row]:
    """Build death counts by age group for two counties.

    One has every age group plus some provisional counts; the other has a suppressed count.
    """
    deaths_by_fips = {
        "01009": [9e5, 8e5, 7e6, 8e6, 1e7, 1e7, 5, None],
        "02001": [-1, 1, 2, 2, 3, 4],
    }
    return [
        {
            "stcountyfp": fips,
            "year": 2019,
            "age_from": age,
            "deaths": deaths and int(deaths),
        }
        for fips, deaths_by_age in deaths_by_fips.items()
        for age, deaths in zip(itertools.cycle([0, 25, 45, 65, 75, 85]), deaths_by_age)
    ]


def _make_date_range(start_date: str, num_days: int) -> list[dt.datetime]:
    return [
        dt.datetime.fromisoformat(start_date) + dt.timedelta(days=offset)
        for offset in range(num_days)
    ]


def _generate_sites(rng: random.Random, fips_codes: Iterable[str]) -> Iterator[Row]:
    """Yield two monitoring sites per county, both at the same latitude."""
    for fips, site_num in itertools.product(fips_codes, ("0001", "0002")):
        west, south = _get_county_origin(fips)
        yield {
            "state_code": fips[:2],
            "county_code": fips[2:],
            "site_num": site_num,
            "poc": "1",
            "latitude": f"{south + 0.3:.3f}",
            "longitude": f"{west + rng.uniform(0.3, 0.45):.6f}",
            "state_name": STATES[fips[:2]],
            "county_name": SQUARE_COUNTIES[fips],
        }


def _make_reading(
    cadence: str, site: Row, parameter_code: str, day: dt.datetime, days_late: int
) -> Row:
    landed_at = day + dt.timedelta(days=7 - day.weekday() + days_late)
    return site | {
        "parameter_code": parameter_code,
        "parameter_name": f"Parameter {parameter_code}",
        "units_of_measure": "units",
        "date_local": f"{day:%Y-%m-%d}",
        "category": f"{CATEGORIES.get(parameter_code, 'other')}_{cadence}_summary",
        "source_file": f"{cadence}_{parameter_code}_{landed_at:%Y%m%d}.csv",
        "landed_at": landed_at,
    }


def _generate_measurement(
    rng: random.Random, parameter_code: str, day: dt.datetime
) -> float:
    smoke_offset = (
        rng.choice([0, 20, 40, 160])
        if parameter_code[:2] == "88" and day.day % 9 < 5
        else 0
    )
    return round(rng.uniform(*VALUE_RANGES[parameter_code]) + smoke_offset, 3)


def _inject_edge_cases(
    rng: random.Random, row: Row, edge_cases: Mapping[str, list], rate: float
) -> Row:
    sampled_columns = (
        column for column in edge_cases if column in row and rng.random() < rate
    )
    return row | {column: rng.choice(edge_cases[column]) for column in sampled_columns}


def _generate_daily_readings(rng: random.Random) -> list[Row]:
    days = (
        _make_date_range("2018-09-25", 3)
        + _make_date_range("2019-09-14", 22)
        + _make_date_range("2019-12-24", 26)
    )
    sites = list(_generate_sites(rng, list(SQUARE_COUNTIES)[:7]))
    rows = []
    for site, parameter_code, day in itertools.product(sites, VALUE_RANGES, days):
        for _ in range(
            rng.choice([0, 1, 1, 2] if parameter_code[:2] == "88" else [0, 0, 1])
        ):
            value = _generate_measurement(rng, parameter_code, day)
            row = _make_reading(
                "daily", site, parameter_code, day, rng.choice([0] * 9 + [91])
            ) | {
                "arithmetic_mean": str(value),
                "first_max_value": f"{value * 1.3:.3f}",
                "sample_duration": rng.choice(["1 HOUR", "24 HOUR"]),
                "event_type": "Included" if value > 45 else "None",
            }
            rows.append(_inject_edge_cases(rng, row, EDGE_CASE_READING_VALUES, 0.02))
    hot_key_row = _make_reading("daily", sites[8], "88101", days[5], 0) | {
        "arithmetic_mean": "35"
    }
    skew_indices = range(len(rows) // 2)
    return rows + [
        hot_key_row | {"site_num": str(n % 500), "latitude": f"0.{n % 70:02}"}
        for n in skew_indices
    ]


def _generate_hourly_readings(rng: random.Random) -> list[Row]:
    days = (
        _make_date_range("2019-03-10", 1)
        + _make_date_range("2019-09-27", 5)
        + _make_date_range("2019-12-30", 4)
    )
    sites = list(_generate_sites(rng, ["01007", "01009"]))
    rows = []
    for site, parameter_code in itertools.product(sites, CATEGORIES):
        value = 0.0
        stuck_hours_left = 0
        gap_hours_left = 0
        for day, hour in itertools.product(days, range(24)):
            stuck_hours_left = (
                rng.randint(4, 30) if rng.random() < 0.02 else stuck_hours_left - 1
            )
            gap_hours_left = (
                rng.randint(1, 9) if rng.random() < 0.03 else gap_hours_left - 1
            )
            if stuck_hours_left <= 0:
                value = _generate_measurement(rng, parameter_code, day)
            if gap_hours_left > 0:
                continue
            versions = [(0, value)] + rng.choice(
                [[]] * 20 + [[(0, 12.0)], [(91, value + 1)]]
            )
            for days_late, measurement in versions:
                row = _make_reading("hourly", site, parameter_code, day, days_late)
                row |= {
                    "time_local": f"{hour:02}:00",
                    "sample_measurement": f"{measurement:g}",
                }
                rows.append(
                    _inject_edge_cases(rng, row, EDGE_CASE_READING_VALUES, 0.005)
                )
    rng.shuffle(rows)
    return rows


def _generate_wildfires(rng: random.Random) -> list[Row]:
    days = _make_date_range("2019-09-22", 12) + _make_date_range("2019-12-29", 6)
    rows = []
    for _ in range(300):
        fips = rng.choice(list(SQUARE_COUNTIES))
        day = rng.choice(days)
        west, south = _get_county_origin(fips)
        row = {
            "fire_name": rng.choice(["Ridge", "RIDGE ", "Flat"]),
            "fire_year": str(day.year),
            "discovery_doy": f"{day:%j}",
            "cont_doy": f"{day + dt.timedelta(days=rng.randint(0, 6)):%j}",
            "stat_cause_descr": rng.choice(["Lightning", "Campfire"]),
            "fire_size": f"{rng.choice([100, 250.5, 9000])}",
            "fire_size_class": rng.choice("AABBBCCCCDEG"),
            "latitude": f"{south + rng.choice([0.14, 0.15, 0.4]) + rng.random() / 99:.6f}",
            "longitude": f"{west + rng.choice([0.14, 0.15, 0.4]):.6f}",
            "state": STATES[fips[:2]],
            "fips_name": rng.choice([None, SQUARE_COUNTIES[fips]]),
            "reported_at": day + dt.timedelta(days=rng.choice([1, 1, 60])),
        }
        rows += [
            _inject_edge_cases(rng, row, EDGE_CASE_FIRE_VALUES, 0.06)
            for _ in range(rng.choice([1, 1, 2]))
        ]
    remote_fire_overrides = {
        "latitude": "0.2",
        "fips_name": None,
        "fire_size_class": "G",
        "state": "BB",
    }
    rows += [
        rows[0] | remote_fire_overrides | {"longitude": longitude}
        for longitude in ("2.1", "3.5", "7")
    ]
    fod_ids = rng.sample(range(-5, 10 * len(rows)), len(rows))
    return [row | {"fod_id": fod_id} for row, fod_id in zip(rows, fod_ids)]
