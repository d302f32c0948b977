"""Test jobs on small synthetic inputs against hand-computed results, independent of the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from airshed.jobs import JOBS
from airshed.sources.schemas import TABLE_SCHEMAS
from tests import made_up
from tests.comparison import assert_same_rows, collect_rows
from tests.made_up_rows import make_fire, sample, summary

ORM = "01009"
TOR = "01001"
PENA = "01007"
VASH = "02003"
LONE = "02005"
KM_PER_DEGREE = math.radians(6371)


class Example(NamedTuple):
    tables: dict[str, list]
    columns: str
    rows: list[tuple]


def july_date(day: int, hour: int | None = None) -> dt.date:
    return dt.date(2019, 7, day) if hour is None else dt.datetime(2019, 7, day, hour)


def make_daily_reading(day: int, mean: object, county: str = ORM, **overrides) -> dict:
    return summary(
        county,
        str(july_date(day)),
        mean,
        **{"latitude": "0", "longitude": "0", **overrides},
    )


def make_hourly_readings(
    day: int, start_hour: int, *values: object, **overrides
) -> list[dict]:
    """Build readings for consecutive hours, rolling over at midnight. A `None` value skips that hour."""
    return [
        sample(ORM, str(july_date(day + hour // 24)), hour % 24, value, **overrides)
        for hour, value in enumerate(values, start_hour)
        if value is not None
    ]


def make_expanded_object(key: str, size_bytes: int, day: int) -> dict:
    """Build a `stored_objects` row under the prefix for extracted archives."""
    metadata = {"size_bytes": size_bytes, "modified_at": july_date(day, 0)}
    return {"object_key": f"input/AQ_DATA_UNZIP/{key}", "payload": b"", **metadata}


def square_area_km2(south_lat: float, side_deg: float) -> float:
    """Approximate the area of a lat/lon square as a trapezoid, since it narrows towards the pole."""
    widths = (
        math.cos(math.radians(latitude))
        for latitude in (south_lat, south_lat + side_deg)
    )
    return (side_deg * KM_PER_DEGREE) ** 2 * sum(widths) / 2


ORM_AREA_KM2 = square_area_km2(0, 0.5) - square_area_km2(0.125, 0.125)
ORM_FIRE = make_fire(
    1, ORM, "Orm County", "2019-07-10", latitude="0.25", longitude="0.4", cont_doy="192"
)
TOR_FIRE = make_fire(
    2, TOR, "Tor Parish", "2019-07-20", latitude="-0.25", longitude="-0.25"
)
# A fire starts in Orm on July 10 and its smoke reaches two neighbouring counties. Tor has a later fire but no monitor.
JULY_SMOKE_TABLES = {
    "wildfires": [ORM_FIRE, TOR_FIRE],
    "daily_readings": [
        *(make_daily_reading(day, 7 + day) for day in range(1, 6)),
        make_daily_reading(10, 50, event_type="Included"),
        make_daily_reading(11, 110, landed="2019-12-01"),
        make_daily_reading(12, 20),
        make_daily_reading(11, 40, PENA, event_type="Excluded"),
        *(
            make_daily_reading(day, mean, VASH)
            for day, mean in ((11, 60), (12, 70), (20, 10))
        ),
        make_daily_reading(25, 80, LONE, event_type=None),
        *(
            make_daily_reading(day, mean, parameter_code="42101")
            for day, mean in ((1, 0.2), (10, 0.5), (11, 0.7))
        ),
    ],
    "county_population": [
        {"stcountyfp": county, "pop": pop}
        for county, pop in {ORM: 1000, PENA: 200, TOR: 30, VASH: 50, LONE: 20}.items()
    ],
    "county_deaths": [
        {"stcountyfp": ORM, "year": 2019, "age_from": age, "deaths": deaths}
        for age in (0, 25, 45, 65, 75, 85)
        for deaths in (1, 2)
    ],
}

EXAMPLES = {
    "exposed_population_by_state": Example(
        JULY_SMOKE_TABLES,
        "*",
        [
            ("01", 2019, 1, 1000, 2000, 1230, 1000 / 1230, 1),
            ("02", 2019, 0, 0, 0, 70, 0.0, 2),
        ],
    ),
    "regional_smoke_events": Example(
        JULY_SMOKE_TABLES,
        "*",
        [(july_date(10), ORM, july_date(12), 3, 5, 2, 110.0, 1250, 2300)],
    ),
    "smoke_excess_pm25": Example(
        JULY_SMOKE_TABLES,
        "record_date baseline_days baseline_pm25 excess_pm25 excess_dose",
        [
            (july_date(10), 5, 10.0, 40.0, 4e4),
            (july_date(11), 5, 10.0, 100.0, 1e5),
            (july_date(12), 5, 10.0, 10.0, 1e4),
        ],
    ),
    "smoke_attributable_deaths": Example(
        JULY_SMOKE_TABLES,
        "*",
        [
            (
                "01",
                2019,
                3,
                0,
                1.5e5,
                12 / 365.25 * (3 - 1.0065**-4 - 1.0065**-10 - 1.0065**-1),
            )
        ],
    ),
    "smoke_attribution_check": Example(
        JULY_SMOKE_TABLES,
        "*",
        [
            ("01", 2019, 1, 1, 1, 0, 0, 0.5, 0.5, 200, 1000),
            ("02", 2019, 0, 0, 0, 2, 1, None, None, 0, 0),
        ],
    ),
    "unmonitored_population": Example(
        JULY_SMOKE_TABLES, "*", [("01", 2019, 16, 13, 5240, 1, 30)]
    ),
    "monitor_siting_priority": Example(
        JULY_SMOKE_TABLES,
        "stcountyfp fire_days blind_days blind_person_days state_rank",
        [(ORM, 8, 5, 5000, 1), (TOR, 8, 8, 240, 2)],
    ),
    "exposed_population_gap_filled": Example(
        JULY_SMOKE_TABLES, "*", [(2019, 1000, 1030, 2000, 2030, 5180)]
    ),
    "pm25_interpolation_check": Example(
        JULY_SMOKE_TABLES,
        "*",
        [
            (2019, 25.0, 3, 35 / 3, 155 / 3, 2, 2, 1),
            (2019, 75.0, 2, -17.5, 32.5, 2, 1, 0),
        ],
    ),
    "fire_before_after_pm25": Example(
        JULY_SMOKE_TABLES,
        "*",
        [
            (1, ORM, july_date(10), 3, 3, 11.0, 60.0, 110.0, 1),
            (2, TOR, july_date(20), 0, 0, *[None] * 4),
        ],
    ),
    "fire_lag_response": Example(
        JULY_SMOKE_TABLES,
        "lag_days median_pm25",
        [(-7, 10.0), (-6, 11.0), (-5, 12.0), (0, 50.0), (1, 110.0), (2, 20.0)],
    ),
    "pm25_annual_statistics": Example(
        JULY_SMOKE_TABLES,
        "stcountyfp measured_days high_days smoke_days mean_pm25 p98_pm25 p98_without_smoke",
        [
            (ORM, 8, 2, 2, 28.75, 110.0, 20.0),
            (PENA, 1, 1, 0, 40.0, 40.0, 40.0),
            (VASH, 3, 2, 0, 140 / 3, 70.0, 70.0),
            (LONE, 1, 1, 0, 80.0, 80.0, 80.0),
        ],
    ),
    "population_weighted_pm25": Example(
        JULY_SMOKE_TABLES,
        "*",
        [
            ("01", july_date(1), 8200, 238_000 / 8200, 5000, 1000, 2200, 0),
            ("02", july_date(1), 170, 8600 / 170, 50, 0, 120, 0),
        ],
    ),
    "exposed_population_daily": Example(
        JULY_SMOKE_TABLES,
        "*",
        [
            *((july_date(day), 1000, 0, 0, 0, 0) for day in range(1, 6)),
            (july_date(10), 1000, 1, 1000, 1000, 1000),
            (july_date(11), 1250, 1, 1000, 1000, 1000),
            (july_date(12), 1050, 0, 0, 1000, 1000),
            (july_date(20), 50, 0, 0, 0, 1000),
            (july_date(25), 20, 0, 0, 0, 1000),
        ],
    ),
    "exposure_by_distance": Example(
        JULY_SMOKE_TABLES,
        "stcountyfp pm25 nearest_fod_id",
        [
            (ORM, 50.0, 1),
            (ORM, 110.0, 1),
            (PENA, 40.0, 1),
            (VASH, 60.0, 1),
            (VASH, 70.0, 1),
        ],
    ),
    "exposure_restatement": Example(
        JULY_SMOKE_TABLES,
        "*",
        [
            (ORM, july_date(10), "unchanged", 50.0, 50.0, 1, 1),
            (ORM, july_date(11), "added", None, 110.0, None, 1),
        ],
    ),
    "copollutant_smoke_contrast": Example(
        JULY_SMOKE_TABLES,
        "*",
        [("42101", "clear", 1, 0.2, 1.0), ("42101", "smoke", 2, 0.6, 3.0)],
    ),
    "active_fires_daily": Example(
        JULY_SMOKE_TABLES,
        "active_date active_fires new_fires active_acres",
        [
            (july_date(10), 1, 1, 500.0),
            (july_date(11), 1, 0, 500.0),
            (july_date(20), 1, 1, 500.0),
        ],
    ),
    "pm25_neighbour_fill": Example(
        {
            "daily_readings": [
                make_daily_reading(1, 10, TOR),
                make_daily_reading(1, 50, LONE),
            ]
        },
        "stcountyfp fill_round pm25 donors",
        [
            *((TOR, 0, 10.0, 0), ("01003", 1, 10.0, 1), (PENA, 1, 10.0, 1)),
            *((LONE, 0, 50.0, 0), ("01011", 1, 50.0, 1), (VASH, 1, 50.0, 1)),
            *(
                ("01005", 2, 30.0, 2),
                (ORM, 2, 30.0, 4),
                ("02001", 2, 30.0, 2),
                ("01510", 3, 30.0, 1),
            ),
        ],
    ),
    "county_air_quality_index": Example(
        {
            "daily_readings": [
                *(
                    make_daily_reading(day, mean)
                    for day, mean in enumerate([12.09, 35.5, 350.4, 500.4, 650.4], 1)
                ),
                make_daily_reading(6, 504, parameter_code="81102"),
                make_daily_reading(
                    7, "n/a", parameter_code="42401", first_max_value="400"
                ),
                make_daily_reading(8, 0.404, parameter_code="44201"),
                make_daily_reading(8, 20),
                make_daily_reading(9, 0.504, parameter_code="44201"),
            ],
            "hourly_readings": make_hourly_readings(
                10, 0, *[0] * 8, 35.2, *[0] * 8, parameter_code="42101"
            ),
        },
        "record_date aqi main_pollutant concern",
        [
            (july_date(1), 50, "pm25", "good"),
            (july_date(2), 101, "pm25", "unhealthy_for_sensitive_groups"),
            (july_date(3), 400, "pm25", "hazardous"),
            (july_date(4), 500, "pm25", "hazardous"),
            (july_date(5), 599, "pm25", "hazardous"),
            (july_date(6), 400, "pm10", "hazardous"),
            (july_date(7), 232, "so2", "very_unhealthy"),
            (july_date(8), 300, "ozone", "very_unhealthy"),
            (july_date(9), 400, "ozone", "hazardous"),
            (july_date(10), 50, "co", "good"),
        ],
    ),
    "stream_monitor_silence": Example(
        {
            "hourly_readings": [
                sample(ORM, "2019-09-30", 5, 9),
                sample(ORM, "2019-07-01", 5, 9, landed="2021-06-08", site_num="0002"),
            ]
        },
        "site_num silent_days is_silent",
        [("0001", 0, False), ("0002", 91, True)],
    ),
    "smoke_source_apportionment": Example(
        {
            "daily_readings": [
                make_daily_reading(1, 321),
                make_daily_reading(1, 3, parameter_code="72102"),
            ]
        },
        "pm25 smoke_share smoke_pm25 other_pm25",
        [(321.0, None, None, None)],
    ),
    "monitor_day_summary": Example(
        {
            "hourly_readings": make_hourly_readings(
                1, 20, 9, 3, None, 9, 6, 6, 3, "n/a"
            )
            + make_hourly_readings(1, 21, -3, landed="2020-01-01")
        },
        "record_date samples mean_value max_value max_hour valid_windows max_8h_mean",
        [
            (july_date(1), 3, 5.0, 9.0, 20, 2, 5.0),
            (july_date(2), 3, 5.0, 6.0, 0, 0, None),
        ],
    ),
    "pm25_spike_flags": Example(
        {
            "hourly_readings": make_hourly_readings(1, 22, 10, 20, 126, 30, 40)
            + make_hourly_readings(5, 0, 10, 20, 125, 30, 40)
        },
        "sample_time neighbours local_median excess",
        [(july_date(2, 0), 4, 25.0, 101.0)],
    ),
    "stuck_sensor_runs": Example(
        {
            "hourly_readings": make_hourly_readings(
                1, 21, 12, "12.0", 12, 12, 12, 12, None, *[12] * 5
            )
        },
        "first_hour last_hour run_hours",
        [(july_date(1, 21), july_date(2, 2), 6)],
    ),
    "county_pm25_nowcast": Example(
        {"hourly_readings": make_hourly_readings(1, 23, 30, 40, 200)},
        "sample_time weight nowcast_pm25",
        [(july_date(2, 0), 0.75, 62.5 / 1.75), (july_date(2, 1), 0.5, 130.0)],
    ),
    "pm25_diurnal_profile": Example(
        {
            "wildfires": [ORM_FIRE],
            "hourly_readings": make_hourly_readings(9, 3, 5)
            + make_hourly_readings(10, 3, 30)
            + make_hourly_readings(17, 3, 50),
        },
        "*",
        [("01", False, 3, 1, 5.0, 5.0, 0.0), ("01", True, 3, 2, 40.0, 40.0, 0.5)],
    ),
    "county_wind_daily": Example(
        {
            "hourly_readings": make_hourly_readings(
                1, 0, 2, 2, 9, parameter_code="70201"
            )
            + make_hourly_readings(1, 0, 90, 180, parameter_code="70202")
        },
        "*",
        [(ORM, july_date(1), 2, 2.0, math.sqrt(2), 135.0)],
    ),
    "daily_hourly_reconcile": Example(
        {
            "daily_readings": [make_daily_reading(1, 10), make_daily_reading(2, 10)],
            "hourly_readings": make_hourly_readings(1, 0, 12, 14),
        },
        "*",
        [("88101", ORM, 2019, 1, 1, 0, 3.0, 3.0)],
    ),
    "collocated_monitor_precision": Example(
        {
            "daily_readings": [
                make_daily_reading(1, 9),
                make_daily_reading(1, 10, poc="2"),
                make_daily_reading(1, 11, poc="3"),
                make_daily_reading(2, 99),
            ]
        },
        "days variation largest_gap meets_goal",
        [(1, 0.1, 2.0, True)],
    ),
    "pm25_site_drift": Example(
        {
            "daily_readings": [
                summary(ORM, f"2019-{month}-0{day}", mean, site_num=site)
                for site, month, mean in (
                    ("1", "03", 10),
                    ("2", "03", 10),
                    ("1", "04", 13),
                    ("2", "04", 10),
                )
                for day in range(1, 6)
            ]
        },
        "site_num bias is_drifting",
        [
            ("1", 0.0, False),
            ("2", 0.0, False),
            ("1", 0.3, True),
            ("2", 10 / 13 - 1, False),
        ],
    ),
    "site_location_history": Example(
        {
            "daily_readings": [
                make_daily_reading(1, 5),
                make_daily_reading(4, 5, latitude="0.0"),
                make_daily_reading(6, 5, latitude="1"),
                make_daily_reading(9, 5),
            ]
        },
        "version latitude valid_from valid_to days_seen",
        [
            (1, 0.0, july_date(1), july_date(6), 2),
            (2, 1.0, july_date(6), july_date(9), 1),
            (3, 0.0, july_date(9), None, 1),
        ],
    ),
    "quarantine_repair": Example(
        {
            "daily_readings": [
                make_daily_reading(2, 5, latitude="0.3"),
                make_daily_reading(
                    3,
                    "12,5",
                    state_code="1",
                    county_code="9",
                    date_local="7/4/2019",
                    latitude="95",
                ),
                make_daily_reading(1, 6, latitude=None),
                make_daily_reading(5, "1,2,3", date_local="2/30/2019"),
            ]
        },
        "county_code date_local latitude value old_verdict verdict",
        [
            ("009", "2019-07-04", 0.3, 12.5, "unknown_county", "ok"),
            ("009", "2019-07-01", None, 6.0, "bad_position", "bad_position"),
            ("009", "2/30/2019", 0.0, None, "bad_time", "bad_time"),
        ],
    ),
    "arrival_delays": Example(
        {
            "daily_readings": [
                make_daily_reading(1, 5, landed=day)
                for day in ("2019-07-02", "2019-07-04", "2019-10-09")
            ]
        },
        "row_count median_days p95_days late_share",
        [(3, 3, 100, 1 / 3)],
    ),
    "fire_weather_rates": Example(
        {
            "wildfires": [ORM_FIRE, TOR_FIRE],
            "daily_readings": [
                make_daily_reading(day, mean, parameter_code=code)
                for code, means in (("70101", (19, 31, 34)), ("70401", (70, 15, 5)))
                for day, mean in enumerate(means, 9)
            ],
        },
        "*",
        [(15.0, 60.0, 1, 0, 0, 0, 0.0, 0.0), (30.0, 0.0, 2, 1, 1, 1, 500.0, 0.5)],
    ),
    "fire_county_conflicts": Example(
        {"wildfires": [ORM_FIRE, TOR_FIRE | {"latitude": "0.75", "longitude": "0.75"}]},
        "*",
        [(2, TOR, LONE, True)],
    ),
    "fire_cleanse_rejects": Example(
        {
            "wildfires": [
                TOR_FIRE,
                make_fire(3, TOR, "San Orm Alto County", "2019-07-01"),
                make_fire(4, TOR, None, "2019-07-01"),
                make_fire(5, TOR, "Nowhere", "2019-07-01"),
            ]
        },
        "fod_id matches reason",
        [(3, 2, "ambiguous"), (4, 0, "no_coordinates"), (5, 0, "unknown_county")],
    ),
    "category_inventory": Example(
        {
            "stored_objects": [
                make_expanded_object("co_daily/a.csv", 10, 1),
                make_expanded_object("co_daily/_b.csv", 20, 2),
                make_expanded_object("co_daily/c.CSV", 40, 3),
                make_expanded_object("co_daily/old/d.csv", 80, 4),
                make_expanded_object("co_hourly/", 0, 5),
                make_expanded_object("hourly_or_daily/e.csv", 1, 6),
                make_expanded_object("Daily.csv", 2, 7),
                make_expanded_object("/f.csv", 4, 8),
            ]
        },
        "*",
        [
            ("co_daily", "daily", 4, 2, 30, july_date(4, 0)),
            ("co_hourly", "hourly", 0, 0, 0, july_date(5, 0)),
            ("hourly_or_daily", "daily", 1, 1, 1, july_date(6, 0)),
            ("Daily.csv", "skipped", 1, 0, 0, july_date(7, 0)),
        ],
    ),
    "rollup_reduction_audit": Example(
        {
            "daily_readings": [
                *[make_daily_reading(1, 5), make_daily_reading(1, 5, county_code=None)]
                * 2,
                make_daily_reading(1, 6, site_num="0002"),
                make_daily_reading(1, 7, date_local="7/1/2019"),
            ],
            "hourly_readings": make_hourly_readings(1, 22, 5, 6, 7),
            "category_map": [
                {"file_prefix": "daily_44201", "category": "ozone_daily_summary"},
                {"file_prefix": "daily_88101", "category": "pm25_frm_daily_summary"},
                {"file_prefix": "annual", "category": "annual_summary"},
            ],
        },
        "*",
        [
            ("daily", "pm25_frm_daily_summary", 6, 3, 2.0),
            ("daily", "ozone_daily_summary", 0, 0, None),
            ("hourly", "pm25_frm_hourly_summary", 3, 2, 1.5),
        ],
    ),
    # The sites are located in the county, in its enclave city, in a lake, and at a corner shared by four counties.
    "site_location_check": Example(
        {
            "daily_readings": [
                make_daily_reading(1, 5, latitude="0.4", longitude="0.4"),
                make_daily_reading(
                    1, 5, site_num="0002", latitude="0.2", longitude="0.2"
                ),
                make_daily_reading(
                    1, 5, site_num="0003", latitude="-0.25", longitude="0.75"
                ),
                make_daily_reading(1, 5, site_num="0004"),
                make_daily_reading(1, 5, site_num="0005", latitude="north"),
                make_daily_reading(1, 5, site_num=None),
            ],
            "hourly_readings": make_hourly_readings(1, 0, 5, 6),
        },
        "site_num row_count located_stcountyfp verdict",
        [
            ("0001", 3, ORM, "ok"),
            ("0002", 1, "01510", "other_county"),
            ("0003", 1, None, "outside"),
            ("0004", 1, TOR, "other_county"),
            ("0005", 1, None, "no_position"),
        ],
    ),
    # ORM shares a one-degree border with VASH along a meridian and with PENA along the equator.
    # VASH and PENA touch only at a corner.
    "county_adjacency": Example(
        {
            "county_shapes": [
                {
                    "stcountyfp": county,
                    "state": county[:2],
                    "rings": [made_up.make_square(*corner, 1)],
                }
                for county, corner in ((ORM, (0, 0)), (VASH, (1, 0)), (PENA, (0, -1)))
            ]
        },
        "*",
        [
            (ORM, VASH, KM_PER_DEGREE, False),
            (VASH, ORM, KM_PER_DEGREE, False),
            (ORM, PENA, KM_PER_DEGREE, True),
            (PENA, ORM, KM_PER_DEGREE, True),
        ],
    ),
    "county_burned_share": Example(
        {
            "wildfires": [
                ORM_FIRE,
                ORM_FIRE | {"fod_id": 2, "fire_size": "n/a", "fire_size_class": "A"},
                ORM_FIRE | {"fod_id": 3, "latitude": "-0.25", "longitude": "0.75"},
                ORM_FIRE | {"fod_id": 4, "fire_year": None},
            ]
        },
        "*",
        [(ORM, 2019, 2, 2.0234282112, ORM_AREA_KM2, 2.0234282112 / ORM_AREA_KM2)],
    ),
    "fire_season_totals": Example(
        {
            "wildfires": [
                make_fire(
                    1,
                    ORM,
                    "Orm",
                    "2018-07-01",
                    stat_cause_descr="Lightning",
                    fire_size="300",
                ),
                make_fire(2, ORM, "Orm", "2019-07-01", stat_cause_descr="Lightning"),
                make_fire(
                    3, ORM, "Orm", "2019-07-02", fire_size="1", fire_size_class="B"
                ),
            ]
        },
        "*",
        [
            row
            for level, state in (("year", None), ("year_state", "AA"))
            for row in (
                (level, 2018, state, None, 1, 1, 300.0, 300.0, None),
                (level, 2019, state, None, 2, 1, 501.0, 250.5, 1),
                (f"{level}_cause", 2018, state, "Lightning", 1, 1, 300.0, 300.0, None),
                (f"{level}_cause", 2019, state, "Lightning", 1, 1, 500.0, 500.0, 0),
                (f"{level}_cause", 2019, state, None, 1, 0, 1.0, 1.0, None),
            )
        ],
    ),
    # In Orm the reference method reads 2x + 1 with residuals of +/-1. Vash has only one paired observation.
    "pm25_method_calibration": Example(
        {
            "daily_readings": [
                *(
                    make_daily_reading(
                        day, mean, site_num=str(site), parameter_code=code
                    )
                    for day in range(1, 9)
                    for site, means in enumerate([(2, 4), (2, 6), (6, 12), (6, 14)])
                    for code, mean in zip(("88502", "88101"), means)
                ),
                make_daily_reading(9, 500),
                make_daily_reading(1, 5, VASH, parameter_code="88502"),
                *(make_daily_reading(1, mean, VASH) for mean in (7, 9)),
            ]
        },
        "*",
        [("01", 32, 2.0, 1.0, 1.0, math.sqrt(30)), ("02", 1, None, None, None, 3.0)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs in a thread pool, since a single small job leaves most cores idle."""
    base_dir = tmp_path_factory.mktemp("examples")
    geo_tables = {
        name: made_up.country()[name] for name in ("zip_counties", "county_shapes")
    }

    def run_job(name: str) -> list[tuple]:
        tables, columns, _ = EXAMPLES[name]
        tables_dir = made_up.write_tables(
            base_dir / name, dict.fromkeys(TABLE_SCHEMAS, ()) | geo_tables | tables
        )
        return collect_rows(JOBS[name](spark, tables_dir).select(*columns.split()))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(5)
    yield {case["name"]: pool.submit(run_job, case["name"]) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_hand_computed_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].rows)
