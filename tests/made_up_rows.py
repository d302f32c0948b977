"""Builders for synthetic readings and fire reports, for tests with hand-computed expected results."""

from __future__ import annotations

import datetime as dt

from tests.made_up import STATES, Row


def summary(
    county: str, day: str, mean: object, landed: str | None = None, **columns
) -> Row:
    """Build a daily summary row. The parameter is PM2.5 unless overridden in `columns`."""
    measures = {
        "arithmetic_mean": str(mean),
        "first_max_value": str(mean),
        "event_type": "None",
    }
    return _make_reading("daily", county, day, landed) | measures | columns


def sample(
    county: str,
    day: str,
    hour: int,
    value: object,
    landed: str | None = None,
    **columns,
) -> Row:
    """Build an hourly sample row. The parameter is PM2.5 unless overridden in `columns`."""
    measures = {"time_local": f"{hour:02}:00", "sample_measurement": str(value)}
    return _make_reading("hourly", county, day, landed) | measures | columns


def make_fire(fire_id: int, county: str, county_name: str, day: str, **columns) -> Row:
    """Build a wildfire row. The fire is large (size class E) unless overridden in `columns`."""
    discovered_at = dt.datetime.fromisoformat(day)
    return {
        "fod_id": fire_id,
        "fire_year": str(discovered_at.year),
        "discovery_doy": f"{discovered_at:%j}",
        "fire_size": "500",
        "fire_size_class": "E",
        "state": STATES[county[:2]],
        "fips_name": county_name,
        "reported_at": discovered_at,
    } | columns


def _make_reading(cadence: str, county: str, day: str, landed: str | None) -> Row:
    return {
        "state_code": county[:2],
        "county_code": county[2:],
        "site_num": "0001",
        "parameter_code": "88101",
        "poc": "1",
        "latitude": "0.4",
        "longitude": "0.4",
        "date_local": day,
        "category": f"pm25_frm_{cadence}_summary",
        "source_file": f"{cadence}_88101_{landed or day}.csv",
        "landed_at": dt.datetime.fromisoformat(landed or day),
    }
