"""Input table schemas. Fields from CSV files remain strings until a job casts them."""

from __future__ import annotations

# Maps each readings column to its header in the delivered CSV files.
READING_HEADERS = {
    "state_code": "State Code",
    "county_code": "County Code",
    "site_num": "Site Num",
    "parameter_code": "Parameter Code",
    "poc": "POC",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "parameter_name": "Parameter Name",
    "date_local": "Date Local",
    "time_local": "Time Local",
    "sample_measurement": "Sample Measurement",
    "sample_duration": "Sample Duration",
    "event_type": "Event Type",
    "arithmetic_mean": "Arithmetic Mean",
    "first_max_value": "1st Max Value",
    "units_of_measure": "Units of Measure",
    "state_name": "State Name",
    "county_name": "County Name",
    "remark": "Remark",
}

_HOURLY_ONLY_COLUMNS = ("time_local", "sample_measurement")
_DAILY_ONLY_COLUMNS = (
    "sample_duration",
    "event_type",
    "arithmetic_mean",
    "first_max_value",
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def _readings(without: tuple[str, ...]) -> dict[str, str]:
    fields = {name: "string" for name in READING_HEADERS if name not in without}
    return {
        **fields,
        "category": "string",
        "source_file": "string",
        "landed_at": "timestamp_ntz",
    }


TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "daily_readings": _readings(without=_HOURLY_ONLY_COLUMNS),
    "hourly_readings": _readings(without=_DAILY_ONLY_COLUMNS),
    "wildfires": {
        "fod_id": "bigint",
        "fire_name": "string",
        "fire_year": "string",
        "discovery_doy": "string",
        "cont_doy": "string",
        "stat_cause_descr": "string",
        "fire_size": "string",
        "fire_size_class": "string",
        "latitude": "string",
        "longitude": "string",
        "state": "string",
        "fips_name": "string",
        "reported_at": "timestamp_ntz",
    },
    "zip_counties": {
        "zip": "string",
        "countyname": "string",
        "state": "string",
        "stcountyfp": "string",
    },
    "county_shapes": {
        "stcountyfp": "string",
        "state": "string",
        "county": "string",
        "rings": "array<array<struct<x:double,y:double>>>",
    },
    "county_population": {"stcountyfp": "string", "pop": "bigint"},
    "county_deaths": {
        "stcountyfp": "string",
        "year": "int",
        "age_from": "int",
        "age_to": "int",
        "deaths": "bigint",
    },
    "category_map": {"file_prefix": "string", "category": "string"},
    "file_catalog": {"file_name": "string", "published_on": "string"},
    "published_files": {
        "file_name": "string",
        "http_status": "int",
        "payload": "binary",
    },
    "stored_objects": {
        "object_key": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp_ntz",
        "payload": "binary",
    },
}

# Upstream job outputs that, if provided, the analyses read instead of the raw tables.
PRODUCT_SCHEMAS: dict[str, dict[str, str]] = {
    "pm25_county_day": {
        "stcountyfp": "string",
        "record_date": "date",
        "pm25": "double",
        "site_count": "bigint",
        "rec_count": "bigint",
    },
    "fire_cleansed": {
        "fod_id": "bigint",
        "start_date": "string",
        "stat_cause_descr": "string",
        "fire_size": "string",
        "fire_size_class": "string",
        "stcountyfp": "string",
        "state": "string",
    },
}
# Another optional upstream input: the output folder of `hourly_revision_upsert`.
MERGED_HOURLY = "merged_hourly"


def table_ddl(table: str, *columns: str) -> str:
    """Return a table's declared schema as Spark DDL, optionally limited to `columns`."""
    return ", ".join(
        f"{name} {TABLE_SCHEMAS[table][name]}"
        for name in columns or TABLE_SCHEMAS[table]
    )
