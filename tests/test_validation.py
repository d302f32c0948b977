"""Tests that validation and repair parse each reading once and handle malformed input."""

from __future__ import annotations

import datetime as dt

import pytest

from airshed import jobs
from airshed.plans.readings.parameters import CADENCES
from airshed.plans.readings.quality import (
    cast_readings,
    read_known_counties,
    with_validation_result,
)
from airshed.sources.schemas import TABLE_SCHEMAS
from airshed.sources.tables import create_local_df, read_table
from tests import made_up
from tests.comparison import get_physical_plan, collect_rows
from tests.made_up_rows import summary

DAY = "2019-07-04"


@pytest.fixture
def tables_of(spark, tmp_path):
    """Return a factory that builds a source from daily readings, with 01001 as the only known county."""

    def make_source(daily_rows: list[made_up.Row]) -> dict:
        tables = {"daily_readings": daily_rows, "hourly_readings": []}
        tables_dir = made_up.write_tables(tmp_path / "tables", tables)
        counties_df = create_local_df(
            spark, [("01001",), ("01001",), (None,)], "stcountyfp string"
        )
        return {name: tables_dir / f"{name}.parquet" for name in tables} | {
            "zip_counties": counties_df
        }

    return make_source


@pytest.mark.parametrize("cadence", CADENCES, ids=lambda cadence: cadence.name)
def test_validation_outputs_do_not_reparse_fields(spark, odd_tables, cadence):
    readings_df = read_table(spark, odd_tables, cadence.table)
    validated_df = with_validation_result(
        readings_df, cadence, read_known_counties(spark, odd_tables)
    )
    parse_exprs = ("RLIKE(date_local", "try_cast(latitude", f"try_cast({cadence.mean}")
    expected_counts = [
        get_physical_plan(validated_df).count(expr) for expr in parse_exprs
    ]
    typed_df = cast_readings(validated_df.filter("verdict = 'ok'"), cadence)
    for output_df in (typed_df, validated_df.filter("verdict != 'ok'")):
        assert [
            get_physical_plan(output_df).count(expr) for expr in parse_exprs
        ] == expected_counts


def test_edge_case_readings_are_cast_or_quarantined_unchanged(
    spark, tables_of, tmp_path
):
    # Synthetic data: unusual number formats, corrupted and missing fields, with every row duplicated.
    parsed_values = {" 1.5 ": 1.5, "+2": 2.0, "3e1": 30.0, "-.5": -0.5}
    invalid_cases = [
        ({"site_num": None}, "missing_key"),
        ({"county_code": ""}, "unknown_county"),
        *(({"date_local": text}, "bad_time") for text in (None, "", "2019-02-30")),
        *(({"longitude": text}, "bad_position") for text in (None, "", "180.1", "NaN")),
        *(({"arithmetic_mean": text}, "bad_value") for text in (None, "12f")),
        *(({"first_max_value": text}, "bad_value") for text in ("", "1e999")),
    ]
    valid_rows = [summary("01001", DAY, text) for text in parsed_values]
    invalid_rows = [
        summary("01001", DAY, 1, verdict=verdict, **overrides)
        for overrides, verdict in invalid_cases
    ]
    jobs.readings_validate_load(
        spark, tables_of((valid_rows + invalid_rows) * 2), tmp_path / "out"
    )

    typed_df = spark.read.parquet(str(tmp_path / "out/daily_readings"))
    raw_columns = list(TABLE_SCHEMAS["daily_readings"])
    assert set(typed_df.columns) ^ set(raw_columns) == {
        "date_local",
        "record_date",
        "stcountyfp",
        "year",
    }
    actual = collect_rows(
        typed_df.select("arithmetic_mean", "first_max_value", "latitude", "record_date")
    )
    expected = [
        (value, value, 0.4, dt.date(2019, 7, 4)) for value in parsed_values.values()
    ]
    assert sorted(actual) == sorted(expected * 2)
    quarantined_rows = collect_rows(
        spark.read.parquet(str(tmp_path / "out/daily_quarantine"))
    )
    expected = [tuple(map(row.get, [*raw_columns, "verdict"])) for row in invalid_rows]
    assert sorted(quarantined_rows, key=str) == sorted(expected * 2, key=str)


def test_repair_reuses_values_parsed_during_validation(spark, tables_of):
    repaired_df = jobs.quarantine_repair(
        spark, tables_of([summary("01001", DAY, "1,5")])
    )
    assert "try_cast" not in get_physical_plan(repaired_df)
    assert collect_rows(repaired_df.select("latitude", "value", "verdict")) == [
        (0.4, 1.5, "ok")
    ]


def test_malformed_readings_are_repaired_or_quarantined_unchanged(
    spark, tables_of, tmp_path
):
    # Synthetic data: a row with every repairable error, plus copies that each add an unrepairable one.
    repairable_fields = {
        "state_code": "1",
        "county_code": "01",
        "latitude": None,
        "longitude": "",
    }
    unrepairable_cases = [
        ({"parameter_code": None}, "missing_key"),
        *(({"county_code": text}, "unknown_county") for text in ("", "0001", " 1")),
        *(({"date_local": text}, "bad_time") for text in (None, "", "2/30/2019")),
        *(({"first_max_value": text}, "bad_value") for text in (None, "", "1,2,3")),
    ]
    repairable_row = summary("01001", "7/4/2019", "-1,5", DAY, **repairable_fields)
    invalid_rows = [
        repairable_row | overrides | {"verdict": verdict}
        for overrides, verdict in unrepairable_cases
    ]
    readings = [summary("01001", DAY, 1), repairable_row, *invalid_rows] * 2
    repaired_df = jobs.quarantine_repair(spark, tables_of(readings), tmp_path / "out")

    columns = (
        "state_code",
        "county_code",
        "date_local",
        "latitude",
        "longitude",
        "value",
    )
    actual = collect_rows(repaired_df.filter("verdict = 'ok'").select(*columns))
    assert actual == [("01", "001", DAY, 0.4, 0.4, -1.5)] * 2
    recovered_df = spark.read.parquet(str(tmp_path / "out/daily_recovered"))
    assert recovered_df.columns[-5:] == [
        "landed_at",
        "mended",
        "stcountyfp",
        "record_date",
        "year",
    ]
    assert (
        collect_rows(recovered_df.select("longitude", "first_max_value"))
        == [(0.4, -1.5)] * 2
    )
    quarantined_rows = collect_rows(
        spark.read.parquet(str(tmp_path / "out/daily_quarantine"))
    )
    expected = [
        tuple(map(row.get, [*TABLE_SCHEMAS["daily_readings"], "verdict"]))
        for row in invalid_rows
    ]
    assert sorted(quarantined_rows, key=str) == sorted(expected * 2, key=str)
