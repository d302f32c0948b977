"""Tests for the CLI and the options that override job defaults."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from airshed import cli, jobs
from airshed.plans.definitions import build_sql_definition
from airshed.plans.exposure.smoke_days import SmokeRule
from tests.comparison import (
    assert_matches_reference,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a CLI command using the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *args: cli.main(list(map(str, args)))


def test_threshold_and_window_options_change_exposure_estimate(
    spark, run, odd_tables, tmp_path
):
    job_name = "exposed_population_national"
    run(
        job_name,
        "--input",
        odd_tables,
        "--output",
        tmp_path,
        "--threshold",
        55,
        "--window-days",
        3,
    )
    output_df = spark.read.parquet(str(tmp_path / job_name)).select(
        "year", "exposed_pop", "person_days"
    )
    with connect_duckdb(odd_tables) as connection:
        scenarios = connection.sql(build_sql_definition("exposure_sensitivity"))
        expected = scenarios.filter(
            "threshold = 55 and window_days = 3 and fire_set = 'above_c'"
        )
        assert_same_rows(
            collect_rows(output_df), expected.select(*output_df.columns).fetchall()
        )


def test_writes_report_under_job_name_and_refuses_to_overwrite(
    spark, run, odd_tables, tmp_path, capsys
):
    job_name = "county_lookup_build"
    table_arg = f"zip_counties={odd_tables}/zip_counties.parquet"
    run(job_name, "--table", table_arg, "--output", tmp_path, "--show", 3)
    assert_matches_reference(
        spark.read.parquet(str(tmp_path / job_name)), job_name, odd_tables
    )
    assert "county_key" in capsys.readouterr().out

    with pytest.raises(SystemExit):
        run(job_name, "--table", table_arg, "--output", tmp_path)
    assert "exists already" in capsys.readouterr().err


def test_infers_option_types_from_defaults():
    def parse_args(*args):
        return cli.build_parser().parse_args([*args, "--output", "out"])

    assert parse_args("exposure_sensitivity", "--windows", "2", "5").windows == [2, 5]
    assert parse_args(
        "county_day_refresh", "--cutoff", "2020-01-01"
    ).cutoff == dt.datetime(2020, 1, 1)
    assert parse_args("fire_cleanse", "--above-class", "F").above_class == "F"
    assert parse_args("archive_expand").target is None
    with pytest.raises(SystemExit):
        parse_args("fire_cleanse", "--table", "fires=somewhere")


def test_rejects_negative_window_days():
    with pytest.raises(ValueError, match="window_days"):
        SmokeRule(window_days=-1)


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    help_text = cli.build_parser().format_help()
    assert [
        name for name in jobs.JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []
