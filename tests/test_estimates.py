"""Test approximate aggregates against exact results, and models on holdout and synthetic data."""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from airshed import jobs
from airshed.plans.definitions import build_sql_definition
from airshed.plans.models.clusters import BURDEN_FEATURES
from airshed.plans.models.learning import HOLDOUT_START
from airshed.plans.models.regressions import EFFECT_TERMS
from airshed.plans.readings.parameters import PM25, PM25_COMPONENTS
from airshed.plans.readings.sketches import QUANTILES
from airshed.sources.schemas import TABLE_SCHEMAS
from airshed.sources.tables import read_table
from tests import made_up
from tests.comparison import connect_duckdb

COUNTY_DAY_KEYS = ["stcountyfp", "record_date"]
SITE_DAY_KEYS = ["state_code", "county_code", "site_num", "record_date"]
HOLDOUT = pd.Timestamp(HOLDOUT_START)


@pytest.fixture(scope="module")
def larger_tables(data_folder) -> Path:
    """Return the path to a dataset large enough to train the models."""
    return data_folder / "sf0.1"


def query_reference(
    folder: Path, name: str, select_sql: str = "from result"
) -> pd.DataFrame:
    with connect_duckdb(folder) as connection:
        return connection.sql(
            f"with result as ({build_sql_definition(name)}) {select_sql}"
        ).df()


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas(date_as_object=False)


def get_sorted_keys(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted(pdf[columns].itertuples(index=False, name=None))


def log_transform(values):
    return np.log1p(np.maximum(values, 0))


def area_under_roc(scored: pd.DataFrame) -> float:
    labelled = scored.dropna(subset="label")
    positive_ranks = labelled.score.rank()[labelled.label == 1]
    n_pos = len(positive_ranks)
    n_neg = len(labelled) - len(positive_ranks)
    return (positive_ranks.sum() - n_pos * (n_pos + 1) / 2) / n_pos / n_neg


@pytest.mark.parametrize("tables", ["odd_tables", "larger_tables"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, tables):
    folder = request.getfixturevalue(tables)
    keys = ["parameter_code", "state_code", "year"]
    select_sql = "select parameter_code, state_code, year(record_date) as year, value from result"
    samples = query_reference(folder, "typed_hourly", select_sql).dropna()
    estimates = to_pandas(jobs.hourly_quantiles_approx(spark, folder)).set_index(keys)
    groups = samples.groupby(keys).value
    assert len(estimates) == len(groups)
    for key, values in groups:
        actual = estimates.loc[key]
        ordered = np.sort(values)
        size = len(values)
        assert (actual.samples, actual.min_value, actual.max_value) == (
            size,
            ordered[0],
            ordered[-1],
        )
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.002) * size), 1)
            max_rank = min(math.ceil((quantile + 0.002) * size), size)
            assert ordered[min_rank - 1] <= actual[name] <= ordered[max_rank - 1]


@pytest.mark.parametrize("tables", ["odd_tables", "larger_tables"])
def test_distinct_site_days_are_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    exact = query_reference(
        folder,
        "typed_readings",
        """select ['parameter_year', 'parameter', 'year', 'total'][grouping(parameter_code, y) + 1]
                as level, parameter_code, y as year, count(*) as row_count,
                count(distinct (state_code, county_code, site_num, record_date)) as exact
            from (select *, year(record_date) as y from result)
            where stcountyfp || site_num || parameter_code notnull and y notnull
            group by cube (parameter_code, y)""",
    )
    estimates = to_pandas(jobs.site_days_distinct_approx(spark, folder))
    joined = estimates.merge(exact.astype({"year": float}))
    assert len(joined) == len(estimates) == len(exact)
    assert (
        abs(joined.site_days - joined.exact) <= np.maximum(0.05 * joined.exact, 2)
    ).all()


def test_forecast_beats_persistence_baseline(spark, larger_tables, tmp_path):
    forecasts = to_pandas(jobs.pm25_next_day_forecast(spark, larger_tables, tmp_path))
    county_days = query_reference(larger_tables, "pm25_county_day")
    lagged = county_days.assign(
        record_date=county_days.record_date + pd.Timedelta(days=1)
    )
    pairs = county_days.merge(lagged, on=COUNTY_DAY_KEYS).query(
        "record_date >= @HOLDOUT"
    )
    assert get_sorted_keys(forecasts, COUNTY_DAY_KEYS) == get_sorted_keys(
        pairs, COUNTY_DAY_KEYS
    )

    model_rmse, baseline_rmse = (
        np.sqrt(
            np.mean(
                (log_transform(forecasts[name]) - log_transform(forecasts.pm25)) ** 2
            )
        )
        for name in ("forecast_pm25", "previous_pm25")
    )
    assert model_rmse < 0.98 * baseline_rmse
    (report,) = spark.read.parquet(str(tmp_path / "pm25_forecasts_quality")).collect()
    assert (report.forecast_rmse, report.previous_day_rmse) == pytest.approx(
        (model_rmse, baseline_rmse)
    )


def test_no_fire_model_beats_median_baseline(spark, larger_tables):
    predictions = to_pandas(jobs.pm25_no_fire_model(spark, larger_tables))
    county_days = query_reference(larger_tables, "county_day_exposure")
    assert get_sorted_keys(predictions, COUNTY_DAY_KEYS) == get_sorted_keys(
        county_days[county_days.record_date >= HOLDOUT], COUNTY_DAY_KEYS
    )

    median = county_days.query("record_date < @HOLDOUT and fires == 0").pm25.median()
    no_fire_days = predictions[predictions.fires == 0]
    model_mae, baseline_mae = (
        np.mean(abs(log_transform(estimate) - log_transform(no_fire_days.pm25)))
        for estimate in (no_fire_days.expected_pm25, median)
    )
    assert model_mae < 0.95 * baseline_mae
    excess = (predictions.pm25 - predictions.expected_pm25).clip(lower=0)
    assert np.allclose(predictions.attributed_pm25, excess * (predictions.fires > 0))


@pytest.mark.parametrize(
    ("job", "report", "least_area"),
    [
        (jobs.smoke_event_classifier, "smoke_scores_quality", 0.88),
        (jobs.fire_cause_classifier, "lightning_scores_quality", 0.74),
    ],
)
def test_classifier_exceeds_min_holdout_auc(
    spark, larger_tables, tmp_path, job, report, least_area
):
    scored = to_pandas(job(spark, larger_tables, tmp_path))
    assert scored.score.between(0, 1).all() and scored.label.isna().any()
    assert area_under_roc(scored) > least_area
    (metrics,) = spark.read.parquet(str(tmp_path / report)).collect()
    assert metrics.area_under_roc == pytest.approx(area_under_roc(scored), abs=1e-9)


# Maps each model to its key columns, its prediction column, and an input change that must not
# affect the predictions, given as (table, row predicate, column, replacement value).
_PM25_SINCE_PREDICATE = f"parameter_code in {PM25} and date_local >= "
DATA_LEAKAGE_CASES = {
    "pm25_next_day_forecast": (
        COUNTY_DAY_KEYS,
        "forecast_pm25",
        ("daily_readings", "date_local >= '2020-01-18'", "arithmetic_mean", "88"),
    ),
    "pm25_no_fire_model": (
        COUNTY_DAY_KEYS,
        "expected_pm25",
        ("daily_readings", f"{_PM25_SINCE_PREDICATE}'2020'", "arithmetic_mean", "88"),
    ),
    "smoke_event_classifier": (
        SITE_DAY_KEYS,
        "score",
        ("daily_readings", f"{_PM25_SINCE_PREDICATE}'2020'", "event_type", "Excluded"),
    ),
    "fire_cause_classifier": (
        ["fod_id"],
        "score",
        (
            "wildfires",
            "fire_year || discovery_doy like '202000_'",
            "stat_cause_descr",
            "Arson",
        ),
    ),
}


@pytest.mark.parametrize("name", DATA_LEAKAGE_CASES)
def test_model_has_no_data_leakage(spark, odd_tables, name):
    keys, prediction_col, (table, predicate, column, value) = DATA_LEAKAGE_CASES[name]
    source = {
        table_name: odd_tables / f"{table_name}.parquet" for table_name in TABLE_SCHEMAS
    }
    perturbed_df = read_table(spark, source, table).withColumn(
        column, when(expr(predicate), value).otherwise(col(column))
    )
    baseline, perturbed = (
        to_pandas(jobs.JOBS[name](spark, tables)).set_index(keys)[prediction_col]
        for tables in (source, source | {table: perturbed_df})
    )
    assert len(baseline) > 20 and np.isfinite(baseline).all() and (baseline >= 0).all()
    assert np.allclose(baseline, perturbed[baseline.index], atol=1e-6)


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_coefficients_match_ols_with_county_fixed_effects(spark, request, tables):
    folder = request.getfixturevalue(tables)
    county_days = query_reference(folder, "county_day_exposure").merge(
        query_reference(folder, "county_day_wide").drop(columns="pm25")
    )
    county_days = county_days.assign(log_acres=np.log1p(county_days.acres)).dropna(
        subset=list(EFFECT_TERMS)
    )
    design_matrix = np.column_stack(
        [county_days[list(EFFECT_TERMS)], pd.get_dummies(county_days.stcountyfp)]
    )
    slopes = np.linalg.lstsq(design_matrix, county_days.pm25)[0]
    counts = (len(county_days), county_days.stcountyfp.nunique())
    expected = [
        (term, pytest.approx(slope), *counts)
        for term, slope in zip(EFFECT_TERMS, slopes)
    ]
    assert (
        list(map(tuple, jobs.smoke_effect_regression(spark, folder).collect()))
        == expected
    )


def test_coefficients_are_null_when_a_term_is_constant(spark, odd_tables):
    source = {
        table_name: odd_tables / f"{table_name}.parquet" for table_name in TABLE_SCHEMAS
    }
    source["daily_readings"] = read_table(spark, source, "daily_readings").withColumn(
        "arithmetic_mean", expr("if(parameter_code = '70401', '33.3', arithmetic_mean)")
    )
    terms = jobs.smoke_effect_regression(spark, source).collect()
    assert [term.coefficient for term in terms] == [None] * 4 and terms[0].counties > 1


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_county_years_are_assigned_to_nearest_centroid(spark, request, tables):
    folder = request.getfixturevalue(tables)
    county_years = to_pandas(jobs.county_smoke_clusters(spark, folder)).sort_values(
        ["stcountyfp", "year"]
    )
    expected = query_reference(
        folder,
        "county_day_exposure",
        """select avg(pm25), avg(is_high::int), avg((fires > 0)::int), avg(is_smoke::int)
            from result group by stcountyfp, year(record_date) having count(*) >= 10
            order by stcountyfp, year(record_date)""",
    )
    features = county_years[list(BURDEN_FEATURES)]
    assert np.allclose(features, expected)

    scaled = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = scaled.groupby(county_years.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == county_years.cluster).all()


def test_apportionment_recovers_known_mixture(spark, tmp_path):
    rng, rows, true_smoke = random.Random(3), [], {}
    smoke_profile = (0.55, 0.012, 0.01)
    other_profile = (0.2, 0.003, 0.2)
    for day_offset in range(400):
        day = dt.date(2019, 1, 1) + dt.timedelta(days=day_offset)
        other = rng.uniform(7, 11)
        true_smoke[day] = smoke = rng.uniform(20, 120) if day_offset % 6 == 0 else 0.0
        masses = {"88101": smoke + other} | {
            code: (smoke * smoke_fraction + other * other_fraction)
            * rng.uniform(0.95, 1.05)
            for (code,), smoke_fraction, other_fraction in zip(
                PM25_COMPONENTS.values(), smoke_profile, other_profile
            )
        }
        site_day = dict.fromkeys(SITE_DAY_KEYS[:3], "1") | {"date_local": f"{day}"}
        # Simulate occasional instrument failures with missing values.
        values = {
            code: "n/a" if rng.random() < 0.05 else f"{masses[code]}" for code in masses
        }
        rows += [
            site_day | {"parameter_code": c, "arithmetic_mean": v}
            for c, v in values.items()
        ]
    made_up.write_tables(tmp_path, {"daily_readings": rows})

    apportioned = jobs.smoke_source_apportionment(spark, tmp_path).collect()
    assert len(apportioned) > 350
    for day in apportioned:
        assert day.smoke_pm25 + day.other_pm25 == pytest.approx(day.pm25)
        assert day.smoke_share == pytest.approx(
            true_smoke[day.record_date] / day.pm25, abs=0.1
        )


@pytest.mark.parametrize("job", jobs.JOBS_BY_SUBJECT["models"])
def test_model_handles_empty_input(spark, empty_tables, job):
    expected_rows = len(EFFECT_TERMS) if job is jobs.smoke_effect_regression else 0
    assert job(spark, empty_tables).count() == expected_rows
