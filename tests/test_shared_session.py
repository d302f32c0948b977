"""Test jobs in a SparkSession that other jobs have already used."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, expr

from airshed import jobs
from airshed.operators.counting import CountedInput
from airshed.plans.models import learning


@pytest.fixture(autouse=True)
def counted_before(spark):
    counted_input = CountedInput(spark.range(3))
    counted_input.confirm(len(counted_input.rows.collect()))


def test_smoke_classifier_runs_after_row_count_check(spark):
    # Synthetic data: every other day is a smoke day.
    readings_df = spark.range(60).selectExpr(
        "'01' state_code",
        "'001' county_code",
        "'0001' site_num",
        "'88101' parameter_code",
        "string(date'2019-11-22' + int(id)) date_local",
        "if(id % 2 = 0, '90', '5') arithmetic_mean",
        "if(id % 2 = 0, '150', '7') first_max_value",
        "if(id % 2 = 0, 'Included', 'None') event_type",
    )
    predictions = jobs.smoke_event_classifier(
        spark, {"daily_readings": readings_df}
    ).collect()
    assert len(predictions) == 20
    assert all(row.score == pytest.approx(row.label, abs=0.1) for row in predictions)


@pytest.mark.parametrize("positives", [(2, 6), (0, 0), (8, 8)])
def test_score_matches_positive_rate_for_identical_features(spark, positives):
    examples_df = spark.range(16).select(
        learning.assemble_features([col("id") >= 8]),
        expr(f"int(id % 8 < if(id < 8, {positives[0]}, {positives[1]})) label"),
    )
    for row in learning.with_predicted_probability(examples_df, examples_df).collect():
        assert row.score == pytest.approx(positives[int(row.features[0])] / 8, abs=0.01)


def test_fire_cause_classifier_runs_after_row_count_check(spark):
    # Synthetic data: lightning fires occur in summer and debris fires in spring.
    fires_df = spark.range(60).selectExpr(
        "id fod_id",
        "string(null) fire_name",
        "string(2018 + id div 20) fire_year",
        "if(id % 2 = 0, '200', '80') discovery_doy",
        "string(null) cont_doy",
        "if(id % 2 = 0, 'Lightning', 'Debris Burning') stat_cause_descr",
        "'5' fire_size",
        "'B' fire_size_class",
        "if(id % 5 = 0, null, '40') latitude",
        "'-110' longitude",
        "'AA' state",
        "string(null) fips_name",
        "timestamp_ntz'2021-01-01' reported_at",
    )
    predictions = jobs.fire_cause_classifier(spark, {"wildfires": fires_df}).collect()
    assert sorted(row.fod_id for row in predictions) == list(range(40, 60))
    assert all(row.score == pytest.approx(row.label, abs=0.1) for row in predictions)
