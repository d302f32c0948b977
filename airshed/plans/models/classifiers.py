"""Classifiers that predict missing labels for smoke events and fire causes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, when, zeroifnull

from airshed.functions.geo import to_cartesian
from airshed.functions.parsing import parse_double
from airshed.functions.statistics import null_unless
from airshed.operators.joins import broadcast_if_small
from airshed.plans.fires.typed import read_dated_fires
from airshed.plans.models import learning
from airshed.plans.models.learning import HOLDOUT_START, to_log_scale
from airshed.plans.readings.measurements import SITE_KEY, read_measurements
from airshed.plans.readings.parameters import DAILY, PM25
from airshed.sources.output import Destination, Output
from airshed.sources.scratch import materialize
from airshed.sources.tables import Source

# Flags that site operators set for days with and without an exceptional event.
EVENT_FLAGS = ("Included", "Excluded")
NO_EVENT_FLAG = "None"
LIGHTNING = "Lightning"
UNKNOWN_CAUSE = "Undetermined"
# Number of labelled fires at which a state's lightning share gets a shrinkage weight of 0.5.
SHRINKAGE_PRIOR_FIRES = 50


def smoke_event_classifier(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    holdout_start: dt.date = HOLDOUT_START,
) -> DataFrame:
    """Predict the smoke probability of each site day from `holdout_start` on, flagged or not.

    The model is trained on earlier operator event flags. Features are the daily mean and peak
    PM2.5, the site's running mean and seasonality. Holdout evaluation metrics are logged.
    """
    run = Output(spark, output)
    flag = col("event_type")
    label = F.max(when(flag.isin(*EVENT_FLAGS), 1).when(flag == NO_EVENT_FLAG, 0))
    cumulative_window = Window.partitionBy(*SITE_KEY).orderBy("record_date")
    features = [
        col("level"),
        avg("level").over(cumulative_window),
        zeroifnull(col("peak_level") - col("level")),
        *learning.build_seasonal_features("record_date"),
    ]
    site_days = materialize(
        read_measurements(
            spark, source, "site_num", "event_type", DAILY.peak, parameters=PM25
        )
        .filter("site_num is not null")
        .groupBy(*SITE_KEY, "record_date")
        .agg(
            label.alias("label"),
            to_log_scale(avg("value")).alias("level"),
            to_log_scale(F.max(parse_double(DAILY.peak))).alias("peak_level"),
        )
        .select(
            *SITE_KEY, "record_date", "label", learning.assemble_features(features)
        ),
        "site-days",
    )
    is_before_holdout = col("record_date") < holdout_start
    train_df = site_days.filter(is_before_holdout & isnotnull("label"))
    scored_df = learning.with_predicted_probability(
        site_days.filter(~is_before_holdout), train_df
    )
    return _publish_scores(
        run,
        "smoke_scores",
        scored_df.select(*SITE_KEY, "record_date", "label", "score"),
    )


def fire_cause_classifier(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    holdout_start: dt.date = HOLDOUT_START,
) -> DataFrame:
    """Predict the probability that lightning caused each undetermined or held-out fire.

    The model is trained on fires of known cause before `holdout_start`. Features are seasonality,
    location, state and size. Holdout evaluation metrics are logged.
    """
    run = Output(spark, output)
    cause = col("cause")
    label = null_unless((cause == LIGHTNING).cast("int"), cause != UNKNOWN_CAUSE)
    fires = read_dated_fires(spark, source).withColumn("label", label)
    is_training = (col("start_date") < holdout_start) & isnotnull("label")
    smoothed_count = count("*") + SHRINKAGE_PRIOR_FIRES
    state_stats = (
        fires.filter(is_training)
        .groupBy("state")
        .agg(
            (F.sum("label") / smoothed_count).alias("share"),
            (count("*") / smoothed_count).alias("trust"),
        )
    )
    features = [
        zeroifnull("share"),
        zeroifnull("trust"),
        *learning.build_seasonal_features("start_date"),
        *learning.build_nullable_features(
            to_log_scale("acres"), *to_cartesian().values()
        ),
    ]
    features_df = materialize(
        fires.join(broadcast_if_small(state_stats), "state", "left").select(
            "fod_id", "start_date", "label", learning.assemble_features(features)
        ),
        "fires",
    )
    scored_df = learning.with_predicted_probability(
        features_df.filter(~is_training), features_df.filter(is_training)
    )
    return _publish_scores(
        run, "lightning_scores", scored_df.select("fod_id", "label", "score")
    )


def _publish_scores(run: Output, name: str, scores: DataFrame) -> DataFrame:
    stored = run.write(name, scores)
    run.audit(f"{name}_quality", learning.evaluate_classifier(stored))
    return stored
