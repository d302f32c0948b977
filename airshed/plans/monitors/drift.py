"""Detection of sites whose readings drift from their peers, a sign of calibration problems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, trunc

from airshed.functions.statistics import round_for_comparison
from airshed.operators.joins import join_aggregates
from airshed.plans.readings.county_days import compute_site_day_means
from airshed.plans.readings.measurements import SITE_KEY
from airshed.plans.readings.parameters import PM25
from airshed.sources.scratch import materialize
from airshed.sources.tables import Source


def pm25_site_drift(
    spark: SparkSession, source: Source, *, min_days: int = 5, tolerance: float = 0.25
) -> DataFrame:
    """Compare each site's quarterly PM2.5 with that of the other sites in its county.

    Only `days` on which another site also reported are used, and a quarter needs at least
    `min_days` of them. `bias` is the site's relative difference from its peers. A constant bias
    may be due to location, such as a roadside, so `is_drifting` is set only if the bias changed by
    more than `tolerance` since the previous comparable quarter.
    """
    county_day_key = ["state_code", "county_code", "record_date"]
    site_days_df = materialize(
        compute_site_day_means(spark, source, {"pm25": PM25}), "site-days"
    )
    county_totals_df = site_days_df.groupBy(*county_day_key).agg(
        F.sum("pm25").alias("county_total"), count("*").alias("sites")
    )
    # Derive the leave-one-out mean from the county total to avoid a pairwise self-join of sites.
    peer_pm25 = (col("county_total") - col("pm25")) / (col("sites") - 1)
    quarterly_df = (
        join_aggregates(
            site_days_df, county_totals_df.filter("sites > 1"), county_day_key
        )
        .groupBy(*SITE_KEY, trunc("record_date", "quarter").alias("quarter_start"))
        .agg(
            count("*").alias("days"),
            round_for_comparison(avg("pm25")).alias("pm25"),
            round_for_comparison(avg(peer_pm25)).alias("peer_pm25"),
        )
        .filter((col("days") >= min_days) & (col("peer_pm25") > 0))
    )
    previous_bias = lag("bias").over(
        Window.partitionBy(*SITE_KEY).orderBy("quarter_start")
    )
    return (
        quarterly_df.withColumn("bias", col("pm25") / col("peer_pm25") - 1)
        .withColumn("bias_change", round_for_comparison(col("bias") - previous_bias))
        .withColumn("is_drifting", (F.abs("bias_change") > tolerance).eqNullSafe(True))
    )
