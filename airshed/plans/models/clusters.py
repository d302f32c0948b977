"""Cluster counties by air pollution and fire burden."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    expr,
    lit,
    stddev_pop,
    year,
)

from airshed.plans.exposure.smoke_days import (
    DEFAULT_SMOKE_RULE,
    SmokeRule,
    measured_days,
)
from airshed.sources.scratch import materialize
from airshed.sources.tables import Source

BURDEN_FEATURES = ("mean_pm25", "high_share", "fire_share", "smoke_share")
_MAX_INIT_ATTEMPTS = 10


def county_smoke_clusters(
    spark: SparkSession,
    source: Source,
    *,
    clusters: int = 5,
    min_days: int = 10,
    rule: SmokeRule = DEFAULT_SMOKE_RULE,
) -> DataFrame:
    """Cluster county years into groups such as clean, smoke-affected or polluted without fires.

    Runs k-means on the standardised `BURDEN_FEATURES` and numbers the clusters by ascending mean
    PM2.5. County years with fewer than `min_days` measured days are excluded.
    """
    share_conditions = {
        "high_share": "is_high",
        "fire_share": "fires > 0",
        "smoke_share": "is_smoke",
    }
    county_years = materialize(
        measured_days(spark, source, rule)
        .groupBy("stcountyfp", year("record_date").alias("year"))
        .agg(
            count("*").alias("days"),
            avg("pm25").alias("mean_pm25"),
            *(
                avg(expr(condition).cast("int")).alias(name)
                for name, condition in share_conditions.items()
            ),
        )
        .filter(col("days") >= min_days)
        .drop("days"),
        "county-years",
    )
    distinct_count, *feature_stats = county_years.agg(
        count_distinct(*BURDEN_FEATURES),
        *(array(avg(name), stddev_pop(name)) for name in BURDEN_FEATURES),
    ).first()
    if min(distinct_count, clusters) < 2:
        return county_years.withColumn("cluster", lit(0))

    standardised = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(BURDEN_FEATURES, feature_stats)
    )
    features_df = county_years.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    model = _fit_k_means(features_df, min(distinct_count, clusters))
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    cluster = cluster_ranks[col("prediction")]
    return model.transform(features_df).select(
        *county_years.columns, cluster.alias("cluster")
    )


def _fit_k_means(features_df: DataFrame, clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    for seed in range(_MAX_INIT_ATTEMPTS):
        model = KMeans(
            k=clusters, seed=seed, initSteps=2 + seed, tol=1e-9, maxIter=500
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
            break
    return model
