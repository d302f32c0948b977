"""PM2.5 imputation for unmeasured counties from neighbouring counties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from airshed.functions.statistics import null_unless
from airshed.operators.joins import broadcast_if_small
from airshed.plans.counties.shapes import read_county_neighbours
from airshed.plans.readings.county_days import COUNTY_DAY_KEY, pm25_county_day
from airshed.sources.scratch import materialize
from airshed.sources.tables import Source, read_table


def pm25_neighbour_fill(
    spark: SparkSession, source: Source, *, rings: int = 3
) -> DataFrame:
    """Impute missing daily PM2.5 iteratively, up to `rings` hops from a measured county.

    A county without a value gets the mean of its neighbours from earlier rounds, counted in
    `donors`. `fill_round` is the iteration that filled it, or 0 for a measured county. Site
    coordinates are not required.
    """
    counties = read_table(spark, source, "county_shapes", "stcountyfp")
    # Self-loops carry existing values forward, so each iteration reads the previous result only
    # once and the query plan grows by one join per iteration instead of doubling.
    edges = read_county_neighbours(spark, source).union(
        counties.select("stcountyfp", "stcountyfp")
    )
    edges = broadcast_if_small(materialize(edges, "neighbours"))

    county_days = (
        pm25_county_day(spark, source)
        .join(broadcast_if_small(counties), "stcountyfp", "semi")
        .selectExpr(*COUNTY_DAY_KEY, "0 as fill_round", "pm25", "0 as donors")
        # Dates are independent, so this is the only shuffle. The joins below fan out the rows.
        .repartition(spark.sparkContext.defaultParallelism, "record_date")
    )
    is_self_loop = col("stcountyfp") == col("neighbour_stcountyfp")
    for fill_round in range(1, rings + 1):
        fill_exprs = {
            "fill_round": lit(fill_round),
            "pm25": avg("pm25"),
            "donors": count("*"),
        }
        county_days = (
            county_days.join(edges, "stcountyfp")
            .groupBy(col("neighbour_stcountyfp").alias("stcountyfp"), "record_date")
            .agg(
                *(
                    coalesce(F.max(null_unless(c, is_self_loop)), expr).alias(c)
                    for c, expr in fill_exprs.items()
                )
            )
        )
    return county_days.withColumn("donors", col("donors").cast("int"))
