"""PM2.5 summary statistics shared by the hourly and lag profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from airshed.functions.statistics import total
from airshed.operators.order_statistics import with_median
from airshed.sources.scratch import materialize


def compute_pm25_distribution(
    df: DataFrame, keys: Sequence[str], count_col: str, threshold: float
) -> DataFrame:
    """Compute the row count, `mean_pm25`, exact `median_pm25` and `high_share` per `keys`.

    `count_col` names the output column for the row count.
    """
    histogram = materialize(
        df.groupBy(*keys, "pm25").agg(count("*").alias("rows")), "pm25"
    )
    pm25, row_count = col("pm25"), F.sum("rows")
    group_stats = histogram.groupBy(*keys).agg(
        row_count.alias(count_col),
        (F.sum(pm25 * col("rows")) / row_count).alias("mean_pm25"),
        (total("rows", pm25 > threshold) / row_count).alias("high_share"),
    )
    return with_median(
        group_stats, histogram, keys, "pm25", "rows", "median_pm25"
    ).select(*keys, count_col, "mean_pm25", "median_pm25", "high_share")
