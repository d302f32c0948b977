"""County population lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

from airshed.operators.joins import broadcast_if_small
from airshed.sources.tables import Source, read_table


def with_population(df: DataFrame, source: Source) -> DataFrame:
    """Add the county population `pop` by joining on `stcountyfp`, defaulting to 0 if unknown."""
    population_df = broadcast_if_small(
        read_table(df.sparkSession, source, "county_population")
    )
    return df.join(population_df, "stcountyfp", "left").withColumn(
        "pop", zeroifnull("pop")
    )
