"""Tracking of delivered files, so that incremental jobs process each file exactly once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airshed.functions.dates import timestamp_ntz_literal
from airshed.operators.joins import broadcast_if_small
from airshed.sources.store import Store, StoredTable

# When the tables were first published.
PUBLICATION_CUTOFF = dt.datetime(2019, 10, 1)

# The key includes `landed_at`, so a file resent under the same name is a new delivery.
DELIVERY_KEY = ("category", "source_file", "landed_at")
APPLIED_FILES = StoredTable(
    "applied_files", "category string, source_file string, landed_at timestamp_ntz"
)


def arrived_before(cutoff: dt.datetime, arrival_column: str = "landed_at") -> Column:
    return col(arrival_column) < timestamp_ntz_literal(cutoff)


def register_new_deliveries(store: Store, readings_df: DataFrame) -> DataFrame | None:
    """Register files the store has not yet applied and return their readings, or None if none.

    The files are recorded in `APPLIED_FILES` by the store's next commit, atomically with the
    changes they produce.
    """
    applied_files_df = broadcast_if_small(store.read(APPLIED_FILES))
    new_readings_df = readings_df.join(applied_files_df, list(DELIVERY_KEY), "anti")
    new_files_df, _ = store.append(
        APPLIED_FILES, new_readings_df.select(*DELIVERY_KEY).distinct()
    )
    bounds = (agg_fn("landed_at").cast("string") for agg_fn in (F.min, F.max))
    min_landed_at, max_landed_at = new_files_df.agg(*bounds).first()
    if min_landed_at is None:
        return None
    # Redundant after the anti join, but lets Parquet predicate pushdown skip earlier files' rows.
    return new_readings_df.filter(
        f"landed_at between timestamp_ntz'{min_landed_at}' and timestamp_ntz'{max_landed_at}'"
    )
