"""Sync the bucket with the publisher's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, isnull, lit, when

from airshed.operators.joins import broadcast_if_small
from airshed.plans.landing.layout import ARCHIVE_FOLDER, list_stored_archives
from airshed.sources.bucket import Bucket
from airshed.sources.objects import with_digests
from airshed.sources.output import Destination, Output
from airshed.sources.publisher import (
    MAX_CONNECTIONS,
    is_http_url,
    store_downloads,
    store_recorded_responses,
)
from airshed.sources.tables import Source, resolve_table, read_table

SYNC_PLANS, SYNC_LOG = "sync_plans", "sync_log"


def catalog_sync(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    target: str | None = None,
    connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Download and log every catalog file that is missing from the bucket.

    `published_files` is the publisher's URL or a table of recorded responses. Files are written to
    the bucket folder `target` (default: `bucket` in the output). Files are compared by name only,
    and responses are stored regardless of HTTP status; `archive_repair` re-downloads corrupt ones.
    A file that gets no response is logged as `no_reply` and stays pending.
    """
    run = Output(spark, output)
    bucket = Bucket(spark, source, target or run.path("bucket"))
    return sync_bucket(run, source, bucket, connections=connections)


def sync_bucket(
    run: Output,
    source: Source,
    bucket: Bucket,
    catalog: DataFrame | None = None,
    connections: int = MAX_CONNECTIONS,
    label: str = "",
) -> DataFrame:
    """Store the pending files in the bucket and return this run's sync log entry.

    The pending files are first recorded as a plan under the same entry name, prefixed with `label`.
    If the run is interrupted, the next one uses that plan to log the files that were stored.
    """
    if catalog is None:
        catalog = read_table(run.spark, source, "file_catalog", "file_name")
    for interrupted in sorted(
        set(run.entries(SYNC_PLANS)) - set(run.entries(SYNC_LOG))
    ):
        run.append(
            SYNC_LOG,
            _recover_sync_log(run.read_entry(SYNC_PLANS, interrupted), bucket),
            interrupted,
        )

    entry = label + run.new_entry()
    pending = find_pending_files(catalog, list_stored_archives(bucket, to_read=False))
    pending = run.append(SYNC_PLANS, pending, entry)
    stored = fetch_files(pending, source, bucket.target, connections)
    return run.append(
        SYNC_LOG, _to_sync_log(pending.join(stored, "file_name", "left")), entry
    )


def fetch_files(
    wanted: DataFrame, source: Source, folder: str, connections: int = MAX_CONNECTIONS
) -> DataFrame:
    """Store the response for each `file_name` under its `object_key`, and return its metadata."""
    publisher = resolve_table(source, "published_files")
    if is_http_url(publisher):
        return store_downloads(wanted, publisher, folder, connections)
    responses = read_table(wanted.sparkSession, source, "published_files")
    return store_recorded_responses(broadcast_if_small(wanted), responses, folder)


def find_pending_files(catalog: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each catalog `file_name` that is not yet stored, with its target `object_key`."""
    file_names = catalog.select("file_name").filter("file_name != ''").distinct()
    pending = file_names.join(stored.select("file_name"), "file_name", "anti")
    return pending.withColumn("object_key", concat(lit(ARCHIVE_FOLDER), "file_name"))


def _recover_sync_log(plan: DataFrame, bucket: Bucket) -> DataFrame:
    """Rebuild the log for planned files found in the bucket. Their HTTP status is unrecoverable."""
    stored = with_digests(
        list_stored_archives(bucket).join(broadcast_if_small(plan), "file_name")
    )
    return _to_sync_log(stored.withColumn("http_status", lit(None).cast("int")))


def _to_sync_log(responses: DataFrame) -> DataFrame:
    outcome = when(isnull("sha256"), "no_reply").otherwise("stored").alias("outcome")
    return responses.select(
        "file_name", "object_key", outcome, "http_status", "size_bytes", "sha256"
    )
