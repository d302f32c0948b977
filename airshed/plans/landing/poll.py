"""Scheduled download job: fetch the publisher's catalog, then download any missing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, regexp_extract, when

from airshed.functions.parsing import parse_iso_date
from airshed.plans.landing.sync import SYNC_LOG, sync_bucket
from airshed.sources.bucket import Bucket
from airshed.sources.folders import Folder
from airshed.sources.output import Destination, Output
from airshed.sources.publisher import MAX_CONNECTIONS, download_catalog, is_http_url
from airshed.sources.scratch import materialize
from airshed.sources.tables import (
    CSV_SUFFIXES,
    Source,
    resolve_table,
    create_empty_df,
    read_table,
)

POLL_LOG = "poll_log"


def catalog_poll(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    target: str | None = None,
    connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Fetch the publisher's catalog, report changes since the last poll, and store missing files.

    `file_catalog` is a table, or the URL or path of a CSV file whose first two columns are name
    and date. Files are stored as in `catalog_sync`. Each listed file gets a `change_kind` (`new`,
    `republished` or `unchanged`) and an `outcome`: `stored` (with the number of the `poll` that
    stored it), `existed` (present but not stored by any poll) or `no_reply`.
    """
    run = Output(spark, output)
    polls = run.entries(POLL_LOG)
    poll_id = f"poll-{len(polls) + 1:06}"
    by_file = _fetch_catalog(run, source).filter("file_name != ''").groupBy("file_name")
    catalog = materialize(
        by_file.agg(F.max(parse_iso_date("published_on")).alias("published_on")), "list"
    )
    previous = (
        run.read_entry(POLL_LOG, polls[-1])
        if polls
        else create_empty_df(spark, catalog.schema.toDDL())
    )
    previous = previous.selectExpr(
        "file_name", "published_on previous_published_on", "true was_listed"
    )

    bucket = Bucket(spark, source, target or run.path("bucket"))
    sync_results = sync_bucket(
        run, source, bucket, catalog, connections, label=f"{poll_id}-"
    )
    failed_downloads = sync_results.filter("outcome = 'no_reply'").select(
        "file_name", "outcome"
    )
    poll_number = regexp_extract("run", r"^poll-(\d+)", 1).try_cast("int")
    stored_log = run.read_log(SYNC_LOG, "file_name string, outcome string").filter(
        "outcome = 'stored'"
    )
    stored_files = stored_log.groupBy("file_name").agg(F.max(poll_number).alias("poll"))

    is_republished = col("published_on") > col("previous_published_on")
    change_kind = when(isnull("was_listed"), "new").when(is_republished, "republished")
    report = (
        catalog.join(previous, "file_name", "left")
        .join(failed_downloads, "file_name", "left")
        .join(stored_files, "file_name", "left")
        .select(
            "file_name",
            "previous_published_on",
            "published_on",
            change_kind.otherwise("unchanged").alias("change_kind"),
            expr("coalesce(outcome, if(poll is null, 'existed', 'stored'))").alias(
                "outcome"
            ),
            "poll",
        )
    )
    return run.append(POLL_LOG, report, poll_id)


def _fetch_catalog(run: Output, source: Source) -> DataFrame:
    location = resolve_table(source, "file_catalog")
    if is_http_url(location):
        download_dir = Folder(run.spark, run.path("fetched_lists")).location
        location = download_catalog(location, download_dir, f"{run.new_entry()}.csv")
    if isinstance(location, DataFrame) or not location.endswith(CSV_SUFFIXES):
        return read_table(run.spark, source, "file_catalog")
    reader = run.spark.read.schema("file_name string, published_on string")
    return reader.csv(location, header=True, escape='"')
