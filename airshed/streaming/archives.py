"""Extract archives as they land."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, get, isnull, lit, when

from airshed.plans.landing.categories import with_categories
from airshed.plans.landing.expand import plan_targets
from airshed.plans.landing.layout import ARCHIVE_FOLDER, to_archives
from airshed.sources import bucket
from airshed.sources.archives import (
    deduplicate_members,
    inspect_archives,
    unpack_members,
)
from airshed.sources.folders import Folder
from airshed.sources.objects import CONTENT_COLUMNS, estimate_task_count
from airshed.sources.output import Destination, Output
from airshed.sources.scratch import materialize
from airshed.sources.store import Store, StoredTable
from airshed.sources.tables import Source, resolve_table
from airshed.streaming.arrivals import (
    BACKLOG_BATCHES,
    StagingArea,
    read_table_stream,
    apply_stream_to_store,
)

MANIFEST = StoredTable(
    "manifest",
    "archive_key string, category string, status string, members bigint, unpacked_bytes bigint",
)


def stream_archive_ingest(
    spark: SparkSession,
    source: Source,
    output: Destination = None,
    *,
    target: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Extract each newly landed archive once, and return the manifest of all archives seen.

    Archives are routed to a category by longest prefix match, under the bucket folder `target`
    (default: `bucket` in the output folder). `status` is `expanded`, `rejected` or `unrouted`.
    """
    run = Output(spark, output)
    folder = Folder(spark, target or run.path("bucket")).location
    landed_df = to_archives(_read_object_stream(run, source, batches))
    archives_df = landed_df.filter("not endswith(archive_key, '/')")
    process_batch = functools.partial(_ingest_batch, source=source, folder=folder)
    return apply_stream_to_store(run, archives_df, process_batch).read(MANIFEST)


def _ingest_batch(store: Store, batch: DataFrame, source: Source, folder: str) -> None:
    if bucket.is_folder_of_files(resolve_table(source, "stored_objects")):
        batch = batch.repartition(estimate_task_count(batch), "location")
    archives_df = with_categories(batch, source).select(
        "archive_key", get("categories", 0).alias("category"), *CONTENT_COLUMNS
    )
    routed_df = archives_df.filter("category is not null")
    inspected_df = materialize(inspect_archives(routed_df), "archives")
    members_df = plan_targets(deduplicate_members(inspected_df)).filter(
        "outcome = 'written'"
    )
    unpack_members(routed_df, members_df, folder)
    unrouted_df = archives_df.filter("category is null").selectExpr(
        "archive_key", "'unrouted' status"
    )
    store.append(
        MANIFEST,
        _build_manifest(inspected_df).unionByName(
            unrouted_df, allowMissingColumns=True
        ),
    )


def _read_object_stream(run: Output, source: Source, batches: int) -> DataFrame:
    location = resolve_table(source, "stored_objects")
    if not bucket.is_folder_of_files(location):
        return bucket.table_to_objects(
            read_table_stream(run, source, "stored_objects", batches=batches)
        )
    # Spark's built-in file source would skip empty files and names that start with `.` or `_`.
    staging = StagingArea(run, "stored_objects", batches)
    objects_df = bucket.Bucket(run.spark, source).objects(ARCHIVE_FOLDER, to_read=False)
    if (new_objects_df := staging.unseen(objects_df)) is not None:
        staging.add(new_objects_df, new_objects_df)
    return staging.stream(bucket.OBJECT_DDL)


def _build_manifest(inspected_df: DataFrame) -> DataFrame:
    files = F.filter("entries", lambda entry: ~entry["member"].endswith("/"))
    total_bytes = aggregate(
        files["size_bytes"], lit(0).cast("long"), lambda acc, x: acc + x
    )
    return inspected_df.select(
        "archive_key",
        "category",
        when(isnull("problem"), "expanded").otherwise("rejected").alias("status"),
        array_size(files).cast("long").alias("members"),
        total_bytes.alias("unpacked_bytes"),
    )
