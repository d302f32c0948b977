"""Read input tables as streams, and run streaming queries over all available data."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from airshed.sizing import estimate_size_bytes
from airshed.sources.csv_readings import list_matching_files, read_csv_readings
from airshed.sources.folders import Folder
from airshed.sources.output import Output
from airshed.sources.schemas import TABLE_SCHEMAS, table_ddl
from airshed.sources.scratch import materialize
from airshed.sources.store import Store
from airshed.sources.tables import (
    CSV_OPTIONS,
    CSV_SUFFIXES,
    Source,
    conform_to_schema,
    normalize_csv_columns,
    is_csv_readings,
    resolve_table,
    read_table,
)

# Approximate minimum number of micro-batches for a backlog. Each is committed separately.
BACKLOG_BATCHES = 3
# Soft limit on micro-batch size: no more files are added beyond it.
MAX_BATCH_BYTES_CONF_KEY = "spark.airshed.stream.maxBatchBytes"
MAX_BATCH_BYTES = 16 * 2**30
# Limit the rows per staged file so that each micro-batch is split into many tasks.
_MAX_ROWS_PER_FILE = 500_000
# By default, Spark skips files a week older than the newest one, such as files that were moved in.
UNLIMITED_FILE_AGE = "36500d"


class RewrittenInputError(ValueError):
    """Raised when rows that a stream has already processed are no longer in its input."""


def read_table_stream(
    run: Output,
    source: Source,
    table: str,
    *columns: str,
    where: Column | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Stream the given columns of a table with its declared schema, filtered by `where`.

    The table is usually a folder that receives new Parquet files, or a glob pattern such as
    `readings/*/*.csv`. A single file or a DataFrame is treated as a full snapshot: each run streams
    the rows added since the previous snapshot, and fails if any were changed or removed.
    """
    spark = run.spark
    location = resolve_table(source, table)
    predicate = lit(True) if where is None else where
    columns = tuple(dict.fromkeys(columns or TABLE_SCHEMAS[table]))
    staging = StagingArea(run, table, batches)
    if is_csv_readings(location, table):
        if (
            new_files_df := staging.unseen(list_matching_files(spark, location))
        ) is not None:
            readings_df = materialize(
                read_csv_readings(new_files_df, *columns).filter(predicate), "readings"
            )
            staging.add(readings_df, new_files_df)
        return staging.stream(table_ddl(table, *columns))

    df = read_table(spark, source, table, *columns)
    if isinstance(location, DataFrame) or Folder(spark, location).is_file():
        staging.add_growth(df.filter(predicate))
        return staging.stream(table_ddl(table, *columns))
    if location.endswith(CSV_SUFFIXES):
        static_df = spark.read.options(**CSV_OPTIONS).csv(location)
        stream_df = normalize_csv_columns(
            _build_stream_reader(static_df, batches)
            .options(**CSV_OPTIONS)
            .csv(location)
        )
    else:
        static_df = spark.read.schema(table_ddl(table, *columns)).parquet(location)
        stream_df = _build_stream_reader(static_df, batches).parquet(location)
    return conform_to_schema(stream_df, table, *columns).filter(predicate)


class StagingArea:
    """Stages input that Spark's file source cannot track as Parquet files that it can stream.

    Each run atomically adds one numbered folder, containing the new `rows` and the keys of the
    `objects` they came from.
    """

    def __init__(self, run: Output, name: str, batches: int):
        self._run, self._batches = run, batches
        self._folder = Folder(run.spark, run.path(f"arrivals/{name}"))

    def unseen(self, objects_df: DataFrame) -> DataFrame | None:
        """Return the objects not yet staged, or None if earlier runs have staged them all."""
        if not self._folder.glob("*"):
            return objects_df
        new_objects_df = materialize(
            objects_df.join(self._read("objects"), "object_key", "anti"), "unseen"
        )
        return None if new_objects_df.isEmpty() else new_objects_df

    def add_growth(self, snapshot_df: DataFrame) -> None:
        """Stage the rows that are new in this snapshot, including new duplicates of staged rows."""
        if not self._folder.glob("*"):
            return self.add(snapshot_df)
        staged_df = self._read("rows")
        if not staged_df.exceptAll(snapshot_df).isEmpty():
            raise RewrittenInputError(
                "processed rows were changed or removed; use a new output"
            )
        if not (
            new_rows_df := materialize(snapshot_df.exceptAll(staged_df), "growth")
        ).isEmpty():
            self.add(new_rows_df)

    def add(self, df: DataFrame, objects_df: DataFrame | None = None) -> None:
        temp_folder = self._run.draft()
        rows_per_file = min(math.ceil(df.count() / self._batches), _MAX_ROWS_PER_FILE)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            temp_folder.child("rows")
        )
        if objects_df is not None:
            objects_df.select("object_key").write.parquet(temp_folder.child("objects"))
        temp_folder.move_to(self._folder.child(f"{len(self._folder.glob('*')):06}"))

    def stream(self, schema: str) -> DataFrame:
        location = self._folder.child("*/rows")
        static_df = self._run.spark.read.schema(schema).parquet(location)
        return _build_stream_reader(static_df, self._batches).parquet(location)

    def _read(self, subfolder: str) -> DataFrame:
        return self._run.spark.read.parquet(self._folder.child(f"*/{subfolder}"))


def run_available_now(run: Output, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the checkpoint in the output folder, then return."""
    writer = writer.option("checkpointLocation", run.path("_checkpoint"))
    writer.trigger(availableNow=True).start().awaitTermination()


def apply_stream_to_store(
    run: Output,
    stream_df: DataFrame,
    process_batch: Callable[[Store, DataFrame], DataFrame | None],
) -> Store:
    """Apply each new batch to the store in the output folder exactly once, and return the store.

    Spark replays a batch if the query stopped before checkpointing it. Changes are committed under
    the batch ID, so a replay is either skipped or starts from a clean state. Metrics returned by
    `process_batch` are written to `batch_log` under the same ID, and so also exactly once.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, run.folder)
        label = f"batch {batch_id}"
        if store.label == label:
            return
        if (metrics_df := process_batch(store, batch_df)) is not None:
            run.audit(
                "batch_log",
                metrics_df.withColumn("batch", lit(batch_id)),
                f"batch-{batch_id}",
            )
        store.commit(label)

    run_available_now(run, stream_df.writeStream.foreachBatch(process_batch_once))
    return Store(run.spark, run.folder)


def _build_stream_reader(static_df: DataFrame, batches: int) -> DataStreamReader:
    """Build a reader with the schema of `static_df`, sized to read it in about `batches` batches."""
    spark = static_df.sparkSession
    max_bytes = int(spark.conf.get(MAX_BATCH_BYTES_CONF_KEY, str(MAX_BATCH_BYTES)))
    # File sizes vary, so add headroom; otherwise the last file would often need an extra batch.
    target_bytes = math.ceil(1.2 * estimate_size_bytes(static_df) / batches)
    reader = spark.readStream.schema(static_df.schema)
    return reader.options(
        maxBytesPerTrigger=max(min(target_bytes, max_bytes), 1),
        maxFileAge=UNLIMITED_FILE_AGE,
    )
