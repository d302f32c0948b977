"""Write a job's Parquet datasets and logs to its output folder."""

from __future__ import annotations

import datetime as dt
import logging
import os
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year

from airshed.functions.dates import timestamp_ntz_literal
from airshed.sources.folders import Folder
from airshed.sources.partitions import build_partition_path
from airshed.sources.scratch import new_scratch_path
from airshed.sources.tables import create_empty_df

log = logging.getLogger(__name__)

# A job's output folder. If None, the job writes to scratch space.
Destination = str | os.PathLike | None


class Output:
    """Manages the output folder for a single run. Existing data is never deleted."""

    def __init__(self, spark: SparkSession, folder: Destination = None):
        self.spark = spark
        self.folder = (
            os.fspath(folder).rstrip("/")
            if folder
            else new_scratch_path(spark, "output")
        )
        self.started_at = dt.datetime.now(dt.timezone.utc)
        self._started = time.monotonic()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def require_new(self, name: str) -> None:
        """Fail fast if the dataset already exists, rather than after hours of processing."""
        if Folder(self.spark, self.path(name)).exists():
            raise FileExistsError(
                f"{self.path(name)} exists already; choose another output"
            )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_cols: Sequence[str] = (),
        *,
        regroup: bool = True,
    ) -> DataFrame:
        """Write a new dataset partitioned by `partition_cols`, and return the stored rows.

        Fails if the dataset exists. Rows are first rebalanced by the partition columns, with large
        partitions split across tasks, so that tasks don't each write a small file to every
        partition. Disable `regroup` if the rows are already clustered by partition.
        """
        self.require_new(name)
        output_df = (
            df.hint("rebalance", *partition_cols) if partition_cols and regroup else df
        )
        output_df.write.partitionBy(*partition_cols).parquet(self.path(name))
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return stored_df.select(*df.columns) if partition_cols else stored_df

    def write_by_year(self, name: str, df: DataFrame, date_col: str) -> DataFrame:
        """Write a new dataset partitioned by the year of `date_col`."""
        return self.write(name, df.withColumn("year", year(date_col)), ["year"]).drop(
            "year"
        )

    def write_empty_folders(
        self,
        name: str,
        template_df: DataFrame,
        partition_col: str,
        values: Iterable[str],
    ) -> None:
        """Write an empty but readable partition for each given value of `partition_col`."""
        empty_df = template_df.drop(partition_col).limit(0)
        for value in values:
            empty_df.write.parquet(
                self.path(f"{name}/{build_partition_path(**{partition_col: value})}")
            )

    def draft(self) -> Folder:
        """Return a unique staging folder, hidden from readers until it is renamed into place."""
        return Folder(self.spark, self.path(f"_drafts/{uuid.uuid4().hex}"))

    def aside(self) -> str:
        """Return a unique archive path for replaced data, which is not expired automatically."""
        return Folder(self.spark, self.path(f"_replaced/{self.new_entry()}")).location

    def new_entry(self) -> str:
        return f"{self.started_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def entries(self, name: str) -> list[str]:
        """List the entry IDs of a log."""
        folders = Folder(self.spark, self.path(name)).glob("run=*")
        return [folder.removeprefix("run=") for folder in folders]

    def read_entry(self, name: str, entry_id: str) -> DataFrame:
        return self.spark.read.parquet(self.path(f"{name}/run={entry_id}"))

    def read_log(self, name: str, schema: str) -> DataFrame:
        """Read the `schema` columns of an entire log, with each row's entry ID as `run`."""
        schema = f"{schema}, run string"
        if not self.entries(name):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def append(
        self, name: str, df: DataFrame, entry_id: str | None = None
    ) -> DataFrame:
        """Atomically append `df` to a log as one partition, and return the appended rows.

        If the log already contains `entry_id`, that entry is left unchanged and returned.
        """
        folder = Folder(
            self.spark, self.path(f"{name}/run={entry_id or self.new_entry()}")
        )
        if not folder.exists():
            staging_folder = self.draft()
            df.write.parquet(staging_folder.location)
            staging_folder.move_to(folder.location)
        return self.spark.read.schema(df.schema).parquet(folder.location)

    def audit(
        self, name: str, metrics_df: DataFrame, entry_id: str | None = None
    ) -> DataFrame:
        """Log a few rows of metrics, append them to an audit log, and return them.

        The audit log also records the run's start time (`run_at`, UTC) and elapsed `seconds`.
        """
        metrics_table = metrics_df.toArrow()
        elapsed_seconds = round(time.monotonic() - self._started, 3)
        for row in metrics_table.to_pylist():
            summary = ", ".join(f"{column}={value}" for column, value in row.items())
            log.info("%s: %s, seconds=%s", name, summary, elapsed_seconds)
        metrics_df = self.spark.createDataFrame(metrics_table, metrics_df.schema)
        timing_exprs = {
            "run_at": timestamp_ntz_literal(self.started_at),
            "seconds": lit(elapsed_seconds),
        }
        self.append(name, metrics_df.withColumns(timing_exprs).coalesce(1), entry_id)
        return metrics_df
