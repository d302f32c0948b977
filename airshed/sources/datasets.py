"""Plain Parquet datasets that are overwritten partition by partition and need no special reader."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from airshed.sources.folders import Folder
from airshed.sources.output import Output
from airshed.sources.partitions import Partition
from airshed.sources.tables import create_empty_df

# An empty marker file in each partition records the input version it was built from.
_VERSION_MARKER_PREFIX = "_version-"


class Dataset:
    """A dataset in an output folder, with the given `schema` and partitioned by `partition_cols`.

    A new partition is staged and then renamed into place, and the old one is archived. By comparing
    `versions` with the input's versions, a job can find the stale partitions regardless of how its
    last run ended.
    """

    def __init__(
        self, run: Output, name: str, schema: str, partition_cols: Sequence[str]
    ):
        self._run = run
        self._name = name
        self._schema = schema
        self._by = partition_cols
        self._folder = Folder(run.spark, run.path(name))

    def versions(self) -> dict[Partition, str]:
        marker_paths = self._folder.glob(
            "*=*/" * len(self._by) + f"{_VERSION_MARKER_PREFIX}*"
        )
        marker_parts = (
            path.rpartition(_VERSION_MARKER_PREFIX) for path in marker_paths
        )
        return {
            folder.removesuffix("/"): version for folder, _, version in marker_parts
        }

    def read(self) -> DataFrame:
        if not self.versions():
            return create_empty_df(self._run.spark, self._schema)
        return self._scan(self._folder)

    def draft(self, df: DataFrame) -> tuple[Folder, DataFrame]:
        """Write `df` to a hidden staging folder. Return the folder and the staged rows."""
        staging_folder = self._run.draft()
        df.hint("rebalance", *self._by).write.partitionBy(*self._by).parquet(
            staging_folder.location
        )
        return staging_folder, self._scan(staging_folder)

    def publish(
        self, staging_folder: Folder, versions: Mapping[Partition, str]
    ) -> None:
        """Replace the partitions in `versions` with the staged ones. Empty ones stay readable."""
        spark = self._run.spark
        for partition, version in versions.items():
            folder = Folder(spark, staging_folder.child(partition))
            if not folder.exists():
                create_empty_df(spark, self._schema).drop(*self._by).write.parquet(
                    folder.location
                )
            folder.publish_text(_VERSION_MARKER_PREFIX + version, "")
            self.withdraw([partition])
            folder.move_to(self._folder.child(partition))

    def withdraw(self, partitions: Iterable[Partition]) -> None:
        for partition in partitions:
            if (
                folder := Folder(self._run.spark, self._folder.child(partition))
            ).exists():
                folder.move_to(f"{self._run.aside()}/{self._name}/{partition}")

    def _scan(self, folder: Folder) -> DataFrame:
        schema = StructType.fromDDL(self._schema)
        return (
            self._run.spark.read.schema(schema)
            .parquet(folder.location)
            .select(*schema.names)
        )


def publish_unpartitioned(
    run: Output, name: str, df: DataFrame, version: str | None = None
) -> DataFrame:
    """Overwrite an unpartitioned dataset unless it is already at `version`, and return its rows."""
    dataset = Dataset(run, name, df.schema.toDDL(), ())
    target_versions = {"": version or run.new_entry()}
    if dataset.versions() != target_versions:
        dataset.publish(dataset.draft(df)[0], target_versions)
    return dataset.read()
