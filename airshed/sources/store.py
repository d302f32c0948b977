"""Parquet tables with atomic, partition-level updates for incremental jobs.

Overwriting partitions in place loses rows if the job fails partway. Instead, an update writes new
folders alongside the old ones, then publishes a small JSON manifest of the current folders:

    <store>/<table>/write=<id>/<column>=<value>/part-*.parquet
    <store>/_current/<version>.json

An interrupted update leaves the previous manifest in effect and is safe to retry. Nothing is
deleted; `Store.unused_folders` lists what can be expired. Only one job may write at a time.
"""

from __future__ import annotations

import copy
import json
import os
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airshed.operators.joins import join_null_safe, filter_by_keys
from airshed.sources.folders import Folder
from airshed.sources.partitions import Partition, collect_partitions
from airshed.sources.tables import MissingTableError, create_empty_df

# Number of key buckets for a new store's tables. The count is fixed once the store is created.
KEY_BUCKETS_SETTING = "spark.airshed.store.keyBuckets"
DEFAULT_KEY_BUCKETS = 4

# A partition is compacted once it accumulates more than this many writes.
MAX_WRITES_PER_PARTITION = 32


@dataclass(frozen=True)
class StoredTable:
    """The name, DDL schema and partition columns of a table in a `Store`."""

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()


class Store:
    """Tables in one folder, updated atomically. Other readers see changes after `commit`."""

    def __init__(self, spark: SparkSession, location: str | os.PathLike):
        self.spark = spark
        self._folder = Folder(spark, location)
        self._state = {"version": 0, "label": None, "tables": {}, "schemas": {}}
        self._state["key_buckets"] = int(
            spark.conf.get(KEY_BUCKETS_SETTING, str(DEFAULT_KEY_BUCKETS))
        )
        if manifest_paths := self._folder.glob("_current/*.json"):
            self._state |= json.loads(self._folder.read_text(manifest_paths[-1]))

    @property
    def label(self) -> str | None:
        """The label of the last commit, which jobs use to detect already committed work."""
        return self._state["label"]

    @property
    def key_buckets(self) -> int:
        return self._state["key_buckets"]

    def snapshot(self) -> Store:
        """Return a point-in-time copy of the store for reading, unaffected by later changes."""
        snapshot = copy.copy(self)
        snapshot._state = copy.deepcopy(self._state)
        return snapshot

    def table(self, name: str) -> DataFrame:
        """Read the current rows of a table by name, using its stored schema."""
        schemas = self._state["schemas"]
        if name not in schemas:
            available_tables = ", ".join(sorted(schemas)) or "none"
            raise MissingTableError(
                f"no table {name} in {self._folder.location}; it holds {available_tables}"
            )
        return self.read(StoredTable(name, schemas[name]))

    def unused_folders(self) -> list[str]:
        """List data folders that were superseded by updates or orphaned by interrupted ones.

        They can be expired once no reader is using an earlier version. Folders written for the
        next, uncommitted version are excluded because that update may still be running.
        """
        unused = []
        for name, partitions in self._state["tables"].items():
            depth = max((partition.count("=") for partition in partitions), default=0)
            for folder in self._folder.glob(f"{name}/write=*{'/*=*' * depth}"):
                write_id, _, partition = folder.removeprefix(
                    f"{name}/write="
                ).partition("/")
                is_current = write_id in partitions.get(partition, ())
                if not is_current and not write_id.startswith(
                    self._next_write_prefix()
                ):
                    unused.append(self._folder.child(folder))
        return unused

    def partitions(self, table: StoredTable) -> list[Partition]:
        return sorted(self._writes(table))

    def versions(self, table: StoredTable) -> dict[Partition, str]:
        """Return each partition's latest write ID, which changes whenever its rows do."""
        return {
            partition: write_ids[-1]
            for partition, write_ids in self._writes(table).items()
        }

    def read(
        self, table: StoredTable, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the current rows of a table, optionally limited to the given partitions."""
        folders = [
            f"write={write_id}/{partition}"
            for partition, write_ids in self._writes(table).items()
            if partitions is None or partition in partitions
            for write_id in write_ids
        ]
        return self._scan(table, folders)

    def append(
        self, table: StoredTable, df: DataFrame, *, regroup: bool = True
    ) -> tuple[DataFrame, list[Partition]]:
        """Append rows, and return them as stored along with the partitions written.

        Partitions are compacted as needed, so incremental updates do not accumulate small files.
        """
        write_id, partitions = self._write(table, df, regroup)
        writes = self._writes(table)
        for partition in partitions:
            writes.setdefault(partition, []).append(write_id)
        if fragmented := [
            p for p in partitions if len(writes[p]) > MAX_WRITES_PER_PARTITION
        ]:
            self.replace(table, self.read(table, fragmented))
        return (
            self._scan(table, [f"write={write_id}"] if partitions else []),
            partitions,
        )

    def replace(
        self,
        table: StoredTable,
        df: DataFrame,
        *,
        emptied: Collection[Partition] = (),
        regroup: bool = True,
    ) -> None:
        """Overwrite the partitions present in `df`, and clear any others listed in `emptied`.

        Set `regroup=False` to skip the rebalance if `df` is already grouped by partition.
        """
        write_id, partitions = self._write(table, df, regroup)
        self.drop(table, emptied)
        self._writes(table).update({partition: [write_id] for partition in partitions})

    def upsert(
        self,
        table: StoredTable,
        df: DataFrame,
        changed_df: DataFrame,
        keys: Sequence[str],
        *,
        overlap: DataFrame | None = None,
    ) -> None:
        """Replace the stored rows whose `keys` appear in `changed_df` with the rows of `df`.

        `changed_df` must also have the partition columns. Only its partitions are read and
        rewritten, and every row of `df` must belong to one of them.

        `overlap` is a small, broadcast-hinted DataFrame of the values that stored and changed rows
        share for a subset of `keys`. Stored rows that do not match it are copied without a shuffle.
        """
        affected_partitions = collect_partitions(changed_df, table.partition_by)
        stored_df = self.read(table, affected_partitions)
        changed_keys_df = filter_by_keys(changed_df.select(*keys), overlap)
        unchanged_df = join_null_safe(
            filter_by_keys(stored_df, overlap), changed_keys_df, keys, "anti"
        )
        merged_df = unchanged_df.unionByName(df.select(*unchanged_df.columns))
        if overlap is not None:
            passthrough_df = join_null_safe(stored_df, overlap, overlap.columns, "anti")
            merged_df = merged_df.hint("rebalance", *table.partition_by).unionByName(
                passthrough_df
            )
        self.replace(
            table, merged_df, emptied=affected_partitions, regroup=overlap is None
        )

    def drop(self, table: StoredTable, partitions: Collection[Partition]) -> None:
        """Drop the given partitions from the table without deleting their files."""
        for partition in partitions:
            self._writes(table).pop(partition, None)

    def commit(self, label: str | None = None) -> None:
        """Atomically publish all changes since the last commit."""
        self._state.update(version=self._state["version"] + 1, label=label)
        manifest_path = f"_current/{self._state['version']:010}.json"
        self._folder.publish_text(manifest_path, json.dumps(self._state))

    def _writes(self, table: StoredTable) -> dict[Partition, list[str]]:
        return self._state["tables"].setdefault(table.name, {})

    def _next_write_prefix(self) -> str:
        return f"v{self._state['version'] + 1}-"

    def _write(
        self, table: StoredTable, df: DataFrame, regroup: bool
    ) -> tuple[str, list[Partition]]:
        self._state["schemas"][table.name] = table.schema
        write_id = self._next_write_prefix() + uuid.uuid4().hex[:8]
        location = self._folder.child(f"{table.name}/write={write_id}")
        df = df.to(StructType.fromDDL(table.schema))
        output_df = df.hint("rebalance", *table.partition_by) if regroup else df
        output_df.write.partitionBy(*table.partition_by).parquet(location)
        if not table.partition_by:
            return write_id, [""]
        pattern = "/".join(f"{column}=*" for column in table.partition_by)
        return write_id, Folder(self.spark, location).glob(pattern)

    def _scan(self, table: StoredTable, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, table.schema)
        schema = StructType.fromDDL(table.schema)
        base_path = self._folder.child(table.name)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *schema.names
        )
