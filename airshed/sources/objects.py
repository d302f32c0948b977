"""List stored objects and stream their contents for reading and writing, all on executors.

An object row holds either its bytes inline, in `payload`, or the `location` of an external file.
Files are opened through Arrow file systems (local, S3, GCS, HDFS) with the executor's credentials.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    convert_timezone,
    lit,
    split,
    substr,
    transform,
    try_url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.functions.keys import strip_prefix

CONTENT_COLUMNS = ("payload", "location")
LISTING_DDL = "path string, modificationTime timestamp, length bigint"
CHUNK_BYTES = 2**20
# Target number of bytes for each task to read or write.
TASK_BYTES = 64 * 2**20

Record = dict[str, Any]

# Keep batches small, since each row may hold an entire chunk of text.
_OBJECT_ROWS_PER_BATCH = 64
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_file_systems: dict[str, tuple[FileSystem, str]] = {}

# Matches the temporary files that `put_object` writes. These are the only files that listings skip.
_TEMP_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.part")
# Key segments that are unsafe as file names: they would escape the folder, be mistaken for a
# temporary file, or form an invalid Hadoop path. They are stored as a percent sign followed by
# their URL encoding.
_UNSAFE_SEGMENT_PATTERN = re.compile(
    rf"^(\.{{0,2}}|{_TEMP_FILE_PATTERN.pattern})$|^%|[:\x00-\x1f]"
)


def flat_map_rows(
    df: DataFrame,
    func: Callable[[Record], Iterable[Record]],
    schema: str,
    rows_per_batch: int = 4096,
) -> DataFrame:
    """Apply `func` to each row and return the records it yields."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_iter = (
            record
            for batch in batches
            for row in batch.to_pylist()
            for record in func(row)
        )
        while records := list(itertools.islice(record_iter, rows_per_batch)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def flat_map_objects(
    objects_df: DataFrame,
    func: Callable[[BinaryIO, Record], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each object's byte stream and row, and return the records it yields.

    Columns of `schema` that a record omits are taken from the object's row, or are null.
    """

    def process_object(row: Record) -> Iterator[Record]:
        payload = row.pop("payload")
        location = row.get("location")
        with (
            io.BytesIO(payload) if location is None else open_object(location)
        ) as content:
            yield from (row | record for record in func(content, row))

    return flat_map_rows(objects_df, process_object, schema, _OBJECT_ROWS_PER_BATCH)


def execute_writes(writes_df: DataFrame) -> None:
    """Evaluate `writes_df` for its side effect of storing objects, and discard the rows."""
    writes_df.write.format("noop").mode("append").save()


def copy_objects(objects_df: DataFrame, folder: str) -> None:
    """Copy each object to its `object_key` in `folder`, using `put_object`."""

    def copy_object(content: BinaryIO, row: Record) -> Iterator[Record]:
        yield {"location": put_object(folder, row["object_key"], content)}

    execute_writes(flat_map_objects(objects_df, copy_object, "location string"))


def move_objects(files_df: DataFrame, folder: str) -> None:
    """Move each external file to its `object_key` in `folder`, skipping files already moved."""

    def move_object(file: Record) -> Iterator[Record]:
        fs, source_path = _resolve(file["location"])
        _, target_path = _resolve(key_to_location(folder, file["object_key"]))
        if fs.get_file_info(target_path).type != FileType.File:
            fs.create_dir(posixpath.dirname(target_path))
            fs.move(source_path, target_path)
        yield file

    execute_writes(
        flat_map_rows(
            files_df.select("object_key", "location"), move_object, "location string"
        )
    )


def with_digests(objects_df: DataFrame) -> DataFrame:
    """Replace each object's content columns with the `sha256` digest of its bytes."""
    schema = extend_schema_ddl(
        objects_df, objects_df.drop(*CONTENT_COLUMNS).columns, "sha256 string"
    )

    def compute_digest(content: BinaryIO, _: Record) -> Iterator[Record]:
        yield {"sha256": hashlib.file_digest(content, "sha256").hexdigest()}

    return flat_map_objects(objects_df, compute_digest, schema)


def extend_schema_ddl(df: DataFrame, columns: Sequence[str], extra_ddl: str) -> str:
    """Return the DDL for the given columns of `df`, followed by `extra_ddl`."""
    dtypes = dict(df.dtypes)
    return ", ".join([*(f"{name} {dtypes[name]}" for name in columns), extra_ddl])


def estimate_task_count(df: DataFrame, task_bytes: int = TASK_BYTES) -> int:
    """Estimate the number of tasks from the total `size_bytes`, with at least one per core.

    Spark cannot infer this, since it sees only small rows that reference large files.
    """
    total_bytes = df.agg(F.sum("size_bytes")).first()[0] or 0
    return max(
        total_bytes // task_bytes, df.sparkSession.sparkContext.defaultParallelism
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files and subfolders in `folder`, including hidden ones.

    The columns match Spark's `binaryFile` source, which itself skips empty files, folders, and
    names that start with `.` or `_`. A folder's `path` ends in a slash.

    One task streams the top-level names page by page. These are repartitioned across all tasks,
    which look up sizes and modification times and recurse into subfolders.
    """

    def walk(entry: Record) -> Iterator[Record]:
        yield entry
        if entry["path"].endswith("/"):
            for child in _list_children(entry["path"].removesuffix("/")):
                yield from walk(child)

    def repartition_by_path(entries_df: DataFrame) -> DataFrame:
        return entries_df.repartition(spark.sparkContext.defaultParallelism, "path")

    children_df = flat_map_rows(
        spark.range(1, numPartitions=1), lambda _: _list_children(folder), LISTING_DDL
    )
    descendants_df = flat_map_rows(repartition_by_path(children_df), walk, LISTING_DDL)
    return flat_map_rows(
        repartition_by_path(descendants_df), _expand_listing_entry, LISTING_DDL
    )


def listing_to_objects(listing_df: DataFrame, folder: str) -> DataFrame:
    """Convert a listing of the bucket `folder` to object rows. Subfolders become empty objects."""
    is_folder = col("path").endswith("/")
    return listing_df.select(
        path_to_key(strip_prefix("path", f"{folder}/")).alias("object_key"),
        col("length").alias("size_bytes"),
        convert_timezone(None, lit("UTC"), "modificationTime").alias("modified_at"),
        when(is_folder, lit(b"")).alias("payload"),
        when(~is_folder, col("path")).alias("location"),
    )


def open_object(location: str) -> BinaryIO:
    """Open a file as a seekable stream. Small files are fetched in a single request."""
    fs, path = _resolve(location)
    file = fs.open_input_file(path)
    if file.size() > CHUNK_BYTES:
        return io.BufferedReader(file, CHUNK_BYTES)
    with file:
        return io.BytesIO(file.read())


def put_object(folder: str, key: str, content: BinaryIO) -> str:
    """Write `content` to `key` in `folder` unless it already exists, and return its location.

    The file is renamed into place only once it is complete, so a failed task leaves no partial
    object and a retry skips finished ones. A key that ends in a slash creates a folder.
    """
    location = key_to_location(folder, key)
    fs, path = _resolve(location)
    if key.endswith("/"):
        fs.create_dir(path)
    elif fs.get_file_info(path).type != FileType.File:
        parent = posixpath.dirname(path)
        fs.create_dir(parent)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.part"
        with fs.open_output_stream(temp_path, compression=None) as output_stream:
            shutil.copyfileobj(content, output_stream, CHUNK_BYTES)
        fs.move(temp_path, path)
    return location


def key_to_location(folder: str, key: str) -> str:
    """Return the location where `put_object` stores `key`, with unsafe segments escaped."""
    segments = (
        (
            f"%{quote(segment, safe='')}"
            if _UNSAFE_SEGMENT_PATTERN.search(segment)
            else segment
        )
        for segment in key.removesuffix("/").split("/")
    )
    return "/".join([folder, *segments])


def path_to_key(relative_path: Column) -> Column:
    """Return the object key that `put_object` stores at `relative_path`."""

    def unescape_segment(segment: Column) -> Column:
        decoded = when(segment.startswith("%"), try_url_decode(substr(segment, lit(2))))
        return when(decoded.rlike(_UNSAFE_SEGMENT_PATTERN.pattern), decoded).otherwise(
            segment
        )

    return array_join(transform(split(relative_path, "/"), unescape_segment), "/")


def _list_children(folder: str) -> Iterator[Record]:
    """Yield a folder's direct children. Object stores also return sizes and modification times."""
    fs, root = _resolve(folder)
    if isinstance(fs, LocalFileSystem):
        children = ((entry.name, entry.is_dir(), {}) for entry in os.scandir(root))
    else:
        entries = fs.get_file_info(FileSelector(root))
        children = (
            (entry.base_name, not entry.is_file, _get_file_metadata(entry))
            for entry in entries
        )
    for name, is_folder, metadata in children:
        if not _TEMP_FILE_PATTERN.fullmatch(name):
            yield {"path": f"{folder}/{name}{'/' * is_folder}", **metadata}


def _expand_listing_entry(entry: Record) -> Iterator[Record]:
    if entry["length"] is None:
        fs, path = _resolve(entry["path"])
        if (file_info := fs.get_file_info(path)).type == FileType.NotFound:
            return
        entry |= _get_file_metadata(file_info)
    yield entry


def _get_file_metadata(entry: FileInfo) -> Record:
    return {"modificationTime": entry.mtime, "length": entry.size or 0}


def _resolve(location: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return LocalFileSystem(), f"/{rest.lstrip('/')}"
    authority, _, path = rest.removeprefix("//").partition("/")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if uri not in _file_systems:
        _file_systems[uri] = FileSystem.from_uri(uri)
    fs, root = _file_systems[uri]
    return fs, posixpath.join(root, path)
