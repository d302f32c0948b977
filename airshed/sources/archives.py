"""Reads ZIP archives, which Spark's built-in readers do not support.

A first pass inspects the archives and collects metadata for each member. Spark uses it to select
the members to extract, and a second pass streams only those. No member is fully loaded into memory.
"""

from __future__ import annotations

import hashlib
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, inline, reverse, when

from airshed.sources.csv_files import (
    BLOCK_DDL,
    HEADER_DDL,
    split_into_blocks,
    read_header,
)
from airshed.sources.objects import (
    CHUNK_BYTES,
    CONTENT_COLUMNS,
    Record,
    execute_writes,
    flat_map_objects,
    put_object,
    extend_schema_ddl,
    estimate_task_count,
)

LARGE_MEMBER_BYTES = 32 * 2**20

_ENTRY_DDL = f"struct<member string, size_bytes bigint, sha256 string, {HEADER_DDL}>"
INSPECTION_DDL = f"starts_like_zip boolean, problem string, detail string, entries array<{_ENTRY_DDL}>"

# Exceptions that the ZIP reader and its decompressors raise on corrupt input.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Test-extract every archive and replace its content columns with the inspection results.

    `problem` is `not_zip`, `damaged` or null, and `detail` holds the error. For a valid archive,
    `entries` lists each `member` in order, with its `size_bytes`, `sha256` and, for CSV files,
    `header`. `starts_like_zip` indicates whether the file starts with the ZIP magic bytes.
    """
    schema = extend_schema_ddl(
        archives, archives.drop(*CONTENT_COLUMNS).columns, INSPECTION_DDL
    )
    return flat_map_objects(
        archives, lambda content, _: [_inspect_archive(content)], schema
    )


def deduplicate_members(inspected: DataFrame) -> DataFrame:
    """Return one row per valid archive and member name, keeping the last entry for duplicate names."""
    passthrough_columns = inspected.drop("problem", "detail", "entries").columns
    deduplicate_expr = """
        if(size(array_distinct(names)) = size(names), entries,
           filter(entries, (entry, index) -> array_position(names, entry.member) = index + 1))"""
    return (
        inspected.withColumn("entries", reverse("entries"))
        .withColumn("names", col("entries.member"))
        .select(*passthrough_columns, inline(expr(deduplicate_expr)))
    )


def unpack_members(archives: DataFrame, members: DataFrame, folder: str) -> None:
    """Extract each of `members` (from `deduplicate_members`) to its `target_key` in `folder`."""

    def extract_members(content: BinaryIO, archive: Record) -> Iterator[Record]:
        for request, member in _open_requested_members(content, archive):
            put_object(folder, request["target_key"], member)
            yield request

    requests = _with_requested_members(archives, members, "target_key")
    execute_writes(flat_map_objects(requests, extract_members, "target_key string"))


def read_member_blocks(
    archives: DataFrame, members: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Read the CSV blocks of `members`, with their `archive_key`, `member` and `passthrough_columns`."""

    def read_blocks(content: BinaryIO, archive: Record) -> Iterator[Record]:
        for request, member in _open_requested_members(content, archive):
            yield from (request | block for block in split_into_blocks(member))

    lineage_columns = ("archive_key", "member", *passthrough_columns)
    schema = extend_schema_ddl(
        members, lineage_columns, f"first_record bigint, {BLOCK_DDL}"
    )
    return flat_map_objects(
        _with_requested_members(archives, members, *passthrough_columns),
        read_blocks,
        schema,
    )


def _with_requested_members(
    archives: DataFrame, members: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Join each archive to its list of requested members, and repartition based on member sizes.

    Each large member gets its own archive row, so that large members are extracted in parallel.
    """
    large_member = when(col("size_bytes") > LARGE_MEMBER_BYTES, col("member")).alias(
        "alone"
    )
    request_list = collect_list(F.struct("member", *passthrough_columns)).alias(
        "requests"
    )
    requests = members.groupBy("archive_key", large_member).agg(request_list)
    requested_archives = archives.select("archive_key", *CONTENT_COLUMNS).join(
        requests, "archive_key"
    )
    return requested_archives.repartition(
        estimate_task_count(members), "archive_key", "alone"
    )


def _open_requested_members(
    content: BinaryIO, archive: Record
) -> Iterator[tuple[Record, BinaryIO]]:
    with zipfile.ZipFile(content) as zip_file:
        for request in archive["requests"]:
            with zip_file.open(request["member"]) as member:
                yield request, member


def _inspect_archive(content: BinaryIO) -> Record:
    has_zip_signature = content.read(2) == b"PK"
    try:
        with zipfile.ZipFile(content) as zip_file:
            entries = [
                _describe_entry(zip_file, entry) for entry in zip_file.infolist()
            ]
    except _CORRUPT_ARCHIVE_ERRORS as error:
        _require_readable(content)
        problem = "damaged" if has_zip_signature else "not_zip"
        return {
            "starts_like_zip": has_zip_signature,
            "problem": problem,
            "detail": repr(error),
        }
    return {"starts_like_zip": has_zip_signature, "entries": entries}


def _require_readable(content: BinaryIO) -> None:
    """Re-read the stream so that a storage error, unlike corruption, fails the task and is retried."""
    content.seek(0)
    while content.read(CHUNK_BYTES):
        pass


def _describe_entry(zip_file: zipfile.ZipFile, entry: zipfile.ZipInfo) -> Record:
    digest, size, header = hashlib.sha256(), 0, None
    with zip_file.open(entry) as member:
        while chunk := member.read(CHUNK_BYTES):
            digest.update(chunk)
            size += len(chunk)
    if entry.filename.endswith(".csv"):
        with zip_file.open(entry) as member:
            header = read_header(member)
    return {
        "member": entry.filename,
        "size_bytes": size,
        "sha256": digest.hexdigest(),
        "header": header,
    }
