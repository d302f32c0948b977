"""Read CSV files whose headers differ from file to file.

Spark's CSV reader applies a single header to all files, but deliveries reorder, add and drop
columns. Files are therefore split into blocks of `lines`, each carrying the column names from its
file's `header`. Spark then parses the lines and selects fields by name.
"""

from __future__ import annotations

import bz2
import codecs
import gzip
import math
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    element_at,
    explode,
    from_csv,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    substring_index,
    when,
)

from airshed.sources.objects import (
    CHUNK_BYTES,
    CONTENT_COLUMNS,
    TASK_BYTES,
    Record,
    flat_map_objects,
    extend_schema_ddl,
    estimate_task_count,
)

HEADER_DDL = "header array<string>"
BLOCK_DDL = f"{HEADER_DDL}, lines array<string>"

# Matches a comma and the following field, capturing its quoted and unquoted parts. An unclosed
# quote runs to the end of the line.
_FIELD_PATTERN = r',(?:"([^"]*+(?:""[^"]*+)*+)"?)?([^,]*+)'
_DECOMPRESSORS = {"gz": gzip.open, "bz2": bz2.open}


def read_headers(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each file's `header` and `passthrough_cols`. Reading stops after the header."""
    return flat_map_objects(
        files_df.select(*passthrough_cols, *CONTENT_COLUMNS),
        lambda content, file: [{"header": read_header(_decompress(content, file))}],
        extend_schema_ddl(files_df, passthrough_cols, HEADER_DDL),
    )


def read_blocks(
    files_df: DataFrame, *passthrough_cols: str, split_bytes: int = TASK_BYTES
) -> DataFrame:
    """Read files into blocks of lines, at least one per file, retaining `passthrough_cols`.

    An external file is read by one task per `split_bytes`, unless it is compressed. An inline
    payload is read by a single task, and its blocks are rebalanced across tasks for parsing.
    """
    schema = extend_schema_ddl(files_df, passthrough_cols, BLOCK_DDL)
    inline_df = files_df.filter("location is null").select(*passthrough_cols, "payload")
    blocks_df = flat_map_objects(
        inline_df, lambda content, _: split_into_blocks(content), schema
    ).hint("rebalance")

    external_df = files_df.filter("location is not null")
    if external_df.isEmpty():
        return blocks_df
    is_compressed = substring_index("location", ".", -1).isin(*_DECOMPRESSORS)
    max_offset = when(is_compressed, 0).otherwise(col("size_bytes"))
    offsets = explode(sequence(lit(0), max_offset, lit(split_bytes)))
    splits_df = external_df.select(
        *passthrough_cols, *CONTENT_COLUMNS, offsets.alias("start")
    )
    # Range partitioning on a hash spreads splits evenly over tasks; hash partitioning does not.
    balanced_df = splits_df.repartitionByRange(
        estimate_task_count(external_df, split_bytes), F.hash("location", "start")
    )

    def read_split(content: BinaryIO, split: Record) -> Iterator[Record]:
        if (decompressed := _decompress(content, split)) is not content:
            return split_into_blocks(decompressed)
        return split_into_blocks(content, split["start"], split["start"] + split_bytes)

    return blocks_df.union(flat_map_objects(balanced_df, read_split, schema))


def parse_records(
    blocks_df: DataFrame, headers: Mapping[str, str], widest_header: int
) -> DataFrame:
    """Parse blocks into one row per line, with its `line_index` and a column per `headers` key.

    `widest_header` is the maximum column count across the files. If a header is duplicated, the
    first occurrence is used. Missing columns, missing fields and empty fields are null, and extra
    fields are ignored.
    """
    passthrough_cols = blocks_df.drop("header", "lines").columns
    positions = (array_position("header", header) for header in headers.values())
    lines_df = blocks_df.withColumn(
        "positions", array(*positions).cast("array<int>")
    ).select(
        *passthrough_cols, "positions", posexplode("lines").alias("line_index", "line")
    )
    positional_schema = ", ".join(
        f"field_{index} string" for index in range(max(widest_header, 1))
    )
    field_exprs = (
        f"get(fields, positions[{index}] - 1) {name}"
        for index, name in enumerate(headers)
    )
    record = from_csv(_close_trailing_quote("line"), positional_schema, {"escape": '"'})
    return (
        lines_df.withColumn("record", record)
        .withColumn("fields", array("record.*"))
        .selectExpr(*passthrough_cols, "line_index", *field_exprs)
    )


def count_fields(line_col: str) -> Column:
    """Count the fields in each CSV line of `line_col`."""
    return regexp_count(concat(lit(","), line_col), lit(_FIELD_PATTERN))


def read_header(content: BinaryIO) -> list[str]:
    """Return the fields of the first non-blank line, or an empty list for an empty file."""
    line = content.readline().removeprefix(codecs.BOM_UTF8)
    while line and not _split_lines(line):
        line = content.readline()
    fields = re.findall(_FIELD_PATTERN, f",{_split_lines(line)[0]}") if line else []
    return [quoted.replace('""', '"') + unquoted for quoted, unquoted in fields]


def split_into_blocks(
    content: BinaryIO, start: int = 0, end: float = math.inf
) -> Iterator[Record]:
    """Yield blocks of the records that begin in the byte range [`start`, `end`).

    `first_record` is the 1-based index of a block's first line among these records.
    """
    header = read_header(content)
    if start > content.tell():
        content.seek(start - 1)
        content.readline()
    first_record = 1
    while True:
        chunk = content.read(max(0, min(CHUNK_BYTES, end - content.tell())))
        if chunk and not chunk.endswith(b"\n"):
            chunk += content.readline()
        lines = _split_lines(chunk)
        if lines or first_record == 1:
            yield {"header": header, "first_record": first_record, "lines": lines}
        if not chunk:
            return
        first_record += len(lines)


def _decompress(content: BinaryIO, file: Record) -> BinaryIO:
    suffix = (file.get("location") or "").rpartition(".")[2]
    return _DECOMPRESSORS[suffix](content) if suffix in _DECOMPRESSORS else content


def _close_trailing_quote(line_col: str) -> Column:
    """Close an opening quote at the very end of a line, which Spark would parse as literal text."""
    prefixed_line = concat(lit(","), line_col)
    last_field = element_at(
        regexp_extract_all(prefixed_line, lit(_FIELD_PATTERN), 0), -1
    )
    has_unclosed_quote = prefixed_line.endswith(',"') & (last_field == ',"')
    return when(has_unclosed_quote, concat(line_col, lit('"'))).otherwise(col(line_col))


def _split_lines(chunk: bytes) -> list[str]:
    decoded = chunk.decode(errors="replace").replace("\r\n", "\n").removesuffix("\r")
    return list(filter(None, decoded.split("\n")))
