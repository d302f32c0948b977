"""Load readings from the CSV files that match a glob pattern, using each file's own header."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    create_map,
    element_at,
    lit,
    lower,
    size,
    split,
    struct,
    transform,
    when,
)

from airshed.sources.csv_files import parse_records, read_blocks, read_headers
from airshed.sources.folders import Folder
from airshed.sources.objects import listing_to_objects, list_folder, estimate_task_count
from airshed.sources.schemas import READING_HEADERS, MissingColumnsError
from airshed.sources.scratch import materialize


def list_matching_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return a snapshot of the files matching `pattern`, as object rows with provenance columns.

    `category` is the parent folder, `source_file` the file name, and `landed_at` the
    modification time.
    """
    literal_prefix = re.split(r"[*?\[{]", pattern)[0]
    parent = literal_prefix[: literal_prefix.rfind("/") + 1]
    root = Folder(spark, parent or ".").location
    path_segments = split("location", "/")
    provenance_exprs = {
        "category": element_at(path_segments, -2),
        "source_file": element_at(path_segments, -1),
        "landed_at": col("modified_at"),
    }
    files_df = listing_to_objects(list_folder(spark, root), root)
    matches_pattern = col("object_key").rlike(
        rf"\A{_glob_to_regex(pattern.removeprefix(parent))}\z"
    )
    return materialize(
        files_df.filter(matches_pattern).withColumns(provenance_exprs), "listing"
    )


def read_csv_readings(files_df: DataFrame, *columns: str) -> DataFrame:
    """Read `columns` from the files returned by `list_matching_files`, supporting gzip and bzip2.

    Headers may use the publisher's or the table's column names, in any order, and may include
    extra columns. Raises `MissingColumnsError` if a non-empty file lacks a required column.
    """
    provenance_cols = [name for name in columns if name not in READING_HEADERS]
    header_by_column = {
        name: READING_HEADERS[name] for name in columns if name not in provenance_cols
    }
    headers_df = read_headers(
        files_df.repartition(estimate_task_count(files_df), "location"), "object_key"
    )
    missing_headers = array_except(
        lit(list(header_by_column.values())).cast("array<string>"), "header"
    )
    header_error = when(
        size(missing_headers) > 0,
        struct("object_key", missing_headers.alias("columns")),
    )
    max_columns, first_error = (
        _normalize_headers(headers_df)
        .filter("size(header) > 0")
        .agg(F.max(size("header")), F.min(header_error))
        .first()
    )
    if first_error:
        missing_names = ", ".join(first_error.columns)
        raise MissingColumnsError(
            f"{first_error.object_key} lacks the required columns: {missing_names}"
        )

    # Files exported from a table carry their own provenance columns, which take precedence.
    header_by_column |= {f"own_{name}": name for name in provenance_cols}
    records_df = parse_records(
        _normalize_headers(read_blocks(files_df, *provenance_cols)),
        header_by_column,
        max_columns or 0,
    )
    dtypes = dict(files_df.dtypes)
    provenance_exprs = {
        name: coalesce(col(f"own_{name}").cast(dtypes[name]), name)
        for name in provenance_cols
    }
    return records_df.withColumns(provenance_exprs).select(*columns)


def _normalize_headers(df: DataFrame) -> DataFrame:
    header_map = create_map(
        *(lit(text) for pair in READING_HEADERS.items() for text in pair)
    )
    normalized_header = transform(
        "header", lambda name: coalesce(header_map[lower(name)], name)
    )
    return df.withColumn("header", normalized_header)


def _glob_to_regex(pattern: str) -> str:
    """Convert a Hadoop glob pattern to a regular expression."""

    def translate_token(match: re.Match) -> str:
        token, inner = match[0], match[0][1:-1]
        if token.startswith("{") and inner:
            return f"(?:{'|'.join(map(_glob_to_regex, inner.split(',')))})"
        if token.startswith("[") and inner:
            return f"[{re.sub('^!', '^', inner)}]"
        return {"*": "[^/]*", "?": "[^/]"}.get(token, re.escape(token))

    return re.sub(r"(?s)\{[^}]*\}|\[[^\]]*\]|.", translate_token, pattern)
