"""Read input tables from Parquet, CSV files with headers, or caller-supplied DataFrames."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import convert_timezone, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.sizing import estimate_size_bytes, get_small_task_session
from airshed.sources.csv_readings import list_matching_files, read_csv_readings
from airshed.sources.schemas import (
    PRODUCT_SCHEMAS,
    TABLE_SCHEMAS,
    MissingColumnsError,
    table_ddl,
)

# A job's input: either a folder containing `<table>.parquet` for each table, or a
# mapping from table name to its location or DataFrame.
Source = str | os.PathLike | Mapping[str, str | os.PathLike | DataFrame]

CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")
# Options for tables other than readings. A file with a mismatched header fails the job, whereas
# Spark's default would silently put its values in the wrong columns.
CSV_OPTIONS = {"header": "true", "enforceSchema": "false", "escape": '"'}


class MissingTableError(LookupError):
    """Raised when a job reads a table that the source does not provide."""


def has_explicit_table(source: Source, table: str) -> bool:
    """Return whether the source is a mapping that contains the table."""
    return isinstance(source, Mapping) and table in source


def resolve_table(source: Source, table: str) -> str | DataFrame:
    """Return the location of a table, or the DataFrame supplied for it."""
    if not isinstance(source, Mapping):
        return f"{os.fspath(source).rstrip('/')}/{table}.parquet"
    if table not in source:
        raise MissingTableError(f"no location was given for the table {table}")
    path_or_df = source[table]
    return path_or_df if isinstance(path_or_df, DataFrame) else os.fspath(path_or_df)


def read_table(
    spark: SparkSession, source: Source, table: str, *columns: str
) -> DataFrame:
    """Read `columns` of a table (all by default), cast to their declared types.

    A location with a CSV suffix, such as `readings/*/*.csv`, is read as CSV and any other as
    Parquet. Raises `MissingColumnsError` before processing any data if a column is missing.
    """
    location = resolve_table(source, table)
    if isinstance(location, DataFrame):
        df = location
    elif is_csv_readings(location, table):
        if (files_df := list_matching_files(spark, location)).isEmpty():
            raise MissingTableError(f"no file matches {location}")
        df = read_csv_readings(
            files_df, *dict.fromkeys(columns or TABLE_SCHEMAS[table])
        )
    elif location.endswith(CSV_SUFFIXES):
        df = normalize_csv_columns(spark.read.options(**CSV_OPTIONS).csv(location))
        if table == "file_catalog" and "file_name" not in df.columns:
            # The first catalog column is always the file name, but its header varies by publisher.
            df = df.withColumnRenamed(df.columns[0], "file_name")
    else:
        df = spark.read.parquet(location)
    return conform_to_schema(df, table, *columns)


def read_in_small_tasks(
    spark: SparkSession, source: Source, table: str, *columns: str
) -> DataFrame:
    """Like `read_table`, but with smaller tasks for jobs that sort or hash every reading.

    Parquet input and everything derived from it use the session from `get_small_task_session`.
    CSV files are split by their own reader, and a supplied DataFrame keeps its session.
    """
    location = resolve_table(source, table)
    if isinstance(location, str) and not location.endswith(CSV_SUFFIXES):
        parquet_df = spark.read.schema(table_ddl(table)).parquet(location)
        spark = get_small_task_session(spark, estimate_size_bytes(parquet_df))
    return read_table(spark, source, table, *columns)


def is_csv_readings(location: str | DataFrame, table: str) -> bool:
    is_csv = isinstance(location, str) and location.endswith(CSV_SUFFIXES)
    return is_csv and table.endswith("_readings")


def conform_to_schema(df: DataFrame, table: str, *columns: str) -> DataFrame:
    """Validate that `df` has the required columns, then select them with their declared types."""
    declared_types = (TABLE_SCHEMAS | PRODUCT_SCHEMAS)[table]
    required_columns = list(dict.fromkeys(columns or declared_types))
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    if missing := [name for name in required_columns if name not in actual_types]:
        raise MissingColumnsError(
            f"{table} lacks the required columns: {', '.join(missing)}"
        )
    return df.selectExpr(
        *(
            (
                name
                if actual_types[name] == declared_types[name]
                else f"cast({name} as {declared_types[name]}) {name}"
            )
            for name in required_columns
        )
    )


def normalize_csv_columns(df: DataFrame) -> DataFrame:
    """Lowercase the column names of a batch or streaming CSV read to match the table schemas.

    If the `reported_at` column is missing, it defaults to the file's modification time in UTC.
    """
    renames = {header: header.lower() for header in df.columns}
    if "reported_at" not in renames.values():
        modified_at = convert_timezone(
            None, lit("UTC"), "_metadata.file_modification_time"
        )
        df = df.withColumn("reported_at", modified_at)
    return df.withColumnsRenamed(renames)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    fields = StructType.fromDDL(schema)
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(1).limit(0).select(*null_columns)
