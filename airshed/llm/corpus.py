"""Corpus table readers and column expressions shared by several operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    crc32,
    isnull,
    lit,
    struct,
    translate,
    xxhash64,
)

from airshed.functions import ColumnOrName, as_column
from airshed.operators.joins import broadcast_if_small
from airshed.sources.scratch import materialize
from airshed.sources.tables import Source, resolve_table

NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table."""
    location = resolve_table(source, table)
    return location if isinstance(location, DataFrame) else spark.read.parquet(location)


def is_held_out(doc_id: ColumnOrName = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout split. Null ids are never held out."""
    return (
        crc32(as_column(doc_id).cast("string").cast("binary")) % NUM_FOLDS
    ).eqNullSafe(0)


def read_training_labels(spark: SparkSession, source: Source, label: str) -> DataFrame:
    """Return `doc_id` and `label` for the labelled documents in the training split."""
    labels = read_corpus_table(spark, source, "labels")
    return labels.filter(~is_held_out()).select("doc_id", col(label).alias("label"))


def average_labels(labels: DataFrame) -> DataFrame:
    """Return the mean `label` per non-null `doc_id`, ignoring labels other than 0 and 1."""
    numeric_labels = labels.select("doc_id", col("label").try_cast("double"))
    valid_labels = numeric_labels.filter("label in (0, 1) and doc_id is not null")
    return valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))


def text_or_empty(text: ColumnOrName = "text") -> Column:
    return coalesce(as_column(text).cast("string"), lit(""))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_hash(text: ColumnOrName = "text") -> Column:
    """Hash the text to distinguish rows with duplicate or null ids without shuffling the text."""
    return xxhash64(text_or_empty(text))


def filter_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` and `text_hash` are marked `kept` in `decisions`.

    Expects one decision per document row and preserves all columns. Rows with the same id and text
    are deduplicated, with ties broken by row content. Most documents pass through unchanged, so
    only rejected or duplicated keys are joined.
    """
    join_key = struct("doc_id", "text_hash").alias("key")
    aggregates = bool_or("kept").alias("kept"), count("*").alias("rows")
    exception_keys = (
        decisions.groupBy(join_key).agg(*aggregates).filter("not kept or rows > 1")
    )
    exception_keys = materialize(exception_keys, "exceptions")
    rows = documents.select(
        "doc_id", text_hash().alias("text_hash"), struct("*").alias("row")
    )
    rows = rows.select(join_key, "row")
    unique_rows = rows.join(broadcast_if_small(exception_keys), "key", "anti").select(
        "row.*"
    )
    if (duplicate_keys := exception_keys.filter("kept")).isEmpty():
        return unique_rows

    tiebreaker = col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(isnull("row.text"), tiebreaker)
    )
    duplicate_rows = rows.join(
        broadcast_if_small(duplicate_keys, exception_keys), "key", "semi"
    )
    return unique_rows.union(
        duplicate_rows.withColumn("copy", row_number).filter("copy = 1").select("row.*")
    )
