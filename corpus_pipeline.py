"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output documents, and the folder containing the
corpus tables. All but the last preserve their input columns, regardless of their names, and none
requires more than `doc_id` and `text`. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from airshed.llm.corpus import filter_documents, read_corpus_table, read_training_labels
from airshed.llm.exact_dedup import find_exact_duplicates
from airshed.llm.jobs import QUALITY_THRESHOLD, packing_plan
from airshed.llm.pii import pseudonymize_documents
from airshed.llm.quality import QualityModel
from airshed.llm.simhash import find_near_duplicates
from airshed.sources.output import Destination, Output
from airshed.sources.tables import Source


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Keep documents whose quality classifier score meets the threshold.

    Null texts and texts with no words are dropped. Duplicate rows are all kept or all dropped,
    and IDs may be null.
    """
    model = QualityModel.fit(docs, read_training_labels(spark, sf_dir, "quality"))
    return docs.filter(model.score(spark) >= QUALITY_THRESHOLD)


def drop_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: Source
) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping the row with the largest ID.

    Null text is treated as empty, null IDs rank last, and identical rows are kept only once.
    """
    return filter_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest ID in each SimHash cluster.

    Texts with no words form one cluster, null IDs rank last, and identical rows are kept only once.
    """
    return filter_documents(docs, find_near_duplicates(docs))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Replace PII with surrogates, and recompute `n_chars` for modified texts.

    All rows are kept. Rows without PII, including those with null or empty text, are unchanged.
    """
    # Nest the other columns in a struct to avoid name collisions with those the operator adds.
    nested_df = docs.select("text", struct("*").alias("rest"))
    nested_df = nested_df.withColumn("rest", col("rest").withField("text", lit("")))
    pseudonymized_df = pseudonymize_documents(nested_df)
    overrides = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        overrides["n_chars"] = when(size("entities") > 0, length).otherwise(
            col("rest.n_chars")
        )
    columns = (
        overrides.get(name, col("rest")[name]).alias(name) for name in docs.columns
    )
    return pseudonymized_df.select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: Source) -> DataFrame:
    """Return each document chunk with its position in a training sequence.

    A null or empty text produces one chunk containing the end-of-document token ID.
    """
    return packing_plan(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", pseudonymise),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: Source, output: Destination = None) -> DataFrame:
    """Run all stages on the `documents` table, and return the final stage's output.

    Each stage's result is written as Parquet under its name in `output` (scratch space by default)
    and read back by the next stage.
    """
    run_output = Output(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        run_output.require_new(name)
        docs = run_output.write(name, stage(spark, docs, sf_dir))
    return docs
