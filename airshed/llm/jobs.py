"""Jobs that each apply a single operator to an entire corpus table.

Like all jobs in the library, each takes a Spark session and a folder or mapping of input tables.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    lower,
    lpad,
    size,
    when,
)

from airshed.llm.bpe import BytePairCodec
from airshed.llm.corpus import is_held_out, read_corpus_table, read_training_labels
from airshed.llm.exact_dedup import find_exact_duplicates
from airshed.llm.license_rules import BASE_RULES, NO_LICENSE, RULES
from airshed.llm.licenses import scan_licenses
from airshed.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from airshed.llm.pii import pseudonymize_documents
from airshed.llm.quality import QualityModel
from airshed.llm.simhash import find_near_duplicates
from airshed.llm.tokens import ID_BYTES, tokenize, resolve_tokenizer_path
from airshed.llm.top_k import quantize, top_inner_products
from airshed.llm.toxicity import Lexicon
from airshed.llm.url_filter import classify_urls
from airshed.llm.url_rules import build_default_rules
from airshed.sources.tables import Source

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

# Dropping a good document costs more than keeping a bad one, so borderline documents are kept.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def quality_scores(
    spark: SparkSession, source: Source, *, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Fit a quality model on the training split and score every document."""
    documents = read_corpus_table(spark, source, "documents")
    model = QualityModel.fit(documents, read_training_labels(spark, source, "quality"))
    return _select_predictions(
        documents.select("doc_id", model.score(spark).alias("score")), threshold
    )


def toxicity_scores(
    spark: SparkSession, source: Source, *, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Fit a toxicity lexicon on the training split and score every document."""
    documents = read_corpus_table(spark, source, "documents")
    lexicon = Lexicon().learn(documents, read_training_labels(spark, source, "toxic"))
    scored = documents.select("doc_id", lexicon.score(spark).alias("verdict"))
    return _select_predictions(
        scored.select("doc_id", "verdict.score", "verdict.n_matches"), threshold
    )


def nearest_embeddings(
    spark: SparkSession, source: Source, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top `k` other vectors by inner product for each id divisible by `query_every`."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def license_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the licenses detected in each document and where the three base rules match.

    `n_base`, `first_word`, `last_word` and `base_labels` cover all base rule matches, including
    suppressed ones. `labels` adds the unsuppressed license detections, and `score` is the highest
    confidence among those detections.
    """
    documents = read_corpus_table(spark, source, "documents")
    base_rule_ids = [RULES.index(rule) for rule in BASE_RULES]
    base_detections = F.filter(
        "scan.detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    active_detections = F.filter(
        "scan.detections",
        lambda detection: ~detection["suppressed"] & (detection["label"] != NO_LICENSE),
    )
    return (
        documents.select("doc_id", scan_licenses(spark).alias("scan"))
        .withColumns({"base": base_detections, "standing": active_detections})
        .select(
            "doc_id",
            "scan.n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.start").alias("first_word"),
            array_max("base.start").alias("last_word"),
            _format_distinct_values(col("base.label")).alias("base_labels"),
            _format_distinct_values(concat("base.label", "standing.label")).alias(
                "labels"
            ),
            coalesce(array_max("standing.confidence"), lit(0.0)).alias("score"),
        )
    )


def url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each page as allowed or blocked, with the deciding site `rule` or `pattern`."""
    classified = classify_urls(
        read_corpus_table(spark, source, "pages"), build_default_rules(spark)
    )
    site_rule, pattern_rule = (
        when(col("kind") == kind, col("rule")) for kind in ("site", "pattern")
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        pattern_rule.alias("pattern"),
    )


def bpe_round_trip(
    spark: SparkSession, source: Source, *, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests for verifying both steps."""
    codec = BytePairCodec.from_rank_file(
        spark, resolve_tokenizer_path(RANK_FILE, tokenizer_folder)
    )
    documents = read_corpus_table(spark, source, "documents")
    digest_schema = "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>"
    digests = codec.round_trip("text", _compute_digests, digest_schema).alias("digests")
    return documents.select("doc_id", digests).select("doc_id", "digests.*")


def simhash_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate component."""
    groups = find_near_duplicates(read_corpus_table(spark, source, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def exact_copy_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the document to keep."""
    return find_exact_duplicates(read_corpus_table(spark, source, "documents")).drop(
        "text_hash"
    )


def packed_pieces(
    spark: SparkSession, source: Source, *, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_plan(read_corpus_table(spark, source, "documents"), tokenizer_folder)


def training_sequences(
    spark: SparkSession, source: Source, *, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the packed training sequences with their token ids and source documents."""
    chunks = _tokenize_and_chunk(
        read_corpus_table(spark, source, "documents"), tokenizer_folder
    )
    return assemble_sequences(pack_chunks(chunks))


def packing_plan(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents, replacing each chunk's token ids with the checksum `ids_crc32`."""
    chunks = _tokenize_and_chunk(documents, tokenizer_folder)
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def pseudonymised_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Replace PII in each document with surrogates, and report the entity count and kinds."""
    documents = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    return pseudonymize_documents(documents).select(
        "doc_id",
        "text",
        size("entities").cast("long").alias("n_entities"),
        _format_distinct_values(col("entities.kind")).alias("entity_kinds"),
    )


def _tokenize_and_chunk(
    documents: DataFrame, tokenizer_folder: str | None
) -> DataFrame:
    token_ids = tokenize(
        documents.sparkSession,
        "text",
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_folder),
    )
    return chunk_documents(documents.select("doc_id", token_ids.alias("ids")))


def _compute_digests(ids: pa.BinaryArray, decoded: pa.StringArray) -> pa.StructArray:
    def sha256(values: pa.Array) -> list[str]:
        return [hashlib.sha256(value.as_buffer()).hexdigest() for value in values]

    token_counts = pc.divide(pc.binary_length(ids).cast(pa.int64()), ID_BYTES)
    field_names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    return pa.StructArray.from_arrays(
        [token_counts, sha256(ids), sha256(decoded)], field_names
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    extra_columns = scored.drop("doc_id", "score").columns
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_columns
    )


def _format_distinct_values(values: Column) -> Column:
    return array_join(array_sort(array_distinct(values)), ",")
