"""Pseudonymize text by replacing PII with realistic surrogate values.

Detects person names; street, email, IP and MAC addresses; phone, card, social security and
account numbers; and credentials. Uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    substring,
    when,
)

from airshed.llm.corpus import text_or_empty
from airshed.llm.pii_detection import find_candidates, segments
from airshed.llm.surrogates import assign_surrogates, format_surrogate
from airshed.operators.joins import join_salted
from airshed.sources.scratch import materialize

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONF_KEY = "spark.airshed.surrogates.secret"

_ENTITIES_SCHEMA = "array<struct<kind: string, start: long, length: long>>"


def pseudonymize_documents(
    documents: DataFrame, key: bytes | str | None = None
) -> DataFrame:
    """Replace PII throughout `text` with surrogates and list them in an `entities` column.

    Each entity has a `kind` and the zero-based `start` and `length` of its surrogate in characters.
    Across the corpus, all variants of an entity map to the same surrogate, each keeping its own
    format. Distinct entities get distinct surrogates, and no surrogate collides with a detected
    entity. Names keep their gender and script, and check digits are valid.

    `key` defaults to the `spark.airshed.surrogates.secret` config value, falling back to a digest
    of all detected entities, which cannot be computed without knowing all of them. The key appears
    in query plans and the original text stays in scratch storage until the application ends, so
    restrict access to both.

    All rows and columns are preserved, except that an existing `entities` column is replaced.
    Document IDs are not used, so they may be null or duplicated. Texts without entities, including
    null and empty ones, are unchanged and never shuffled. Empty input returns no rows.
    """
    scanned_docs = materialize(
        documents.drop("entities").select(
            monotonically_increasing_id().alias("number"),
            find_candidates(text_or_empty()).alias("candidates"),
            struct("*").alias("row"),
        ),
        "scanned-documents",
    )
    candidate_docs = scanned_docs.filter("size(candidates) > 0")
    text_segments = materialize(
        segments(candidate_docs.select("number", "row.text", "candidates")), "segments"
    )
    entities = text_segments.filter("kind is not null").groupBy("kind", "identity")
    entities = entities.agg(F.min("role").alias("role"))
    key = (
        key
        or documents.sparkSession.conf.get(SECRET_CONF_KEY, None)
        or _compute_checksum(entities)
    )
    surrogates = assign_surrogates(
        entities, key.encode() if isinstance(key, str) else key
    )

    pseudonymized_docs = candidate_docs.join(
        _apply_surrogates(text_segments, surrogates), "number"
    ).select(col("row").withField("text", col("text")).alias("row"), "entities")
    unchanged_docs = scanned_docs.filter("size(candidates) = 0")
    unchanged_docs = unchanged_docs.select(
        "row.*", array().cast(_ENTITIES_SCHEMA).alias("entities")
    )
    return unchanged_docs.union(pseudonymized_docs.select("row.*", "entities"))


def _compute_checksum(entities: DataFrame) -> str:
    hex_digest = sha2(concat_ws(":", "kind", "identity"), 256)
    digest_parts = (
        conv(substring(hex_digest, 1 + 15 * n, 15), 16, 10).cast("long")
        for n in range(4)
    )
    return str(tuple(entities.agg(*map(bit_xor, digest_parts)).first()))


def _apply_surrogates(text_segments: DataFrame, surrogates: DataFrame) -> DataFrame:
    """Return `number`, the rewritten `text` and `entities`. Each group holds one text's segments."""
    formatted_surrogate = format_surrogate(
        *map(col, ("surface", "kind", "identity", "surrogate"))
    )
    replacement = when(col("kind").isNotNull(), formatted_surrogate).otherwise("")
    length = F.length("replacement").cast("long")
    end = F.sum(F.length("before") + length).over(
        Window.partitionBy("number").orderBy("place")
    )
    entity = struct(
        "kind", (col("end") - length).alias("start"), length.alias("length")
    )
    text = concat("before", "replacement")
    segment = struct("place", text.alias("text"), entity.alias("entity"))
    return (
        join_salted(text_segments, surrogates, ["kind", "identity"], "number", "left")
        .withColumn("replacement", replacement)
        .withColumn("end", end)
        .groupBy("number")
        .agg(sort_array(collect_list(segment)).alias("parts"))
        .select(
            "number",
            array_join("parts.text", "").alias("text"),
            F.filter("parts.entity", lambda x: x["kind"].isNotNull()).alias("entities"),
        )
    )
