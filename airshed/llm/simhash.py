"""Near-duplicate detection by SimHash (Charikar, "Similarity estimation techniques", 2002)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct
from xxhash import xxh64_intdigest

from airshed.functions import ColumnOrName
from airshed.llm.batches import map_bytes, split_words
from airshed.llm.corpus import text_hash
from airshed.llm.hamming_join import (
    FINGERPRINT_BITS,
    MAX_SUBTRIE_KEYS,
    find_spanning_edges,
)
from airshed.operators.graphs import with_component
from airshed.operators.joins import join_salted
from airshed.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

SHINGLES_PER_STEP = 2**18
TEXTS_PER_SLICE = 1024

# Lookup table: row v holds the bits of byte value v, least significant first.
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text, as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every shingle of
    `shingle_words` consecutive words is hashed with XXH64, including duplicates; a shorter text is
    a single shingle. A fingerprint bit is set if it is set in more than half of the hashes, so a
    text that is null or has no words yields 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_compute_fingerprints(texts, shingle_words))

    return map_bytes(text, fingerprint_batch, "long", slice_rows=TEXTS_PER_SLICE)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    subtrie_keys: int = MAX_SUBTRIE_KEYS,
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates.

    Two documents are linked if the Hamming distance between their fingerprints is at most
    `max_distance`. Returns one row per input row: `doc_id`, `fingerprint`, `component_id` (the
    smallest id in the component), `kept` (whether the row is the component's representative) and
    `text_hash`. Text is never shuffled, and fingerprints are deduplicated before the search.

    Texts that are null or have no words share fingerprint 0, which is linked like any other. Ids
    may be null or duplicated: nulls rank last, ties are broken by the smaller `text_hash`, and rows
    with the same id and text get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = documents.select(
        "doc_id", text_hash().alias("text_hash"), fingerprint
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "classes",
    )

    edges_df = find_spanning_edges(
        distinct_df.select("fingerprint"), max_distance, subtrie_keys
    )
    components_df = with_component(
        distinct_df.withColumnRenamed("fingerprint", "node"), edges_df
    )
    components_df = materialize(
        components_df.withColumnRenamed("node", "fingerprint"), "components"
    )
    representatives_df = components_df.groupBy("component").agg(
        F.min("first").alias("winner")
    )
    assignments_df = join_salted(
        components_df.drop("first"), representatives_df, ["component"], "fingerprint"
    )
    return join_salted(
        fingerprints_df, assignments_df, ["fingerprint"], "doc_id"
    ).select(
        "doc_id",
        "fingerprint",
        col("winner.doc_id").alias("component_id"),
        sort_key.eqNullSafe(col("winner")).alias("kept"),
        "text_hash",
    )


def _compute_fingerprints(texts: pa.LargeBinaryArray, shingle_words: int) -> np.ndarray:
    words = split_words(texts)
    lowercased = words.data.tobytes().lower()
    word_counts = np.diff(words.before)
    shingle_counts = np.minimum(
        word_counts, np.maximum(word_counts - shingle_words + 1, 1)
    )
    shingle_offsets = np.append(0, np.cumsum(shingle_counts))

    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS))
    for chunk_start in range(0, shingle_offsets[-1], SHINGLES_PER_STEP):
        shingle_idx = np.arange(
            chunk_start, min(chunk_start + SHINGLES_PER_STEP, shingle_offsets[-1])
        )
        text_idx = np.searchsorted(shingle_offsets, shingle_idx, "right") - 1
        start_word = words.before[text_idx] + shingle_idx - shingle_offsets[text_idx]
        end_word = np.minimum(start_word + shingle_words, words.before[text_idx + 1])
        spans = zip(
            words.starts[start_word].tolist(), (words.starts[end_word] - 1).tolist()
        )
        hashes = np.array(
            [xxh64_intdigest(lowercased[start:end], HASH_SEED) for start, end in spans],
            "<u8",
        )
        # Building a histogram per byte takes an eighth of the work of counting individual bits.
        for byte_idx, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                text_idx * 256 + byte_values, minlength=len(texts) * 256
            )
            bit_counts[:, 8 * byte_idx : 8 * byte_idx + 8] += (
                histogram.reshape(-1, 256) @ _BYTE_TO_BITS
            )
    majority_bits = 2 * bit_counts > shingle_counts[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
