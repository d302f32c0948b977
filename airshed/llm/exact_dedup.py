"""Exact deduplication using an extendible hash index on shared storage.

The index follows Fagin, Nievergelt, Pippenger and Strong, "Extendible hashing" (1979). A text's
key is a hash of its bytes. The key's leading bits select a directory slot, which points to a
bucket covering a range of keys. An index is a folder with two Parquet tables:

- `directory`: `slot`, `bucket` and the bucket's local `depth`.
- `buckets`: one row per document. Texts with the same key form a collision chain, `link` is a
  text's position in the chain, and only the first row of each link stores the text's bytes.

Each incremental batch is written to a new folder, along with the expanded directory. Rows are
stored in key order, so a bucket split only divides a key range and never rewrites existing files.

Texts are compared byte for byte, so hash collisions cannot cause false matches. Only built-in
Spark functions are used.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    octet_length,
    pmod,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from airshed.llm.corpus import lower_ascii, text_hash, text_or_empty
from airshed.operators.joins import broadcast_if_small, join_salted
from airshed.sources.output import Destination, Output
from airshed.sources.scratch import materialize

KEY_BITS = 62
MAX_KEYS_PER_BUCKET = 4096
LANE_BYTES = 2**20
TASK_BYTES = 128 * 2**20
# Per-row overhead excluding the text, so that size estimates also account for many empty texts.
ROW_BYTES = 64


def find_exact_duplicates(
    documents: DataFrame, index_folder: Destination = None, **index_options: int
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Builds a `HashIndex` with `index_options`, in scratch space by default, and returns its `groups`.
    """
    return HashIndex.build(documents, index_folder, **index_options).groups()


@dataclass(frozen=True)
class HashIndex:
    """A hash index over the texts of a corpus, with one segment per batch of documents."""

    directory: DataFrame
    segments: tuple[DataFrame, ...]
    key_bits: int = KEY_BITS

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: Destination = None,
        *,
        base: HashIndex | None = None,
        bucket_keys: int = MAX_KEYS_PER_BUCKET,
        lane_bytes: int = LANE_BYTES,
        key_bits: int = KEY_BITS,
    ) -> HashIndex:
        """Index the `doc_id` and `text` of all documents, shuffling the texts only once.

        A bucket holds at most `bucket_keys` distinct keys. Bucket splits cannot separate duplicates
        of one text, so skewed keys are salted into lanes of about `lane_bytes`, and rows are
        partitioned by bucket and lane. Lowering `key_bits` lengthens the collision chains but does
        not change the results. If `base` is given, returns that index extended with `documents`.
        """
        if bucket_keys < 1 or lane_bytes < 1 or not 1 <= key_bits <= KEY_BITS:
            raise ValueError(f"sizes must be positive, and key_bits at most {KEY_BITS}")
        output = Output(documents.sparkSession, folder)
        key_bits, base_segments = (
            (base.key_bits, base.segments) if base else (key_bits, ())
        )
        rows = _with_hash_key(documents, key_bits)
        size_bytes = F.sum(octet_length("content") + ROW_BYTES).alias("bytes")
        key_stats = materialize(
            rows.groupBy("key").agg(count("*").alias("rows"), size_bytes), "keys"
        )
        key_count, total_bytes = key_stats.agg(count("*"), F.sum("bytes")).first()

        if base:
            base_keys = (
                segment.filter("head").select("key") for segment in base_segments
            )
            all_keys = functools.reduce(
                DataFrame.union, base_keys, key_stats.select("key")
            ).distinct()
            initial_state = materialize(all_keys, "keys"), base.directory, base.depth()
        else:
            initial_state = key_stats, *_build_initial_directory(
                documents.sparkSession, key_count // bucket_keys
            )
        slots, depth = _grow_directory(*initial_state, bucket_keys)
        directory = output.write("directory", slots)
        num_lanes = least("rows", ceil(col("bytes") / lane_bytes)).alias("lanes")
        skewed_keys = materialize(
            key_stats.select("key", num_lanes).filter("lanes > 1"), "crowded-keys"
        )
        salted_rows = (
            _with_bucket(rows, directory, depth)
            .join(broadcast_if_small(skewed_keys), "key", "left")
            .fillna({"lanes": 1})
            .withColumn("lane", pmod(xxhash64("doc_id"), "lanes"))
        )
        num_partitions = max(
            int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            math.ceil((total_bytes or 0) / TASK_BYTES),
        )
        partitioned = salted_rows.repartition(num_partitions, "bucket", "lane")
        return cls(
            directory,
            (
                *base_segments,
                output.write("buckets", _build_collision_chains(partitioned)),
            ),
            key_bits,
        )

    @classmethod
    def open(
        cls, spark: SparkSession, *folders: str, key_bits: int = KEY_BITS
    ) -> HashIndex:
        """Load an existing index from `folders`, given in the order they were written."""
        segments = tuple(spark.read.parquet(f"{folder}/buckets") for folder in folders)
        return cls(spark.read.parquet(f"{folders[-1]}/directory"), segments, key_bits)

    def depth(self) -> int:
        """Return the global depth: the number of leading key bits that select a slot."""
        return self.directory.count().bit_length() - 1

    @functools.cached_property
    def buckets(self) -> DataFrame:
        """The union of all segments, with lanes renumbered to be unique across segments."""
        if len(self.segments) == 1:
            return self.segments[0]
        renumbered = (
            segment.withColumn("lane", col("lane") * len(self.segments) + segment_index)
            for segment_index, segment in enumerate(self.segments)
        )
        rows = functools.reduce(DataFrame.unionByName, renumbered).drop(
            "bucket", "lanes"
        )
        lane_counts = (
            rows.filter("head")
            .groupBy("key")
            .agg(count_distinct("lane").alias("lanes"))
        )
        rows = join_salted(rows, lane_counts, ["key"], "lane")
        return _with_bucket(rows, self.directory, self.depth())

    def groups(self) -> DataFrame:
        """Return the deduplication result for each indexed row.

        Returns `doc_id`, `keep_id` (the largest id with this text), `group_size`, `kept`, the
        normalised text's `text_sha256`, and the raw text's `text_hash`.

        Null text is treated as empty. Exactly one row per group is kept, even if entire rows are
        duplicated; null ids rank last. Other input columns are ignored, and empty input produces
        an empty result.
        """
        join_keys = ["key", "lane", "link"]
        heads = self.buckets.filter("lanes > 1 and content is not null")
        totals = heads.groupBy("key", "content").agg(
            F.sum("copies").alias("all_copies"),
            F.max(struct("doc_id", "lane")).alias("winner"),
        )
        head_totals = join_salted(
            heads.select(*join_keys, "content"), totals, ["key", "content"], "lane"
        )
        multi_lane_rows = (
            self.buckets.filter("lanes > 1")
            .join(head_totals.drop("content"), join_keys)
            .withColumns(
                {
                    "last_id": col("winner.doc_id"),
                    "copies": col("all_copies"),
                    "head": col("head") & (col("lane") == col("winner.lane")),
                }
            )
        )
        columns = [
            "doc_id",
            "last_id as keep_id",
            "copies as group_size",
            "head as kept",
        ]
        columns += ["text_sha256", "text_hash"]
        single_lane_rows = self.buckets.filter("lanes = 1")
        return single_lane_rows.selectExpr(*columns).unionByName(
            multi_lane_rows.selectExpr(*columns)
        )

    def find(self, documents: DataFrame) -> DataFrame:
        """Look up documents by text, returning each `doc_id` and its `keep_id` (null if unmatched)."""
        probes = _with_bucket(
            _with_hash_key(documents, self.key_bits), self.directory, self.depth()
        )
        join_keys = ["bucket", "key", "content"]
        candidates = self.buckets.filter("head").join(
            probes.select("key").distinct(), "key", "semi"
        )
        keep_ids = candidates.groupBy(*join_keys).agg(F.max("doc_id").alias("keep_id"))
        return join_salted(probes, keep_ids, join_keys, "doc_id", "left").select(
            "doc_id", "keep_id"
        )


def _with_hash_key(documents: DataFrame, key_bits: int) -> DataFrame:
    content = lower_ascii(text_or_empty()).cast("binary").alias("content")
    rows = documents.select("doc_id", text_hash().alias("text_hash"), content)
    hash_prefix = shiftrightunsigned(xxhash64("content"), 64 - key_bits)
    return rows.withColumn("key", shiftleft(hash_prefix, KEY_BITS - key_bits))


def _directory_slot(depth: int) -> Column:
    return shiftright("key", KEY_BITS - depth).alias("slot")


def _with_bucket(rows: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    slot_to_bucket = broadcast_if_small(directory.select("slot", "bucket"), directory)
    return (
        rows.select("*", _directory_slot(depth))
        .join(slot_to_bucket, "slot", "left")
        .drop("slot")
    )


def _build_initial_directory(
    spark: SparkSession, min_buckets: int
) -> tuple[DataFrame, int]:
    """Return slots and depth for the first batch, pre-sized to skip unavoidable doublings."""
    depth = max(min_buckets.bit_length() - 1, 0)
    return spark.range(2**depth).selectExpr("id as slot", f"{depth} as depth"), depth


def _grow_directory(
    keys: DataFrame, slots: DataFrame, depth: int, bucket_keys: int
) -> tuple[DataFrame, int]:
    """Double the directory until no bucket overflows, and return it with its global depth.

    Each doubling splits only the overflowing buckets; the others get twice as many slots pointing
    to them. A bucket's id is the first key of its range.
    """
    while True:
        key_counts = keys.groupBy(_directory_slot(depth)).count()
        overflowing = materialize(
            key_counts.filter(col("count") > bucket_keys), "overfull-buckets"
        )
        if overflowing.isEmpty():
            break
        slots = slots.join(overflowing, "slot", "left").selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) as slot",
            "depth + int(count is not null) as depth",
        )
        depth += 1
    first_key = f"shiftleft(shiftright(slot, {depth} - depth), {KEY_BITS} - depth)"
    return slots.selectExpr("slot", f"{first_key} as bucket", "depth"), depth


def _build_collision_chains(partitioned: DataFrame) -> DataFrame:
    """Sort each partition's key ranges and chain the distinct texts of each key in byte order."""
    chain_columns = ["bucket", "lane", "key"]
    dedup_window = Window.partitionBy(*chain_columns, "content").orderBy(
        desc("doc_id"), "text_hash"
    )
    group_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = partitioned.withColumns(
        {
            "head": row_number().over(dedup_window) == 1,
            "copies": count("*").over(group_window),
            "last_id": F.max("doc_id").over(group_window),
        }
    )
    running_head_count = count_if("head").over(
        Window.partitionBy(*chain_columns).orderBy("content")
    )
    return ranked.withColumn("link", running_head_count - 1).withColumns(
        {
            "text_sha256": sha2("content", 256),
            "content": when(col("head"), col("content")),
        }
    )
