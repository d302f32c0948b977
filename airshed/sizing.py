"""DataFrame size estimation and task size tuning."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

# Spark sizes tasks by compressed bytes. A reading takes 2 to 5 bytes in Parquet, 30 in a shuffle
# and over 200 in a sort or a hash table, so Spark's defaults allow many GB of readings per task.
TASK_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 2 * 2**20,
    "spark.sql.files.openCostInBytes": 128 * 2**10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
    "spark.sql.autoBroadcastJoinThreshold": 2**20,
}
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
STORED_BYTES_PER_PARTITION = 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, derived from its source files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_small_task_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Return a clone of `spark` that scales the task count, not the task size, with the input.

    `input_bytes` is the size of the input Parquet files. Stricter limits already set on `spark`
    are preserved, and `spark` itself is not modified. A task never reads less than one row group.
    """
    settings = spark.conf.getAll
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name, limit in TASK_SIZE_LIMITS.items():
        if not (configured := settings.get(name, str(limit))).startswith("-"):
            settings[name] = str(min(limit, parse_bytes(configured)))
    # Use a power of two so that similarly sized inputs share a session and its compiled code.
    num_partitions = 1 << (input_bytes // STORED_BYTES_PER_PARTITION).bit_length()
    settings[SHUFFLE_PARTITIONS_SETTING] = str(
        max(num_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)))
    )
    return _clone_session(spark, frozenset(settings.items()))


@functools.lru_cache(maxsize=8)
def _clone_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.difference(session.conf.getAll.items()):
        session.conf.set(name, value)
    return session
