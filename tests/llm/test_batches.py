"""Tests for the size limit on Arrow batches sent to Python workers."""

from __future__ import annotations

import pyarrow as pa

from airshed.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONF_KEY,
    limit_arrow_batch_size,
    map_bytes,
)
from tests.comparison import collect_rows


def test_long_texts_are_sent_in_small_batches(spark):
    def get_batch_size(values: pa.Array) -> pa.Array:
        return pa.array([len(values)] * len(values))

    text_expr = f"repeat(string(id % 10), {BATCH_BYTES // 4}) as text"
    texts_df = spark.range(40, numPartitions=1).selectExpr(text_expr)
    sizes = collect_rows(
        texts_df.select(map_bytes("text", get_batch_size, "long", slice_bytes=2**30))
    )
    assert len(sizes) == 40 and max(sizes) <= (5,)


def test_existing_session_batch_limit_is_preserved(spark, settings):
    settings({BATCH_BYTES_CONF_KEY: 1000})
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_CONF_KEY) == "1000"
