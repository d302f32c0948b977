"""Helpers for running vectorized Arrow UDFs over text columns in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from airshed.functions import ColumnOrName, as_column

Tool = TypeVar("Tool")

SLICE_BYTES = 2 * 2**20
SLICE_ROWS = 4096

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 2**20


def map_bytes(
    value: ColumnOrName,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
    slice_rows: int = SLICE_ROWS,
) -> Column:
    """Apply `func` to Arrow arrays of a string or binary column's bytes, treating null as empty.

    Each array holds at most `slice_rows` values and `slice_bytes` bytes, or one oversized value.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                func,
                iter_slices(batch.cast(pa.large_binary()), slice_bytes, slice_rows),
            )
        release_memory()

    limit_arrow_batch_size(SparkSession.active())
    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from duplicating
    # the call in every filter and expression that uses its result.
    udf = arrow_udf(process_batches, result_type).asNondeterministic()
    return udf(coalesce(as_column(value).cast("binary"), lit(b"")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at about `BATCH_BYTES`, unless the session sets a limit.

    A task holds three copies of a batch: in the vector, the socket buffer and the Python worker.
    At Spark's default of 64 MB, they use more memory than processing a slice does.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS, since Arrow and NumPy cannot reuse each other's."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args
) -> Callable[[], Tool]:
    """Broadcast plain-data `args` and return a getter that caches `factory(*args)` per worker."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_resource() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(*cache["data"])
        return cache["tool"]

    return get_resource


def iter_slices(
    values: pa.LargeBinaryArray,
    max_bytes: int = SLICE_BYTES,
    most_rows: int = SLICE_ROWS,
) -> Iterator[pa.LargeBinaryArray]:
    _, offsets = to_buffers(values)
    start = 0
    while start < len(values):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1 - start
        )
        num_rows = min(max(int(rows_within_limit), 1), most_rows)
        yield values.slice(start, num_rows)
        start += num_rows


def to_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's contiguous bytes and its zero-based offsets, including the end offset."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_bytes_list(values: pa.LargeBinaryArray) -> list[bytes]:
    """Convert to a list like `to_pylist`, but about 8x faster for short values."""
    return values.to_numpy(zero_copy_only=False).tolist()


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array without copying the bytes. Inverse of `to_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class WordBuffer(NamedTuple):
    """The words of a batch of texts in one contiguous buffer, each followed by a single space."""

    data: np.ndarray
    # Start offset of each word in `data`, followed by the end offset.
    starts: np.ndarray
    # Cumulative word count before each text, followed by the total.
    before: np.ndarray


def split_words(texts: pa.LargeBinaryArray) -> WordBuffer:
    """Split texts on ASCII whitespace."""
    data, offsets = to_buffers(texts)
    data = np.insert(data, offsets[1:], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    word_mask = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    data[ends], word_mask[ends] = ord(" "), True
    word_offsets = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    return WordBuffer(data[word_mask], word_offsets, np.searchsorted(starts, offsets))
