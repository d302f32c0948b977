"""Run independent Spark actions concurrently to use cores that would otherwise be idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result], at_once: int | None = None
) -> list[Result]:
    """Run the actions in the caller's job group and scheduler pool, and return results in order."""
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
