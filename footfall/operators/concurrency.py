"""Submit independent Spark jobs concurrently so that small jobs don't leave executors idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, items: Sequence[Item], job: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run ``job`` on all ``items`` concurrently in the caller's job group, re-raising failures."""
    with ThreadPoolExecutor(max_workers=len(items) or 1) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run distinct jobs concurrently and return their results in argument order."""
    return list(map_concurrently(spark, jobs, lambda job: job()).values())
