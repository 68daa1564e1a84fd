"""Submit independent Spark jobs concurrently, so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item in a thread pool and return the results in input order.

    The jobs inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each thread needs its own copy of the local properties, which Spark mutates as it runs.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
