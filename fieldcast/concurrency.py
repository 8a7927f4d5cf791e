"""Run independent Spark jobs concurrently so that straggler tasks don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def map_concurrently[T, R](
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[R]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Spark jobs inherit the caller's job group, tags and scheduler pool.
    """
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        # Wrap each call separately, otherwise all jobs would share one set of local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
