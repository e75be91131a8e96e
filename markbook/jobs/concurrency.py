"""Concurrent execution of independent writes, so that a small write doesn't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run `writes` concurrently in the caller's job group and wait for all of them, even if one fails."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()
