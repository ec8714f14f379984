"""Submit independent Spark jobs concurrently so that a small job does not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_THREADS = 8


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the steps concurrently under the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
