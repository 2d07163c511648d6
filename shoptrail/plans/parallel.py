"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, job: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run `job` for each name in a thread pool. On failure, cancel pending jobs and propagate the error."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), name
            )
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)
