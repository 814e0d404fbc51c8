"""Run independent Spark jobs concurrently so that straggler tasks don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run `job` on each item and return the results in order; raise only after all jobs finish."""
    with ThreadPoolExecutor() as pool:
        # Each thread gets its own copy of the caller's job group, properties and scratch scope.
        wrap_target = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, wrap_target(job), item) for item in items
        ]
    return [future.result() for future in futures]
