"""Run independent branches of a job concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, func: Callable[..., Result], *iterables: Iterable
) -> list[Result]:
    """Like ``map``, but run the calls in a thread pool so their jobs can use idle executors.

    Each call inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), *args
            )
            for args in zip(*iterables)
        ]
    return [future.result() for future in futures]
