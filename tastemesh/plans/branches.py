"""Helpers for running independent branches of a job concurrently and unioning their results."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial, reduce
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tastemesh.plans.sizing import is_small
from tastemesh.shipping import ship_package

MAX_CONCURRENT_BRANCHES = 6

Input = TypeVar("Input")
Output = TypeVar("Output")


def run_concurrently(spark: SparkSession, *branches: Callable[[], Any]) -> list[Any]:
    """Run functions that submit Spark jobs in a thread pool and return their results in order.

    One branch's tasks can use the cores that another leaves idle between stages. Each branch
    inherits the caller's job group and scratch scope.
    """
    # Ship the package first. If a branch did it, another's local task could see a partial copy.
    ship_package(spark)
    with_thread_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_BRANCHES) as pool:
        futures = [
            pool.submit(copy_context().run, with_thread_properties(branch))
            for branch in branches
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Input], Output], arguments: Iterable[Input]
) -> list[Output]:
    """Apply ``func`` to each argument using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(func, argument) for argument in arguments))


def map_concurrently_if_small(
    df: DataFrame, func: Callable[[Input], Output], arguments: Iterable[Input]
) -> list[Output]:
    """Apply ``func`` to each argument, concurrently if ``df`` is small and sequentially otherwise.

    Intended for branches that shuffle many times the size of ``df``. Running them sequentially
    keeps only one branch's shuffle files on disk at a time.
    """
    if is_small(df):
        return map_concurrently(df.sparkSession, func, arguments)
    return [func(argument) for argument in arguments]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
