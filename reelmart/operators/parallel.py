"""Helpers for running Spark jobs concurrently and increasing parallelism."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run all steps to completion in threads, then return the results or raise the first error."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame ahead of expensive per-row work, such as parsing.

    A few small files would use only a few cores, so their rows are redistributed across all cores.
    Input with more splits than cores is never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.rdd.getNumPartitions() <= num_cores
        and len(df.inputFiles()) <= num_cores // 2
    ):
        return df.repartition(num_cores)
    return df
