"""Parallelism helpers for CPU-bound stages, where input size is a poor measure of cost."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wordloom.sources.storage import HadoopPath

_SMALL_BYTES_PER_CORE = 32 << 20
_MAX_SMALL_FILES = 64
_MAX_MEASURED_FILES = 64
_MAX_TASKS = 1 << 18


def get_default_task_count(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def _has_small_input(df: DataFrame, bytes_per_core: int) -> bool:
    """Return whether the input files are too small for size-based splits to use every core."""
    spark, files = df.sparkSession, df.inputFiles()
    if not 0 < len(files) <= _MAX_SMALL_FILES:
        return False
    n_bytes = sum(HadoopPath(spark, unquote(file)).size() for file in files)
    return n_bytes < spark.sparkContext.defaultParallelism * bytes_per_core


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count that gives each task about ``bytes_per_task`` of input.

    Adaptive query execution sizes tasks by bytes read, which makes them too large when rows expand
    heavily downstream. File sizes are sampled if there are many input files. Returns 0 if there
    are none.
    """
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / _MAX_MEASURED_FILES)]
    n_bytes = sum(HadoopPath(spark, unquote(file)).size() for file in sampled_files)
    return min(
        math.ceil(n_bytes * len(files) / len(sampled_files) / bytes_per_task),
        _MAX_TASKS,
    )


def repartition_if_small(
    df: DataFrame, *keys: str, bytes_per_core: int = _SMALL_BYTES_PER_CORE
) -> DataFrame:
    """Repartition a small input across all cores. Large inputs are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *keys) if _has_small_input(df, bytes_per_core) else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently to make use of idle cores."""
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(inherit_session(action)) for action in actions]
        return [future.result() for future in futures]
