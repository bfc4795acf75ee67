"""Materialization of intermediate results so that they survive executor loss.

Results are written to the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wordloom.sources.storage import HadoopPath

# A function that writes a DataFrame to shared storage and reads it back.
Stage = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wordloom-"))
    return context.getCheckpointDir()


def make_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path under the checkpoint directory and delete it on exit."""
    path = make_temp_path(spark, purpose)
    try:
        yield path
    finally:
        HadoopPath(spark, path).remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage, preserving partitioning and order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``checkpoint``, but as Parquet: smaller for large rows and supports column pruning."""
    return _materialize_to_parquet(df, make_temp_path(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function like ``store`` whose tables are deleted on exit."""
    with scratch_folder(spark, purpose) as folder:
        yield lambda df: _materialize_to_parquet(df, f"{folder}/{uuid.uuid4().hex}")


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
