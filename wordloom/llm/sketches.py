"""Mergeable quantile sketches stored as DataFrames (DDSketch; Masson et al., 2019).

A sketch has one ``(keys..., bucket, n)`` row per non-empty logarithmic bucket. Merging sums the
counts, so it is lossless and independent of partitioning and row order. Stored sketches from
different crawls can be merged in the same way.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    exp,
    isnotnull,
    log,
    when,
    zeroifnull,
)

RELATIVE_ERROR = 0.005
_LOG_BUCKET_WIDTH = 2 * math.log1p(RELATIVE_ERROR)


def build_quantile_sketch(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Build a sketch of the non-negative ``value_col`` for each key.

    Zeros go into the null bucket, and null values are skipped.
    """
    bucket = F.round(log(value_col) / _LOG_BUCKET_WIDTH).cast("int").alias("bucket")
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, bucket)
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial or finer-grained sketches into one sketch per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: list[str], **quantiles: float
) -> DataFrame:
    """Return each key's count ``n`` and a column per named quantile, within ``RELATIVE_ERROR``."""
    key_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("n").over(key_window.orderBy(asc_nulls_first("bucket")))
    ranked = merge(sketches, keys).withColumn(
        "rank", cumulative_count / F.sum("n").over(key_window)
    )
    bucket_value = zeroifnull(exp(col("bucket") * _LOG_BUCKET_WIDTH))

    def estimate_quantile(quantile: float) -> Column:
        return F.min(when(col("rank") >= quantile, bucket_value))

    quantile_cols = [
        estimate_quantile(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return ranked.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_cols)
