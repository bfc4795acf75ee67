"""Skew-aware join of rows with their per-group aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, isnull, struct, when

MAX_HOT_KEYS = 20_000
MIN_HOT_KEY_ROWS = 64


def skew_join_groups(df: DataFrame, group_stats: DataFrame, key: str) -> DataFrame:
    """Left-join ``group_stats`` to ``df`` on ``key``, salting hot keys to avoid skew.

    ``group_stats`` must have one small row per key, with the group's row count in ``size``.

    The aggregates of up to ``MAX_HOT_KEYS`` of the largest groups are broadcast, and their rows
    are spread across all tasks. Any other group has fewer than ``MIN_HOT_KEY_ROWS`` rows or less
    than ``1 / MAX_HOT_KEYS`` of all rows.
    """
    value_columns = group_stats.drop(key).columns
    entries = group_stats.select(key, struct(*value_columns).alias("_entry"))
    large_groups = entries.filter(col("_entry.size") >= MIN_HOT_KEY_ROWS)
    hot_keys = (
        large_groups.orderBy(desc("_entry.size"), key)
        .limit(MAX_HOT_KEYS)
        .toDF(key, "_hot")
    )

    salt = when(isnull("_hot"), F.hash(key)).otherwise(F.hash(*df.columns))
    salted = df.join(broadcast(hot_keys), key, "left").withColumn("_route", salt)
    joined = salted.join(
        entries.withColumn("_route", F.hash(key)), [key, "_route"], "left"
    )
    entry = coalesce("_hot", "_entry")
    return joined.select(
        *df.columns, *(entry[name].alias(name) for name in value_columns)
    )
