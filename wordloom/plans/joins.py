"""Skew-aware lookup joins against tables with unique keys."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    broadcast,
    coalesce,
    col,
    flatten,
    lit,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from wordloom.plans.lineage import checkpoint

BROADCAST_LIMIT_SETTING = "spark.wordloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 256 << 20

# Size of a row with a few fixed-width columns in a broadcast hash table, including its index entry.
ROW_BYTES = 96

# Every join collects and resends its broadcast, so repeated joins get this fraction of the limit.
_REPEATED_SHARE = 1 / 16


def broadcast_limit(spark: SparkSession) -> int:
    """Return the library's size limit for a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def can_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    return n_bytes <= broadcast_limit(spark)


def compute_broadcast_budgets(df: DataFrame, key: str) -> DataFrame:
    """Return ``(key, budget)``, splitting the broadcast limit in proportion to key frequency.

    The budgets sum to the limit, so all keys whose data fits their budget can be broadcast
    together. These are the hot keys: at the default limit, a key with 1 KB of data qualifies
    once it appears in four rows per million.
    """
    counts = df.groupBy(key).count()
    fraction = col("count") / counts.agg(F.sum("count")).scalar()
    return counts.select(
        key, (fraction * broadcast_limit(df.sparkSession)).alias("budget")
    )


def _variable_length_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the bytes that strings and numeric arrays add to a row."""
    if isinstance(data_type, StructType):
        return sum(
            _variable_length_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, StringType):
        return 2 * zeroifnull(octet_length(value)).cast("bigint")
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, ArrayType
    ):
        inner_bytes = _variable_length_bytes(
            flatten(array_compact(value)), data_type.elementType
        )
        return 8 * zeroifnull(array_size(value)) + inner_bytes
    if isinstance(data_type, ArrayType):
        return 8 * zeroifnull(array_size(value)).cast("bigint")
    return lit(0)


class LookupTable(NamedTuple):
    """A table with one row per ``key``, and an upper bound on its size."""

    table: DataFrame
    key: str
    max_bytes: int
    is_checkpointed: bool = False
    share_of_limit: float = 1.0

    @classmethod
    def measured(cls, table: DataFrame, key: str) -> "LookupTable":
        """Build a lookup from a table of unknown size by checkpointing and measuring it."""
        table = checkpoint(table)
        n_bytes = ROW_BYTES + _variable_length_bytes(
            struct(*table.columns), table.schema
        )
        return cls(
            table, key, table.agg(F.sum(n_bytes)).first()[0] or 0, is_checkpointed=True
        )

    def checkpointed(self) -> "LookupTable":
        """Return a checkpointed version of this table for reuse across joins."""
        if self.is_checkpointed:
            return self
        return self._replace(table=checkpoint(self.table), is_checkpointed=True)

    def for_batches(self) -> "LookupTable":
        """Return a checkpointed version with a lower broadcast limit, for per-batch joins."""
        return self.checkpointed()._replace(share_of_limit=_REPEATED_SHARE)

    def attach(
        self,
        df: DataFrame,
        how: str = "inner",
        arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Add the table's columns to ``arrange(df)`` using an "inner" or "left" join.

        A table within the broadcast limit is broadcast in full. Otherwise, only the hot keys are
        broadcast (see ``compute_broadcast_budgets``). The remaining rows are few and not skewed,
        and only they are shuffle-joined to the rest of the table. This scans ``df`` three times.

        ``arrange`` is the caller's own shuffle, which must preserve any extra columns. It runs
        once, before any broadcast data is added, so that data is never shuffled.
        """
        key = self.key
        if can_broadcast(df.sparkSession, self.max_bytes / self.share_of_limit):
            return arrange(df).join(broadcast(self.table), key, how)

        table = self.checkpointed().table
        value_cols = table.drop(key).columns
        entries = table.select(key, struct(lit(True), *value_cols).alias("entry"))
        hot_entries = broadcast(self._frequent(df, entries))

        cold_rows = df.join(hot_entries, key, "left_anti").join(entries, key, how)
        hot_rows = df.join(hot_entries, key, "left_semi")
        combined = arrange(cold_rows.unionByName(hot_rows, allowMissingColumns=True))
        joined = combined.join(hot_entries, key, "left")
        entry = coalesce("shared", "entry")
        result = joined if how == "left" else joined.filter(entry.isNotNull())
        lookup_cols = [entry[name].alias(name) for name in value_cols]
        return result.select(key, *df.drop(key).columns, *lookup_cols)

    def _frequent(self, df: DataFrame, entries: DataFrame) -> DataFrame:
        """Return keys in ``df`` that fit their budgets, with any matching entry as ``shared``."""
        key = self.key
        types = {field.name: field.dataType for field in entries.schema}
        sized = entries.withColumn(
            "entry_bytes", _variable_length_bytes(col("entry"), types["entry"])
        )
        n_bytes = (
            ROW_BYTES
            + _variable_length_bytes(col(key), types[key])
            + zeroifnull("entry_bytes")
        )
        budgets = compute_broadcast_budgets(df, key).join(sized, key, "left")
        hot_entries = budgets.filter(n_bytes <= col("budget") * self.share_of_limit)
        if self.share_of_limit == 1:
            # The full limit allows broadcasting the keys first, so only the sizes of the
            # other entries are shuffled.
            hot_keys = checkpoint(hot_entries.select(key))
            hot_entries = hot_keys.join(
                entries.join(broadcast(hot_keys), key, "left_semi"), key, "left"
            )
        return checkpoint(hot_entries.select(key, col("entry").alias("shared")))
