"""Global row numbers and running totals without a single-partition window."""

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from wordloom.functions.vectors import array_literal
from wordloom.plans.lineage import checkpoint


class NumberedRows(NamedTuple):
    """A numbered DataFrame with its row count and total weight."""

    rows: DataFrame
    n_rows: int
    weight: int


def number_rows(
    sorted_df: DataFrame,
    index_col: str,
    weight: Column | None = None,
    cumsum_col: str | None = None,
) -> NumberedRows:
    """Add consecutive zero-based row numbers to a globally sorted DataFrame.

    The input, typically from ``orderBy``, is checkpointed to pin its sampled range boundaries.
    Per-partition row counts then give each partition's starting offset. If ``cumsum_col`` is set,
    that column holds the running total of the integer ``weight``, including the current row.
    """
    helper_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
        "_weight": lit(0) if weight is None else weight,
    }
    checkpointed = checkpoint(sorted_df.withColumns(helper_cols))
    summary = checkpointed.groupBy("_range").agg(
        count("*"), F.min("_serial"), F.sum("_weight")
    )
    stats_by_id = {row[0]: row[1:] for row in summary.collect()}
    stats = [
        stats_by_id.get(index, (0, 0, 0))
        for index in range(max(stats_by_id, default=0) + 1)
    ]
    counts, first_row_ids, weights = zip(*stats)

    def get_partition_value(values) -> Column:
        return array_literal(list(values), "array<bigint>")[col("_range")]

    local_index = col("_serial") - get_partition_value(first_row_ids)
    output_cols = {
        index_col: get_partition_value(accumulate(counts, initial=0)) + local_index
    }
    if cumsum_col:
        local_cumsum = F.sum("_weight").over(
            Window.partitionBy("_range").orderBy("_serial")
        )
        output_cols[cumsum_col] = (
            get_partition_value(accumulate(weights, initial=0)) + local_cumsum
        )
    numbered = checkpointed.withColumns(output_cols).drop(
        "_range", "_serial", "_weight"
    )
    return NumberedRows(numbered, sum(counts), sum(weights))
