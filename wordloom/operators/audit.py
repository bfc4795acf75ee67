"""Data quality checks for duplicate, missing and empty lines in each sequence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    length,
    lit,
    regexp_extract_all,
    rtrim,
    shiftright,
    size,
)

from wordloom.operators.bitmaps import WORD_BITS, position_bitmaps

_REGION_BITS = 16


def audit_lines(lines: DataFrame) -> DataFrame:
    """Report row and distinct line counts, position range, gaps and empty tokens per sequence.

    Each bitmap word is summarized independently. Summaries are merged within regions of 65,536
    words and then across regions, which avoids sorting a long sequence in a single task.
    """
    bitmaps = position_bitmaps(lines, empty=col("token") == "")
    bits = F.bin("present")
    trimmed_bits = rtrim(bits, lit("0"))
    gaps = regexp_extract_all(trimmed_bits, lit("0+"), 0)
    last_pos = col("word_no") * WORD_BITS + (length(bits) - 1)
    spans = bitmaps.select(
        "seq_id",
        shiftright("word_no", _REGION_BITS).alias("region"),
        "n_rows",
        bit_count("present").alias("n_lines"),
        (last_pos - (length(trimmed_bits) - 1)).alias("first_pos"),
        last_pos.alias("last_pos"),
        size(gaps).alias("n_gaps"),
        coalesce(length(array_max(gaps)), lit(0)).alias("longest_gap"),
        bit_count("empty").alias("n_empty"),
    )
    return _merge_spans(_merge_spans(spans, "seq_id", "region"), "seq_id")


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    previous_end = lag("last_pos").over(Window.partitionBy(*keys).orderBy("first_pos"))
    gap_before = col("gap_before")
    return (
        spans.withColumn("gap_before", col("first_pos") - previous_end - 1)
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_lines").alias("n_lines"),
            F.min("first_pos").alias("first_pos"),
            F.max("last_pos").alias("last_pos"),
            (F.max("last_pos") - F.min("first_pos") - F.sum("n_lines") + 1).alias(
                "n_missing"
            ),
            (F.sum("n_gaps") + count_if(gap_before > 0)).alias("n_gaps"),
            F.max(greatest("longest_gap", gap_before)).alias("longest_gap"),
            F.sum("n_empty").alias("n_empty"),
        )
    )
