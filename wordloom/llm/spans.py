"""Column expressions over half-open ranges of word positions."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, greatest, lit, sort_array, struct


def span(start: Column, length: Column | int) -> Column:
    return struct(start.alias("start"), (start + length).alias("end"))


def covered_length(spans: Column) -> Column:
    """Count the distinct positions covered by an array of ``span`` values."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, next_span: Column) -> Column:
        max_end = greatest(acc["reach"], next_span["end"])
        added_length = max_end - greatest(acc["reach"], next_span["start"])
        return make_state(acc["covered"] + added_length, max_end)

    return aggregate(sort_array(spans), make_state(lit(0), lit(0)), merge_span)[
        "covered"
    ]
