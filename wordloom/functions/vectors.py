"""Vectors (``array<double>``) and matrices (arrays of vectors): parsing, layout and checksums."""

import json
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    flatten,
    from_json,
    lit,
    octet_length,
    replace,
    split,
    transform,
    try_divide,
)

FEATURE_LAYOUTS = ("transpose", "reshape")

# The first pattern matches any decimal; the second limits the digits and exponent so the value
# cannot overflow a double. Possessive quantifiers match lists of any length without recursion.
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_FINITE_DECIMAL_PATTERN = r"-?+[0-9]{1,99}+(?:\.[0-9]++)?+(?:[eE]-[0-9]++)?+"


def array_literal(values: list, data_type: str) -> Column:
    """Convert a nested list to one literal, which is much faster to plan than one per element."""
    return from_json(lit(json.dumps(values)), data_type)


def parse_numbers(text: Column) -> Column:
    """Parse comma-separated ``text`` into an array of doubles; non-numeric items become null."""
    return split(text, ",").try_cast("array<double>")


def all_finite(values: Column) -> Column:
    """Check that an array contains no nulls or infinities."""
    # array_contains returns null if there is no match and the array contains a null.
    finite = ~array_contains(values, math.inf) & ~array_contains(values, -math.inf)
    return coalesce(finite, lit(False))


def is_number_list(text: Column) -> Column:
    """Check whether ``text`` is one or more comma-separated finite decimal numbers.

    Only text with a number that might overflow is parsed, so checking is much cheaper than parsing.
    """

    def matches_list_of(pattern: str) -> Column:
        return text.rlike(rf"\A *+{pattern} *+(?:, *+{pattern} *+)*+\z")

    return matches_list_of(_FINITE_DECIMAL_PATTERN) | (
        matches_list_of(_DECIMAL_PATTERN) & all_finite(parse_numbers(text))
    )


def count_items(text: Column) -> Column:
    """Count the comma-separated items in ``text``."""
    return octet_length(text) - octet_length(replace(text, lit(","))) + 1


def format_numbers(vector: Column) -> Column:
    """Format a vector as comma-separated text that round-trips without loss of precision."""
    return array_join(vector.cast("array<string>"), ",")


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def has_width(vector: Column, width: int) -> Column:
    """Check whether a vector has exactly ``width`` elements, treating a null vector as empty."""
    return coalesce(array_size(vector), lit(0)) == width


def zeros(*dims: int) -> Column:
    """Return a zero vector for one dimension, or a zero matrix for two."""
    result = lit(0.0)
    for size in reversed(dims):
        result = array_repeat(result, size)
    return result


def total(values: Column) -> Column:
    """Sum the non-null elements of an array, returning 0 if there are none."""
    zero = lit(0.0)
    summed = aggregate(values, zero, lambda acc, value: acc + coalesce(value, zero))
    return coalesce(summed, zero)


def linear_weighted_sum(
    vector: Column, first_weight: Column | int = 1, slope: int = 1
) -> Column:
    """Sum ``(first_weight + slope * i) * vector[i]`` over the non-null elements."""
    return total(transform(vector, lambda value, i: (i * slope + first_weight) * value))


def vector_checksum(vector: Column) -> Column:
    """Compute an order-sensitive checksum: the mean of ``(i + 1) * vector[i]``."""
    return try_divide(linear_weighted_sum(vector), array_size(vector))


def matrix_checksum(matrix: Column, n_rows: int, n_columns: int) -> Column:
    """Compute a matrix's ``vector_checksum`` in row-major order; null and missing values count as 0."""
    row_sums = transform(
        F.slice(matrix, 1, n_rows),
        lambda row, r: linear_weighted_sum(
            F.slice(row, 1, n_columns), r * n_columns + 1
        ),
    )
    return total(row_sums) / (n_rows * n_columns)


def window_features(
    vectors: Column, size: int, dim: int, layout: str = "transpose"
) -> Column:
    """Convert ``size`` vectors of ``dim`` elements to a ``dim`` x ``size`` training feature matrix.

    "transpose" gives one row per dimension and one column per time step. "reshape" keeps the
    elements in row-major order, for trainers that expect that layout.
    """
    if layout not in FEATURE_LAYOUTS:
        raise ValueError(f"layout must be one of {FEATURE_LAYOUTS}")
    if layout == "reshape":
        copies = array_repeat(flatten(vectors), dim)
        return transform(copies, lambda flat, row: F.slice(flat, row * size + 1, size))
    time_steps = [str(t) for t in range(size)]
    by_dimension = arrays_zip(*(vectors[int(t)].alias(t) for t in time_steps))
    return transform(
        by_dimension, lambda values: array(*(values[t] for t in time_steps))
    )


def argmax(scores: Column) -> Column:
    """Return the first index of the maximum score, or null if all scores are null or NaN."""
    max_score = array_max(array_remove(scores, lit(math.nan).cast("float")))
    return (array_position(scores, max_score) - 1).cast("int")
