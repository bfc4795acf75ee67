"""Sinusoidal positional encodings.

Element ``i`` of the encoding of position ``p`` is the sine (even ``i``) or cosine (odd ``i``) of
``p / 10000 ** (factor * k / dim)``, where ``k`` is ``i`` rounded down to an even number and
``factor`` depends on the encoding variant.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    concat,
    cos,
    expr,
    forall,
    get,
    least,
    lit,
    sequence,
    sin,
    transform,
    when,
    zip_with,
)

from wordloom.functions.vectors import (
    all_finite,
    array_literal,
    linear_weighted_sum,
    total,
    window_features,
    zeros,
)
from wordloom.settings import ENCODING_VARIANTS, WindowShape

_WAVELENGTH_BASE = 10000.0
_MAX_UNROLLED_VALUES = 1024


def _encoding_divisors(shape: WindowShape) -> list[float]:
    factor = ENCODING_VARIANTS[shape.variant]
    return [
        _WAVELENGTH_BASE ** (factor * (i - i % 2) / shape.dim) for i in range(shape.dim)
    ]


def slot_encodings(shape: WindowShape) -> list[list[float]]:
    """Return the positional encodings of a window's slots as a ``size`` x ``dim`` matrix."""
    sinusoids = (math.sin, math.cos)
    divisors = list(enumerate(_encoding_divisors(shape)))
    return [
        [sinusoids[i % 2](slot / divisor) for i, divisor in divisors]
        for slot in range(shape.size)
    ]


def encoding_value(
    position: Column, i: Column, shape: WindowShape = WindowShape()
) -> Column:
    """Compute element ``i`` of the encoding of an arbitrary position."""
    angle = position / array_literal(_encoding_divisors(shape), "array<double>")[i]
    return when(i % 2 == 0, sin(angle)).otherwise(cos(angle))


def dimension_indexes(shape: WindowShape) -> Column:
    """Return an array of the indexes from 0 to ``dim`` - 1."""
    return sequence(lit(0), lit(shape.dim - 1))


def positional_encoding(position: Column, shape: WindowShape = WindowShape()) -> Column:
    """Compute the ``dim``-element encoding of an arbitrary position."""
    return transform(
        dimension_indexes(shape), lambda i: encoding_value(position, i, shape)
    )


def _slot_encodings_literal(shape: WindowShape) -> Column:
    return array_literal(slot_encodings(shape), "array<array<double>>")


def add_positional_encodings(
    vectors: Column, shape: WindowShape = WindowShape()
) -> Column:
    """Add a positional encoding to each vector in an array, based on its index.

    Vectors are truncated to ``dim`` elements and never padded; nulls at any level are preserved.
    Encodings for the first ``size`` indexes are precomputed; later ones are computed at runtime.
    """
    precomputed = _slot_encodings_literal(shape)

    def encode(vector: Column, index: Column) -> Column:
        encoding = coalesce(get(precomputed, index), positional_encoding(index, shape))
        encoded = zip_with(vector, encoding, lambda value, offset: value + offset)
        width = array_size(vector)
        truncated = F.slice(encoded, 1, least(width, lit(shape.dim)))
        return when(width == shape.dim, encoded).otherwise(truncated)

    return transform(vectors, encode)


def encode_window(
    vectors_col: str, shape: WindowShape, transposed: bool = False
) -> Column:
    """Add positional encodings to a column's first ``size`` vectors and optionally transpose them.

    In the common case where every vector has at least ``dim`` elements, this uses unrolled,
    compiled expressions instead of lambdas, for windows of up to ``_MAX_UNROLLED_VALUES`` values.
    """
    window = F.slice(vectors_col, 1, shape.size)
    fallback = add_positional_encodings(window, shape)
    if transposed:
        # Bind the encoded window to a lambda argument so it is evaluated once, not once per slot.
        dims = shape.size, shape.dim
        fallback = transform(
            array(fallback), lambda rows: window_features(rows, *dims)
        )[0]
    if shape.size * shape.dim > _MAX_UNROLLED_VALUES:
        return fallback

    sum_exprs = [
        [
            f"{vectors_col}[{slot}][{i}] + {offset!r}D"
            for i, offset in enumerate(encoding)
        ]
        for slot, encoding in enumerate(slot_encodings(shape))
    ]
    row_exprs = (
        f"array({', '.join(row)})"
        for row in (zip(*sum_exprs) if transposed else sum_exprs)
    )
    # This lambda also excludes the sums from whole-stage codegen, which would generate a single
    # method too large for the JVM to compile.
    all_full_width = forall(window, lambda vector: F.size(vector) >= shape.dim)
    return when(all_full_width, expr(f"array({', '.join(row_exprs)})")).otherwise(
        fallback
    )


def checksum_contributions(
    vector: Column, shape: WindowShape, transposed: bool = False
) -> Column:
    """Compute the contribution of ``vector`` to an encoded window's checksum at each slot.

    ``matrix_checksum`` is linear, so the checksum of a window or its transpose is a sum of per-slot
    contributions. Precomputing them once per key saves ``size * dim`` operations per window.
    """
    use_fast_path, sums, fallback_contributions = _checksum_parts(
        vector, shape, transposed
    )
    contributions = transform(
        array_repeat(sums, shape.size),
        lambda sum_pair, slot: _contribution_from_sums(
            sum_pair, slot, shape, transposed
        ),
    )
    return when(use_fast_path, contributions).otherwise(fallback_contributions)


def pack_checksum_contributions(vector: Column, shape: WindowShape) -> Column:
    """Pack ``checksum_contributions`` into a compact array to reduce shuffle size.

    The array holds two sums if the contributions can be derived from them, and otherwise two zeros
    followed by the per-slot contributions.
    """
    use_fast_path, sums, fallback_contributions = _checksum_parts(
        vector, shape, transposed=False
    )
    return when(use_fast_path, sums).otherwise(concat(zeros(2), fallback_contributions))


def unpack_share(packed: Column, slot: Column, shape: WindowShape) -> Column:
    """Return one slot's contribution from the output of ``pack_checksum_contributions``."""
    contribution = _contribution_from_sums(packed, slot, shape, transposed=False)
    return when(array_size(packed) == 2, contribution).otherwise(packed[slot + 2])


def _checksum_strides(shape: WindowShape, transposed: bool) -> tuple[int, int]:
    """Return ``(slot_stride, dim_stride)`` for the checksum weights.

    Element ``i`` of a slot has weight ``slot * slot_stride + i * dim_stride + 1``.
    """
    return (1, shape.size) if transposed else (shape.dim, 1)


def _checksum_parts(
    vector: Column, shape: WindowShape, transposed: bool
) -> tuple[Column, ...]:
    """Return the fast-path condition, two sums over the vector and fallback per-slot contributions.

    The two sums determine every slot's contribution if the truncated vector has ``dim`` finite values.
    """
    size, dim = shape.size, shape.dim
    slot_stride, dim_stride = _checksum_strides(shape, transposed)
    truncated = F.slice(vector, 1, dim)

    def compute_contribution(encoded: Column, slot: Column) -> Column:
        return linear_weighted_sum(encoded, slot * slot_stride + 1, dim_stride) / (
            size * dim
        )

    fallback_contributions = transform(
        add_positional_encodings(array_repeat(truncated, size), shape),
        compute_contribution,
    )
    use_fast_path = (F.size(truncated) == dim) & all_finite(truncated)
    return (
        use_fast_path,
        array(linear_weighted_sum(truncated, 1, dim_stride), total(truncated)),
        fallback_contributions,
    )


def _contribution_from_sums(
    sums: Column, slot: Column, shape: WindowShape, transposed: bool
) -> Column:
    slot_stride, dim_stride = _checksum_strides(shape, transposed)
    encoding_sums = [
        math.fsum(
            (slot_index * slot_stride + i * dim_stride + 1) * offset
            for i, offset in enumerate(row)
        )
        for slot_index, row in enumerate(slot_encodings(shape))
    ]
    encoding_sum = array_literal(encoding_sums, "array<double>")[slot]
    return (sums[0] + sums[1] * (slot * slot_stride) + encoding_sum) / (
        shape.size * shape.dim
    )
