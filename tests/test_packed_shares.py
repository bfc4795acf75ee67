"""Tests for the packed format used to shuffle the checksum contributions of rare tokens."""

import pytest
from pyspark.sql.functions import array, col, lit

from tests.helpers import assert_same_rows
from wordloom import WindowShape
from wordloom.functions.positions import (
    checksum_contributions,
    pack_checksum_contributions,
    unpack_share,
)
from wordloom.sources.tables import create_small_table


@pytest.mark.parametrize("size", [2, 10])
def test_complete_vectors_pack_into_two_values_and_all_vectors_unpack_exactly(
    spark, size
):
    shape = WindowShape(size=size, dim=3)
    vector_col = col("vector")
    vectors = [
        [0.1, 0.2, 0.3],
        [1.0, 2.0, 3.0, 4.0],
        [0.7, 0.1],
        [],
        [1.0, None, 2.0],
        None,
    ]
    df = create_small_table(
        spark, list(enumerate(vectors)), "number int, vector array<double>"
    )
    df = df.withColumn("packed", pack_checksum_contributions(vector_col, shape))
    unpacked_col = array(
        *(unpack_share(col("packed"), lit(n), shape) for n in range(size))
    )
    expected_df = df.select("number", checksum_contributions(vector_col, shape))
    assert_same_rows(df.select("number", unpacked_col), expected_df, 0)
    assert [len(row.packed) for row in df.filter("number < 2").collect()] == [2, 2]
