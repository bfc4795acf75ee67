"""Tests for windows, encodings and examples on inputs small enough to verify manually."""

import numpy as np
import pytest
from pyspark.sql.functions import array_join, col, lit

from tests.helpers import (
    assert_same_rows,
    make_lexicon,
    make_lines_df,
    collect_rows,
    select,
)
from wordloom import WindowShape
from wordloom.functions.positions import positional_encoding, slot_encodings
from wordloom.functions.vectors import window_features
from wordloom.jobs import corpus, embeddings
from wordloom.operators.examples import build_example_tokens, build_next_token_examples
from wordloom.operators.samples import filter_by_width, slice_windows
from wordloom.sources.tables import create_small_table

SIZE_3_SHAPE = WindowShape(size=3, dim=2)


@pytest.fixture(scope="module")
def letters(spark):
    return make_lexicon(spark, {letter: [i, -i] for i, letter in enumerate("abcdef")})


def collect_window_texts(windows_df) -> list[tuple]:
    return sorted(
        collect_rows(windows_df.select("start_pos", array_join("tokens", "")))
    )


@pytest.mark.parametrize(
    "variant, position, expected",
    [
        ("doubled", 0, [0, 1, 0, 1]),
        ("doubled", 1, [0.841470985, 0.540302306, 0.460563641, 0.887626685]),
        ("doubled", 9, [0.412118485, -0.911130262, -0.919213415, -0.393759695]),
        ("standard", 1, [0.841470985, 0.540302306, 0.637948243, 0.770079242]),
    ],
)
def test_positional_encoding(spark, variant, position, expected):
    shape = WindowShape(variant=variant)
    [actual] = spark.range(1).select(positional_encoding(lit(position), shape)).first()
    assert actual[:4] == pytest.approx(expected, abs=1e-9)
    assert actual == pytest.approx(slot_encodings(shape)[position], abs=1e-14)


def test_example_labels_are_next_tokens(spark, letters):
    [example] = build_next_token_examples(
        make_lines_df(spark, "b c d e"), letters, SIZE_3_SHAPE
    ).collect()
    assert (example.input_ids, example.label_ids) == ([1, 2, 3], [2, 3, 4])
    features = np.add([[1, -1], [2, -2], [3, -3]], slot_encodings(SIZE_3_SHAPE)).T
    assert example.features == features.tolist()
    assert example.features_checksum == pytest.approx(
        features.ravel() @ np.arange(1, 7) / 6
    )


def test_lookup_returns_untruncated_vectors(spark, awkward_dir):
    result_df = embeddings.lookup_embeddings(spark, awkward_dir, with_vectors=True)
    query = "SELECT seq_id, pos, vector FROM lines LEFT JOIN lexicon USING (token)"
    expected = select(awkward_dir, query)
    assert_same_rows(result_df.select("seq_id", "pos", "vector"), expected, 0)


def test_width_filtering_window_slicing_and_feature_layouts(spark):
    rows = [
        (0, [[1, 2], [3, 4], [5, 6]]),
        (1, [[1, 2], [3]]),
        (2, [[1], [2, 3]]),
        (3, []),
    ]
    df = create_small_table(spark, rows, "row_id int, vectors array<array<double>>")
    assert collect_rows(filter_by_width(df, 2, check="first")) == rows[:2]
    valid_df = filter_by_width(df, 2)
    assert collect_rows(slice_windows(valid_df, WindowShape(size=2))) == [
        (0, 0, [[1, 2], [3, 4]]),
        (0, 1, [[3, 4], [5, 6]]),
    ]
    layouts = [
        window_features(col("vectors"), 3, 2, name) for name in ("transpose", "reshape")
    ]
    assert collect_rows(valid_df.select(*layouts)) == [
        ([[1, 3, 5], [2, 4, 6]], [[1, 2, 3], [4, 5, 6]])
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir", "empty_dir"])
def test_distinct_counts_are_estimated_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = select(
        data_dir,
        """SELECT 'tokens', count(DISTINCT token) FROM lines
        UNION SELECT 'unknown_tokens', count(DISTINCT token)
              FROM lines ANTI JOIN lexicon USING (token)
        UNION SELECT 'windows', count(DISTINCT tokens) FROM windows
        UNION SELECT 'complete_windows', count(DISTINCT tokens) FROM windows WHERE is_complete""",
    )
    estimates = dict(collect_rows(corpus.approx_corpus_counts(spark, data_dir)))
    assert estimates == pytest.approx(dict(exact_counts), rel=0.05)


@pytest.mark.parametrize(
    "wrong", [{"size": 0}, {"step": -1}, {"dim": 0}, {"variant": "tripled"}]
)
def test_rejects_invalid_window_shapes(wrong):
    with pytest.raises(ValueError):
        WindowShape(**wrong)
