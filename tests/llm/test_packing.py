import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    reference_token_ids,
    add_noise_rows_and_columns,
)
from wordloom.llm import jobs
from wordloom.llm.encoding import resolve_tokenizer_path
from wordloom.llm.jobs import WORD_TOKENIZER
from wordloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from wordloom.llm.patterns import nnls, plan_patterns
from wordloom.sources.tables import create_small_table


def build_and_validate_plan(histogram: np.ndarray) -> list:
    plan = plan_patterns(histogram)
    used = np.zeros_like(histogram)
    for lengths, repeats, _ in plan:
        assert repeats > 0 and 0 < sum(lengths.elements()) < len(histogram)
        for length, n in lengths.items():
            used[length] += n * repeats
    np.testing.assert_array_equal(used, histogram)
    return plan


def group_and_validate_sequences(pieces: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


def test_nnls_solution_is_optimal():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 20))
    target = rng.normal(size=30)
    solution = nnls(matrix, target)
    neg_gradient = matrix.T @ (target - matrix @ solution)
    assert solution.min() == 0 < solution.max()
    assert neg_gradient.max() < 1e-9 and np.abs(neg_gradient[solution > 0]).max() < 1e-9


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=150)
)
def test_plan_uses_every_piece_once(counts):
    build_and_validate_plan(np.array([0, *counts]))


@pytest.mark.parametrize("n_pieces", [2_000, 2_000_000])
def test_packing_is_near_optimal_and_mostly_uses_fitted_patterns(n_pieces):
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 1, n_pieces).astype(int) % 4096 + 1
    )
    n_sequences = Counter()
    for pattern in build_and_validate_plan(np.bincount(lengths, minlength=4097)):
        n_sequences[pattern.is_fitted] += pattern.repeats
    assert n_sequences.total() <= math.ceil(1.001 * lengths.sum() / 4096)
    assert n_sequences[True] > 0.75 * n_sequences.total()


def test_edge_case_documents_are_split_packed_and_assembled(spark, like_a_cluster):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_prose(0, 5000)]
    texts += [generate_prose(1, n % 9) for n in range(80)]
    docs_df = add_noise_rows_and_columns(documents(spark, texts))
    pieces_df = split_into_pieces(
        docs_df, resolve_tokenizer_path(WORD_TOKENIZER), 1, 64
    )
    packed_df = pack_pieces(pieces_df, 64)
    rows = sorted(packed_df.collect())

    expected = []
    for doc_id, token_ids in enumerate(reference_token_ids(WORD_TOKENIZER, texts)):
        for piece, start in enumerate(range(0, len(token_ids) + 1, 64)):
            ids = np.array([*token_ids, 1], "<u4")[start : start + 64]
            expected.append((doc_id, piece, start, len(ids), ids.tobytes()))
    assert [row[:5] for row in rows] == expected
    sequences = [
        (
            sequence_id,
            [p.doc_id for p in pieces],
            [p.length for p in pieces],
            b"".join(p.ids for p in pieces),
        )
        for sequence_id, pieces in group_and_validate_sequences(rows, 64).items()
    ]
    assert_same_rows(assemble_sequences(packed_df), sequences)
    assert sorted(pack_pieces(packed_df.repartition(5), 64).collect()) == rows


def test_empty_input(spark):
    assert jobs.packing_layout(documents(spark, [])).collect() == []


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = create_small_table(
        spark, [(0, 0, 9), (1, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 8)


def test_job_uses_minimum_number_of_sequences(spark, medium_dir):
    rows = jobs.packed_pieces(spark, medium_dir).collect()
    assert len(group_and_validate_sequences(rows, 4096)) == math.ceil(
        sum(row.length for row in rows) / 4096
    )
