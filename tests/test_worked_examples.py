"""Test jobs on small synthetic inputs against hand-computed results."""

from datetime import datetime, timedelta
from math import cos, inf, nan, sin, sqrt

import pytest

from tests import awkward
from tests.helpers import assert_same_rows, collect_rows
from wordloom.jobs import corpus, embeddings, examples, monitoring

NOON = datetime(2025, 1, 1, 12)


def format_embedding_line(key: str, values: list) -> str:
    return f"{key}\t{','.join(map(str, values))}"


LEXICON = [
    format_embedding_line("a", [1] * 50),
    format_embedding_line("w", [2] * 60),
    format_embedding_line("h", [3] * 25),
    format_embedding_line("B", [4] * 25),
    format_embedding_line("10", [5]),
    "x has no tab",
]


def make_token_lines(*sequences: str) -> list[tuple]:
    """Build two identical rows per character. "_" marks a missing line and " " a blank one."""
    rows = [
        (seq_id, pos, token, NOON)
        for seq_id, text in enumerate(sequences)
        for pos, token in enumerate(text)
        if token != "_"
    ]
    return rows * 2


def checksum(vectors: list[list[float]], dim: int = 50) -> float:
    def encode_position(t: int, i: int) -> float:
        return (
            cos(t / 10000 ** (2 * (i - 1) / dim))
            if i % 2
            else sin(t / 10000 ** (2 * i / dim))
        )

    cells = [
        (t, i, value)
        for t, vector in enumerate(vectors)
        for i, value in enumerate(vector)
    ]
    total = sum(
        (dim * t + i + 1) * (value + encode_position(t, i)) for t, i, value in cells
    )
    return total / (dim * len(vectors))


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, embedding_lines=LEXICON, **tables) -> list[tuple]:
        tables["embedding_lines"] = list(enumerate(embedding_lines))
        awkward.write_tables(tmp_path, tables)
        return collect_rows(job(spark, str(tmp_path)))

    return run_job


def test_encoded_feature_stats(run):
    actual = run(
        examples.encoded_feature_stats, token_lines=make_token_lines("h" + "a" * 10)
    )
    expected = [
        (0, 0, 2, 2.0, 1.0, 1.0, 3.0, 0.0),
        (0, 1, 2, 3.0, 1.0, 2.0, 4.0, 1.0),
        (0, 25, 1, 2.0, 0.0, 2.0, 2.0, 1.0),
        (9, 0, 2, 1 + sin(9), 0.0, 1 + sin(9), 1 + sin(9), sin(9)),
    ]
    assert len(actual) == 500
    assert_same_rows(
        [row for row in actual if row[:2] in {row[:2] for row in expected}], expected
    )


def test_add_positions(run):
    rows = [
        (0, [[5.0, 5.0]]),
        (1, None),
        (2, []),
        (3, [None, [1.0, None], []]),
        (4, [[nan, inf]]),
    ]
    expected = [
        (0, [[5.0, 6.0]]),
        *rows[1:3],
        (3, [None, [1.841470985, None], []]),
        rows[4],
    ]
    assert_same_rows(run(examples.add_positions, vector_rows=rows), expected, 0)


def test_audit_token_lines(run):
    lines_with_gaps = make_token_lines("__a_ ___\xa0", "a" + "_" * 200 + "a", "a")
    actual = run(corpus.audit_token_lines, token_lines=lines_with_gaps)
    expected = [
        (0, 6, 3, 2, 8, 4, 2, 3, 1),
        (1, 4, 2, 0, 201, 200, 1, 200, 0),
        (2, 2, 1, *[0] * 6),
    ]
    assert_same_rows(actual, expected)


def test_sequence_coverage(run):
    actual = run(
        corpus.sequence_coverage, token_lines=make_token_lines("a" * 10 + "hx x", "a_y")
    )
    assert_same_rows(
        actual, [(0, 14, 11, 2, 5, 2, 1, 0.4), (1, 2, 1, 1, 0, 0, 0, None)]
    )


def test_filter_windows(run):
    actual = run(
        corpus.filter_windows, token_lines=make_token_lines("xh" + "a" * 9 + "wh_a")
    )
    expected = [
        (1, 1, "unknown_token"),
        (0, 1, "narrow_first"),
        (0, 0, "ok"),
        (0, 1, "ragged"),
    ]
    assert_same_rows(actual, [(0, start, *row) for start, row in enumerate(expected)])


def test_window_size_sweep(run):
    actual = run(
        corpus.window_size_sweep, token_lines=make_token_lines("aaxaa", "_aaa")
    )
    expected = [
        *[
            (2, 1, 6, 4, 2),
            (2, 2, 3, 2, 2),
            (2, 4, 1, 1, 1),
            (2, 8, 1, 1, 1),
            (2, 16, 1, 1, 1),
        ],
        *[
            (3, 1, 4, 1, 1),
            (3, 2, 2, 0, 0),
            (3, 4, 1, 0, 0),
            (3, 8, 1, 0, 0),
            (3, 16, 1, 0, 0),
        ],
    ]
    assert len(actual) == 315 and {row[2:] for row in actual if row[0] > 5} == {
        (0, 0, 0)
    }
    assert_same_rows([row for row in actual if row[0] <= 3], expected)


def test_unknown_token_impact(run):
    actual = run(
        corpus.unknown_token_impact,
        token_lines=make_token_lines("xx" + "a" * 8 + "Xa", "x "),
    )
    assert_same_rows(actual, [("x", 3, 2, 2, 1), ("X", 1, 1, 2, 1), ("", 1, 1, 0, 0)])


def test_approx_frequent_unknown_tokens(run):
    text = "a" * 500 + "x" * 992 + " " * 5 + "y" * 3
    actual = run(
        corpus.approx_frequent_unknown_tokens, token_lines=make_token_lines(text)
    )
    assert_same_rows(actual, [("x", 992), ("", 5)])


def test_token_frequency_ranks(run):
    actual = run(
        corpus.token_frequency_ranks, token_lines=make_token_lines("hhhaB", "aBx x")
    )
    assert_same_rows(actual, [("h", 3, 0, 0.3), ("B", 2, 1, 0.5), ("a", 2, 2, 0.7)])


def test_validate_embedding_lines(run):
    lines = [
        None,
        "",
        "k 1",
        "k\t,,",
        "k\t1,,2",
        "k\tNaN",
        "k\t1,2,1e999",
        "k\t +.5e1 ,2.,\tx",
    ]
    reasons = ["empty_line", "empty_line", "no_tab", "no_values", *["bad_number"] * 3]
    expected = list(zip(range(7), reasons, [None, None, None, None, 1, 0, 2]))
    assert_same_rows(run(embeddings.validate_embedding_lines, lines), expected)


def test_embedding_key_conflicts(run):
    lines = ["k\t1,0", "k\t1E0,-0", "K\t1", "k\t1,0,0", "k\tbad", "K\t", "k \t1"]
    assert run(embeddings.embedding_key_conflicts, lines) == [("k", 3, 2, 0, 3, 3)]


def test_embedding_width_profile(run):
    actual = run(
        embeddings.embedding_width_profile, token_lines=make_token_lines("hBhax")
    )
    expected = [
        (1, 1, 0, "narrow"),
        (25, 2, 3, "narrow"),
        (50, 1, 1, "exact"),
        (60, 1, 0, "wide"),
    ]
    assert_same_rows(actual, expected)


def test_index_vocabulary(run):
    actual = run(
        embeddings.index_vocabulary, [*LEXICON, "9\t1", "a\t1", "𐐨\t1", "ｋ\t1"]
    )
    assert_same_rows(
        actual, list(zip(["10", "9", "B", "a", "h", "w", "ｋ", "𐐨"], range(8)))
    )


def test_embeddings_by_token_id(run):
    lines = [
        "a [10]",
        "x\t[10] more",
        "x [10]",
        "x [010]",
        "y [10 10]",
        " [10]",
        "y[10]",
    ]
    rows = [(0, pos, line, NOON) for pos, line in enumerate(lines)] * 2
    actual = run(embeddings.embeddings_by_token_id, token_lines=rows)
    assert_same_rows(
        actual, [("a", "10", 1, [5.0], True), ("x", "10", 2, [5.0], False)]
    )


def prompts(*texts: str | None) -> list[tuple]:
    return [(prompt_id, text, NOON) for prompt_id, text in enumerate(texts)] * 2


def one_hot_scores(index: int) -> list[float]:
    return [0.0] * index + [1.0]


def make_replica_rows(*weights_by_worker: list[float]) -> list[tuple]:
    """Build duplicated replica rows. Worker n has 2n + 1 examples; only worker 0 has a moment."""
    return 2 * [
        (
            1,
            0,
            worker,
            "w",
            0,
            column,
            weight,
            None if worker else 0.5,
            None,
            2 * worker + 1,
        )
        for worker, weights in enumerate(weights_by_worker)
        for column, weight in enumerate(weights)
    ]


def test_average_parameters(run):
    replica_rows = make_replica_rows([1.0, 2.0, 8.0], [3.0, 6.0])
    actual = run(monitoring.average_parameters, worker_replicas=replica_rows)
    cells = [
        (0, 2, 2.0, 0.5, None, 2.5),
        (1, 2, 4.0, 0.5, None, 5.0),
        (2, 1, 8.0, 0.5, None, 8.0),
    ]
    assert_same_rows(actual, [(1, 0, "w", 0, *cell) for cell in cells])


def test_replica_drift(run):
    replica_rows = make_replica_rows([1.0, 2.0, 8.0], [3.0, 6.0], [nan])
    worker_stats = [
        (3, 0, 0, sqrt(5 / 3), 2.0),
        (2, 1, 0, sqrt(2.5), 2.0),
        (1, 2, 1, None, None),
    ]
    expected = [(1, 0, worker_no, *row) for worker_no, row in enumerate(worker_stats)]
    assert_same_rows(
        run(monitoring.replica_drift, worker_replicas=replica_rows), expected
    )


# Rows of (epoch, iteration, worker, examples, score), 0.5 s apart. The second row is a retry.
ROUNDS = [
    (0, 0, 0, 32, 9.0),
    (0, 0, 0, 10, 4.0),
    (0, 9, 1, 30, 2.0),
    (0, 12, 0, 5, nan),
]
ROUNDS += [(1, 31, 0, 20, 3.0)]
REPORTS = 2 * [
    (report_id, 1, *row, 0.001, [50, 400], NOON + timedelta(seconds=report_id / 2))
    for report_id, row in enumerate(ROUNDS)
]


def test_loss_curve(run):
    buckets = [
        (0, 2, 2.5, None, 2.5, 40),
        (10, 1, None, 2.5, 2.5, 45),
        (30, 1, 3.0, 2.5, 2.5, 65),
    ]
    assert_same_rows(
        run(monitoring.loss_curve, worker_reports=REPORTS), [(1, *b) for b in buckets]
    )


def test_epoch_summary(run):
    expected = [(1, 0, 3, 45, 1, 2.5, 12, 45.0), (1, 1, 1, 20, 0, 3.0, None, None)]
    assert_same_rows(run(monitoring.epoch_summary, worker_reports=REPORTS), expected)
