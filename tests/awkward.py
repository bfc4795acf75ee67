"""Small synthetic input tables with many edge cases and deliberately corrupted rows."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordloom.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf

# The generated timestamps span the start of daylight saving time in New York.
BASE_TIMESTAMP = datetime(2025, 3, 8, 20)

WIDE_TOKENS = [".", "END", "end", "a", "A", "007", "7", "null", "NaN", '"']
WIDE_TOKENS += ["\xe9", "é", "ｋ", "𐐨", "a\xa0b", ""]
NARROW_TOKEN_WIDTHS = {"half": 25, "other": 25, "tiny": 1, "almost": 49}
UNKNOWN_TOKENS = ["nobody", "Nobody", "late", "broken"]
CLASS_TOKENS = [".", "END", "end", "a", "007", "7", '"', "\xe9", "𐐨"]
CLASS_TOKENS += ["half", "tiny", "almost", "nobody", "long"]


def tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "token_lines": _add_skewed_duplicates(rng, _make_token_lines(rng)),
        "embedding_lines": _make_embedding_lines(rng),
        "embedding_updates": _add_skewed_duplicates(rng, _make_embedding_updates(rng)),
        "vector_rows": _make_vector_rows(rng),
        "prompts": _add_skewed_duplicates(rng, _make_prompts(rng)),
        "step_scores": _add_skewed_duplicates(rng, _make_step_scores(rng)),
        "worker_reports": _add_skewed_duplicates(rng, _make_worker_reports(rng)),
        "worker_replicas": _add_skewed_duplicates(rng, _make_worker_replicas(rng)),
        "model_vocab": [(token, 2 * i) for i, token in enumerate(CLASS_TOKENS)][::-1],
        "model_weights": _make_model_weights("current", seed)
        + _make_model_weights("previous", seed + 1),
        "documents": _make_documents(rng),
        "embeddings": _make_ranked_embeddings(rng),
        "trunk_weights": _make_trunk_weights(seed),
        "word_weights": _make_word_weights(rng),
    }


def write_tables(output_dir: Path, rows_by_name: dict[str, list[tuple]]) -> None:
    for name, rows in rows_by_name.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def _add_skewed_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Duplicate 10% of the rows, repeat one until it makes up a third of the table, and shuffle."""
    rows = rows + rng.sample(rows, len(rows) // 10)
    rows += [rng.choice(rows)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _random_vector(rng: random.Random, width: int) -> list[float]:
    return [round(rng.uniform(-2, 2), 4) for _ in range(width)]


def _random_vector_text(rng: random.Random, width: int, separator: str = ",") -> str:
    return separator.join(map(str, _random_vector(rng, width)))


def _make_token_lines(rng: random.Random) -> list[tuple]:
    large_pos = 2**22
    positions_by_seq = {
        0: [pos for pos in range(900, 1200) if pos not in (950, 1100, 1101)],
        9: range(2040, 2075),
        -1: range(-20, 15),
        19: range(10),
        2: range(9),
        3: range(11),
        4: [
            5,
            *range(large_pos - 12, large_pos + 12),
            3 * large_pos,
            3 * large_pos + 64,
        ],
        2**40: range(60, 200),
    }
    templates = ["{} [11]"] * 9
    templates += [
        "{}",
        "{}\t[12]",
        "{}  [11] 3",
        "{} [11, 12]",
        "{}\x0b[007]",
        "{}\r\n[7]x",
    ]
    rows = []
    for seq_id, positions in positions_by_seq.items():
        is_clean = seq_id in (2**40, 3, 4, 19)
        for pos in positions:
            is_edge_case = not is_clean and rng.random() < 0.07
            token = rng.choice(
                [*NARROW_TOKEN_WIDTHS, *UNKNOWN_TOKENS]
                if is_edge_case
                else [*WIDE_TOKENS, "long", *["a"] * 8]
            )
            line = rng.choice(templates).format(token)
            if token == "":
                line = rng.choice([None, "", " \t ", " a [11]"])
            hours = rng.choice([pos // 20 % 60] * 12 + [rng.randrange(60)])
            rows.append(
                (
                    seq_id,
                    pos,
                    line,
                    BASE_TIMESTAMP + timedelta(hours=hours, seconds=pos % 60),
                )
            )
    return rows


def _make_invalid_lines() -> list[str | None]:
    fields = [
        "",
        ",,",
        "\t1,2",
        "1,,2",
        ",1",
        "1,NaN",
        "-Infinity",
        "inf",
        "1,2,1e999",
        "1f",
        "1d",
    ]
    fields += [
        "0x1p3",
        "1 2",
        " ",
        "1, ",
        "-",
        ".",
        "1e",
        "1_0",
        "[1,2]",
        "１",
        "1,\xa02",
        "+-1",
    ]
    tab_delimited = [f"{key}\t{field}" for field in fields for key in ("a", "broken")]
    return [None, "", " ", "a", "a 1,2", *tab_delimited]


def _make_embedding_lines(rng: random.Random) -> list[tuple]:
    widths = {
        **dict.fromkeys([*WIDE_TOKENS, "11", " a", "unused"], 50),
        **NARROW_TOKEN_WIDTHS,
        "long": 300,
    }
    lines = [f"{key}\t{_random_vector_text(rng, 3)}" for key in ("a", "tiny")]
    lines += [
        f"{key}\t{_random_vector_text(rng, width)}" for key, width in widths.items()
    ]
    lines += [
        "same\t1,0,.5",
        "same\t1.0,-0,0.50,,",
        "same\t 1E0 , +0. ,5e-1\tmore\tfields",
    ]
    lines += ["12\t1e-400"]
    for key in ("a", "x,y", ""):
        lines += [
            f"{key} {_random_vector_text(rng, 50, separator)} "
            for separator in (" ", " , ")
        ]
    lines += [
        f"short {_random_vector_text(rng, 49, ' ')}",
        f"bad {_random_vector_text(rng, 49, ' ')} NaN",
    ]
    rows = [(3 * i, line) for i, line in enumerate(lines + _make_invalid_lines())]
    rng.shuffle(rows)
    return rows


def _make_embedding_updates(rng: random.Random) -> list[tuple]:
    lines = [
        f"{key}\t{_random_vector_text(rng, 50)}"
        for key in ["late", "tiny", "new", *["END"] * 12]
    ]
    lines += [
        f"7\t{_random_vector_text(rng, 20)}",
        "same\t1,-0.0,0.5",
        *_make_invalid_lines(),
    ]
    return [
        (i, line, BASE_TIMESTAMP + timedelta(hours=rng.randrange(5, 8)))
        for i, line in enumerate(lines)
    ]


def _make_vector_rows(rng: random.Random) -> list[tuple]:
    def make_valid_vectors(count: int) -> list:
        return [_random_vector(rng, 50) for _ in range(count)]

    invalid_vectors = [
        [None, *_random_vector(rng, 49)],
        [*_random_vector(rng, 49), NAN],
        [INF, *_random_vector(rng, 49)],
    ]
    rows = [
        None,
        [],
        [None],
        [[]],
        [[5.0, 5.0]],
        make_valid_vectors(9),
        make_valid_vectors(10),
        make_valid_vectors(40),
    ]
    rows += [
        [_random_vector(rng, width), *make_valid_vectors(11)] for width in (49, 51)
    ] + [[None, *make_valid_vectors(11)]]
    rows += [
        make_valid_vectors(2) + [edge_case] + make_valid_vectors(11)
        for edge_case in (None, [], _random_vector(rng, 70), *invalid_vectors)
    ]
    return list(enumerate([*rows, [[None] * 50] * 10]))


def _make_prompts(rng: random.Random) -> list[tuple]:
    texts = [
        None,
        "",
        " ",
        "   ",
        "a",
        "a ",
        " a  7 ",
        "a" + " " * 60,
        "a\t7",
        "a\n",
        "END",
    ]
    texts += ["nobody", "nobody a nobody", "half other", "half", "half nobody half"]
    texts += ["tiny almost", "tiny", "almost"]
    texts += ["long", "a a", "nobody ", "a " + "nobody " * 300 + "half"]
    words = [*WIDE_TOKENS, *NARROW_TOKEN_WIDTHS, *UNKNOWN_TOKENS, "long"]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 25))) for _ in range(30)]
    texts += ["a 7"] * 5
    return [
        (i, text, BASE_TIMESTAMP + timedelta(minutes=i)) for i, text in enumerate(texts)
    ]


def _make_step_scores(rng: random.Random) -> list[tuple]:
    edge_cases = [None, [], [None], [NAN, None]]
    edge_cases += [[NAN, -1.0, None, -1.0], [-0.0, 0.0], [-INF], [1.0, INF, INF]]
    rows = [(5, step, scores) for step, scores in enumerate(edge_cases)]
    for prompt_id in [0, 1, 4, *range(10, 24), 999]:
        for step in rng.sample(range(-2, 30), rng.choice([3, 10, 11, 20])):
            rows.append(
                (
                    prompt_id,
                    step,
                    rng.choice([_random_vector(rng, 40)] * 15 + edge_cases[:4]),
                )
            )
    continue_scores = [0.0, 0.0, 1.0]
    stop_scores = [1.0]
    return rows + [
        (6, step, stop_scores if step == 9 else continue_scores) for step in range(12)
    ]


def _make_worker_reports(rng: random.Random) -> list[tuple]:
    iterations_by_run = {
        1: [*range(35), *range(65520, 65550), 200_000, 400_000],
        2: [-3, 0],
        3: [7],
    }
    rows = []
    for run_id, iterations in iterations_by_run.items():
        for iteration in iterations:
            is_unscored = iteration in (-3, 200_000) or 10 <= iteration < 20
            for worker_no in rng.choices(range(4), k=1 if run_id == 3 else 5):
                invalid_scores = [None, NAN, INF, -INF]
                score = rng.choice(
                    invalid_scores
                    if is_unscored
                    else [rng.uniform(1, 5)] * 12 + invalid_scores
                )
                shape = rng.choice([[50, 400], [50, None, 8], []])
                delay = rng.choice([0, 0, rng.randrange(10**7)])
                timestamp = BASE_TIMESTAMP + timedelta(
                    hours=iteration % 12, microseconds=delay
                )
                epoch = (iteration + rng.randrange(2)) // 25
                key = (len(rows), run_id, epoch, iteration, worker_no)
                rows.append(
                    (
                        *key,
                        rng.choice([0, 7, 32]),
                        score,
                        rng.random(),
                        shape,
                        timestamp,
                    )
                )
    return rows


def _make_worker_replicas(rng: random.Random) -> list[tuple]:
    rows = [
        (3, 0, 0, "bias", 0, 0, 1.5, None, None, 0),
        (4, 0, 0, "bias", 0, 0, NAN, 1.0, 1.0, 1),
    ]
    for run_id, iteration, worker_no in np.ndindex(2, 2, 4):
        n_examples = rng.choice([0, 5, 32])
        for tensor in ("w_in", "W_in"):
            for row_no, col_no in rng.sample(list(np.ndindex(3, 3)), rng.randint(2, 9)):
                weight = rng.choice([rng.random()] * 12 + [NAN, INF])
                moments = rng.choices([rng.random(), rng.random(), None], k=2)
                key = (run_id, iteration, worker_no, tensor, row_no, col_no)
                rows.append((*key, weight, *moments, n_examples))
    return rows


def _make_model_weights(model_name: str, seed: int) -> list[tuple]:
    """Generate sparse weights with some out-of-bounds indices and varying step counts."""
    rng = random.Random(seed)
    n_columns = 2 * len(CLASS_TOKENS) + 3
    shapes = {"w_in": (51, 401), "w_rec": (101, 400), "bias": (2, 400), "spare": (3, 9)}
    shapes |= {"w_out": (101, n_columns), "b_out": (1, n_columns)}
    return [
        (
            model_name,
            tensor,
            row,
            col,
            rng.gauss(0, 0.6),
            rng.gauss(0, 0.01),
            1e-4,
            5 + row % 3,
        )
        for tensor, (n_rows, n_columns) in shapes.items()
        for row in range(-1, n_rows)
        for col in range(n_columns)
        if rng.random() < (0.8 if "out" in tensor else 0.1)
    ]


def _make_documents(rng: random.Random) -> list[tuple]:
    words = ["a", "b", "c\xa0d", "é", "𐐨", "ｋ", "f", "g", "h"]

    def make_text(n_words: int) -> str:
        sampled_words = rng.choices(words, [60, 40, 25, 15, 8, 4, 1, 1, 1], k=n_words)
        return "".join(word + rng.choice(" \t\n\x0b\f\r") for word in sampled_words)

    duplicate_text = make_text(30)
    texts = [
        None,
        "",
        " \n",
        make_text(9),
        "  " + make_text(10),
        duplicate_text,
        duplicate_text,
        make_text(1200),
    ]
    return list(enumerate(texts))


def _make_ranked_embeddings(rng: random.Random) -> list[tuple]:
    vectors = [
        _random_vector(rng, 64),
        _random_vector(rng, 70),
        [None, *_random_vector(rng, 63)],
    ]
    vectors += [_random_vector(rng, 5), [], [INF, *_random_vector(rng, 63)], None]
    return [*enumerate(vectors), (8, [NAN] * 64), (-1, [1.0])]


def _make_trunk_weights(seed: int) -> list[tuple]:
    cells = [row[1:5] for row in _make_model_weights("trunk", seed + 2)]
    invalid_weights = [NAN, INF, -INF, None]
    return [
        (*cell[:3], invalid_weights[i % 4] if i % 97 == 0 else cell[3])
        for i, cell in enumerate(cells)
    ]


def _make_word_weights(rng: random.Random) -> list[tuple]:
    """Generate uneven groups with non-contiguous ids, and duplicate some weights to force ties."""
    rows = []
    for i, token in enumerate(
        [*WIDE_TOKENS, *NARROW_TOKEN_WIDTHS, "nobody", "two words", "never used"]
    ):
        weights = _random_vector(rng, [100, 100, 103, 60][i % 4]) if i != 5 else None
        if i % 6 == 1:
            weights[:3] = [NAN, None, -INF]
        group_no = {".": 30, "END": 99}.get(token, 3 * (i % 5))
        rows.append((token, group_no, NAN if i == 7 else rng.gauss(0, 1), weights))
    tied_rows = [(f"{token}~", *rest) for token, *rest in rows[2::3]]
    return [(word_id, *row) for word_id, row in enumerate(tied_rows + rows)]
