"""Test helpers for comparing tables and temporarily overriding Spark session settings."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from wordloom.jobs.sql import with_shared_ctes
from wordloom.operators.lexicon import Lexicon
from wordloom.plans.joins import BROADCAST_LIMIT_SETTING
from wordloom.sources.tables import create_small_table


def run_sql(data_dir: str, statement: str):
    """Run a complete DuckDB statement on the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return conn.sql(statement).to_arrow_table()


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows."""
    return _arrow_to_tuples(run_sql(data_dir, with_shared_ctes(query)))


def collect_rows(df: DataFrame) -> list[tuple]:
    return _arrow_to_tuples(df.toArrow())


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``df`` has the SQL result's column names, types and rows, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert _columns(actual) == _columns(expected)
    assert_same_rows(_arrow_to_tuples(actual), _arrow_to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | list, expected: DataFrame | list, tolerance=2e-9
) -> None:
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _arrow_to_tuples(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _columns(table) -> list[tuple[str, str]]:
    def format_type(data_type) -> str:
        return (
            f"[{format_type(data_type.value_type)}]"
            if data_type.num_fields
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _row_sort_key(row: tuple) -> str:
    return repr(
        [
            value
            for value in row
            if isinstance(value, int | str) or hasattr(value, "year")
        ]
    )


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and (
            a == b or all(_is_close(x, y, tolerance) for x, y in zip(a, b))
        )
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


@contextmanager
def session_settings(spark: SparkSession, settings: dict):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def override_broadcast_limit(spark: SparkSession, n_bytes: int):
    """Override the broadcast thresholds so small tables exercise the large-table code paths."""
    return session_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: n_bytes, "spark.sql.autoBroadcastJoinThreshold": -1},
    )


def make_lines_df(spark: SparkSession, *sequences: str) -> DataFrame:
    """Build a DataFrame with one token row per word; "_" marks a missing row."""
    rows = [
        (seq_id, pos, token)
        for seq_id, text in enumerate(sequences)
        for pos, token in enumerate(text.split())
        if token != "_"
    ]
    return create_small_table(spark, rows, "seq_id bigint, pos bigint, token string")


def make_lexicon(spark: SparkSession, vectors: dict[str, list[float]]) -> Lexicon:
    df = create_small_table(
        spark, list(vectors.items()), "token string, vector array<double>"
    )
    return Lexicon.of(df)


def make_prompts_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    return create_small_table(
        spark, list(enumerate(texts)), "prompt_id bigint, prompt string"
    )
