"""Read and write ``key<TAB>v1,v2,...`` embedding files. Reads keep the last valid line per key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    length,
    lit,
    max_by,
    rtrim,
    split,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from wordloom.functions.vectors import (
    count_items,
    format_numbers,
    is_number_list,
    parse_numbers,
)
from wordloom.plans.lineage import Stage
from wordloom.sources.text_files import read_lines, write_lines
from wordloom.sources.versions import replace_table

_IS_VALID_COLUMN = "_is_valid"


def _vector_field() -> Column:
    """Return the second tab-separated field without trailing commas, or null if there is no tab."""
    second_field = substring_index(substring_index("line", "\t", 2), "\t", -1)
    return when(col("line").contains("\t"), rtrim(second_field, lit(",")))


def _check_line() -> Column:
    return coalesce(is_number_list(_vector_field()), lit(False))


def _is_valid(lines: DataFrame) -> Column:
    """Return whether ``line`` is valid, reusing the flag computed at read time if present."""
    return col(_IS_VALID_COLUMN) if _IS_VALID_COLUMN in lines.columns else _check_line()


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Filter to valid rows and replace ``line`` with ``token``, ``vector`` and ``width``.

    A valid line has a key, a tab and one or more finite decimal numbers. Trailing commas and extra
    tab-separated fields are ignored. Numbers are parsed only if the query uses ``vector``.
    """
    parsed_columns = {
        "token": substring_index("line", "\t", 1),
        "vector": parse_numbers(_vector_field()),
        "width": count_items(_vector_field()),
    }
    return (
        lines.filter(_is_valid(lines))
        .withColumns(parsed_columns)
        .drop("line", _IS_VALID_COLUMN)
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return invalid rows with a ``reason`` and ``bad_item``, the index of the first invalid value.

    The reason is the first match among "empty_line", "no_tab", "no_values" and "bad_number".
    """
    items = _vector_field()
    reason = (
        when(coalesce("line", lit("")) == "", "empty_line")
        .when(items.isNull(), "no_tab")
        .when(items == "", "no_values")
        .otherwise("bad_number")
    )
    first_invalid_idx = (
        array_position(transform(split(items, ","), is_number_list), False) - 1
    )
    invalid_df = lines.filter(~_is_valid(lines)).drop(_IS_VALID_COLUMN)
    return invalid_df.withColumns(
        {"reason": reason, "bad_item": when(items != "", first_invalid_idx).cast("int")}
    )


def dedupe_embeddings(lines: DataFrame, order_by: str = "line_id") -> DataFrame:
    """Return ``(token, vector, width)`` from each key's valid line with the highest ``order_by``."""
    latest_aggs = [max_by(name, order_by).alias(name) for name in ("vector", "width")]
    return parse_valid_lines(lines).groupBy("token").agg(*latest_aggs)


def parse_space_delimited_lines(lines: DataFrame, dim: int) -> DataFrame:
    """Add ``token`` and ``vector`` to lines in ``key v1 v2 ...`` format and drop all other rows.

    Published word vectors use this format. Values after the key may also be comma-separated. Only
    lines with no tab and exactly ``dim`` numbers are kept, which also filters out header lines.
    """
    line = col("line")
    key = substring_index(line, " ", 1)
    vector_text = substr(line, length(key) + 1)
    items = array_join(array_remove(split(vector_text, "[ ,]"), ""), ",")
    is_space_delimited = ~line.contains("\t") & (key != "")
    is_parseable = (
        is_space_delimited & (count_items(items) == dim) & is_number_list(items)
    )
    return lines.filter(is_parseable).withColumns(
        {"token": key, "vector": parse_numbers(items)}
    )


def read_embeddings(
    spark: SparkSession,
    path: str,
    quarantine_path: str | None = None,
    strict: bool = False,
    stage: Stage | None = None,
) -> DataFrame:
    """Read embedding files into ``(token, vector, width)``, one row per key.

    Invalid lines never overwrite a vector. If ``quarantine_path`` is set, they are written there
    with their file, line number and reason. If ``strict`` is true, the first invalid line raises
    ``ValueError``.
    """
    lines = read_lines(
        spark, path, stage, line=col("line"), **{_IS_VALID_COLUMN: _check_line()}
    )
    if quarantine_path:
        replace_table(find_invalid_lines(lines), quarantine_path)
    if strict and (invalid := find_invalid_lines(lines).orderBy("position").first()):
        raise ValueError(
            f"invalid embedding line ({invalid.reason}): {invalid.file}, line {invalid.line_no}"
        )
    return dedupe_embeddings(lines, "position")


def write_embeddings(
    embeddings: DataFrame, path: str, order_by: tuple[str, ...] = ()
) -> None:
    """Overwrite the embedding files at ``path`` with the ``token`` and ``vector`` columns.

    ``order_by`` matters only for duplicate keys. Tabs and line breaks in keys are replaced with
    spaces because the format does not support escaping.
    """
    key = translate("token", "\t\r\n", "   ")
    line = concat(key, lit("\t"), format_numbers(col("vector")))
    write_lines(embeddings.select(*order_by, line.alias("line")), path, order_by)
