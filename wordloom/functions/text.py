"""Tokenization of text columns. Text is never trimmed, case-folded or normalised."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    size,
    split,
    when,
)


def extract_token(line: Column) -> Column:
    """Return the text before the first ASCII whitespace, or "" for a null, empty or indented line."""
    return regexp_extract(coalesce(line, lit("")), r"\A\S*+", 0)


def extract_token_id(line: Column) -> Column:
    """Extract the ID from a ``token [digits]`` line as a string, or null if it has no single ID."""
    return nullif(regexp_extract(line, r"\A\S++\s++\[([0-9]++)\]", 1), lit(""))


def words(text: Column) -> Column:
    """Split text on single spaces and drop trailing empty strings.

    An empty string yields one empty word, a string of only spaces yields none, and null stays null.
    """
    trimmed = rtrim(text)
    only_spaces = (trimmed == "") & (text != "")
    return when(only_spaces, array().cast("array<string>")).otherwise(
        split(trimmed, " ")
    )


def count_dropped_empty_words(text: Column) -> Column:
    """Count the trailing empty strings that ``words`` drops. They become words if text is appended."""
    return size(split(text, " ")) - size(words(text))


def extract_continuation(prefix: Column, full_text: Column) -> Column:
    """Return the ``words`` of ``full_text`` after those of ``prefix`` as a string, or null if none.

    An empty ``prefix`` counts as zero words, since its empty word may be absent from ``full_text``.
    """
    n_prefix_words = when(prefix == "", 0).otherwise(size(words(prefix)))
    all_words = words(full_text)
    continuation = array_join(
        F.slice(all_words, n_prefix_words + 1, size(all_words)), " "
    )
    return when(size(all_words) > n_prefix_words, continuation)


def tokenize_document(text: Column) -> Column:
    """Split text on ASCII whitespace into non-empty tokens, preserving order."""
    return regexp_extract_all(text, lit(r"\S+"), 0)
