"""Token counts per document field or section.

Tokenising sections separately produces different tokens from those the model sees, and the counts
do not sum to the document total. Instead, each document is encoded once and the tokens' character
spans are joined to its sections.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
)

from wordloom.llm.batches import Batches, lengths_to_offsets, concat_ranges
from wordloom.llm.encoding import Encoded, BroadcastTokenizer
from wordloom.llm.rows import as_text, select_deduplicated_texts

# How to assign a token that spans several sections: to the section with its first character, its
# last character, or the largest overlap (ties go to the earliest section).
CROSSING_RULES = ("first", "last", "majority")

_COUNTS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_crossing bigint, n_outside bigint,"
    " sections array<struct<name: string, start: bigint, end: bigint, n_tokens: bigint>>"
)


def line_sections(text: Column) -> Column:
    """Build one section per line, including its newline: a ``title``, then ``paragraph`` ones."""

    def build_section(line: Column, index: Column) -> Column:
        name = when(index == 0, "title").otherwise("paragraph")
        return _section_struct(name, F.length(line) + 1)

    return when(text != "", transform(split(as_text(text), "\n"), build_section))


def concat_text_fields(
    df: DataFrame, fields: list[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate text columns and return ``(doc_id, text, sections)``.

    Each separator belongs to the preceding field's section.
    """
    sections = [
        _section_struct(lit(name), F.length(as_text(name)) + len(separator))
        for name in fields
    ]
    text = concat_ws(separator, *map(as_text, fields))
    return df.select("doc_id", text.alias("text"), array(*sections).alias("sections"))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, sections: Column, crossing: str = "majority"
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_crossing, n_outside, sections)`` for each document.

    ``sections`` is an array of ``(name, length)`` describing consecutive character ranges from the
    start of the text. They are returned as ``(name, start, end, n_tokens)``, clipped to the text
    length. Tokens after the last section are counted in ``n_outside``, so the counts sum to
    ``n_tokens``. ``n_crossing`` counts tokens that cross a section boundary. These are assigned
    according to ``crossing``, which must be one of ``CROSSING_RULES``.

    Null and empty texts have no tokens, and texts are never truncated. A null ``sections`` array is
    treated as empty, and a null or negative length as 0. Empty input produces empty output. Null
    and duplicate ids are handled as in ``deduplicate_by_id``. Other columns are ignored.
    """
    if crossing not in CROSSING_RULES:
        raise ValueError(f"crossing must be one of {CROSSING_RULES}")
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path, with_spans=True)

    def count_partition_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, encoded in tokenizer.encode(batches):
            yield _count_section_tokens(batch, encoded, crossing)

    cleaned_sections = transform(
        sections, lambda section: _section_struct(section["name"], section["length"])
    )
    docs_with_sections = docs.select(
        "doc_id", "text", coalesce(cleaned_sections, array()).alias("sections")
    )
    return select_deduplicated_texts(docs_with_sections, "sections").mapInArrow(
        count_partition_tokens, _COUNTS_SCHEMA
    )


def totals_by_section(counts: DataFrame) -> DataFrame:
    """Aggregate the output of ``count_tokens`` into ``(name, n_sections, n_chars, n_tokens)``."""
    return (
        counts.select(inline("sections"))
        .groupBy("name")
        .agg(
            count("*").alias("n_sections"),
            F.sum(col("end") - col("start")).alias("n_chars"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )


def _section_struct(name: Column, length: Column) -> Column:
    length = greatest(length.cast("long"), lit(0))
    return struct(name.cast("string").alias("name"), length.alias("length"))


def _count_section_tokens(
    batch: pa.RecordBatch, tokens: Encoded, crossing: str
) -> pa.RecordBatch:
    """Count tokens per section, using batch-wide offsets so one sorted interval join suffices."""
    n_chars = pc.utf8_length(batch["text"]).to_numpy()
    n_tokens = np.diff(tokens.offsets)
    sections = batch["sections"].flatten()
    n_sections = pc.list_value_length(batch["sections"])
    section_offsets = lengths_to_offsets(n_sections.to_numpy())
    section_to_row = np.repeat(np.arange(len(batch)), n_sections.to_numpy())
    boundaries = lengths_to_offsets(sections.field("length").to_numpy())
    start, end = np.minimum(
        [boundaries[:-1], boundaries[1:]] - boundaries[section_offsets[section_to_row]],
        n_chars[section_to_row],
    )

    # Append a trailing interval to each text for any characters after its last section.
    text_offsets = lengths_to_offsets(n_chars)
    interval_ends = np.insert(
        text_offsets[section_to_row] + end, section_offsets[1:], text_offsets[1:]
    )
    trailing_intervals = section_offsets[1:] + np.arange(len(batch))
    spans = tokens.spans + np.repeat(text_offsets[:-1], n_tokens)[:, None]
    assignments, crossing_tokens = _assign_token_intervals(
        spans, interval_ends, crossing
    )
    counts = np.bincount(assignments, minlength=len(interval_ends))

    section_counts = pa.StructArray.from_arrays(
        [sections.field("name"), start, end, np.delete(counts, trailing_intervals)],
        ["name", "start", "end", "n_tokens"],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": n_tokens,
            "n_crossing": np.diff(np.searchsorted(crossing_tokens, tokens.offsets)),
            "n_outside": counts[trailing_intervals],
            "sections": pa.ListArray.from_arrays(
                section_offsets.astype(np.int32), section_counts
            ),
        }
    )


def _assign_token_intervals(
    spans: np.ndarray, interval_ends: np.ndarray, crossing: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's interval index and the indices of tokens that cross a boundary.

    The intervals must be contiguous.
    """
    # A token whose span was trimmed to zero length represents the preceding whitespace.
    start = np.minimum(spans[:, 0], spans[:, 1] - 1)
    end = spans[:, 1]
    assignments = np.searchsorted(interval_ends, start, side="right")
    crossing_tokens = np.flatnonzero(end > interval_ends[assignments])
    last_interval = np.searchsorted(interval_ends, end[crossing_tokens])
    if crossing == "last":
        assignments[crossing_tokens] = last_interval
    elif crossing == "majority":
        n_overlaps = last_interval - assignments[crossing_tokens] + 1
        token = np.repeat(crossing_tokens, n_overlaps)
        interval = concat_ranges(assignments[crossing_tokens], n_overlaps)
        interval_starts = np.concatenate([[0], interval_ends])[interval]
        overlap = np.minimum(end[token], interval_ends[interval]) - np.maximum(
            start[token], interval_starts
        )
        assignments[crossing_tokens] = interval[
            np.lexsort((-overlap, token))[lengths_to_offsets(n_overlaps)[:-1]]
        ]
    return assignments, crossing_tokens
