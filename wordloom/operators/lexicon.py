"""The embedding table and token lookups against it."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, size, substring_index

from wordloom.functions.vectors import count_items, vector_checksum
from wordloom.plans.joins import ROW_BYTES, LookupTable
from wordloom.plans.lineage import checkpoint
from wordloom.sources.embedding_files import dedupe_embeddings


@dataclass(frozen=True)
class Lexicon:
    """A table with one ``vector`` and its ``width`` per ``token``, plus upper bounds on its size.

    The table grows with the vocabulary, so each lookup uses the bounds to decide whether its
    columns can be broadcast.
    """

    table: DataFrame
    max_keys: int
    max_key_bytes: int
    max_values: int

    @classmethod
    def of(cls, embeddings: DataFrame) -> "Lexicon":
        """Build a lexicon with exact bounds from ``(token, vector)`` rows with unique tokens."""
        table = checkpoint(embeddings.withColumn("width", size("vector")))
        return cls(table, *_compute_size_stats(table, col("token"), col("width")))

    @classmethod
    def from_lines(cls, embedding_lines: DataFrame) -> "Lexicon":
        """Build a lexicon from ``(line_id, line)`` rows, keeping the last valid line per key.

        Size bounds come from the raw text. Parsing is lazy, so it runs alongside the corpus scan.
        """
        line = col("line")
        bounds = _compute_size_stats(
            embedding_lines, substring_index(line, "\t", 1), count_items(line)
        )
        return cls(dedupe_embeddings(embedding_lines), *bounds)

    @property
    def mean_width(self) -> int:
        """The estimated mean vector width, used as ``values_per_key`` for full-vector lookups."""
        return math.ceil(self.max_values / max(self.max_keys, 1))

    def max_bytes(self, values_per_key: int = 0) -> int:
        """Return an upper bound on table size, given a row of ``values_per_key`` values per key."""
        return 2 * self.max_key_bytes + self.max_keys * (ROW_BYTES + 8 * values_per_key)

    def lookup(self, values_per_key: int = 0, **columns: Column) -> LookupTable:
        """Build a lookup table keyed by ``token``, computing ``columns`` once per key.

        ``values_per_key`` is the mean number of array elements in those columns.
        """
        table = self.table.select(
            "token", *(expr.alias(name) for name, expr in columns.items())
        )
        return LookupTable(table, "token", self.max_bytes(values_per_key))


def _compute_size_stats(df: DataFrame, key: Column, width: Column) -> list[int]:
    totals = df.agg(count("*"), F.sum(octet_length(key)), F.sum(width)).first()
    return [total or 0 for total in totals]


def lookup_embeddings(
    lines: DataFrame, lexicon: Lexicon, with_vectors: bool = True
) -> DataFrame:
    """Add ``width``, ``checksum`` and full ``vector`` to each distinct line; null if unmatched."""
    vector = col("vector")
    lookup_cols = {"width": col("width"), "checksum": vector_checksum(vector)}
    if with_vectors:
        lookup_cols["vector"] = vector
    lookup = lexicon.lookup(with_vectors * lexicon.mean_width, **lookup_cols)
    joined = lookup.attach(lines, "left", arrange=lambda df: df.distinct())
    return joined.select(*lines.columns, *lookup_cols)
