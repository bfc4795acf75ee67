"""Profiling, pruning and re-keying of embedding tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, lit, max_by, size, when

from wordloom.functions.text import extract_token, extract_token_id
from wordloom.operators.bitmaps import position_bitmaps
from wordloom.operators.lexicon import Lexicon
from wordloom.operators.vocabulary import token_counts
from wordloom.sources.embedding_files import parse_valid_lines


def find_key_conflicts(embedding_lines: DataFrame) -> DataFrame:
    """Return keys with multiple valid lines, their distinct vector count and the retained line."""
    grouped = parse_valid_lines(embedding_lines).groupBy("token", "vector")
    by_vector = grouped.agg(
        count("*").alias("n"),
        F.min("line_id").alias("first"),
        F.max("line_id").alias("last"),
    )
    by_key = by_vector.groupBy("token").agg(
        F.sum("n").alias("n_lines"),
        count("*").alias("n_vectors"),
        F.min("first").alias("first_line_id"),
        F.max("last").alias("kept_line_id"),
        max_by(size("vector"), "last").alias("kept_width"),
    )
    return by_key.filter(col("n_lines") > 1)


def profile_vector_widths(lines: DataFrame, lexicon: Lexicon, dim: int) -> DataFrame:
    """Count keys and corpus lines per vector width, and classify each width against ``dim``."""
    width = col("width")
    bitmaps = position_bitmaps(lexicon.lookup(width=width).attach(lines), "width")
    line_counts = bitmaps.groupBy(width).agg(
        F.sum(bit_count("present")).alias("n_lines")
    )
    key_counts = lexicon.table.groupBy(width).agg(count("*").alias("n_keys"))
    fit = when(width < dim, "narrow").when(width > dim, "wide").otherwise("exact")
    return (
        key_counts.join(line_counts, "width", "left").fillna(0).withColumn("fit", fit)
    )


def prune(lines: DataFrame, lexicon: Lexicon, dim: int) -> DataFrame:
    """Return ``(token, vector, n_lines)`` for keys in the corpus, truncating vectors to ``dim``."""
    used = lexicon.lookup(dim, vector=F.slice("vector", 1, dim)).attach(
        token_counts(lines)
    )
    return used.select("token", "vector", "n_lines")


def join_vectors_by_token_id(token_lines: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Join the tokens in ``token [id]`` lines to vectors keyed by token ID.

    ``known_by_word`` indicates whether the token text is also a lexicon key.
    """
    line = col("line")
    # Aggregate before parsing: the number of distinct lines is only about the vocabulary size.
    line_counts = (
        token_lines.select("seq_id", "pos", line).distinct().groupBy(line).count()
    )
    pairs = line_counts.groupBy(
        extract_token(line).alias("word"), extract_token_id(line).alias("token")
    )
    vector_lookup = lexicon.lookup(lexicon.mean_width, vector=col("vector"))
    by_id = vector_lookup.attach(pairs.agg(F.sum("count").alias("n_lines"))).select(
        col("word").alias("token"), col("token").alias("token_id"), "n_lines", "vector"
    )
    return lexicon.lookup(known_by_word=lit(True)).attach(by_id, "left").fillna(False)
