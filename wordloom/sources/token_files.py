"""Read token files: one token per line, optionally followed by whitespace and arbitrary text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from wordloom.functions.text import extract_token
from wordloom.plans.lineage import Stage
from wordloom.sources.text_files import read_lines


def parse_token_lines(token_lines: DataFrame) -> DataFrame:
    """Parse ``(seq_id, pos, line)`` into ``(seq_id, pos, token)``, preserving duplicates."""
    return token_lines.select(
        "seq_id", "pos", extract_token(col("line")).alias("token")
    )


def read_tokens(
    spark: SparkSession, path: str, stage: Stage | None = None
) -> DataFrame:
    """Read token files into ``(seq_id, pos, token)`` as a single sequence with ``seq_id`` 0.

    Positions are contiguous and start at 0. Blank lines keep their position with an empty token.
    """
    lines = read_lines(spark, path, stage, token=extract_token(col("line")))
    # A literal 0 would be constant-folded into downstream grouping keys, causing a second shuffle.
    seq_id = least("position", lit(0))
    return lines.select(seq_id.alias("seq_id"), col("position").alias("pos"), "token")
