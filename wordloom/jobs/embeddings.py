"""Jobs that validate, convert, index and maintain the embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wordloom.jobs import inputs
from wordloom.operators import embeddings, lexicon, vocabulary
from wordloom.operators.updates import EmbeddingTable
from wordloom.plans.lineage import checkpoint, make_temp_path
from wordloom.settings import WindowShape
from wordloom.sources.embedding_files import (
    find_invalid_lines,
    parse_space_delimited_lines,
    write_embeddings,
)
from wordloom.sources.tables import read_table


def validate_embedding_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding line that would fail a strict load, with the reason."""
    return find_invalid_lines(read_table(spark, data_dir, "embedding_lines")).drop(
        "line"
    )


def embedding_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys with multiple valid lines, whether their vectors differ, and which line is kept."""
    return embeddings.find_key_conflicts(read_table(spark, data_dir, "embedding_lines"))


def embedding_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keys and corpus lines by vector width to detect inconsistent widths."""
    return embeddings.profile_vector_widths(
        *inputs.load_corpus(spark, data_dir), WindowShape.dim
    )


def index_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each key a deterministic ID: its index in code point order."""
    return vocabulary.index_vocabulary(
        inputs.load_deduped_embeddings(spark, data_dir).select("token")
    ).rows


def lookup_embeddings(
    spark: SparkSession, data_dir: str, with_vectors: bool = False
) -> DataFrame:
    """Join each line to its token's vector width and checksum, and optionally the vector itself."""
    return lexicon.lookup_embeddings(*inputs.load_corpus(spark, data_dir), with_vectors)


def embeddings_by_token_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up word vectors using the bracketed ID in each token line as the join key."""
    token_lines_df = read_table(spark, data_dir, "token_lines")
    return embeddings.join_vectors_by_token_id(
        token_lines_df, inputs.lexicon(spark, data_dir)
    )


def convert_spaced_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert space-delimited lines to loadable embedding files; ``is_new`` flags new keys."""
    converted_df = parse_space_delimited_lines(
        read_table(spark, data_dir, "embedding_lines"), WindowShape.dim
    )
    converted_df = checkpoint(converted_df.drop("line"))
    write_embeddings(
        converted_df, output_dir or make_temp_path(spark, "converted"), ("line_id",)
    )
    flagged_df = (
        inputs.lexicon(spark, data_dir)
        .lookup(is_new=lit(False))
        .attach(converted_df, "left")
    )
    return flagged_df.select("line_id", "token", "vector", "is_new").fillna(True)


def prune_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write embedding files with only the vectors used by the corpus, truncated to 50 dimensions."""
    pruned_df = checkpoint(
        embeddings.prune(*inputs.load_corpus(spark, data_dir), WindowShape.dim)
    )
    write_embeddings(pruned_df, output_dir or make_temp_path(spark, "pruned"))
    return pruned_df


def upsert_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the embedding table from the lexicon if missing, upsert the updates and return it."""
    table = EmbeddingTable(spark, output_dir or make_temp_path(spark, "embeddings"))
    if not table.exists():
        table.create(inputs.load_deduped_embeddings(spark, data_dir))
    table.merge(read_table(spark, data_dir, "embedding_updates"))
    return table.read()
