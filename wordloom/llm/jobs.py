"""Jobs that run each operator with production settings on ``<data_dir>/<name>.parquet``.

The input tables are ``documents(doc_id, text, lang, source)``, ``benchmark(item_id, text)`` and
``pages(page_id, url, html)``. See each operator's docstring for edge-case handling.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from wordloom.llm.decontamination import find_contamination
from wordloom.llm.encoding import resolve_tokenizer_path
from wordloom.llm.html_extraction import extract_main_text
from wordloom.llm.language_id import fit_language_identifier
from wordloom.llm.packing import split_into_pieces, pack_pieces
from wordloom.llm.quality import evaluate_quality
from wordloom.llm.simhash import near_duplicate_groups
from wordloom.llm.suffix_dedup import remove_repeated_passages
from wordloom.llm.token_counts import count_tokens, line_sections
from wordloom.llm.token_store import write_token_store
from wordloom.llm.warc import write_archive
from wordloom.plans.lineage import make_temp_path

# Tokenizer files under TOKENIZER_DIR and their end-of-document token ids.
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1
SEQUENCE_TOKENS = 4096

BENCHMARK_OVERLAP_SQL = files(__package__).joinpath("benchmark_overlap.sql").read_text()


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur earlier in the corpus."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and group, linking pairs within Hamming distance 3."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards and read back each document's location and checksum."""
    docs = read_corpus_table(spark, data_dir)
    path = output_dir or make_temp_path(spark, "tokens")
    token_store = write_token_store(
        docs, path, resolve_tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID
    )
    return _with_checksum(token_store.documents())


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_layout(read_corpus_table(spark, data_dir))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences, with a checksum of each piece's token ids."""
    pieces = split_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), WORD_END_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(_with_checksum(pieces), SEQUENCE_TOKENS)


def web_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC bundles and read them back to report each record's payload."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return write_archive(
        pages, output_dir or make_temp_path(spark, "archive")
    ).payload_report()


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, in total and per line."""
    docs = read_corpus_table(spark, data_dir)
    return count_tokens(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), line_sections(col("text"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 20% of them from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = fit_language_identifier(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter decision and outlier signals."""
    return evaluate_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
