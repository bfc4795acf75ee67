"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the schema of ``docs``, including any extra columns regardless of their names.
Every stage drops rows with a null id, deduplicates by id (see ``deduplicate_by_id``), processes
texts of any length without truncation, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wordloom.llm.decontamination import find_contamination
from wordloom.llm.jobs import packing_layout, read_corpus_table
from wordloom.llm.quality import evaluate_quality
from wordloom.llm.rows import deduplicate_by_id
from wordloom.llm.simhash import near_duplicate_groups
from wordloom.llm.suffix_dedup import remove_repeated_passages
from wordloom.plans.lineage import make_temp_path, store
from wordloom.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return _exclude_rejected(docs, evaluate_quality(docs).filter(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each SimHash group. Texts with no words form one group."""
    return _exclude_rejected(
        docs, near_duplicate_groups(docs).filter("doc_id != component_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50+ words, keeping the first occurrence, and update ``n_chars``.

    Documents that lose all their words are dropped. Null and empty texts pass through unchanged.
    """
    docs = deduplicate_by_id(docs)
    deduped_text = col("cut.text")
    was_modified = col("cut.n_removed_words") > 0
    joined = docs.alias("doc").join(
        remove_repeated_passages(docs).alias("cut"), "doc_id"
    )
    columns = {name: col(f"doc.`{name.replace('`', '``')}`") for name in docs.columns}
    columns["text"] = deduped_text
    if "n_chars" in columns:
        columns["n_chars"] = when(was_modified, length(deduped_text)).otherwise(
            columns["n_chars"]
        )
    remaining = joined.filter(~was_modified | deduped_text.rlike(r"\S"))
    return remaining.select(*(column.alias(name) for name, column in columns.items()))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return _exclude_rejected(
        docs, find_contamination(docs, benchmark).filter("contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences. A null or empty text counts as one EOS token."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` in order, materializing each result as Parquet under a new ``output_dir``."""
    base_dir = output_dir or make_temp_path(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join on rejected ids, materialized first so Spark can pick a join strategy by size."""
    rejected_ids = store(rejected.select("doc_id"), "rejected-ids")
    docs = deduplicate_by_id(docs)
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="a new folder, which gets a Parquet table per stage"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir).show()
