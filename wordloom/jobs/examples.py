"""Jobs that build training inputs from the corpus or from precomputed vector rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, transform

from wordloom.functions import positions
from wordloom.functions.vectors import (
    has_width,
    matrix_checksum,
    window_features,
    zeros,
)
from wordloom.jobs import inputs
from wordloom.operators import examples
from wordloom.operators.feature_stats import compute_feature_stats
from wordloom.operators.samples import filter_by_width, slice_windows
from wordloom.plans.lineage import make_temp_path, scratch_tables
from wordloom.plans.parallelism import repartition_if_small
from wordloom.settings import Schedule, WindowShape
from wordloom.sources.tables import read_table
from wordloom.sources.versions import replace_table

_SIZE, _DIM = WindowShape.size, WindowShape.dim


def next_token_examples(
    spark: SparkSession, data_dir: str, with_features: bool = False
) -> DataFrame:
    """Build examples with input ids, label ids, and a feature matrix or just its checksum."""
    lines, lexicon = inputs.load_corpus(spark, data_dir)
    return examples.build_next_token_examples(
        lines, lexicon, WindowShape(), with_features
    )


def shard_examples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_workers: int = 8,
) -> DataFrame:
    """Shuffle all examples deterministically and write one shard per worker.

    Each shard is a ``worker_no=<n>`` partition directory. Reading its files in file name order
    yields its examples in order.
    """
    with scratch_tables(spark, "examples") as stage:
        tokens = stage(
            examples.build_example_tokens(*inputs.load_corpus(spark, data_dir))
        )
        assigned = examples.assign_examples_to_workers(
            tokens, Schedule(n_workers=n_workers)
        ).rows
        sorted_df = assigned.sortWithinPartitions("worker_no", "example_no")
        return replace_table(
            sorted_df, output_dir or make_temp_path(spark, "shards"), ("worker_no",)
        )


def encoded_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute input feature statistics per slot and dimension, with the positional encoding."""
    return compute_feature_stats(*inputs.load_corpus(spark, data_dir))


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "vector_rows")
    return repartition_if_small(
        slice_windows(filter_by_width(rows, _DIM, check="first"))
    )


def add_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add positional encodings to each row of vectors and round to 9 decimal places."""
    rounded = transform(
        positions.add_positional_encodings(col("vectors")),
        lambda vector: transform(vector, lambda value: F.round(value, 9)),
    )
    rows = repartition_if_small(read_table(spark, data_dir, "vector_rows"))
    return rows.select("row_id", rounded.alias("encoded"))


def slice_samples(
    spark: SparkSession, data_dir: str, with_vectors: bool = False
) -> DataFrame:
    """Slice 10-vector samples from rows whose first vector has the expected width.

    ``regular`` is true if every vector in the sample has that width.
    """
    vectors = col("vectors")
    samples = _load_samples(spark, data_dir).withColumns(
        {
            "regular": forall(vectors, lambda vector: has_width(vector, _DIM)),
            "checksum": matrix_checksum(vectors, _SIZE, _DIM),
        }
    )
    return samples if with_vectors else samples.drop("vectors")


def feature_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regular sample as reshaped and transposed 50 x 10 tensors, with zeroed labels."""
    vectors = col("vectors")
    return filter_by_width(_load_samples(spark, data_dir), _DIM).select(
        "row_id",
        "start_pos",
        window_features(vectors, _SIZE, _DIM, "reshape").alias("reshaped"),
        window_features(vectors, _SIZE, _DIM, "transpose").alias("transposed"),
        zeros(_DIM, _SIZE).alias("labels"),
    )
