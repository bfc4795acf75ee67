"""Jobs that profile the corpus and its embedding coverage before training."""

from pyspark.sql import DataFrame, SparkSession

from wordloom.jobs import inputs
from wordloom.operators import coverage
from wordloom.operators.audit import audit_lines
from wordloom.operators.vocabulary import frequency_ranks


def audit_token_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, missing and empty lines for each sequence."""
    return audit_lines(inputs.load_corpus_lines(spark, data_dir))


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of embedding, token, sequence, window and example counts for a training run."""
    return coverage.corpus_counts(*inputs.load_corpus(spark, data_dir))


def approx_corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct token and window counts to size the vocabulary and the training run."""
    return coverage.estimate_distinct(*inputs.load_corpus(spark, data_dir))


def sequence_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute embedding coverage and training window and example counts for each sequence."""
    return coverage.sequence_coverage(*inputs.load_corpus(spark, data_dir))


def filter_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each window as valid for training or with its rejection reason."""
    return coverage.window_verdicts(*inputs.load_corpus(spark, data_dir))


def window_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows for each size from 2 to 64 at steps from 1 to 16."""
    return coverage.window_size_sweep(*inputs.load_corpus(spark, data_dir))


def unknown_token_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows lost to each missing embedding and those recovered by adding it."""
    return coverage.unknown_token_impact(*inputs.load_corpus(spark, data_dir))


def approx_frequent_unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary (OOV) tokens that each make up about 0.5% or more of all OOV lines."""
    frequent_df = coverage.frequent_unknown_tokens(*inputs.load_corpus(spark, data_dir))
    return frequent_df.withColumnRenamed("n_lines", "estimate")


def token_frequency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank known tokens by frequency, with cumulative coverage, to choose a model's classes."""
    return frequency_ranks(*inputs.load_corpus(spark, data_dir))
