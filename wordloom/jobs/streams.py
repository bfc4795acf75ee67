"""Streaming jobs that load their static inputs from a data directory.

Each function returns a ``StreamJob`` that writes to ``output_dir``. Pass it a stream with the
schema of its ``source_table``, for example from ``read_table_stream``.
"""

from pyspark.sql import SparkSession

from wordloom.jobs import inputs
from wordloom.model.generation import Generator
from wordloom.streaming.corpus import (
    CoverageStream,
    LossStream,
    TrainingStream,
    WindowStream,
)
from wordloom.streaming.embeddings import EmbeddingStream
from wordloom.streaming.job import StreamJob
from wordloom.streaming.metrics import MetricsStream
from wordloom.streaming.sentences import SentenceStream


def stream_windows(
    spark: SparkSession, data_dir: str, output_dir: str, with_vectors: bool = False
) -> StreamJob:
    """Append each complete window to a table as soon as its ten lines have arrived."""
    lexicon = inputs.lexicon(spark, data_dir)
    return WindowStream(spark, output_dir, lexicon, with_vectors=with_vectors)


def stream_coverage(spark: SparkSession, data_dir: str, output_dir: str) -> StreamJob:
    """Track the hourly fraction of incoming tokens that have an embedding."""
    return CoverageStream(spark, output_dir, inputs.lexicon(spark, data_dir))


def stream_model_loss(spark: SparkSession, data_dir: str, output_dir: str) -> StreamJob:
    """Track the current checkpoint's daily loss on incoming text to show when to retrain."""
    feed, model = inputs.load_feed_and_models(spark, data_dir, inputs.CURRENT)
    return LossStream(spark, output_dir, model, feed)


def stream_online_training(
    spark: SparkSession, data_dir: str, output_dir: str
) -> StreamJob:
    """Continue training the current checkpoint on incoming text, saving after each micro-batch."""
    feed, model = inputs.load_feed_and_models(spark, data_dir, inputs.CURRENT)
    return TrainingStream(spark, output_dir, model, feed)


def stream_embedding_upserts(
    spark: SparkSession, data_dir: str, output_dir: str
) -> StreamJob:
    """Upsert incoming embedding updates into a table initialized from the lexicon."""
    return EmbeddingStream(
        spark, output_dir, inputs.load_deduped_embeddings(spark, data_dir)
    )


def stream_generate_sentences(
    spark: SparkSession, data_dir: str, output_dir: str
) -> StreamJob:
    """Generate one response per incoming prompt using the current checkpoint."""
    feed, model = inputs.load_feed_and_models(spark, data_dir, inputs.CURRENT)
    return SentenceStream(spark, output_dir, Generator(model, feed))


def stream_training_metrics(
    spark: SparkSession, data_dir: str, output_dir: str
) -> StreamJob:
    """Update each training round's loss as worker reports and retries arrive."""
    return MetricsStream(spark, output_dir)
