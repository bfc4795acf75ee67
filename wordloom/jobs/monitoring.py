"""Jobs that monitor training runs using worker reports and model replicas."""

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators import replicas, reports
from wordloom.plans.lineage import checkpoint, make_temp_path
from wordloom.sources.metrics_files import write_run_metrics
from wordloom.sources.tables import read_table


def _load_counted_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dedupe_reports(read_table(spark, data_dir, "worker_reports"))


def average_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the worker replicas into one model per training round."""
    return replicas.average_parameters(read_table(spark, data_dir, "worker_replicas"))


def replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each replica's distance from its round's mean to find divergent or faulty workers."""
    return replicas.compute_replica_drift(
        read_table(spark, data_dir, "worker_replicas")
    )


def loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's loss into buckets of ten iterations for plotting."""
    return reports.compute_loss_curve(_load_counted_reports(spark, data_dir))


def epoch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loss, throughput, retries and the first divergence per run and epoch."""
    return reports.summarize_epochs(_load_counted_reports(spark, data_dir))


def write_training_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a metrics text file for each run and return one record per training round."""
    metrics = checkpoint(
        reports.compute_round_metrics(_load_counted_reports(spark, data_dir))
    )
    write_run_metrics(metrics, output_dir or make_temp_path(spark, "metrics"))
    return metrics
