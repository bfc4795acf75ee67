"""Training metrics computed from worker reports.

A worker that retries a round reports again, and only its report with the highest ``report_id``
is used. A score is the example-weighted mean loss over reports with a finite score and at least
one example.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    pmod,
    shiftright,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wordloom.functions.vectors import is_finite

ROUND_KEY = ("run_id", "iteration")
REPORT_KEY = (*ROUND_KEY, "worker_no")

# A run's loss curve is computed in buckets of 2**_BUCKET_BITS iterations.
_BUCKET_BITS = 16


def dedupe_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report per worker and round, with an ``n_retries`` column."""
    value_cols = [name for name in reports.columns if name not in REPORT_KEY]
    return reports.groupBy(*REPORT_KEY).agg(
        *(max_by(name, "report_id").alias(name) for name in value_cols),
        (count_distinct("report_id") - 1).alias("n_retries"),
    )


def _weighted_mean_score() -> Column:
    is_valid = is_finite(col("score")) & (col("n_examples") > 0)
    n_examples = when(is_valid, col("n_examples"))
    return (F.sum(col("score") * n_examples) / F.sum(n_examples)).alias("score")


def _is_diverged() -> Column:
    return ~is_finite(col("score"))


def compute_round_metrics(deduped_reports: DataFrame) -> DataFrame:
    """Aggregate metrics per training round, taking settings from the round's latest report."""
    shape = array_join(col("params_shape").cast("array<string>"), ",")
    return deduped_reports.groupBy(*ROUND_KEY).agg(
        max_by("epoch", "report_id").alias("epoch"),
        count("*").alias("n_workers"),
        F.sum("n_examples").alias("n_examples"),
        _weighted_mean_score(),
        count_if(_is_diverged()).alias("n_diverged"),
        max_by("learning_rate", "report_id").alias("learning_rate"),
        max_by(shape, "report_id").alias("params_shape"),
    )


def compute_round_status(deduped_reports: DataFrame) -> DataFrame:
    """Return each training round's loss, divergence flag and slowest worker."""
    arrival_order = struct("reported_at", -col("worker_no").cast("bigint"))
    return deduped_reports.groupBy(*ROUND_KEY).agg(
        count("*").alias("n_workers"),
        F.sum("n_examples").alias("n_examples"),
        _weighted_mean_score(),
        (count_if(_is_diverged()) > 0).alias("diverged"),
        max_by("worker_no", arrival_order).alias("slowest_worker"),
    )


def summarize_epochs(deduped_reports: DataFrame) -> DataFrame:
    """Summarize rounds, examples, retries, loss, first divergence and throughput by run/epoch."""
    elapsed = F.max("reported_at") - F.min("reported_at")
    seconds = elapsed.cast("decimal(20, 6)").cast("double")
    return deduped_reports.groupBy("run_id", "epoch").agg(
        count_distinct("iteration").alias("n_rounds"),
        F.sum("n_examples").alias("n_examples"),
        F.sum("n_retries").alias("n_retries"),
        _weighted_mean_score(),
        F.min(when(_is_diverged(), col("iteration"))).alias("diverged_at"),
        try_divide(F.sum("n_examples"), seconds).alias("examples_per_second"),
    )


def compute_loss_curve(deduped_reports: DataFrame, block_size: int = 10) -> DataFrame:
    """Compute the current, previous and best score and examples seen per run and iteration block.

    Reports may be skewed toward one run, so no window spans all of a run's blocks. Running
    aggregates are computed within buckets, then joined to the aggregates of preceding buckets.
    """
    first_iteration = col("iteration") - pmod("iteration", lit(block_size))
    blocks = (
        deduped_reports.groupBy("run_id", first_iteration.alias("first_iteration"))
        .agg(
            size(collect_set("iteration")).cast("bigint").alias("n_rounds"),
            _weighted_mean_score(),
            F.sum("n_examples").alias("n_examples"),
        )
        .withColumn("stretch", shiftright("first_iteration", _BUCKET_BITS))
    )
    scored_iteration = when(isnotnull("score"), col("first_iteration"))
    bucket_stats = blocks.groupBy("run_id", "stretch").agg(
        max_by("score", scored_iteration).alias("last"),
        F.min("score").alias("best"),
        F.sum("n_examples").alias("seen"),
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_buckets = (
        Window.partitionBy("run_id").orderBy("stretch").rowsBetween(*preceding_frame)
    )
    prior_stats = bucket_stats.withColumns(
        {
            "last": last("last", ignorenulls=True).over(prior_buckets),
            "best": F.min("best").over(prior_buckets),
            "seen": zeroifnull(F.sum("seen").over(prior_buckets)),
        }
    )

    running_window = Window.partitionBy("run_id", "stretch").orderBy("first_iteration")
    prior_blocks = running_window.rowsBetween(*preceding_frame)
    return blocks.join(prior_stats, ["run_id", "stretch"]).select(
        "run_id",
        "first_iteration",
        "n_rounds",
        "score",
        coalesce(last("score", ignorenulls=True).over(prior_blocks), "last").alias(
            "previous_score"
        ),
        least(F.min("score").over(running_window), "best").alias("best_score"),
        (F.sum("n_examples").over(running_window) + col("seen")).alias("examples_seen"),
    )
