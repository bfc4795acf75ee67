"""Aggregations over stored model replicas, with one row per round, worker and tensor cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, sqrt, when

from wordloom.functions.vectors import is_finite

_ROUND_KEY = ("run_id", "iteration")
_CELL_KEY = (*_ROUND_KEY, "tensor", "row_no", "col_no")


def _dedupe_cells(replicas: DataFrame) -> DataFrame:
    deduped = replicas.dropDuplicates([*_CELL_KEY, "worker_no"])
    return deduped.withColumn("weight", col("weight").cast("double"))


def average_parameters(replicas: DataFrame) -> DataFrame:
    """Average each cell's weight and Adam moments across the workers that reported it.

    ``weighted_weight`` weights each worker by its example count. NaNs propagate to the averages.
    """
    n_examples = when(col("n_examples") > 0, col("n_examples"))
    return (
        _dedupe_cells(replicas)
        .groupBy(*_CELL_KEY)
        .agg(
            count("*").alias("n_workers"),
            *(avg(name).alias(name) for name in ("weight", "adam_m", "adam_v")),
            (F.sum(col("weight") * n_examples) / F.sum(n_examples)).alias(
                "weighted_weight"
            ),
        )
    )


def compute_replica_drift(replicas: DataFrame) -> DataFrame:
    """Compute missing and non-finite cell counts and drift from the mean, per worker and round."""
    cells = _dedupe_cells(replicas.select(*_CELL_KEY, "worker_no", "weight"))
    finite_weight = when(is_finite(col("weight")), col("weight"))
    cell_means = cells.groupBy(*_CELL_KEY).agg(avg(finite_weight).alias("centre"))
    drift = F.abs(finite_weight - col("centre"))
    worker_stats = (
        cells.join(cell_means, list(_CELL_KEY))
        .groupBy(*_ROUND_KEY, "worker_no")
        .agg(
            count("*").alias("n_cells"),
            count_if(drift.isNull()).alias("n_broken"),
            sqrt(avg(drift * drift)).alias("rms_drift"),
            F.max(drift).alias("max_drift"),
        )
    )
    n_missing = (col("count") - col("n_cells")).alias("n_missing")
    return worker_stats.join(
        cell_means.groupBy(*_ROUND_KEY).count(), list(_ROUND_KEY)
    ).select(
        *_ROUND_KEY,
        "worker_no",
        "n_cells",
        n_missing,
        "n_broken",
        "rms_drift",
        "max_drift",
    )
