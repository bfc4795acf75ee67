"""Track the status of running training jobs from a stream of ``worker_reports``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from wordloom.operators.reports import REPORT_KEY, ROUND_KEY, compute_round_status
from wordloom.sources.versions import UpsertTable
from wordloom.streaming.job import StreamJob


def _get_latest_per_key(rows: DataFrame, keys: tuple[str, ...], by: str) -> DataFrame:
    """Return the row with the highest ``by`` value for each key."""
    value_columns = rows.drop(*keys).columns
    return rows.groupBy(*keys).agg(
        *(max_by(name, by).alias(name) for name in value_columns)
    )


_dedupe_reports = partial(_get_latest_per_key, keys=REPORT_KEY, by="report_id")


class MetricsStream(StreamJob):
    """Upserts ``compute_round_status`` results for the training rounds reported in each batch.

    State holds one small row per worker and round. Retries are deduplicated before the shuffle.
    """

    source_table = "worker_reports"
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._reports = UpsertTable(spark, f"{output_dir}/reports", _dedupe_reports)
        get_latest_status = partial(_get_latest_per_key, keys=ROUND_KEY, by="batch_id")
        self._rounds = UpsertTable(spark, f"{output_dir}/rounds", get_latest_status)

    def track(self, rows: DataFrame) -> DataFrame:
        value_columns = ["report_id", "n_examples", "score", "reported_at"]
        return _dedupe_reports(rows.select(*REPORT_KEY, *value_columns))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._reports.add(batch_df, batch_id)
        min_run_id, min_iteration = batch_df.agg(*map(F.min, ROUND_KEY)).first()

        def filter_to_updated_rounds(reports: DataFrame) -> DataFrame:
            # These predicates are pushed down to the Parquet scan to skip reports from older runs.
            is_recent = (col("run_id") >= min_run_id) & (
                col("iteration") >= min_iteration
            )
            return reports.filter(is_recent).join(
                batch_df, list(ROUND_KEY), "left_semi"
            )

        updates = compute_round_status(self._reports.read(filter_to_updated_rounds))
        self._rounds.add(
            updates.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )

    def result(self) -> DataFrame:
        return self._rounds.read().drop("batch_id")
