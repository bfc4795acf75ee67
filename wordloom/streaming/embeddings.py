"""Maintain an embedding table from a stream of ``embedding_updates``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wordloom.operators.updates import with_null_update_metadata, latest_vector_agg
from wordloom.plans.parallelism import run_concurrently
from wordloom.sources.embedding_files import find_invalid_lines, parse_valid_lines
from wordloom.sources.versions import BatchTable, UpsertTable
from wordloom.streaming.job import StreamJob


def _merge_latest_per_key(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("token").agg(
        latest_vector_agg(), F.sum("n_updates").alias("n_updates")
    )
    return merged.select("token", "newest.*", "n_updates")


class EmbeddingStream(StreamJob):
    """Upserts the most recently issued valid update per token and quarantines invalid updates.

    If ``output_dir`` has no table yet, it is initialized from the ``(token, vector)`` rows in
    ``embeddings``.
    """

    source_table = "embedding_updates"

    def __init__(self, spark: SparkSession, output_dir: str, embeddings: DataFrame):
        super().__init__(spark, output_dir)
        self._table = UpsertTable(
            spark, f"{output_dir}/embeddings", _merge_latest_per_key
        )
        self.quarantine = BatchTable(spark, f"{output_dir}/quarantine")
        if not self._table.folder.versions():
            self._table.add(
                with_null_update_metadata(embeddings).withColumn("n_updates", lit(0)), 0
            )

    def track(self, rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates(["update_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = (
            parse_valid_lines(batch_df).drop("width").withColumn("n_updates", lit(1))
        )
        run_concurrently(
            self.spark,
            lambda: self._table.add(updates, batch_id + 1),
            lambda: self.quarantine.add(find_invalid_lines(batch_df), batch_id),
        )

    def result(self) -> DataFrame:
        return self._table.read().drop("issued_at")
