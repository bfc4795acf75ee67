"""Base class for restartable streaming jobs with exactly-once semantics."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A streaming job that maintains tables under ``output_dir``.

    On restart, Spark replays the unfinished micro-batch with the same rows and batch ID. Jobs
    commit their output under that ID, so replays cause no data loss or duplicates. The Spark
    checkpoint is stored in the same directory because its batch IDs must match those in the tables.

    Jobs do not use watermarks, so late data is never dropped.
    """

    source_table: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def start(self, rows: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the streaming query, passing ``trigger`` to ``writeStream.trigger``."""
        writer = self.track(rows).writeStream.outputMode(self.output_mode)
        writer = writer.foreachBatch(self._apply_once)
        writer = writer.option("checkpointLocation", f"{self.output_dir}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, rows: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(rows, availableNow=True).awaitTermination()

    @abstractmethod
    def track(self, rows: DataFrame) -> DataFrame:
        """Apply the stateful transformation that emits new or changed records from the input."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch from ``track`` and write the results. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch first: state is updated only for partitions that are read, and
        # ``apply`` may skip them all or read them twice.
        batch_df.persist().write.format("noop").mode("append").save()
        try:
            self.apply(batch_df, batch_id)
        finally:
            batch_df.unpersist()
