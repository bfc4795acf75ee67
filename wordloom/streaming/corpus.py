"""Streaming jobs that consume ``token_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit, pmod, try_divide, zeroifnull

from wordloom.model.feed import VectorFeed
from wordloom.model.parameters import Model
from wordloom.model.persistence import restore, save_model
from wordloom.model.scoring import (
    example_metric_columns,
    evaluate_models,
    score_windows,
)
from wordloom.model.training import train_model
from wordloom.operators.lexicon import Lexicon
from wordloom.operators.windows import embed_blocks, window_parts
from wordloom.settings import LOCAL_STEPS, Schedule, WindowShape
from wordloom.sources.metrics_files import write_training_log
from wordloom.sources.model_store import ModelStore
from wordloom.sources.tables import create_small_table
from wordloom.sources.versions import BatchTable, UpsertTable
from wordloom.streaming.arrivals import (
    epoch_hour_to_date,
    emit_completed_runs,
    explode_segments,
)
from wordloom.streaming.job import StreamJob


def _create_totals_table(spark: SparkSession, path: str, *keys: str) -> UpsertTable:
    """Create an upsert table that keeps running totals of all non-key columns."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(*sums)

    return UpsertTable(spark, path, sum_by_key)


class WindowStream(StreamJob):
    """Appends each complete window to a table as soon as all its lines have arrived."""

    source_table = "token_lines"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        lexicon: Lexicon,
        shape: WindowShape = WindowShape(),
        with_vectors: bool = False,
    ):
        super().__init__(spark, output_dir)
        self._shape = shape
        self._parts = window_parts(lexicon, shape, with_vectors).for_batches()
        self._table = BatchTable(spark, f"{output_dir}/windows")

    def track(self, rows: DataFrame) -> DataFrame:
        return emit_completed_runs(rows, self._shape.size)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        blocks = explode_segments(batch_df).drop("hour_no")
        self._table.add(embed_blocks(blocks, self._parts, self._shape), batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class CoverageStream(StreamJob):
    """Counts total, known and empty tokens per event-time hour."""

    source_table = "token_lines"

    def __init__(self, spark: SparkSession, output_dir: str, lexicon: Lexicon):
        super().__init__(spark, output_dir)
        self._keys = lexicon.lookup(known=lit(1)).for_batches()
        self._table = _create_totals_table(
            spark, f"{output_dir}/hours", "written_on", "written_hour"
        )

    def track(self, rows: DataFrame) -> DataFrame:
        return emit_completed_runs(rows, span=1)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = self._keys.attach(explode_segments(batch_df), "left")
        counts = lines.select(
            epoch_hour_to_date(col("hour_no")).alias("written_on"),
            pmod("hour_no", lit(24)).cast("int").alias("written_hour"),
            lit(1).alias("n_tokens"),
            zeroifnull("known").alias("n_known"),
            (col("token") == "").cast("int").alias("n_empty"),
        )
        self._table.add(counts, batch_id)

    def result(self) -> DataFrame:
        return self._table.read().withColumn(
            "known_share", col("n_known") / col("n_tokens")
        )


class LossStream(StreamJob):
    """Scores each completed example and aggregates metrics by the date of its latest line."""

    source_table = "token_lines"

    def __init__(
        self, spark: SparkSession, output_dir: str, model: Model, feed: VectorFeed
    ):
        super().__init__(spark, output_dir)
        self._model, self._feed = model, feed
        self._table = _create_totals_table(spark, f"{output_dir}/days", "written_on")

    def track(self, rows: DataFrame) -> DataFrame:
        return emit_completed_runs(rows, self._model.shape.size + 1)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._feed = self._feed.primed(explode_segments(batch_df))
        examples = _build_new_examples(batch_df, self._model, self._feed).select(
            epoch_hour_to_date(array_max("hour_no")).alias("written_on"),
            "labels",
            *self._feed.columns,
        )
        scored = score_windows(examples, self._feed, slots=self._model)
        metrics = scored.select(
            "written_on", lit(1).alias("n_examples"), *example_metric_columns()
        )
        self._table.add(metrics, batch_id)

    def result(self) -> DataFrame:
        return self._table.read().select(
            "written_on",
            "n_examples",
            "n_labels",
            try_divide("loss_sum", "n_labels").alias("loss"),
            try_divide("n_hits", "n_labels").alias("accuracy"),
        )


class TrainingStream(StreamJob):
    """Incrementally trains a model on newly completed examples, using each exactly once.

    The model is saved with the batch ID after every micro-batch, so a restart resumes from the
    latest save. ``initial_model`` is the starting point only if ``output_dir`` has no saved model.
    """

    source_table = "token_lines"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        initial_model: Model,
        feed: VectorFeed,
        schedule: Schedule = LOCAL_STEPS,
    ):
        super().__init__(spark, output_dir)
        self._first_model = initial_model
        self._feed = feed
        self._schedule = schedule
        self.store = ModelStore(spark, f"{output_dir}/model", keep=3)
        self._log = BatchTable(spark, f"{output_dir}/batches")

    def track(self, rows: DataFrame) -> DataFrame:
        return emit_completed_runs(rows, self._first_model.shape.size + 1)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        model = self._first_model
        if self.store.has_model():
            checkpoint = self.store.load()
            if checkpoint.details["batch_id"] >= batch_id:
                return
            model = restore(checkpoint)

        self._feed = self._feed.primed(explode_segments(batch_df))
        examples = (
            _build_new_examples(batch_df, model, self._feed).drop("hour_no").persist()
        )
        try:
            trained_model, history = train_model(
                model, examples, self._feed, self._schedule, batch_id
            )
            metrics_before, metrics_after = evaluate_models(
                examples, self._feed, model, trained_model
            )
        finally:
            examples.unpersist()
        summary = {
            "batch_id": batch_id,
            "n_examples": metrics_after.n_examples,
            "n_labels": metrics_after.n_labels,
            "n_rounds": len(history),
            "adam_step": trained_model.step,
            "loss_before": metrics_before.loss,
            "loss_after": metrics_after.loss,
        }
        schema = (
            "batch_id bigint, n_examples bigint, n_labels bigint, n_rounds bigint,"
            " adam_step bigint, loss_before double, loss_after double"
        )
        # Training is deterministic, so these logs remain valid if the job stops before saving the
        # model and the batch is replayed.
        write_training_log(
            self.spark, history, f"{self.output_dir}/metrics/batch={batch_id}"
        )
        self._log.add(create_small_table(self.spark, [summary], schema), batch_id)
        save_model(self.store, trained_model, history, batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return one row per batch. ``loss_before`` is the loss on previously unseen text."""
        return self._log.read()


def _build_new_examples(
    batch_df: DataFrame, model: Model, feed: VectorFeed
) -> DataFrame:
    labels = model.class_table(batch_df.sparkSession)
    return feed.examples_of_blocks(explode_segments(batch_df), labels, model.shape)
