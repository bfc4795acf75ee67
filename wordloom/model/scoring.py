"""Compute model loss and accuracy. A label is *scored* if it is one of the model's classes."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    inline,
    lit,
    max_by,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from wordloom.model.arrays import ScratchBuffers
from wordloom.model.feed import VectorFeed, VectorReader
from wordloom.model.greedy import split_batches
from wordloom.model.network import NO_LABEL, LSTMNetwork
from wordloom.model.parameters import Model

_SLOT_SCORES_TYPE = (
    "array<struct<slot: int, label: int, prediction: int, rank: int, loss: double>>"
)

# Examples per forward pass, chosen so that their gate activations fit in the CPU cache.
_EXAMPLES_PER_CHUNK = 64
# Logits are scanned many times, so they should also fit in the CPU cache.
_LABELS_PER_CHUNK = 192
# Sums of exponentials cannot overflow with exponents up to this value.
_MAX_EXPONENT = 600


def iter_hidden_states(
    network: LSTMNetwork, vectors: np.ndarray, rows: np.ndarray, encodings: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Run examples from zero state, yielding each chunk's slice and hidden states.

    The states have shape slots x examples x hidden and are overwritten by the next chunk.
    """
    for start in range(0, rows.shape[1], _EXAMPLES_PER_CHUNK):
        chunk = slice(start, start + _EXAMPLES_PER_CHUNK)
        yield chunk, network.run(
            vectors.take(rows[:, chunk], axis=0) + encodings[:, None]
        )


def _score_logits(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the prediction, the rank of the true label and the loss for each row."""
    rows = np.arange(len(logits))
    predictions = logits.argmax(axis=1)
    label_logits = logits[rows, labels]
    max_logits = logits[rows, predictions]
    logits -= label_logits[:, None]
    outranks_label, is_tied = logits > 0, logits == 0
    if np.count_nonzero(is_tied) > len(rows):
        outranks_label |= is_tied & (np.arange(logits.shape[1]) < labels[:, None])
    ranks = np.einsum(
        "ij->i",
        outranks_label.view(np.uint8),
        dtype=np.min_scalar_type(logits.shape[1]),
    )
    shift = np.maximum(max_logits - label_logits - _MAX_EXPONENT, 0)
    if shift.any():
        logits -= shift[:, None]
    return (
        predictions,
        ranks,
        np.log(np.einsum("ij->i", np.exp(logits, out=logits))) + shift,
    )


def _score_batch(
    network: LSTMNetwork, reader: VectorReader, batch: pa.RecordBatch
) -> pa.ListArray:
    """Score in sub-batches to limit memory, since rare-token vectors are copied per occurrence."""
    sub_batches = split_batches([batch], network.layout)
    return pa.concat_arrays(
        [_score_sub_batch(network, reader, sub_batch) for sub_batch in sub_batches]
    )


def _score_sub_batch(
    network: LSTMNetwork, reader: VectorReader, batch: pa.RecordBatch
) -> pa.ListArray:
    vectors, rows, labels = reader.read_examples(batch)
    is_scored = labels != NO_LABEL
    predictions, ranks = np.zeros((2, *labels.shape), np.int32)
    losses = np.zeros(labels.shape)
    for chunk, states in iter_hidden_states(network, vectors, rows, reader.encodings):
        scored_indices = np.array(np.nonzero(is_scored[:, chunk]))
        for start in range(0, scored_indices.shape[1], _LABELS_PER_CHUNK):
            slots, examples = scored_indices[:, start : start + _LABELS_PER_CHUNK]
            out = network.scratch("logits", len(slots), network.layout.n_classes)
            logits = network.logits(states[slots, examples], out)
            index = slots, chunk.start + examples
            predictions[index], ranks[index], losses[index] = _score_logits(
                logits, labels[index]
            )

    examples, slots = np.nonzero(is_scored.T)
    fields = {"label": labels, "prediction": predictions, "rank": ranks, "loss": losses}
    values = [
        slots.astype(np.int32),
        *(field[slots, examples] for field in fields.values()),
    ]
    offsets = np.concatenate([[0], is_scored.sum(axis=0).cumsum()])
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(values, ["slot", *fields])
    )


def score_windows(examples: DataFrame, feed: VectorFeed, **models: Model) -> DataFrame:
    """Score examples in a single pass, replacing their inputs and labels with one column per model.

    Each column is an array of scored slots, with ``slot``, ``label``, ``prediction``, the label's
    ``rank`` among the classes (0-based, lower class first on ties) and ``loss``.
    All models must have the same classes and window shape.
    """
    spark = examples.sparkSession
    broadcast_models = [
        (model.layout, model.share_weights(spark), feed.reader(model.shape))
        for model in models.values()
    ]
    passthrough_df = examples.drop("labels", *feed.columns)
    passthrough_cols = passthrough_df.columns
    output_cols = [*passthrough_df.columns, *models]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scratch = ScratchBuffers()
        scorers = [
            partial(_score_batch, LSTMNetwork(layout, weights.value, scratch), reader)
            for layout, weights, reader in broadcast_models
        ]
        for batch in batches:
            scores = [scorer(batch) for scorer in scorers]
            yield pa.record_batch(
                [*(batch[name] for name in passthrough_cols), *scores],
                names=output_cols,
            )

    schema = passthrough_df.withColumns(
        {name: lit(None).cast(_SLOT_SCORES_TYPE) for name in models}
    ).schema
    return examples.mapInArrow(score_partition, schema)


def _count_top_k_hits(slots: str, k: int) -> Column:
    return size(F.filter(col(slots)["rank"], lambda rank: rank < k))


def _loss_sum(slots: str) -> Column:
    return aggregate(col(slots)["loss"], lit(0.0), lambda acc, loss: acc + loss)


def example_metric_columns(slots: str = "slots") -> list[Column]:
    """Return the ``n_labels``, ``n_hits`` and ``loss_sum`` columns for each scored example."""
    return [
        size(slots).alias("n_labels"),
        _count_top_k_hits(slots, 1).alias("n_hits"),
        _loss_sum(slots).alias("loss_sum"),
    ]


def quality(slots: str = "slots") -> Column:
    """Aggregate scored examples to a struct of counts and means; means are null without labels."""
    n_labels = F.sum(size(slots))
    loss = try_divide(F.sum(_loss_sum(slots)), n_labels)
    return struct(
        count("*").alias("n_examples"),
        zeroifnull(n_labels).alias("n_labels"),
        loss.alias("loss"),
        exp(loss).alias("perplexity"),
        try_divide(F.sum(_count_top_k_hits(slots, 1)), n_labels).alias("accuracy"),
        try_divide(F.sum(_count_top_k_hits(slots, 5)), n_labels).alias("top5_accuracy"),
    )


def evaluate_models(examples: DataFrame, feed: VectorFeed, *models: Model) -> list[Row]:
    """Return the ``quality`` metrics of each model over all examples."""
    models_by_name = {f"model_{index}": model for index, model in enumerate(models)}
    scored_df = score_windows(
        examples.select("labels", *feed.columns), feed, **models_by_name
    )
    return list(scored_df.agg(*map(quality, models_by_name)).first())


def compute_loss_by_slot(scored_df: DataFrame, n_slots: int) -> DataFrame:
    """Return the label count, hit count, loss and accuracy per slot, i.e. by context length."""
    all_slots = scored_df.sparkSession.range(n_slots).select(
        col("id").cast("int").alias("slot")
    )
    slots = scored_df.select(inline("slots")).unionByName(
        all_slots, allowMissingColumns=True
    )
    n_labels = count("label")
    n_hits = count_if(col("rank") == 0)
    return slots.groupBy("slot").agg(
        n_labels.alias("n_labels"),
        n_hits.alias("n_hits"),
        avg("loss").alias("loss"),
        try_divide(n_hits, n_labels).alias("accuracy"),
    )


def compute_word_accuracy(scored_df: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each class's label, prediction and hit counts, loss and top misclassification."""
    confusion_matrix = (
        scored_df.select(inline("slots"))
        .groupBy("label", "prediction")
        .agg(count("*").alias("n"), F.sum("loss").alias("loss"))
    )
    n, word = col("n"), col("word")
    is_label = word == col("label")
    is_prediction = word == col("prediction")
    error_sort_key = when(is_label & ~is_prediction, struct(n, -col("prediction")))
    word_metrics = (
        confusion_matrix.withColumn(
            "word", explode(array_distinct(array("label", "prediction")))
        )
        .groupBy("word")
        .agg(
            F.sum(when(is_label, n)).alias("n_labels"),
            F.sum(when(is_prediction, n)).alias("n_predicted"),
            F.sum(when(is_label & is_prediction, n)).alias("n_hits"),
            (F.sum(when(is_label, col("loss"))) / F.sum(when(is_label, n))).alias(
                "loss"
            ),
            max_by("prediction", error_sort_key).alias("rival"),
            F.max(error_sort_key["n"]).alias("n_mistaken"),
        )
    )
    token_lookup = classes.select(
        col("label").alias("rival"), col("token").alias("mistaken_for")
    )
    count_cols = ["n_labels", "n_predicted", "n_hits"]
    return (
        classes.select("token", col("label").alias("word"))
        .join(word_metrics, "word", "left")
        .join(token_lookup, "rival", "left")
        .select("token", *count_cols, "loss", "mistaken_for", "n_mistaken")
        .fillna(0, [*count_cols, "n_mistaken"])
    )


def compare_by_sequence(scored_df: DataFrame) -> DataFrame:
    """Compare the losses and predictions in columns ``previous`` and ``current`` per sequence."""
    slots = scored_df.select("seq_id", inline(arrays_zip("previous", "current")))
    was_hit = col("previous.rank") == 0
    is_hit = col("current.rank") == 0
    return slots.groupBy("seq_id").agg(
        count("*").alias("n_labels"),
        avg("previous.loss").alias("previous_loss"),
        avg("current.loss").alias("current_loss"),
        count_if(is_hit & ~was_hit).alias("n_gained"),
        count_if(was_hit & ~is_hit).alias("n_lost"),
        count_if(col("previous.prediction") != col("current.prediction")).alias(
            "n_disagree"
        ),
    )
