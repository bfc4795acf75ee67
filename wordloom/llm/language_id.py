"""Language identification with one Kneser-Ney character model per language.

Each text is assigned the language with the lowest cross-entropy. The prediction is rejected if that
cross-entropy is unusually high for the language, as calibrated on held-out texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    left,
    length,
    lit,
    pmod,
    right,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from wordloom.llm.batches import Batches, split_by_bytes
from wordloom.llm.kneser_ney import CharNgrams, NgramLevel, build_level
from wordloom.llm.rows import select_deduplicated_texts
from wordloom.plans.joins import can_broadcast
from wordloom.plans.lineage import Stage, scratch_tables

UNDETERMINED = "und"

_BYTES_PER_NGRAM = 32
# Calibration histograms bin cross-entropies in steps of 1/64 bit, up to 32 bits.
_BINS_PER_BIT = 64
_N_BINS = 32 * _BINS_PER_BIT

_PREDICTIONS_SCHEMA = (
    "doc_id bigint, lang_pred string, score double, cross_entropy double, typicality double,"
    " rejected boolean"
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Training configuration for the language models.

    Attributes:
        order: Maximum n-gram length in characters.
        max_grams: Maximum number of n-grams kept per language and width. All text is counted, then
            the rarest n-grams over the limit are pruned and their mass goes to the backoff.
        calibration_folds: Number of hash-based folds. One is held out to calibrate rejection
            against models trained on the rest. The final models are trained on all folds.
    """

    order: int = 4
    max_grams: int = 50_000
    calibration_folds: int = 10

    def __post_init__(self) -> None:
        if min(self.order, self.max_grams, self.calibration_folds - 1) < 1:
            raise ValueError(
                "order and max_grams must be positive, calibration_folds at least 2"
            )


class LanguageIdentifier(NamedTuple):
    """Per-language models and their histograms of calibration cross-entropies."""

    models: dict[str, list[NgramLevel]]
    calibration: dict[str, np.ndarray]

    def predict(self, docs: DataFrame, false_rejection_rate: float = 0.01) -> DataFrame:
        """Predict each document's language from its text alone.

        Returns ``(doc_id, lang_pred, score, cross_entropy, typicality, rejected)``. ``score`` is
        the probability of ``lang_pred`` among the trained languages. ``typicality`` is the fraction
        of that language's calibration texts with equal or higher cross-entropy. A text is
        ``rejected`` if its typicality is below ``false_rejection_rate``, so roughly that fraction
        of in-language texts is rejected.

        Null or empty texts and texts without letters are ``UNDETERMINED`` and rejected with score
        0, as are all texts if no language was trained. Texts are never truncated, and ties are
        broken by language name. Empty input yields empty output. Null and duplicate ids are
        handled by ``deduplicate_by_id``, and other columns are ignored.
        """
        labels = np.array([*self.models, UNDETERMINED], object)
        histograms = np.array([self.calibration[lang] for lang in self.models]).reshape(
            -1, _N_BINS
        )
        tail_counts = np.cumsum(histograms[:, ::-1], axis=1)[:, ::-1]
        broadcast_state = docs.sparkSession.sparkContext.broadcast(
            (list(self.models.values()), (tail_counts + 1) / (tail_counts[:, :1] + 1))
        )

        def predict_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            models, typicalities = broadcast_state.value
            for batch in split_by_bytes(batches, "text", 2 << 20):
                best = np.full(len(batch), len(models))
                score, entropy, typicality = np.zeros((3, len(batch)))
                if models:
                    ngrams = CharNgrams(batch["text"], len(models[0]))
                    valid = ngrams.has_letter
                    entropies = ngrams.cross_entropies(models)[valid]
                    best[valid], entropy[valid] = entropies.argmin(
                        axis=1
                    ), entropies.min(axis=1)
                    excess_bits = (entropies.T - entropy[valid]) * np.diff(
                        ngrams.offsets
                    )[valid]
                    score[valid] = 1 / np.exp2(-excess_bits).sum(axis=0)
                    typicality[valid] = typicalities[
                        best[valid], _to_bin_indexes(entropy[valid])
                    ]
                undetermined = best == len(models)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": pa.array(labels[best], pa.string()),
                        "score": score,
                        "cross_entropy": pa.array(entropy, mask=undetermined),
                        "typicality": typicality,
                        "rejected": undetermined | (typicality < false_rejection_rate),
                    }
                )

        return select_deduplicated_texts(docs).mapInArrow(
            predict_batches, _PREDICTIONS_SCHEMA
        )


def fit_language_identifier(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageIdentifier:
    """Train on the full text of every document with a ``lang`` label and at least one letter."""
    is_held_out = pmod(xxhash64("text"), lit(config.calibration_folds)) == 0
    labelled = select_deduplicated_texts(docs, "lang").filter(isnotnull("lang"))
    examples = labelled.select(
        col("lang").cast("string"), is_held_out.alias("set_aside"), "text"
    )
    with scratch_tables(docs.sparkSession, "language-grams") as stage:
        counts = stage(_count_ngrams(examples, config.order))
        models = _fit_models(counts, config, stage)
        fold_models = _fit_models(counts.filter(~col("set_aside")), config, stage)
    calibration = {lang: np.zeros(_N_BINS, np.int64) for lang in models}
    for lang, bin_index, n_texts in _calibration_bins(
        examples.filter("set_aside"), fold_models
    ).collect():
        calibration[lang][bin_index] = n_texts
    return LanguageIdentifier(models, calibration)


def _iter_label_groups(batches: Batches) -> Iterator[tuple[dict, pa.Array]]:
    """Yield ``(label, texts)`` chunks from each batch, grouped by ``lang`` and ``set_aside``."""
    for batch in batches:
        for label in (
            pa.table(batch).group_by(["lang", "set_aside"]).aggregate([]).to_pylist()
        ):
            mask = pc.and_(
                *(pc.equal(batch[name], value) for name, value in label.items())
            )
            for chunk in split_by_bytes([batch.filter(mask)], "text", 2 << 20):
                yield label, chunk["text"]


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count the highest-order n-grams, returning ``(lang, set_aside, gram, n)``."""

    def emit_partial_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for label, texts in _iter_label_groups(batches):
            counts = CharNgrams(texts, order).counts()
            labels = {
                name: pa.repeat(value, len(counts["n"]))
                for name, value in label.items()
            }
            yield pa.record_batch(labels | counts)

    partial_counts = examples.mapInArrow(
        emit_partial_counts, "lang string, set_aside boolean, gram string, n bigint"
    )
    return partial_counts.groupBy("lang", "set_aside", "gram").agg(
        F.sum("n").alias("n")
    )


def _fit_models(
    counts: DataFrame, config: LanguageModelConfig, stage: Stage
) -> dict[str, list[NgramLevel]]:
    """Fit one model per language and return them keyed and sorted by language name."""
    highest_order = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # Lower orders use continuation counts: the number of distinct preceding characters.
    suffixes = array(*(right("gram", lit(n)) for n in range(2, config.order + 1)))
    exploded = highest_order.select(
        "lang", explode(suffixes.cast("array<string>")).alias("gram")
    )
    lower_orders = (
        exploded.distinct()
        .groupBy("lang", substr("gram", lit(2)).alias("gram"))
        .count()
    )
    ngrams = stage(
        highest_order.union(lower_orders).withColumn("width", length("gram"))
    )

    level_stats = stage(_compute_level_stats(ngrams, config.max_grams))
    [n_kept] = level_stats.agg(zeroifnull(F.sum("n_kept"))).first()
    if not can_broadcast(counts.sparkSession, n_kept * _BYTES_PER_NGRAM):
        raise ValueError(
            "the language models are beyond the broadcast limit; lower max_grams"
        )
    # Window partitions are bounded: a context has at most one row per character.
    context_window = Window.partitionBy("lang", left("gram", col("width") - 1))
    with_totals = ngrams.withColumn("total", F.sum("n").over(context_window))
    retained = with_totals.join(broadcast(level_stats), ["lang", "width"]).filter(
        "n >= min_count"
    )
    discounted_prob = (col("n") - col("discount")) / col("total")
    table = retained.select(
        "lang", "width", "gram", discounted_prob.alias("share")
    ).toArrow()

    def extract_level(lang: str, width: int) -> NgramLevel:
        rows = table.filter((pc.field("lang") == lang) & (pc.field("width") == width))
        return build_level(width, rows["gram"].to_pylist(), rows["share"].to_numpy())

    languages = sorted(table["lang"].unique().to_pylist())
    widths = range(1, config.order + 1)
    return {
        lang: [extract_level(lang, width) for width in widths] for lang in languages
    }


def _compute_level_stats(ngrams: DataFrame, max_grams: int) -> DataFrame:
    """Compute ``discount``, pruning cutoff ``min_count`` and ``n_kept`` per language and width."""
    level_window = Window.partitionBy("lang", "width")

    def count_of_counts(n: int) -> Column:
        return (
            F.sum(when(col("n") == n, col("count")).otherwise(0)).over(level_window) + 1
        )

    # Round counts down to four significant bits, so each level has under 500 distinct counts.
    n_dropped_bits = greatest(length(F.bin("n")) - 4, lit(0))
    rounded = col("n") - col("n") % F.pow(2, n_dropped_bits).cast("long")
    histogram = (
        ngrams.groupBy("lang", "width", rounded.alias("n"))
        .count()
        .withColumns(
            {
                "discount": count_of_counts(1)
                / (count_of_counts(1) + 2 * count_of_counts(2)),
                "n_as_frequent": F.sum("count").over(level_window.orderBy(desc("n"))),
            }
        )
    )
    retained = histogram.filter(col("n_as_frequent") <= max_grams).groupBy(
        "lang", "width", "discount"
    )
    return retained.agg(F.min("n").alias("min_count"), F.sum("count").alias("n_kept"))


def _calibration_bins(
    examples: DataFrame, models: dict[str, list[NgramLevel]]
) -> DataFrame:
    """Bin texts by cross-entropy under their labelled language; return ``(lang, bin, count)``."""
    broadcast_models = examples.sparkSession.sparkContext.broadcast(models)

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for label, texts in _iter_label_groups(batches):
            if model := broadcast_models.value.get(label["lang"]):
                ngrams = CharNgrams(texts, len(model))
                bins = _to_bin_indexes(
                    ngrams.cross_entropies([model])[ngrams.has_letter, 0]
                )
                yield pa.record_batch(
                    {"lang": pa.repeat(label["lang"], len(bins)), "bin": bins}
                )

    return (
        examples.mapInArrow(score_batches, "lang string, bin bigint")
        .groupBy("lang", "bin")
        .count()
    )


def _to_bin_indexes(cross_entropies: np.ndarray) -> np.ndarray:
    return np.minimum(cross_entropies * _BINS_PER_BIT, _N_BINS - 1).astype(np.int64)
