"""Quality filtering in pure Spark SQL, with adaptive thresholds per language and source.

Long words are normal in German, as are symbols in a programming forum, so no fixed cutoff suits a
whole crawl. A quantile sketch is built for each signal, language and source, and a document is
rejected if it lies far outside its group's interquartile range (IQR). Unlike a percentile cutoff,
this rejects nothing in a clean group. The text is read once and never shuffled.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    max_by,
    nullifzero,
    octet_length,
    posexplode,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wordloom.functions.text import tokenize_document
from wordloom.llm import sketches
from wordloom.llm.rows import select_deduplicated_texts
from wordloom.llm.spans import covered_length, span
from wordloom.plans.joins import ROW_BYTES, LookupTable
from wordloom.plans.lineage import store

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


class Signal(NamedTuple):
    """A quality signal defined as a ratio of two counts.

    ``min_spread`` is a lower bound on the IQR, needed for signals that are zero in most documents.
    ``smoothing`` is added to the denominator, so that one duplicate line out of three scores lower
    than a hundred out of three hundred.
    """

    numerator: str
    denominator: str
    min_spread: float
    smoothing: int = 0
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.5, two_sided=True),
    "symbol_rate": Signal("n_symbols", "n_words", 0.025),
    "dup_line_share": Signal("n_dup_lines", "n_lines", 0.075, smoothing=5),
    "repeat_share": Signal("n_repeat_words", "n_words", 0.075, smoothing=30),
}


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the two base rules and the adaptive thresholds.

    Attributes:
        min_words: Minimum word count, applied regardless of group.
        max_repeat_percent: Maximum percentage of words in repeated 3-word windows, applied
            regardless of group.
        fence: Distance from a quartile to its threshold, as a multiple of the IQR.
        min_peers: Minimum number of documents needed to fit thresholds. A smaller (lang, source)
            group falls back to its language's thresholds, then to corpus-wide ones. If the corpus
            is also too small, only the base rules apply.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 4.0
    min_peers: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``compute_quality_metrics`` output with ``base_failed``, ``outliers`` and ``kept``.

    ``outliers`` lists the signals outside their thresholds; a value equal to a threshold passes.
    Null and empty texts have no words and fail the base rules. Texts are never truncated. A null
    language or source forms its own group. Empty input yields empty output. Null and duplicate ids
    are handled by ``deduplicate_by_id``, and other columns are ignored.
    """
    metrics = store(compute_quality_metrics(docs), "quality-counts")
    return apply_thresholds(
        metrics, fit_thresholds(sketch_signals(metrics), rules), rules
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the counts used by ``SIGNALS``."""
    tokenized = select_deduplicated_texts(docs, "lang", "source").withColumns(
        {
            "words": tokenize_document(col("text")),
            "lines": F.filter(split("text", "\n"), lambda line: line.rlike(r"\S")),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": covered_length(col("repeats")),
    }
    count_columns = [count.cast("long").alias(name) for name, count in counts.items()]
    return _with_repeats(tokenized).select("doc_id", "lang", "source", *count_columns)


def _with_repeats(docs: DataFrame) -> DataFrame:
    """Add ``repeats``, the spans of the windows in ``words`` that occur more than once.

    Each window is encoded as a long with its hash in the high bits and its position in the low
    bits, which sorts much faster than text. Only windows that share a hash are compared as text.
    """
    words = col("words")

    def encode_window(_: Column, position: Column) -> Column:
        window_hash = xxhash64(
            *(words[position + offset] for offset in range(REPEAT_WINDOW))
        )
        return shiftleft(window_hash, 32).bitwiseOR(position)

    def decode_window(key: Column) -> Column:
        position = key.bitwiseAND(0xFFFFFFFF).cast("int")
        text = concat_ws(
            " ", *(words[position + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(text.alias("text"), span(position, REPEAT_WINDOW).alias("span"))

    def find_adjacent_duplicates(array: str, key_fn) -> Column:
        return F.filter(
            array,
            lambda x, i: key_fn(x).isin(
                key_fn(get(array, i - 1)), key_fn(get(array, i + 1))
            ),
        )

    window_end_words = F.slice(words, REPEAT_WINDOW, size(words))
    candidates = find_adjacent_duplicates("keys", lambda key: shiftright(key, 32))
    return (
        docs.withColumn("keys", sort_array(transform(window_end_words, encode_window)))
        .withColumn("suspects", sort_array(transform(candidates, decode_window)))
        .withColumn(
            "repeats", find_adjacent_duplicates("suspects", lambda x: x["text"])["span"]
        )
    )


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``(lang, source, signal)``.

    Sketches from different corpora can be merged with ``union``.
    """
    values = metrics.select(
        "lang", "source", *(_signal_value(name).alias(name) for name in SIGNALS)
    )
    unpivoted = values.unpivot(["lang", "source"], list(SIGNALS), "signal", "value")
    return sketches.build_quantile_sketch(
        unpivoted, ["lang", "source", "signal"], "value"
    )


def fit_thresholds(
    signal_sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit a ``(low, high)`` column per signal for each ``(lang, source)`` in the sketches."""
    scopes = F.array(_group_key(), _group_key("lang"), _group_key("lang", "source"))
    exploded_scopes = posexplode(scopes).alias("detail", "scope")
    quartiles = sketches.estimate_quantiles(
        signal_sketches.select("*", exploded_scopes),
        ["scope", "signal"],
        lower=0.25,
        upper=0.75,
    )
    groups = (
        signal_sketches.select("lang", "source").distinct().select("*", exploded_scopes)
    )
    candidates = groups.join(quartiles.filter(col("n") >= rules.min_peers), "scope")

    def most_specific_bounds(name: str, signal: Signal) -> Column:
        margin = rules.fence * greatest(
            col("upper") - col("lower"), lit(signal.min_spread)
        )
        low = col("lower") - margin if signal.two_sided else lit(0.0)
        bounds = struct(low.alias("low"), (col("upper") + margin).alias("high"))
        return max_by(bounds, when(col("signal") == name, col("detail"))).alias(name)

    return candidates.groupBy("lang", "source").agg(
        *map(most_specific_bounds, SIGNALS, SIGNALS.values())
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Flag documents that fail the rules. Groups without thresholds use only the base rules."""
    join_key = _group_key("lang", "source").alias("group")
    lookup = store(thresholds.select(join_key, *SIGNALS), "quality-thresholds")
    row_bytes = ROW_BYTES + 32 * len(SIGNALS) + 2 * octet_length("group")
    [n_bytes] = lookup.agg(zeroifnull(F.sum(row_bytes))).first()
    joined = LookupTable(lookup, "group", n_bytes, True).attach(
        metrics.select("*", join_key), "left"
    )

    def name_if_outlier(name: str) -> Column:
        bounds = col(name)
        return when(~_signal_value(name).between(bounds["low"], bounds["high"]), name)

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    flagged = joined.select(
        *metrics.columns,
        ((n_words < rules.min_words) | is_repetitive).alias("base_failed"),
        array_compact(F.array(*map(name_if_outlier, SIGNALS))).alias("outliers"),
    )
    return flagged.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def _signal_value(name: str) -> Column:
    signal = SIGNALS[name]
    return try_divide(
        signal.numerator, nullifzero(signal.denominator) + signal.smoothing
    )


def _group_key(*columns: str) -> Column:
    """Build a null-safe composite key from ``columns``."""
    values = F.array(*(col(name).cast("string") for name in columns))
    return to_json(values.cast("array<string>"))
