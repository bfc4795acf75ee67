"""Detect benchmark contamination with a prefix-filtered set similarity join in pure Spark SQL.

Each benchmark window is a set of word shingles with their offsets. A document passage that contains
enough of them must contain one of the window's rarest shingles, its prefix (Chaudhuri et al.,
2006). Only prefixes are joined, and candidates that pass the length and position filters are
verified word by word. The corpus is scanned twice, to rank the shingles and to probe the join, and
is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    decode,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from wordloom.llm.rows import as_text, select_deduplicated_texts
from wordloom.llm.spans import covered_length, span
from wordloom.plans.joins import ROW_BYTES, broadcast_limit
from wordloom.plans.lineage import Stage, scratch_tables, store

# Bytes allowed in a lowercased word: digits, a-z and any non-ASCII byte.
_WORD_BYTES = [*(digits + ascii_lowercase).encode(), *range(0x80, 0x100)]
# Java regexes use a lookup table for single characters, but test ranges sequentially.
_WORD_PATTERN = "[" + "".join(rf"\x{byte:02X}" for byte in _WORD_BYTES) + "]+"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching benchmark passages and flagging contaminated documents.

    Attributes:
        window_words: Number of consecutive words per window. A shorter item forms one window.
        shingle_words: Number of consecutive words per shingle.
        containment: Fraction of a window's shingles that must match at their offsets for a hit.
            A value of 1 requires an exact word-for-word match.
        hit_percent: Minimum percentage of words covered by hits for a document to be contaminated.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    hit_percent: int = 5

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shingle_words <= self.window_words
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "need 1 <= shingle_words <= window_words and 0 < containment <= 1"
            )

    def n_shingles(self, window: Column) -> Column:
        return greatest(size(window) - self.shingle_words + 1, lit(1))

    def n_required(self, window: Column) -> Column:
        return ceil(
            self.n_shingles(window) * lit(self.containment).cast("decimal(10,9)")
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, hits, item_ids, contaminated)`` for every document.

    ``hits`` are the word spans that match a window of ``benchmark(item_id, text)``, ``n_hit`` is
    the number of words they cover, and ``item_ids`` are the sorted ids of the matched items.

    Null and empty texts have no words and are never flagged, and an empty benchmark flags nothing.
    Texts are never truncated. Benchmark rows that share an id count as one item; a row with a null
    id still produces hits but is not listed. Ties in shingle frequency do not affect the result.
    Null and duplicate document ids follow ``deduplicate_by_id``, and other columns are ignored.
    """
    with scratch_tables(docs.sparkSession, "benchmark-windows") as stage:
        windows = stage(_benchmark_windows(benchmark, config))
        widths_df = windows.select(
            least(size("window"), lit(config.shingle_words))
        ).distinct()
        widths = sorted(width for [width] in widths_df.collect()) or [
            config.shingle_words
        ]
        shingles = _document_shingles(select_deduplicated_texts(docs), widths)
        prefixes = stage(_prefix_shingles(windows, shingles, config, stage))
        blocks = _broadcast_blocks(prefixes, size("window") + size("item_ids"))
        block_hits = [
            store(_find_hits(shingles, block, config), "benchmark-hits")
            for block in blocks
        ]

    agg_exprs = [
        sort_array(array_distinct(flatten(collect_list(name)))).alias(name)
        for name in ("hits", "item_ids")
    ]
    doc_hits = (
        reduce(DataFrame.union, block_hits).groupBy("doc_id", "n_words").agg(*agg_exprs)
    )
    doc_stats = doc_hits.select(
        "doc_id",
        col("n_words").cast("long"),
        covered_length(col("hits")).alias("n_hit"),
        "hits",
        "item_ids",
    )
    meets_threshold = 100 * col("n_hit") >= config.hit_percent * col("n_words")
    return doc_stats.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def _words(text: Column) -> Column:
    """Split ``text`` into words, normalized for ASCII case-insensitive comparison.

    With UTF-8 decoded as Latin-1, ``lower`` folds A-Z and shifts some lead bytes, but causes no
    collisions between other characters. This is several times faster than ``translate``.
    """
    latin1_text = decode(text.cast("binary"), "ISO-8859-1")
    return regexp_extract_all(lower(latin1_text), lit(_WORD_PATTERN), 0)


def _shingle_hash(words_col: str, position_col: str, width: int) -> Column:
    """Hash up to ``width`` words, starting at the index in ``position_col``."""
    return xxhash64(*(get(words_col, col(position_col) + i) for i in range(width)))


def _benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return ``(window, item_ids, window_id)`` for each distinct window."""
    items = benchmark.select("item_id", _words(as_text("text")).alias("words"))
    last_start = greatest(size("words") - config.window_words + 1, lit(1))
    starts = items.filter(size("words") > 0).withColumn(
        "start", explode(sequence(lit(1), last_start))
    )
    by_window = starts.groupBy(
        F.slice("words", "start", config.window_words).alias("window")
    )
    windows = by_window.agg(collect_set("item_id").alias("item_ids"))
    return windows.withColumn("window_id", monotonically_increasing_id())


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return ``(doc_id, words, position, shingle)``; a text without words has a null position.

    Whole-stage codegen fuses everything up to the join into one loop, so ``words`` is not copied.
    """
    positions = docs.select("doc_id", _words(col("text")).alias("words")).select(
        "doc_id", "words", posexplode_outer("words").alias("position", "word")
    )
    hashes = [_shingle_hash("words", "position", width) for width in widths]
    shingle = hashes[0] if len(hashes) == 1 else explode(array(*hashes))
    return positions.select("doc_id", "words", "position", shingle.alias("shingle"))


def _prefix_shingles(
    windows: DataFrame, shingles: DataFrame, config: OverlapConfig, stage: Stage
) -> DataFrame:
    """Return ``(shingle, offset, window, item_ids)`` for prefix shingles found in the corpus."""
    window = col("window")
    offsets = windows.withColumn(
        "offset", explode(sequence(lit(0), config.n_shingles(window) - 1))
    )
    window_shingles = offsets.select(
        "window_id",
        "offset",
        _shingle_hash("window", "offset", config.shingle_words).alias("shingle"),
        (config.n_shingles(window) - config.n_required(window) + 1).alias(
            "prefix_length"
        ),
    )
    blocks = _broadcast_blocks(
        window_shingles.select("shingle").distinct(), n_values=lit(0)
    )
    counts = [
        stage(shingles.join(block, "shingle").groupBy("shingle").count())
        for block in blocks
    ]
    frequencies = reduce(DataFrame.union, counts)

    by_frequency = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    ranked = window_shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", row_number().over(by_frequency)
    )
    prefixes = ranked.filter((col("rank") <= col("prefix_length")) & isnotnull("count"))
    return prefixes.join(windows, "window_id").select(
        "shingle", "offset", "window", "item_ids"
    )


def _find_hits(
    shingles: DataFrame, prefixes: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Match one block of prefixes and return ``(doc_id, n_words, hits, item_ids)`` per document."""
    start = col("position") - col("offset")
    length = size("window")
    n_words = size("words")
    in_bounds = (length <= n_words) & start.between(0, n_words - length)
    prefixes = prefixes.withColumnRenamed("shingle", "prefix")
    joined = shingles.join(
        prefixes, (col("shingle") == col("prefix")) & in_bounds, "left"
    )
    candidates = joined.filter(
        isnotnull("prefix") | (zeroifnull("position") == 0)
    ).select(
        "doc_id",
        n_words.alias("n_words"),
        span(start, length).alias("hit"),
        F.slice("words", start + 1, length).alias("stretch"),
        "window",
        "item_ids",
    )
    is_match = _meets_containment_threshold(col("window"), col("stretch"), config)
    return candidates.groupBy("doc_id", "n_words").agg(
        collect_set(when(is_match, col("hit"))).alias("hits"),
        flatten(collect_set(when(is_match, col("item_ids")))).alias("item_ids"),
    )


def _meets_containment_threshold(
    window: Column, passage: Column, config: OverlapConfig
) -> Column:
    """Check whether enough shingles of ``window`` appear at the same offsets in ``passage``."""
    if config.containment == 1:
        return window == passage
    width = config.shingle_words
    matching_starts = F.filter(
        sequence(lit(1), config.n_shingles(window)),
        lambda start: F.slice(window, start, width) == F.slice(passage, start, width),
    )
    return size(matching_starts) >= config.n_required(window)


def _broadcast_blocks(df: DataFrame, n_values: Column) -> Iterator[DataFrame]:
    """Split ``df`` into blocks that each fit within the broadcast limit.

    ``n_values`` is the number of array elements per row, used to estimate row size. Each block
    costs one corpus scan, whose result is materialized before the next block is broadcast.
    """
    row_bytes = ROW_BYTES + 16 * n_values + octet_length(to_json(struct(df.columns)))
    [n_bytes] = df.agg(zeroifnull(F.sum(row_bytes))).first()
    n_blocks = max(math.ceil(n_bytes / broadcast_limit(df.sparkSession)), 1)
    block_id = pmod(xxhash64(*df.columns), lit(n_blocks))
    return (broadcast(df.filter(block_id == block)) for block in range(n_blocks))
