"""Passage-level deduplication using a sparse suffix array.

Each window of ``min_words`` words selects its minimiser (Roberts et al., 2004): the seed of
``seed_words`` words with the smallest hash. The selection depends only on the window's content, so
identical windows select the same offset, and only the suffixes at those anchors need sorting
(about one word in 22 by default). Adjacent sorted suffixes give the match length to the right, and
their preceding words give the match length to the left.

Suffixes are materialised only for repeated seeds, and identical contexts are deduplicated before
sorting.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    udf,
    when,
    xxhash64,
)

from wordloom.functions.text import tokenize_document
from wordloom.llm.batches import (
    Batches,
    split_by_bytes,
    ngram_hashes,
    lengths_to_offsets,
    release_memory,
    run_starts,
    small_batches,
)
from wordloom.llm.groups import skew_join_groups
from wordloom.llm.rows import select_deduplicated_texts
from wordloom.plans.lineage import scratch_tables, store

# An anchor at word ``position`` is selected by the windows starting at ``first`` through ``last``.
# Its context consists of all the words in those windows.
_ANCHORS_SCHEMA = (
    "seed bigint, context bigint, doc_id bigint, position int, first int, last int"
)
_RANGES_SCHEMA = "doc_id bigint, start int, end int, digest binary"
_REMOVAL_SCHEMA = "text string, n_removed_words bigint, removed array<struct<start: bigint, end: bigint>>"
_WORD_PATTERN = re.compile(r"\S+", re.ASCII)


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for passage deduplication. Only ``min_words`` affects the result.

    Attributes:
        min_words: Minimum length, in words, of a passage to remove.
        seed_words: Seed length in words. Longer seeds give more anchors but fewer chance matches.
        max_run: Seeds with more occurrences are salted to spread their suffixes across all tasks.
    """

    min_words: int = 50
    seed_words: int = 8
    max_run: int = 256

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("need 1 <= seed_words <= min_words")

    @property
    def seeds_per_window(self) -> int:
        return self.min_words - self.seed_words + 1


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Deduplicate passages and return ``(doc_id, text, n_removed_words, removed)`` per document.

    A word is removed if and only if it is part of ``min_words`` consecutive words that also occur
    in a document with a smaller id or earlier in the same document. Words are split on ASCII
    whitespace and compared without normalisation. ``removed`` holds the character ranges removed
    from the original text, including trailing whitespace.

    Null, empty and short texts are returned unchanged, and long texts are searched in full. Among
    identical documents, the one with the smallest id keeps its text. Empty input produces empty
    output. Null and duplicate ids are handled as in ``deduplicate_by_id``. Other columns are
    ignored.
    """
    texts = select_deduplicated_texts(
        docs.select("doc_id", "text", isnull("text").alias("absent")), "absent"
    )
    candidate_anchors = _find_repeated_seed_anchors(texts, config)
    anchors_by_context = candidate_anchors.groupBy("seed", "context", "size").agg(
        F.min(struct("doc_id", "position", "first", "last")).alias("earliest"),
        count("*").alias("copies"),
    )
    earliest_anchors = store(
        anchors_by_context.select("seed", "size", "copies", "earliest.*"),
        "suffix-anchors",
    )
    duplicate_contexts = candidate_anchors.join(
        earliest_anchors, ["doc_id", "position"], "left_anti"
    ).select(
        "doc_id",
        col("first").alias("start"),
        (col("last") + config.min_words).alias("end"),
    )

    # Both joins read the same two columns, so Spark shuffles the text once and reuses the exchange.
    source_texts = texts.select(
        "doc_id", when(~col("absent"), col("text")).alias("text")
    )
    duplicate_ranges = duplicate_contexts.union(
        _find_duplicate_ranges(
            _build_suffixes(source_texts, earliest_anchors, config), config
        )
    )
    ranges_by_doc = duplicate_ranges.groupBy("doc_id").agg(
        sort_array(collect_list(array("start", "end"))).alias("ranges")
    )
    affected_text = when(isnotnull("ranges"), col("text"))
    removal_result = udf(_remove_word_ranges, _REMOVAL_SCHEMA, useArrow=True)(
        affected_text, "ranges"
    )
    return (
        source_texts.join(ranges_by_doc, "doc_id", "left")
        .withColumn("cut", removal_result)
        .select(
            "doc_id",
            coalesce("cut.text", "text").alias("text"),
            "cut.n_removed_words",
            "cut.removed",
        )
    )


def _find_repeated_seed_anchors(
    texts: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Return anchors whose seed is selected more than once, with the count in ``size``."""

    def extract_anchors(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_by_bytes(batches, "text"):
            yield _select_anchors(batch, config)
        release_memory()

    spark = texts.sparkSession
    with scratch_tables(spark, "minimisers") as stage, small_batches(spark):
        anchors = stage(
            texts.select("doc_id", "text").mapInArrow(extract_anchors, _ANCHORS_SCHEMA)
        )
        repeated_seeds = stage(
            anchors.groupBy("seed").agg(count("*").alias("size")).filter("size > 1")
        )
        return store(
            skew_join_groups(anchors, repeated_seeds, "seed").filter("size > 1"),
            "repeated-seeds",
        )


def _select_anchors(
    batch: pa.RecordBatch, config: PassageDedupConfig
) -> pa.RecordBatch:
    texts = batch["text"].cast(pa.large_binary()).to_pylist()
    hashes_per_text = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, t.split()), np.uint64) for t in texts
    ]
    hashes = np.concatenate(hashes_per_text)
    n_words = np.array([len(words) for words in hashes_per_text])
    word_to_row = np.repeat(np.arange(len(texts)), n_words)
    window_end_rows = word_to_row[config.min_words - 1 :]
    window_starts = np.flatnonzero(
        word_to_row[: len(window_end_rows)] == window_end_rows
    )

    seeds = ngram_hashes(hashes, config.seed_words)
    minimiser_positions = _sliding_argmin(seeds, config.seeds_per_window)[window_starts]
    run_offsets = run_starts(minimiser_positions)
    position = minimiser_positions[run_offsets]
    first = window_starts[run_offsets]
    last = first + np.diff(run_offsets, append=len(window_starts)) - 1
    contexts = (
        hashes[start:end]
        for start, end in zip(first.tolist(), (last + config.min_words).tolist())
    )
    anchor_rows = word_to_row[position]
    position_cols = {"position": position, "first": first, "last": last}
    return pa.record_batch(
        {
            "seed": seeds[position].view(np.int64),
            "context": np.fromiter(map(xxhash.xxh3_64_intdigest, contexts), "u8").view(
                np.int64
            ),
            "doc_id": batch["doc_id"].to_numpy()[anchor_rows],
        }
        | {
            name: (pos - lengths_to_offsets(n_words)[anchor_rows]).astype(np.int32)
            for name, pos in position_cols.items()
        }
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` values, comparing the upper 32 bits."""
    minima = values >> np.uint64(32) << np.uint64(32) | np.arange(
        len(values), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima.astype(np.uint32).astype(np.int64)


def _build_suffixes(
    texts: DataFrame, anchors: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Add context text to ``anchors``: ``before`` (the preceding words, reversed) and ``suffix``.

    Each word has a trailing space so that texts starting with the same words sort together.
    """

    def add_context_text(anchor: Column) -> Column:
        position = anchor["position"]
        first = anchor["first"]
        end = anchor["last"] + config.min_words
        left_positions = F.slice(
            sequence(position, first, lit(-1)), 2, position - first
        )
        positions_by_field = {
            "before": left_positions,
            "suffix": sequence(position, end - 1),
        }
        for name, positions in positions_by_field.items():
            words = transform(positions, lambda pos: col("words")[pos])
            anchor = anchor.withField(name, concat_ws(" ", words, lit("")))
        return anchor

    anchor_struct = struct(*anchors.drop("doc_id").columns)
    anchors_by_doc = anchors.groupBy("doc_id").agg(
        collect_list(anchor_struct).alias("anchors")
    )
    tokenized = texts.join(anchors_by_doc, "doc_id").withColumn(
        "words", tokenize_document(col("text"))
    )
    return tokenized.select("doc_id", inline(transform("anchors", add_context_text)))


def _find_duplicate_ranges(
    suffixes: DataFrame, config: PassageDedupConfig
) -> DataFrame:
    """Return ``(doc_id, start, end)`` word ranges for windows that have an earlier occurrence.

    Seeds contained in one suffix array block are resolved locally. If a seed spans several blocks,
    each block emits its first occurrences, which are then compared across blocks by digest.
    """

    def scan_blocks(blocks: Batches) -> Iterator[pa.RecordBatch]:
        for block in split_by_bytes(blocks, "suffix"):
            yield from _scan_suffix_block(block, config)
        release_memory()

    salt = when(col("size") > config.max_run, xxhash64("doc_id", "position"))
    suffix_array = suffixes.repartition("seed", salt).sortWithinPartitions(
        "seed", "suffix"
    )
    is_resolved = isnull("digest")
    digest_window = Window.partitionBy("digest", when(is_resolved, col("doc_id")))
    ranked = suffix_array.mapInArrow(scan_blocks, _RANGES_SCHEMA).withColumn(
        "rank", row_number().over(digest_window.orderBy("doc_id", "start"))
    )
    return ranked.filter(is_resolved | (col("rank") > 1)).select(
        "doc_id", "start", "end"
    )


def _scan_suffix_block(
    block: pa.RecordBatch, config: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield a block's duplicate ranges, then its unresolved windows with their digests."""
    doc_id = block["doc_id"].to_numpy()
    position = block["position"].to_numpy()

    def build_range_batch(
        rows: np.ndarray, max_left: np.ndarray, min_left: np.ndarray, digests: list
    ):
        return pa.record_batch(
            {
                "doc_id": doc_id[rows],
                "start": (position[rows] - max_left).astype(np.int32),
                "end": (position[rows] - min_left + config.min_words).astype(np.int32),
                "digest": pa.array(digests, pa.binary()),
            }
        )

    selects_anchor, is_duplicate = _match_windows(block, config)
    # All windows of an anchor contain its seed, so they merge into one contiguous range.
    rows = np.flatnonzero(is_duplicate.any(axis=1))
    max_left = config.seeds_per_window - 1 - is_duplicate[rows, ::-1].argmax(axis=1)
    yield build_range_batch(
        rows, max_left, is_duplicate[rows].argmax(axis=1), [None] * len(rows)
    )

    run_offsets = run_starts(block["seed"].to_numpy())
    local_counts = np.add.reduceat(block["copies"].to_numpy(), run_offsets)
    spans_blocks = (
        np.repeat(local_counts, np.diff(run_offsets, append=len(block)))
        < block["size"].to_numpy()
    )
    is_unresolved = selects_anchor & ~is_duplicate & spans_blocks[:, None]
    digests = []
    for row in np.flatnonzero(is_unresolved.any(axis=1)):
        left_context, suffix = (
            block[name][row].as_py().split(" ") for name in ("before", "suffix")
        )
        for n_left in np.flatnonzero(is_unresolved[row]).tolist():
            words = left_context[:n_left] + suffix[: config.min_words - n_left]
            digests.append(xxhash.xxh3_128_digest(" ".join(words).encode(), n_left))
    rows, n_left = np.nonzero(is_unresolved)
    yield build_range_batch(rows, n_left, n_left, digests)


def _match_windows(
    block: pa.RecordBatch, config: PassageDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the windows that select each anchor and of the duplicates among them.

    Both masks are indexed by suffix and by the number of window words to the left of the anchor.
    """
    position = block["position"].to_numpy()
    window_starts = position[:, None] - np.arange(config.seeds_per_window)
    first, last = (block[name].to_numpy()[:, None] for name in ("first", "last"))
    selects_anchor = (first <= window_starts) & (window_starts <= last)

    right_lcp = _common_prefix_lengths(_word_matrix(block["suffix"], config.min_words))
    left_context = _word_matrix(block["before"], config.seeds_per_window)
    left_order = np.lexsort(left_context.T[::-1])
    left_lcp = _common_prefix_lengths(left_context[left_order])
    left_rank = np.argsort(left_order)

    corpus_order = np.lexsort((position, block["doc_id"].to_numpy()))
    is_duplicate = selects_anchor.copy()
    for n_left in range(config.seeds_per_window):
        right_group = np.cumsum(right_lcp < config.min_words - n_left)
        left_group = np.cumsum(left_lcp < n_left)[left_rank]
        rows = corpus_order[selects_anchor[corpus_order, n_left]]
        group_keys = right_group[rows] * (len(block) + 1) + left_group[rows]
        is_duplicate[rows[np.unique(group_keys, return_index=True)[1]], n_left] = False
    return selects_anchor, is_duplicate


def _word_matrix(texts: pa.Array, max_words: int) -> np.ndarray:
    """Dictionary-encode words into a matrix with one row per text, padded with -1."""
    words = pc.split_pattern(texts, " ")
    matrix = np.full((len(texts), max_words + 1), -1, np.int32)
    has_word = (
        np.arange(max_words + 1) < pc.list_value_length(words).to_numpy()[:, None]
    )
    matrix[has_word] = words.flatten().dictionary_encode().indices.to_numpy()
    return matrix


def _common_prefix_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length between each row and the previous row."""
    lcp = np.logical_and.accumulate(matrix[1:] == matrix[:-1], axis=1).sum(axis=1)
    return np.concatenate([[0], lcp])


def _remove_word_ranges(text: str | None, word_ranges: list | None) -> dict:
    """Remove the sorted, possibly overlapping ``word_ranges`` from ``text``."""
    if text is None:
        return {"text": None, "n_removed_words": 0, "removed": []}
    merged = []
    for start, end in word_ranges:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    word_starts = [word.start() for word in _WORD_PATTERN.finditer(text)] + [len(text)]
    boundaries = [
        0,
        *(word_starts[index] for word_range in merged for index in word_range),
        len(text),
    ]
    return {
        "text": "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        "n_removed_words": sum(end - start for start, end in merged),
        "removed": [
            {"start": start, "end": end}
            for start, end in zip(boundaries[1::2], boundaries[2::2])
        ],
    }
