"""Pack tokenized documents into training sequences without splitting documents that fit.

Spark counts the pieces per length, ``patterns`` turns that bounded histogram into a packing plan,
and each piece is assigned a slot based on its rank by length. One plan covers the whole corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from wordloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    small_batches,
)
from wordloom.llm.encoding import BroadcastTokenizer, serialize_token_ids
from wordloom.llm.patterns import PackingPattern, plan_patterns
from wordloom.llm.rows import select_deduplicated_texts
from wordloom.plans.lineage import store
from wordloom.plans.numbering import number_rows

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``, with ``ids`` as little-endian 32-bit integers.

    ``end_id`` is appended to each document. Documents longer than ``capacity`` are split into full
    pieces and a remainder, and are never truncated. A null or empty text yields one piece with
    only ``end_id``. Null and duplicate ids are handled by ``deduplicate_by_id``, and other columns
    are ignored.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, encoded in tokenizer.encode(batches):
            ids, offsets = encoded.with_end_id(end_id)
            n_pieces = -(-np.diff(offsets) // capacity)
            row = np.repeat(np.arange(len(batch)), n_pieces)
            piece = concat_ranges(0, n_pieces)
            piece_offsets = np.append(offsets[row] + piece * capacity, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].to_numpy()[row],
                    "piece": piece.astype(np.int32),
                    "start": piece * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": serialize_token_ids(ids, piece_offsets),
                }
            )

    return select_deduplicated_texts(docs).mapInArrow(
        tokenize_and_split, _PIECES_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` and a unique (doc_id, piece).

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are
    placed in ``(doc_id, piece)`` order, so the result does not depend on partitioning. Empty input
    yields empty output. Raises ``ValueError`` if a length is not between 1 and ``capacity``.
    """
    with small_batches(pieces.sparkSession):
        pieces = store(pieces, "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    histogram = np.array([counts.get(length, 0) for length in range(capacity + 1)])
    slots = pieces.sparkSession.sparkContext.broadcast(
        _build_slot_table(plan_patterns(histogram))
    )

    def assign_slots(batches: Batches) -> Iterator[pa.RecordBatch]:
        length, first_sequence, first_offset, n_per_sequence, repeats = slots.value.T
        first_rank = lengths_to_offsets(n_per_sequence * repeats)
        for batch in batches:
            rank = batch["rank"].to_numpy()
            slot = np.searchsorted(first_rank, rank, side="right") - 1
            sequence, index_in_slot = np.divmod(
                rank - first_rank[slot], n_per_sequence[slot]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "piece": batch["piece"],
                    "sequence_id": first_sequence[slot] + sequence,
                    "offset": first_offset[slot] + index_in_slot * length[slot],
                }
            )

    # Range partitioning on the full sort key spreads a frequent length across many tasks.
    sort_columns = ["length", "doc_id", "piece"]
    ranked = number_rows(pieces.select(sort_columns).orderBy(sort_columns), "rank").rows
    assignments = ranked.mapInArrow(
        assign_slots, "doc_id bigint, piece int, sequence_id bigint, offset bigint"
    )
    return pieces.drop("sequence_id", "offset").join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build ``(sequence_id, doc_ids, lengths, ids)`` from packed pieces with an ``ids`` column."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def _build_slot_table(plan: list[PackingPattern]) -> np.ndarray:
    """Return sorted rows of (length, first sequence, offset, pieces per sequence, repeats)."""
    slots, first_sequence = [], 0
    for pattern in plan:
        offset = 0
        for length, n_per_sequence in pattern.lengths.items():
            slots.append(
                (length, first_sequence, offset, n_per_sequence, pattern.repeats)
            )
            offset += length * n_per_sequence
        first_sequence += pattern.repeats
    return np.array(sorted(slots), np.int64).reshape(-1, 5)
