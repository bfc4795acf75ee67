"""Detect newly completed runs of consecutive lines in a stream of token lines.

State is keyed by sequence block to distribute long sequences across the cluster. It holds a bitmap
of the lines seen, plus the buffered tokens of the few lines that belong to incomplete runs.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    date_from_unix_date,
    floor,
    hour,
    posexplode,
    to_date,
    unix_date,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wordloom.functions.text import extract_token
from wordloom.operators.blocks import BLOCK_KEY, BLOCK_SIZE, assign_blocks

_STATE_SCHEMA = (
    "seen binary, offsets array<int>, tokens array<string>, hours array<bigint>"
)
_OUTPUT_SCHEMA = (
    "seq_id bigint, block bigint, tokens array<string>, hours array<bigint>"
)


def emit_completed_runs(token_lines: DataFrame, span: int) -> DataFrame:
    """Emit each run of ``span`` consecutive lines once, in the micro-batch that completes it.

    Runs that start at consecutive positions are merged into one segment; see ``explode_segments``.
    """
    epoch_hour = unix_date(to_date("written_at")).cast("bigint") * 24 + hour(
        "written_at"
    )
    lines = token_lines.select(
        "seq_id",
        "pos",
        extract_token(col("line")).alias("token"),
        epoch_hour.alias("hour_no"),
    )
    n_lines = BLOCK_SIZE + span - 1

    def find_complete_runs(seen: np.ndarray) -> np.ndarray:
        return np.convolve(seen, np.ones(span), "valid") == span

    def update_block_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ):
        seq_id, block = key
        first_pos = block * BLOCK_SIZE - (span - 1)
        bitmap, offsets, pending_tokens, pending_hours = state.getOption or (
            b"\0",
            [],
            [],
            [],
        )
        seen = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=n_lines).astype(
            bool
        )
        tokens = np.empty(n_lines, object)
        hours = np.zeros(n_lines, np.int64)
        tokens[offsets], hours[offsets] = pending_tokens, pending_hours

        was_complete = find_complete_runs(seen)
        for pdf in pdf_iter:
            idx = pdf["pos"].to_numpy() - first_pos
            seen[idx], tokens[idx], hours[idx] = (
                True,
                pdf["token"].array,
                pdf["hour_no"].array,
            )
        is_complete = find_complete_runs(seen)

        pending = np.flatnonzero(seen & (np.convolve(~is_complete, np.ones(span)) > 0))
        bitmap = np.packbits(seen).tobytes()
        state.update(
            (
                bitmap,
                pending.tolist(),
                tokens[pending].tolist(),
                hours[pending].tolist(),
            )
        )

        bounds = np.flatnonzero(
            np.diff(is_complete & ~was_complete, prepend=False, append=False)
        )
        segments = [
            slice(start, end + span - 1) for start, end in bounds.reshape(-1, 2)
        ]
        if segments:
            rows = [
                (seq_id, first_pos + seg.start, tokens[seg], hours[seg])
                for seg in segments
            ]
            yield pd.DataFrame(rows, columns=[*BLOCK_KEY, "tokens", "hours"])

    by_block = assign_blocks(
        dedupe_within_batches(lines, ["seq_id", "pos"]), span
    ).groupBy(*BLOCK_KEY)
    return by_block.applyInPandasWithState(
        update_block_state,
        _OUTPUT_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def dedupe_within_batches(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate each Arrow batch, keeping the last row per key.

    Custom stateful operators have no partial aggregation and cannot follow a streaming aggregation.
    This prevents a heavily duplicated line from overloading the Python worker that owns its block.
    """

    def dedupe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            last_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "max")]
            )
            yield batch.take(last_indices["row_max"].combine_chunks())

    return df.mapInArrow(dedupe_batches, df.schema)


def explode_segments(segments: DataFrame) -> DataFrame:
    """Explode a batch from ``emit_completed_runs`` into ``(seq_id, block, pos, token, hour_no)``.

    Each segment is its own block, so block-based batch operators produce exactly the new runs.
    """
    lines = segments.select(*BLOCK_KEY, posexplode(arrays_zip("tokens", "hours")))
    return lines.select(
        *BLOCK_KEY,
        (col("block") + col("pos")).alias("pos"),
        col("col.tokens").alias("token"),
        col("col.hours").alias("hour_no"),
    )


def epoch_hour_to_date(epoch_hour: Column) -> Column:
    """Convert hours since the Unix epoch to a date."""
    return date_from_unix_date(floor(epoch_hour / 24).cast("int"))
