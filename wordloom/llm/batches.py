"""Helpers for working with Arrow batches and ragged arrays inside a Spark task."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_TEXT_BATCH_BYTES = 2 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the size of Arrow batches sent to Python, unless the session already does.

    Spark's defaults let a batch of texts grow to 64 MB, and a task holds several copies of it,
    all outside the executor's heap.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES_CONF_KEY, _TEXT_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_CONF_KEY)


def split_by_bytes(
    batches: Batches, column: str, n_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with about ``n_bytes`` of ``column``; larger values are not split."""
    for batch in filter(len, batches):
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        for start, end in pairwise([*run_starts(byte_offsets // n_bytes), len(batch)]):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Return freed memory to the OS, since this worker may sit idle during a memory-heavy stage."""
    # Arrow uses the default pool; NumPy and the tokenizers use the system allocator.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch the input so that no key spans two batches. The input must be sorted by ``key``."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = run_starts(batch[key].to_numpy())[-1]
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of ``texts``, which must be non-null."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ngram_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each n-gram of ``width`` symbols."""
    n_grams = max(len(symbols) - width + 1, 0)
    hashes = np.ones(n_grams, np.uint64)
    for offset in range(width):
        hashes += symbols[offset : offset + n_grams]
        # Fibonacci hashing: 2^64 / golden ratio mixes every input bit into the high bits.
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes
