"""Encode full texts to token ids using the ``tokenizers`` library.

Tokenization cost is per word, and most words in a corpus are duplicates. The library's tokenizers
never merge across pre-tokenization boundaries, so texts are split into chunks at those boundaries
and each distinct chunk is encoded once. The ids match those from encoding each text in one call.
"""

import os
import string
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from wordloom.llm.batches import (
    Batches,
    split_by_bytes,
    lengths_to_offsets,
    release_memory,
    to_utf8_buffers,
)
from wordloom.plans.joins import can_broadcast
from wordloom.sources.storage import HadoopPath

_BATCH_BYTES = 4 << 20
_MAX_REMEMBERED_BYTES = 64 << 20
_CHUNKS_PER_CALL = 512
# Punctuation that does not appear in contractions or common special tokens.
_PUNCTUATION = '!"#$%&()*+,-.:;=?@'
# This string contains a split point, so it never occurs in a chunk and is a safe delimiter.
_SEPARATOR = "\x01 \x01"
# Detects tokenizers that merge across chunk boundaries or mark the start of a text.
_PROBE_TEXT = "It's so,  'twas.\n\nÉté, ΟΔΟΣ. 12 3.5\t(a) \n b...\r\nend.The  of the,and 中文 ?! \n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


class BroadcastTokenizer:
    """Broadcasts a tokenizer's JSON to the executors. A path without a scheme is a local file."""

    def __init__(self, spark: SparkSession, path: str, with_spans: bool = False):
        text = (
            HadoopPath(spark, path).read_text()
            if ":/" in path
            else Path(path).read_text("utf-8")
        )
        if not can_broadcast(spark, len(text)):
            raise ValueError(f"{path} is beyond the broadcast limit")
        self._shared = spark.sparkContext.broadcast({"definition": text})
        self._with_spans = with_spans

    def encode(self, batches: Batches) -> Iterator[tuple[pa.RecordBatch, "Encoded"]]:
        """Yield slices of a task's batches, each paired with its tokenized ``text`` column.

        A Python worker retains a broadcast value for as long as its tasks use it. Storing the
        encoder there lets the worker reuse it and its chunk cache across all tasks of a stage.
        """
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(
                worker_state["definition"], self._with_spans
            )
        for batch in split_by_bytes(
            batches, "text", _BATCH_BYTES // (1 + self._with_spans)
        ):
            yield batch, worker_state["encoder"].encode(batch["text"])
        release_memory()


def serialize_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the ids between each pair of consecutive offsets as little-endian uint32 bytes."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class Encoded(NamedTuple):
    """Concatenated tokens of several texts; ``offsets[i:i + 2]`` gives the range for text i.

    If requested, ``spans`` holds each token's ``(start, end)`` character offsets within its text.
    """

    ids: np.ndarray
    offsets: np.ndarray
    spans: np.ndarray

    def with_end_id(self, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and offsets with ``end_id`` appended to every text."""
        ids = np.insert(self.ids, self.offsets[1:], end_id)
        return ids, self.offsets + np.arange(len(self.offsets))


class Encoder:
    """Encodes texts without special tokens, padding or truncation."""

    def __init__(self, definition: str, with_spans: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._with_spans = with_spans
        self._cutter = _TextSplitter()
        self._load(definition)
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = _PROBE_TEXT + "".join(
            f"a {token}  b{token}s, " for token in [*added, *_PUNCTUATION]
        )
        ids, spans = self._encode_whole(probe)

        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._separator_id = self._tokenizer.token_to_id(_SEPARATOR)
        self._known = self._encode_apart(pa.array([], pa.large_string()))
        chunked = self._encode_by_chunks(pa.array([probe]))
        self.uses_chunks = np.array_equal(chunked.ids, ids) and np.array_equal(
            chunked.spans, spans
        )
        if not self.uses_chunks:
            self._load(definition)

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode one or more non-null texts."""
        if self.uses_chunks:
            return self._encode_by_chunks(texts)
        ids, spans = zip(*map(self._encode_whole, texts.to_pylist()))
        return Encoded(
            np.concatenate(ids),
            lengths_to_offsets(list(map(len, ids))),
            np.concatenate(spans),
        )

    def _load(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _encode_whole(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        tokenizer = self._tokenizer
        encode = (
            tokenizer.encode_batch if self._with_spans else tokenizer.encode_batch_fast
        )
        [encoding] = encode([text], add_special_tokens=False)
        spans = np.array(
            encoding.offsets if self._with_spans else [], np.int32
        ).reshape(-1, 2)
        return np.array(encoding.ids, np.uint32), spans

    def _encode_by_chunks(self, texts: pa.Array) -> Encoded:
        chunks, text_offsets = self._cutter.cut(texts)
        cache_rows = self._remember(chunks)
        ids = self._known["ids"].take(cache_rows)
        spans = np.zeros(0, np.int32)
        offsets = ids.offsets.to_numpy()
        if self._with_spans:
            char_offsets = lengths_to_offsets(pc.utf8_length(chunks).to_numpy())
            chunk_starts = char_offsets[:-1] - np.repeat(
                char_offsets[text_offsets[:-1]], np.diff(text_offsets)
            )
            spans = np.repeat(chunk_starts.astype(np.int32), 2 * np.diff(offsets))
            spans += self._known["spans"].take(cache_rows).values.to_numpy()
        return Encoded(
            ids.values.to_numpy(), offsets[text_offsets], spans.reshape(-1, 2)
        )

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Encode and cache any new chunks, and return every chunk's row index in the cache."""
        cache = self._known
        dict_encoded = chunks.dictionary_encode()
        if cache.nbytes > _MAX_REMEMBERED_BYTES:
            # Frequent chunks tend to be cached early, so evict the newer half.
            cache = cache[: len(cache) // 2]
        dict_indices = pc.index_in(cache["chunk"], dict_encoded.dictionary)
        cache_rows = np.full(len(dict_encoded.dictionary), -1)
        cache_rows[dict_indices.drop_null()] = pc.indices_nonzero(
            dict_indices.is_valid()
        )
        misses = dict_encoded.dictionary.filter(cache_rows < 0)
        cache_rows[cache_rows < 0] = len(cache) + np.arange(len(misses))

        batch_starts = range(0, len(misses), _CHUNKS_PER_CALL)
        new_entries = [
            self._encode_apart(misses[i : i + _CHUNKS_PER_CALL]) for i in batch_starts
        ]
        self._known = pa.concat_batches([cache, *new_entries])
        return cache_rows[dict_encoded.indices]

    def _encode_apart(self, chunks: pa.Array) -> pa.RecordBatch:
        """Encode chunks independently in one call, returning ``chunk``, ``ids`` and ``spans``."""
        ids, spans = self._encode_whole(_SEPARATOR.join([*chunks.to_pylist(), ""]))
        is_token = ids != self._separator_id
        n_tokens = np.diff(np.flatnonzero(~is_token), prepend=-1) - 1
        offsets = lengths_to_offsets(n_tokens)
        columns = {
            "chunk": chunks,
            "ids": pa.LargeListArray.from_arrays(offsets, ids[is_token]),
        }
        if self._with_spans:
            char_offsets = lengths_to_offsets(
                pc.utf8_length(chunks).to_numpy() + len(_SEPARATOR)
            )[:-1]
            spans = (
                spans[is_token]
                - np.repeat(char_offsets.astype(np.int32), n_tokens)[:, None]
            )
            columns["spans"] = pa.LargeListArray.from_arrays(2 * offsets, spans.ravel())
        return pa.record_batch(columns)


class _TextSplitter:
    """Splits before ASCII whitespace after a non-space, and before punctuation after a letter."""

    def __init__(self):
        # Lookup tables indexed by the current byte and by the two preceding bytes.
        self._is_space = np.isin(np.arange(256), list(string.whitespace.encode()))
        self._may_begin = self._is_space | np.isin(
            np.arange(256), list(_PUNCTUATION.encode())
        )
        self._after_space, self._after_letter = np.zeros((2, 256, 256), bool)
        for character in map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)):
            *leading, last = character.encode()
            suffix = leading[-1] if leading else slice(None), last
            if character.isspace():
                self._after_space[suffix] = True
            # Lowercased U+0130 ends in a combining mark, which merges with following punctuation.
            elif character.lower().isalpha() and len(leading) < 2:
                self._after_letter[suffix] = True

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return all chunks, plus each text's offset into the chunk array."""
        data, text_offsets = to_utf8_buffers(texts)
        candidates = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._may_begin), bool)
        )
        second_last, last = (data.take(candidates - lag, mode="clip") for lag in (2, 1))
        suffix = second_last.astype(np.intp) << 8 | last
        after_space = self._after_space.take(suffix)
        after_letter = self._after_letter.take(suffix)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = np.where(
            self._is_space.take(data[candidates]), ~after_space, after_letter
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        chunks = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
        return chunks, np.searchsorted(boundaries, text_offsets)
