"""Greedy decoding of one batch of prompts inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wordloom.model.feed import VectorReader
from wordloom.model.network import ParameterLayout, LSTMNetwork, log_softmax

_EMPTY_WORD = -1
_MAX_ROWS, _MAX_LOGITS = 1024, 1 << 22


def split_batches(
    batches: Iterator[pa.RecordBatch], layout: ParameterLayout
) -> Iterator[pa.RecordBatch]:
    """Split batches to limit the memory used by logits, regardless of the number of classes."""
    batch_size = max(min(_MAX_ROWS, _MAX_LOGITS // layout.n_classes), 1)
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            yield batch.slice(start, batch_size)


class WordVectors(NamedTuple):
    """Zero-padded vectors and untruncated widths for each class, followed by the empty word."""

    vectors: np.ndarray
    widths: np.ndarray


class WindowedSequences:
    """Decoding state over a sliding window of each sequence's wide words, encoded as in training."""

    def __init__(
        self,
        network: LSTMNetwork,
        words: WordVectors,
        batch: pa.RecordBatch,
        reader: VectorReader,
    ):
        vectors, rows = reader.read(batch)
        self._network = network
        self._size = len(reader.encodings)
        self._is_wide = words.widths >= network.layout.dim
        self._word_rows = len(vectors) + np.arange(len(words.widths))
        self._vectors = np.concatenate([vectors, words.vectors])
        self._encodings = reader.encodings
        zero_vector = np.zeros((1, network.layout.dim))
        self._of_no_word, _ = network.step(network.drive(zero_vector), None, 0)
        self.lengths = batch["n_context"].to_numpy().copy()
        self.contents = np.zeros((len(batch), self._size), np.int64)
        self.contents[np.arange(self._size) < self.lengths[:, None]] = rows
        self._n_read = np.zeros(len(batch), np.int64)
        self._h, self._c = np.zeros((2, len(batch), network.layout.hidden))

    def read(self, indices: np.ndarray) -> np.ndarray:
        for slot, encoding in enumerate(self._encodings):
            pending = indices[
                (self._n_read[indices] <= slot) & (slot < self.lengths[indices])
            ]
            state = (self._h[pending], self._c[pending]) if slot else (None, 0.0)
            gate_inputs = self._network.drive(
                self._vectors[self.contents[pending, slot]] + encoding
            )
            self._h[pending], self._c[pending] = self._network.step(gate_inputs, *state)
        self._n_read[indices] = self.lengths[indices]
        return np.where(
            self.lengths[indices, None] == 0, self._of_no_word, self._h[indices]
        )

    def append(self, indices: np.ndarray, words: np.ndarray) -> None:
        indices = indices[self._is_wide[words]]
        words = words[self._is_wide[words]]
        # Sliding a full window shifts every word to a new slot, so its state must be recomputed.
        full = indices[self.lengths[indices] == self._size]
        self.contents[full] = np.roll(self.contents[full], -1, axis=1)
        self.lengths[full] -= 1
        self._n_read[full] = 0
        self.contents[indices, self.lengths[indices]] = self._word_rows[words]
        self.lengths[indices] += 1


class ConcatenatedSequences:
    """Decoding state that feeds each sequence's concatenated vectors in a single LSTM step.

    The LSTM state carries over between steps.
    """

    def __init__(self, network: LSTMNetwork, words: WordVectors, batch: pa.RecordBatch):
        self._network, self._words = network, words
        self._columns = np.arange(network.layout.dim)
        self.lengths = batch["n_values"].to_numpy().copy()
        self.contents = np.zeros((len(batch), network.layout.dim))
        has_value = self._columns < batch["joined"].value_lengths().to_numpy()[:, None]
        self.contents[has_value] = batch["joined"].flatten().to_numpy()
        self._h, self._c = np.zeros((2, len(batch), network.layout.hidden))

    def read(self, indices: np.ndarray) -> np.ndarray:
        inputs = np.where(
            self.lengths[indices, None] == len(self._columns), self.contents[indices], 0
        )
        gate_inputs = self._network.drive(inputs)
        self._h[indices], self._c[indices] = self._network.step(
            gate_inputs, self._h[indices], self._c[indices]
        )
        return self._h[indices]

    def append(self, indices: np.ndarray, words: np.ndarray) -> None:
        offsets = self._columns - self.lengths[indices, None]
        new_values = np.take_along_axis(
            self._words.vectors[words], np.maximum(offsets, 0), axis=1
        )
        self.contents[indices] = np.where(
            offsets >= 0, new_values, self.contents[indices]
        )
        self.lengths[indices] += self._words.widths[words]


def decode(
    network: LSTMNetwork,
    sequences: WindowedSequences | ConcatenatedSequences,
    n_empty: np.ndarray,
    is_stop: np.ndarray,
    max_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the greedily decoded labels, padded with -1, and the sum of their log probabilities.

    ``n_empty`` counts each prompt's trailing empty tokens, which are appended just before the
    first generated word. Identical inputs are deduplicated and decoded once.
    """
    # Empty words beyond a sequence's capacity have no further effect.
    n_empty = np.minimum(n_empty, sequences.contents.shape[1] + 1)
    dedup_keys = np.column_stack([sequences.contents, sequences.lengths, n_empty])
    _, active, inverse = np.unique(
        dedup_keys, axis=0, return_index=True, return_inverse=True
    )
    canonical_indices = active[inverse]

    predictions = np.full((len(n_empty), max_words), -1)
    total_log_prob = np.zeros(len(n_empty))
    for step in range(max_words):
        log_probs = log_softmax(network.logits(sequences.read(active)))
        predictions[active, step] = log_probs.argmax(axis=1)
        total_log_prob[active] += log_probs.max(axis=1)
        active = active[~is_stop[predictions[active, step]]]
        for n_appended in range(0 if step else n_empty.max()):
            to_pad = active[n_empty[active] > n_appended]
            sequences.append(to_pad, np.full(len(to_pad), _EMPTY_WORD))
        sequences.append(active, predictions[active, step])
    return predictions[canonical_indices], total_log_prob[canonical_indices]


def compute_context_states(
    network: LSTMNetwork, contexts: pa.RecordBatch, reader: VectorReader
) -> np.ndarray:
    """Return the final hidden state for each row in a batch of ``window_contexts``."""
    empty_vocab = WordVectors(np.zeros((0, network.layout.dim)), np.zeros(0))
    return WindowedSequences(network, empty_vocab, contexts, reader).read(
        np.arange(len(contexts))
    )
