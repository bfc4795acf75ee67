"""A character language model with interpolated Kneser-Ney smoothing, stored in sorted hash arrays.

p(c | h) = (count(hc) - discount) / count(h) + backoff(h) * p(c | h[1:])

See Chen and Goodman (1998). Spark aggregates the counts; this module stores and evaluates models.
"""

import unicodedata

import numpy as np
import pyarrow as pa

from wordloom.llm.batches import ngram_hashes, lengths_to_offsets

# Unigrams back off to a uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16
# Start-of-text padding. Normalization never produces this symbol.
START_SYMBOL = "^"

# For one n-gram order: sorted n-gram hashes, their discounted probabilities, sorted context hashes
# and their backoff weights.
NgramLevel = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class CharNgrams:
    """Dictionary-encoded character n-grams for a batch of texts, one ending at each character.

    Letters and marks are lowercased, and each run of other characters is collapsed to one space.

    Attributes:
        distinct: Code points of the distinct n-grams, one row per n-gram.
        codes: Index into ``distinct`` for each n-gram occurrence. ``offsets[i:i + 2]`` gives the
            range for text i.
        has_letter: Whether each text contains a letter. Texts without one have no n-grams.
    """

    def __init__(self, texts: pa.Array, order: int):
        texts = texts.to_pylist()
        self.has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        padded = [
            " " * order + text * keep
            for text, keep in zip(texts, self.has_letter.tolist())
        ]
        symbols = _normalize_code_points(code_points("".join(padded)))
        text_starts = lengths_to_offsets([len(text) for text in padded])[:-1]
        symbols[text_starts[:, None] + np.arange(order)] = ord(START_SYMBOL)
        is_space = symbols == ord(" ")
        symbols = symbols.compress(~(is_space & np.roll(is_space, 1)))

        is_start = symbols == ord(START_SYMBOL)
        padded_offsets = np.append(np.flatnonzero(is_start)[::order], len(symbols))
        self.offsets = padded_offsets - order * np.arange(len(padded_offsets))
        positions = np.flatnonzero(~is_start[order - 1 :])
        encoded = pa.array(ngram_hashes(symbols, order)[positions]).dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        position_by_code = np.empty(len(encoded.dictionary), np.int64)
        position_by_code[self.codes] = positions
        self.distinct = symbols[position_by_code[:, None] + np.arange(order)]

    def counts(self) -> dict:
        """Return the distinct n-grams as strings, with their counts."""
        strings = self.distinct.view(f"<U{self.distinct.shape[1]}").ravel()
        return {
            "gram": pa.array(strings.tolist(), pa.string()),
            "n": np.bincount(self.codes),
        }

    def cross_entropies(self, models: list[list[NgramLevel]]) -> np.ndarray:
        """Return bits per character as a (texts, models) array; 0 for texts without n-grams."""
        widths = range(1, self.distinct.shape[1] + 1)
        suffixes = [self.distinct[:, -width:] for width in widths]
        keys = [
            (_row_hashes(ngrams), _row_hashes(ngrams[:, :-1])) for ngrams in suffixes
        ]
        starts = self.offsets[:-1][self.has_letter]
        lengths = np.diff(self.offsets)[self.has_letter]
        entropies = np.zeros((len(self.has_letter), len(models)))
        for index, levels in enumerate(models):
            probability = np.full(len(self.distinct), 1 / ALPHABET_SIZE)
            for (ngram, context), (ngrams, discounted_probs, contexts, backoffs) in zip(
                keys, levels
            ):
                probability *= _lookup_or_default(context, contexts, backoffs, 1.0)
                probability += _lookup_or_default(ngram, ngrams, discounted_probs, 0.0)
            bits = np.add.reduceat(-np.log2(probability).take(self.codes), starts)
            entropies[self.has_letter, index] = bits / lengths
        return entropies


def build_level(width: int, ngrams: list[str], probs: np.ndarray) -> NgramLevel:
    """Build one order's lookup arrays, using each context's unassigned mass as its backoff."""
    symbols = code_points("".join(ngrams)).reshape(-1, width)
    hashes = _row_hashes(symbols)
    by_hash = np.argsort(hashes)
    contexts, context_ids = np.unique(
        _row_hashes(symbols[by_hash, :-1]), return_inverse=True
    )
    return (
        hashes[by_hash],
        probs[by_hash],
        contexts,
        1 - np.bincount(context_ids, probs[by_hash]),
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _normalize_code_points(symbols: np.ndarray) -> np.ndarray:
    table = np.zeros(symbols.max() + 1, "<u4")
    table[symbols] = ord(" ")
    for symbol in np.flatnonzero(table).tolist():
        if unicodedata.category(chr(symbol))[0] in "LM":
            table[symbol] = ord(chr(symbol).lower()[0])
    return table[symbols]


def _row_hashes(symbols: np.ndarray) -> np.ndarray:
    n_rows, width = symbols.shape
    return (
        ngram_hashes(symbols.ravel(), width)[::width]
        if width
        else np.zeros(n_rows, np.uint64)
    )


def _lookup_or_default(
    queries: np.ndarray, keys: np.ndarray, values: np.ndarray, default: float
):
    if not len(keys):
        return default
    positions = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[positions] == queries, values[positions], default)
