"""A wavelet matrix over the tokens of one shard (Claude, Navarro and Ordóñez, 2015).

Tokens are assigned codes by descending frequency. Plane 0 stores the most significant bit of every
code. Each subsequent plane stores the next bit, after a stable partition on the previous bit (zeros
first). Rank queries map a position down through the planes, and select queries map it back up.
"""

import numpy as np

# Tokens per chunk in full-plane passes. Chunking keeps the index arrays in the CPU cache.
_CHUNK_SIZE = 1 << 16


class BitPlane:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank and select."""

    def __init__(self, words: np.ndarray, n_bits: int):
        self.words = words
        popcounts = np.bitwise_count(words)
        self._ones_before = np.cumsum(popcounts, dtype=np.uint32) - popcounts
        self.n_zeros = n_bits - int(popcounts.sum())

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (self.words[positions >> 6] >> (positions & 63).astype("u8") & 1).astype(
            np.int64
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).astype("u8")) - np.uint64(1)
        rank_in_word = np.bitwise_count(self.words[positions >> 6] & mask)
        return self._ones_before[positions >> 6].astype(np.int64) + rank_in_word

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` (zero-based) for each k in ``ranks``."""
        word_ranks = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self.words)) - self._ones_before
        )
        index = np.searchsorted(word_ranks, ranks, side="right") - 1
        word = self.words[index] if bit else ~self.words[index]
        positions = 64 * index
        to_skip = ranks - word_ranks[index]
        for width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(word & np.uint64((1 << width) - 1))
            in_upper_half = to_skip >= lower_popcount
            to_skip -= in_upper_half * lower_popcount
            positions += in_upper_half * width
            word >>= in_upper_half * np.uint64(width)
        return positions

    def down(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` to the next plane, for codes that have ``bits`` in this plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.n_zeros + ranks, positions - ranks)

    def up(self, bit: int, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` in the next plane back to this one (the inverse of ``down``)."""
        return self.select(bit, positions - bit * self.n_zeros)


class WaveletMatrix:
    """A packed token id sequence that supports access, count and search without decoding."""

    def __init__(self, n_tokens: int, alphabet: np.ndarray, words: np.ndarray):
        self.n_tokens = n_tokens
        self.alphabet = alphabet
        self.words = words
        self._planes = [
            BitPlane(row, n_tokens) for row in words.reshape(-1, n_tokens // 64 + 1)
        ]

    @classmethod
    def of(cls, tokens: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a non-empty array of token ids."""
        n_ids = int(tokens.max()) + 1
        counts = sum(
            np.bincount(chunk, minlength=n_ids) for chunk in _split_into_chunks(tokens)
        )
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_code = np.zeros(n_ids, np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes = np.concatenate(
            [token_to_code.take(chunk) for chunk in _split_into_chunks(tokens)]
        )

        n_planes = (len(alphabet) - 1).bit_length()
        words = np.zeros((n_planes, len(tokens) // 64 + 1), "<u8")
        ones_buffer = np.empty_like(codes)
        for row, shift in zip(words.view(np.uint8), reversed(range(n_planes))):
            n_zeros = n_ones = 0
            for chunk in _split_into_chunks(codes):
                bits = (chunk & (1 << shift)).astype(bool)
                _write_at(
                    row, (n_zeros + n_ones) // 8, np.packbits(bits, bitorder="little")
                )
                n_ones = _write_at(ones_buffer, n_ones, chunk.compress(bits))
                n_zeros = _write_at(codes, n_zeros, chunk.compress(~bits))
            codes[n_zeros:] = ones_buffer[:n_ones]
        return cls(len(tokens), alphabet.astype("<u4"), words.ravel())

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's partition, from the last plane up."""
        codes = np.zeros(self.n_tokens, np.min_scalar_type(len(self.alphabet)))
        partitioned = np.empty_like(codes)
        for shift, plane in enumerate(reversed(self._planes)):
            codes[plane.n_zeros :] |= 1 << shift
            partitioned, codes = codes, partitioned
            buckets = np.split(partitioned, [plane.n_zeros])
            packed = plane.words.view(np.uint8)
            for chunk in _split_into_chunks(codes):
                bits = np.unpackbits(packed, count=len(chunk), bitorder="little").view(
                    bool
                )
                packed = packed[_CHUNK_SIZE // 8 :]
                for bit, positions in enumerate(
                    [np.flatnonzero(~bits), np.flatnonzero(bits)]
                ):
                    chunk[positions], buckets[bit] = np.split(
                        buckets[bit], [len(positions)]
                    )
        tokens = np.empty(self.n_tokens, self.alphabet.dtype)
        for chunk, code_chunk in zip(
            _split_into_chunks(tokens), _split_into_chunks(codes)
        ):
            chunk[:] = self.alphabet.take(code_chunk)
        return tokens

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at ``positions``."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.bits_at(positions)
            codes = 2 * codes + bits
            positions = plane.down(bits, positions)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in the range ``[start, end)``."""
        _, (low, high) = self._descend(
            token, start, self.n_tokens if end is None else end
        )
        return int(high - low)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        path, (low, high) = self._descend(token, 0, self.n_tokens)
        positions = np.arange(low, high)
        for plane, bit in reversed(path):
            positions = plane.up(bit, positions)
        return positions

    def _descend(self, token: int, start: int, end: int) -> tuple[list, np.ndarray]:
        """Return the token's ``(plane, bit)`` path and its position range after the last plane."""
        codes = np.flatnonzero(self.alphabet == token)
        if not len(codes):
            return [], np.array([0, 0])
        shifts = reversed(range(len(self._planes)))
        path = [
            (plane, int(codes[0]) >> shift & 1)
            for plane, shift in zip(self._planes, shifts)
        ]
        bounds = np.array([start, end])
        for plane, bit in path:
            bounds = plane.down(bit, bounds)
        return path, bounds


def _split_into_chunks(values: np.ndarray) -> list[np.ndarray]:
    return [
        values[start : start + _CHUNK_SIZE]
        for start in range(0, len(values), _CHUNK_SIZE)
    ]


def _write_at(target: np.ndarray, start: int, values: np.ndarray) -> int:
    """Copy ``values`` into ``target`` at ``start`` and return the end offset."""
    target[start : start + len(values)] = values
    return start + len(values)
