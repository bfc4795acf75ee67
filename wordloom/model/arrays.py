"""Scratch buffers and matrix multiplication for a task's hot loops."""

import math

import numpy as np

_CACHE_LINE_BYTES = 64
# Up to this many multiplications, OpenBLAS reads matrices directly without repacking them.
_SMALL_MATMUL_THRESHOLD = 1_000_000
_MIN_BLOCK_ROWS = 24


class ScratchBuffers:
    """Named buffers that are reused across calls to avoid page faults from new allocations.

    Each buffer is cache-line aligned so that SIMD accesses don't span two lines.
    """

    def __init__(self):
        self._arrays = {}

    def __call__(self, name: str, *shape: int) -> np.ndarray:
        """Return an array with arbitrary contents, valid until ``name`` is requested again."""
        size = math.prod(shape)
        if name not in self._arrays or len(self._arrays[name]) < size:
            buffer = np.zeros(size + _CACHE_LINE_BYTES)
            self._arrays[name] = buffer[
                -buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize :
            ]
        return self._arrays[name][:size].reshape(shape)


def blocked_matmul(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` into ``out``, in row blocks if ``right`` is small."""
    block_rows = (
        _SMALL_MATMUL_THRESHOLD
        // max(right.size, 1)
        // _MIN_BLOCK_ROWS
        * _MIN_BLOCK_ROWS
    )
    if not block_rows:
        return np.matmul(left, right, out=out)
    for start in range(0, len(left), block_rows):
        np.matmul(
            left[start : start + block_rows], right, out=out[start : start + block_rows]
        )
    return out
