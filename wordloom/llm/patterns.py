"""Histogram-based sequence packing using non-negative least squares (Krell et al., 2021).

The plan's size and cost depend on the capacity of a sequence, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

# Lengths are bucketed into classes because 4,096 exact lengths would yield millions of patterns.
N_LENGTH_CLASSES = 64


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, each with ``lengths[n]`` pieces of length n."""

    lengths: Counter
    repeats: int
    is_fitted: bool


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[n]`` pieces of each length n >= 1.

    The capacity is the histogram's last index. Length-class patterns are fitted to the histogram,
    their repeat counts are rounded, and each is filled with exact lengths that sum to the capacity.
    The remaining pieces are packed with best-fit decreasing.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    n_classes = min(N_LENGTH_CLASSES, capacity)
    class_by_length = np.rint(np.arange(capacity + 1) * n_classes / capacity).astype(
        int
    )
    class_lengths = [
        np.flatnonzero(class_by_length == size) for size in range(n_classes + 1)
    ]

    candidates = enumerate_class_patterns(n_classes)
    packing_matrix = np.array(
        [np.bincount(sizes, minlength=n_classes + 1) for sizes in candidates]
    ).T
    # Weight residuals by piece length, since the wasted space is proportional to it.
    weights = np.arange(n_classes + 1) / n_classes
    repeats = nnls(
        packing_matrix * weights[:, None],
        np.bincount(class_by_length, remaining) * weights,
    )

    plan = []
    for index in np.flatnonzero(np.rint(repeats)):
        plan += _fill_sequences(
            [class_lengths[size] for size in candidates[index]],
            round(repeats[index]),
            remaining,
        )
    return plan + best_fit_decreasing(remaining)


def enumerate_class_patterns(n_classes: int) -> list[tuple[int, ...]]:
    """List patterns that fill a sequence with one repeated size plus at most two other pieces.

    Sizes within a pattern are in descending order, and patterns with the longest pieces come first.
    """
    patterns = set()
    for filler in range(1, n_classes + 1):
        for n_fillers in range(1, n_classes // filler + 1):
            free_space = n_classes - n_fillers * filler
            for size in range(free_space // 2 + 1):
                sizes = filter(None, [size, free_space - size, *[filler] * n_fillers])
                patterns.add(tuple(sorted(sizes, reverse=True)))
    return sorted(patterns, reverse=True)


def nnls(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes ``||matrix @ x - target||`` (Lawson and Hanson, 1974)."""
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-11 * np.abs(matrix.T @ target).max()
    for _ in range(30 * len(target)):
        neg_gradient = np.where(
            active, -np.inf, matrix.T @ (target - matrix @ solution)
        )
        if neg_gradient.max() <= tolerance:
            break
        active[neg_gradient.argmax()] = True
        while True:
            trial = np.zeros_like(solution)
            trial[active] = np.linalg.lstsq(matrix[:, active], target)[0]
            negative = np.flatnonzero(trial < 0)
            if not len(negative):
                break
            steps = solution[negative] / (solution[negative] - trial[negative])
            solution += steps.min() * (trial - solution)
            active[negative[steps.argmin()]] = False
        solution = trial
    return solution


def _fill_sequences(
    slots: list[np.ndarray], repeats: int, remaining: np.ndarray
) -> list[PackingPattern]:
    """Fill up to ``repeats`` sequences from the slots' lengths, updating ``remaining`` in place."""
    patterns = []
    while repeats and (lengths := _find_exact_fit(slots, remaining)):
        n_filled = min(
            repeats, *(int(remaining[length]) // n for length, n in lengths.items())
        )
        for length, n in lengths.items():
            remaining[length] -= n * n_filled
        patterns.append(PackingPattern(lengths, n_filled, True))
        repeats -= n_filled
    return patterns


def _find_exact_fit(slots: list[np.ndarray], remaining: np.ndarray) -> Counter | None:
    """Greedily pick the most frequent remaining length for each slot.

    The last piece must fill the sequence exactly. Returns ``None`` if no such piece remains.
    """
    remaining, free_space, chosen = remaining.copy(), len(remaining) - 1, Counter()
    for n_slots_left, candidates in zip(range(len(slots) - 1, 0, -1), slots):
        candidates = candidates[candidates < free_space]
        available = remaining[candidates]
        if n_slots_left == 1:
            available = np.minimum(
                available,
                remaining[free_space - candidates]
                // (1 + (2 * candidates == free_space)),
            )
        if not available.any():
            break
        length = int(candidates[available.argmax()])
        chosen[length] += 1
        remaining[length] -= 1
        free_space -= length
    return chosen + Counter([free_space]) if remaining[free_space] else None


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack with best-fit decreasing, updating sequences with identical layouts in bulk."""
    capacity = len(histogram) - 1
    bins_by_space, free_spaces = defaultdict(list), []

    def add_bins(free_space: int, lengths: Counter, repeats: int) -> None:
        if repeats:
            bins_by_space[free_space].append((lengths, repeats))
            insort(free_spaces, free_space)

    add_bins(capacity, Counter(), int(histogram.sum()))
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_pieces = int(histogram[length])
        while n_pieces:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            lengths, repeats = bins_by_space[free_space].pop()
            n_per_bin = min(free_space // length, n_pieces)
            n_filled = min(repeats, n_pieces // n_per_bin)
            add_bins(
                free_space - n_per_bin * length,
                lengths + Counter({length: n_per_bin}),
                n_filled,
            )
            add_bins(free_space, lengths, repeats - n_filled)
            n_pieces -= n_per_bin * n_filled
    bins_by_space.pop(capacity, None)
    return [
        PackingPattern(*bins, False)
        for group in bins_by_space.values()
        for bins in group
    ]
