"""Executor-side NumPy routines for window anchors (minimizers) and longest previous factors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Number of windows hashed at a time, sized so that the arrays fit in the CPU cache.
TILE = 1 << 16
HASH_BASE = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. ``periodic`` flags runs in which it recurs."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


class AnchorHasher:
    """Computes each ``length``-byte window's anchor: the minimum hash of its ``size``-byte substrings.

    Equal windows have equal anchors regardless of position, and adjacent windows usually share one.
    """

    def __init__(self, length: int, size: int):
        self.length, self.size = length, size
        self.byte_values = np.random.PCG64(0).random_raw(256)
        self.powers = np.full(TILE + length, HASH_BASE, np.uint64).cumprod()
        self.inverses = np.full(
            TILE + length, pow(HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()

    def runs(self, content: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        """Return runs covering each window exactly once, excluding windows that cross texts."""
        boundaries = np.sort(np.concatenate([offsets, offsets - self.length + 1]))
        tile_runs = [(np.empty(0, np.int64),) * 3 + (np.empty(0, bool),)]
        for tile_start in range(0, len(content) - self.length + 1, TILE):
            tile = content[tile_start : tile_start + TILE + self.length - 1]
            low, high = np.searchsorted(
                boundaries, [tile_start, tile_start + len(tile) - self.length + 1]
            )
            starts, *rest = self._tile_runs(tile, boundaries[low:high] - tile_start)
            tile_runs.append((starts + tile_start, *rest))
        starts, *rest = map(np.concatenate, zip(*tile_runs))
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + self.length <= offsets[text_idx + 1]
        return AnchorRuns(
            *(
                field[in_bounds]
                for field in (text_idx, starts - offsets[text_idx], *rest)
            )
        )

    def _tile_runs(
        self, tile: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        terms = self.byte_values.take(tile) * self.powers[: len(tile)]
        prefix_sums = np.cumulative_sum(terms, include_initial=True)
        hashes = (prefix_sums[self.size :] - prefix_sums[: -self.size]) * self.inverses[
            : len(prefix_sums) - self.size
        ]
        min_hashes = hashes
        width = 1
        hashes_per_window = self.length - self.size + 1
        while step := min(width, hashes_per_window - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step

        is_run_start = np.append(True, min_hashes[1:] != min_hashes[:-1])
        is_run_start[boundaries] = True
        starts = np.flatnonzero(is_run_start)
        # If the anchor slides out of the window but the minimum is unchanged, it must occur again.
        repeat_positions = np.flatnonzero(
            (hashes[: len(min_hashes) - 1] == min_hashes[1:]) & ~is_run_start[1:]
        )
        periodic = np.zeros(len(starts), bool)
        periodic[np.searchsorted(starts, repeat_positions, "right") - 1] = True
        windows = np.diff(starts, append=len(min_hashes))
        return starts, windows, min_hashes[starts].view(np.int64), periodic


def longest_previous_factors(
    content: np.ndarray, starts: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with any suffix earlier in ``starts``.

    In suffix order, the best match is the nearest smaller position on either side (Crochemore and
    Ilie, 2008). Results are capped at ``max_length``, and every suffix must be at least that long.
    """
    prefixes = sliding_window_view(content, max_length)[starts]
    suffix_array = np.argsort(
        prefixes.view(f"V{max_length}").ravel(), kind="stable"
    ).astype(np.int32)
    factors = np.zeros(len(starts), np.int64)
    for order in (suffix_array, suffix_array[::-1]):
        previous = previous_smaller(order)
        current = order[previous >= 0]
        previous = previous[previous >= 0]
        mismatches = np.ones((len(current), max_length + 1), bool)
        np.not_equal(
            prefixes[current], prefixes[previous], out=mismatches[:, :max_length]
        )
        factors[current] = np.maximum(factors[current], mismatches.argmax(axis=1))
    return factors


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Given distinct positions, return the nearest smaller value to the left of each, or -1."""
    # Sparse table: minima[k][i] is the minimum of the 2**k values ending at index i.
    minima = [np.insert(values, 0, -1)]
    while (width := 1 << (len(minima) - 1)) < len(values):
        next_level = minima[-1].copy()
        np.minimum(minima[-1][width:], minima[-1][:-width], out=next_level[width:])
        minima.append(next_level)
    indices = np.arange(len(values))
    for level in reversed(range(len(minima))):
        indices -= (minima[level][indices] > values) * (1 << level)
    return minima[0][indices]
