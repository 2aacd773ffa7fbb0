"""Plan sequence packing using only a histogram of item lengths.

This is the cutting-stock problem, solved by column generation (Gilmore and Gomory, 1961). The
problem size depends on the sequence capacity, not on the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many size classes, one per row of the linear program.
SIZE_CLASSES = 256
# The solver stops at this relative optimality gap, or after MAX_PRICINGS pricing iterations.
GAP = 1e-3
MAX_PRICINGS = 2000
ROUNDING_PASSES = 4


class Placement(NamedTuple):
    """Positions of ``count`` items of one length, starting at ``first_rank`` within that length.

    In the concatenated sequences, the items start at offset ``origin``, ``stride`` tokens apart.
    """

    length: int
    first_rank: int
    count: int
    origin: int
    stride: int


def plan_placements(
    histogram: dict[int, int], capacity: int, max_padding: float
) -> list[Placement]:
    """Assign every item a position, with no gaps between the items of a sequence.

    Items are packed unsplit into the rounded patterns whose padding fraction is at most
    ``max_padding``, ignoring length rounding. The remaining items are concatenated after those
    sequences and may cross a sequence boundary.
    """
    bucket_width = -(-capacity // SIZE_CLASSES)
    scaled_capacity = capacity // bucket_width
    remaining, lengths_by_size = dict(histogram), {}
    for length in sorted(histogram):
        lengths_by_size.setdefault(
            min(-(-length // bucket_width), scaled_capacity), []
        ).append(length)
    sizes = np.array(list(lengths_by_size), np.int64)
    demand = np.array(
        [sum(map(remaining.get, lengths)) for lengths in lengths_by_size.values()],
        np.int64,
    )
    placements, next_offset = [], 0

    def add_placement(length: int, count: int, offset: int, stride: int) -> None:
        placements.append(
            Placement(
                length, histogram[length] - remaining[length], count, offset, stride
            )
        )
        remaining[length] -= count

    for pattern, n_sequences in generate_rounded_patterns(
        sizes, demand, scaled_capacity, scaled_capacity * (1 - max_padding)
    ):
        # Runs of sequences with the same item lengths so far, as (first free offset, sequence count).
        runs = [(next_offset, n_sequences)]
        next_offset = next_offset + n_sequences * capacity
        for size in np.repeat(sizes, pattern)[::-1].tolist():
            pending_runs, runs = runs, []
            for offset, count in pending_runs:
                for length in lengths_by_size[size]:
                    if n_assigned := min(count, remaining[length]):
                        add_placement(length, n_assigned, offset, capacity)
                        runs.append((offset + length, n_assigned))
                        offset, count = (
                            offset + n_assigned * capacity,
                            count - n_assigned,
                        )
    for length, count in sorted(remaining.items(), reverse=True):
        if count:
            add_placement(length, count, next_offset, length)
            next_offset += count * length
    return placements


def generate_rounded_patterns(
    sizes: np.ndarray, demand: np.ndarray, room: int, min_fill: float
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield (pattern, sequence count) pairs that fill at least ``min_fill`` without exceeding demand.

    The LP solution is rounded down, then up while items remain. Residual demand is solved again.
    """
    demand = demand.copy()
    for _ in range(ROUNDING_PASSES):
        if not len(active_rows := np.flatnonzero(demand)):
            return
        columns, solution = solve_lp_relaxation(
            sizes[active_rows], demand[active_rows], room
        )
        patterns = np.zeros((len(solution), len(sizes)), np.int64)
        patterns[:, active_rows] = columns
        floor_counts, previous_demand = np.floor(solution + 1e-6), demand.sum()
        round_ups = [
            (pattern_idx, 1)
            for pattern_idx in np.argsort(floor_counts - solution, kind="stable")
        ]
        for pattern_idx, target_count in (*enumerate(floor_counts), *round_ups):
            pattern = patterns[pattern_idx]
            in_pattern = patterns[pattern_idx] > 0
            n_sequences = int(
                min(target_count, (demand[in_pattern] // pattern[in_pattern]).min())
            )
            if n_sequences > 0 and pattern @ sizes >= min_fill:
                demand -= n_sequences * pattern
                yield pattern, n_sequences
        if demand.sum() == previous_demand:
            return


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, room: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and fractional counts that meet demand in the fewest sequences.

    Uses the revised simplex method, starting from one pattern per size. The knapsack subproblem
    generates columns with negative reduced cost: their value at the current dual prices exceeds
    their cost of one sequence.
    """
    basis = np.diag(room // sizes)
    basis_inv = np.diag(1 / (room // sizes))
    # Perturb the demand slightly so that degenerate pivots do not stall the solver.
    solution = basis_inv @ (
        demand + 1e-5 * np.random.default_rng(0).random(len(demand))
    )
    lower_bound = demand @ (sizes / room)
    for _ in range(MAX_PRICINGS):
        duals = basis_inv.sum(axis=0)
        columns = solve_pricing_problem(sizes, duals, room)
        pattern_idx, size_idx = np.nonzero(columns)
        counts = columns[pattern_idx, size_idx]
        lower_bound = max(lower_bound, duals @ demand / (columns @ duals).max())
        if solution.sum() <= lower_bound * (1 + GAP):
            break
        for _ in range(len(sizes)):
            gains = np.bincount(pattern_idx, counts * duals[size_idx]) - 1
            if gains.max() < 1e-9:
                break
            entering = columns[gains.argmax()]
            direction = basis_inv[:, entering > 0] @ entering[entering > 0]
            candidate_rows = np.flatnonzero(direction > 1e-7)
            leaving = candidate_rows[
                np.argmin(solution[candidate_rows] / direction[candidate_rows])
            ]
            step = solution[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            solution = np.maximum(solution - step * direction, 0)
            basis[leaving], basis_inv[leaving], solution[leaving] = (
                entering,
                pivot_row,
                step,
            )
            duals -= gains.max() * pivot_row
    return basis, np.maximum(basis_inv @ demand, 0)


def solve_pricing_problem(
    sizes: np.ndarray, duals: np.ndarray, room: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, by solving one unbounded knapsack.

    ``sizes`` must be in ascending order.
    """
    best_value = np.zeros(room + 1)
    best_item = np.full(room + 1, -1)
    for capacity in range(sizes[0], room + 1):
        n_feasible = np.searchsorted(sizes, capacity, "right")
        candidate_values = (
            best_value[capacity - sizes[:n_feasible]] + duals[:n_feasible]
        )
        if candidate_values[best_idx := candidate_values.argmax()] > 0:
            best_value[capacity], best_item[capacity] = (
                candidate_values[best_idx],
                best_idx,
            )
    patterns = np.eye(len(sizes), dtype=np.int64)
    capacity = room - sizes
    while len(unfilled := np.flatnonzero(best_item[capacity] >= 0)):
        next_items = best_item[capacity[unfilled]]
        patterns[unfilled, next_items] += 1
        capacity[unfilled] -= sizes[next_items]
    return patterns
