"""Exact order statistics and quantiles of many columns at once, without sorting or shuffling rows.

The first scan builds a coarse histogram of each column to locate the bin containing each target
rank. Each subsequent scan covers only the unresolved columns and bins, at 4,096 times the
resolution. A rank is resolved once it is the first or last in its bin, or the bin has a single
distinct value. Count columns typically need one scan, a million continuous values two and a
trillion four. The amount of data collected depends on the resolution, not on the row count.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from clickloom.functions.cleaning import finite_or_null
from clickloom.functions.literals import array, double, number
from clickloom.operators.counts import summarise

# Histogram precision of each scan, in significant bits. The last scan groups by exact value.
GRID_BITS = (8, 20, 32, 44, 52, None)


class HistogramBin(NamedTuple):
    low: float
    high: float
    size: int


class OrderStatistics(NamedTuple):
    """A column's non-null count and the value at each requested 0-based rank."""

    size: int
    at_rank: dict[int, float]


def select_ranks[Name: Hashable](
    rows: DataFrame,
    columns: Mapping[Name, str],
    get_target_ranks: Callable[[dict[Name, int]], Mapping[Name, Iterable[int]]],
) -> dict[Name, OrderStatistics]:
    """Select non-null values by rank from expressions that are all BIGINT or all finite DOUBLE.

    ``get_target_ranks`` takes the non-null counts and returns the ranks to select per column.
    """
    bins: dict[Name, set[HistogramBin]] = {name: set() for name in columns}
    resolved: dict[Name, dict[int, float]] = {name: {} for name in columns}
    pending_columns = dict(columns)
    for bits in GRID_BITS:
        if not pending_columns:
            break
        for name, bin_ in _histogram(rows, pending_columns, bits):
            bins[name].add(bin_)
        sizes = {name: sum(bin_.size for bin_ in bins[name]) for name in columns}
        pending_columns = {}
        for name, ranks in get_target_ranks(sizes).items():
            resolved[name], unresolved_bins = _resolve_ranks(sorted(bins[name]), ranks)
            if unresolved_bins:
                bins[name] -= unresolved_bins
                pending_columns[name] = _mask_outside_bins(
                    columns[name], unresolved_bins
                )
    return {name: OrderStatistics(sizes[name], resolved[name]) for name in columns}


def exact_quantiles[Name: Hashable](
    rows: DataFrame,
    columns: Mapping[Name, str],
    steps: Sequence[int] | Mapping[Name, Sequence[int]],
    denominator: int,
) -> dict[Name, list[float]]:
    """Compute the ``step / denominator`` quantiles of each column's finite values.

    Quantile p lies at position p * (n - 1) of the sorted values, interpolated linearly. Positions
    use integer arithmetic, so a quantile that falls on a value is exactly that value. ``steps``
    can be shared by all columns or given per column. Columns with no finite values are omitted.
    """
    steps = steps if isinstance(steps, Mapping) else dict.fromkeys(columns, steps)

    def locate_quantile(step: int, size: int) -> tuple[int, int, float]:
        lower_rank, remainder = divmod(step * (size - 1), denominator)
        return lower_rank, lower_rank + bool(remainder), remainder / denominator

    def get_target_ranks(sizes: dict[Name, int]) -> dict[Name, list[int]]:
        return {
            name: [
                rank for step in steps[name] for rank in locate_quantile(step, size)[:2]
            ]
            for name, size in sizes.items()
            if size
        }

    def interpolate_quantile(step: int, stats: OrderStatistics) -> float:
        lower_rank, upper_rank, fraction = locate_quantile(step, stats.size)
        low = stats.at_rank[lower_rank]
        high = stats.at_rank[upper_rank]
        return min(low + (high - low) * fraction, high) + 0.0

    order_stats = select_ranks(
        rows,
        {name: finite_or_null(expr) for name, expr in columns.items()},
        get_target_ranks,
    )
    return {
        name: [interpolate_quantile(step, stats) for step in steps[name]]
        for name, stats in order_stats.items()
        if stats.size
    }


def _histogram[Name](
    rows: DataFrame, columns: Mapping[Name, str], bits: int | None
) -> list[tuple[Name, HistogramBin]]:
    values_df = rows.selectExpr(
        f"posexplode({array(columns.values())}) AS (position, value)"
    )
    bin_key = _round_to_bits("value", bits)
    binned_df = values_df.filter("value IS NOT NULL").selectExpr(
        "*", f"{bin_key} AS step"
    )
    histogram_df = summarise(
        binned_df, ["position", "step"], "min(value)", "max(value)", "count(*)"
    )
    names = list(columns)
    fields = (field.to_pylist() for field in histogram_df.drop("step").toArrow())
    return [
        (names[position], HistogramBin(*bin_stats))
        for position, *bin_stats in zip(*fields)
    ]


def _round_to_bits(value: str, bits: int | None) -> str:
    """Build a non-decreasing bin key by rounding to ``bits`` bits with Veltkamp splitting.

    The value is scaled down first, so that the largest doubles do not overflow.
    """
    if bits is None:
        return value
    scaled = f"({value} * {double(2.0 ** (bits - 54))})"
    product = f"({scaled} * {double(2 ** (53 - bits) + 1)})"
    return f"{product} - ({product} - {scaled})"


def _resolve_ranks(
    bins: list[HistogramBin], ranks: Iterable[int]
) -> tuple[dict[int, float], set[HistogramBin]]:
    cumulative_counts = list(accumulate(bin_.size for bin_ in bins))
    resolved, unresolved_bins = {}, set()
    for rank in ranks:
        bin_index = bisect_right(cumulative_counts, rank)
        bin_, offset_from_end = bins[bin_index], cumulative_counts[bin_index] - rank
        if offset_from_end == 1:
            resolved[rank] = bin_.high
        elif offset_from_end == bin_.size or bin_.low == bin_.high:
            resolved[rank] = bin_.low
        else:
            unresolved_bins.add(bin_)
    return resolved, unresolved_bins


def _mask_outside_bins(value: str, bins: Iterable[HistogramBin]) -> str:
    predicates = (
        f"({value} >= {number(low)} AND {value} <= {number(high)})"
        for low, high, _ in bins
    )
    return f"if({' OR '.join(predicates)}, {value}, NULL)"
