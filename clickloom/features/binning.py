"""Binning of numeric features.

Bins are right-closed: bin j covers (edge j, edge j + 1], and bin 0 also includes its lower edge.
This differs from Spark's bucketizers, which are left-closed. Features that cannot be binned are
omitted from the edges mapping.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from clickloom.functions.cleaning import is_finite
from clickloom.functions.literals import array, double, without_whole_stage_codegen
from clickloom.operators.counts import (
    filter_finite,
    unpivot_numeric,
    aggregate_by_feature,
)
from clickloom.operators.selection import exact_quantiles

BinEdges = dict[str, list[float]]

NUM_BINS = 10

# Fraction of the value range by which the first equal-width bin is extended to include the minimum.
EDGE_MARGIN = 0.001


def equal_frequency_edges(
    rows: DataFrame, features: Sequence[str], bins: int = NUM_BINS
) -> BinEdges:
    """Compute bin edges from each feature's distinct exact quantiles."""
    return deduplicate_edges(
        exact_quantiles(rows, {f: f for f in features}, range(bins + 1), bins)
    )


def deduplicate_edges(quantiles: Mapping[str, Sequence[float]]) -> BinEdges:
    """Deduplicate quantiles into sorted bin edges, omitting features with a single distinct value."""
    return {
        name: sorted(set(edges))
        for name, edges in quantiles.items()
        if len(set(edges)) > 1
    }


def compute_value_ranges(
    rows: DataFrame, features: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return each feature's finite minimum and maximum, omitting features with no finite values."""
    values_df = filter_finite(unpivot_numeric(rows, features))
    ranges_df = aggregate_by_feature(values_df, features, "min(value)", "max(value)")
    return {name: (low, high) for name, low, high in ranges_df.collect()}


def equal_width_edges(
    rows: DataFrame, features: Sequence[str], bins: int = NUM_BINS
) -> BinEdges:
    """Compute evenly spaced bin edges over each feature's range.

    A constant feature uses a narrow range centred on its value.
    """

    def build_edges(low: float, high: float) -> list[float]:
        if low == high:
            return [
                low + EDGE_MARGIN * (abs(low) or 1) * (2 * j - bins) / bins
                for j in range(bins + 1)
            ]
        width = (high - low) / bins
        return [
            low - EDGE_MARGIN * (high - low),
            *(low + j * width for j in range(1, bins)),
            high,
        ]

    return {
        name: build_edges(*bounds)
        for name, bounds in compute_value_ranges(rows, features).items()
    }


def compute_bin_counts(
    rows: DataFrame, features: Sequence[str], edges: BinEdges
) -> DataFrame:
    """Return the edges, row count (``total``) and click count (``bad``) of each non-empty bin."""
    max_edge_count = max(map(len, edges.values()), default=2)
    padded_edges = (
        (edges.get(name, []) + [math.inf] * max_edge_count)[:max_edge_count]
        for name in features
    )
    edges_expr = f"{array(array(map(double, feature_edges)) for feature_edges in padded_edges)}[position]"
    binned_df = (
        filter_finite(unpivot_numeric(rows, features))
        .selectExpr("*", f"{edges_expr} AS edges")
        .selectExpr(
            "*",
            f"{_bin_index_expr('value', [f'edges[{j}]' for j in range(max_edge_count)])} AS bin_no",
        )
    )
    return aggregate_by_feature(
        binned_df,
        features,
        f"{edges_expr}[bin_no] AS lower_edge",
        f"{edges_expr}[bin_no + 1] AS upper_edge",
        "count(*) AS total",
        "sum(label) AS bad",
        by=["bin_no"],
    ).filter(f"lower_edge < {double(math.inf)}")


def assign_bins(rows: DataFrame, features: Sequence[str], edges: BinEdges) -> DataFrame:
    """Replace each feature value with its bin index.

    Missing or non-finite values, and features without bin edges, become null. Values outside the
    fitted range are assigned to the first or last bin.
    """
    bin_exprs = dict.fromkeys(features, "int(NULL)") | {
        name: f"if({is_finite(name)}, {_bin_index_expr(name, list(map(double, edges[name])))}, NULL)"
        for name in features
        if name in edges
    }
    passthrough_cols = [name for name in rows.columns if name not in bin_exprs]
    return rows.selectExpr(*passthrough_cols, *without_whole_stage_codegen(bin_exprs))


def _bin_index_expr(value_expr: str, edge_exprs: Sequence[str]) -> str:
    return " + ".join(
        ["0", *(f"int({value_expr} > {edge})" for edge in edge_exprs[1:-1])]
    )
