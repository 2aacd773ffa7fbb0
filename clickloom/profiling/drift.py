"""Feature drift between old and new traffic, measured by the population stability index (PSI).

The two tables are unioned and counted in one pre-aggregated shuffle, with the label column
reused to flag new rows. There are no joins, so data skew adds no extra cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.features.binning import NUM_BINS
from clickloom.features.vocabulary import IS_UNKNOWN, MIN_COUNT
from clickloom.functions.cleaning import is_finite
from clickloom.functions.literals import array, double
from clickloom.functions.measures import information_value_term
from clickloom.operators.counts import (
    cells,
    filled_category_counts,
    aggregate_by_feature,
    summarise,
)
from clickloom.operators.ranking import with_rank
from clickloom.operators.selection import select_ranks
from clickloom.sources.tables import create_small_table


def numeric_bins(
    old: DataFrame, new: DataFrame, features: Sequence[str], bins: int = NUM_BINS
) -> DataFrame:
    """Return ``feature, kind, lower_edge, upper_edge, old_count, new_count`` per non-empty bin.

    Bin edges are the old values at the exact ranks k * (n - 1) // ``bins``. A 'range' bin includes
    its upper edge, and unbounded edges are null. Null and non-finite values go in 'missing'.
    """

    def get_edge_ranks(counts: dict[str, int]) -> dict[str, list[int]]:
        steps = range(1, bins)
        return {
            name: [k * (n - 1) // bins for k in steps]
            for name, n in counts.items()
            if n
        }

    finite_exprs = {
        name: f"if({is_finite(name)}, double({name}), NULL)" for name in features
    }
    order_stats = select_ranks(old, finite_exprs, get_edge_ranks)
    padded_edges = (
        (sorted(set(order_stats[f].at_rank.values())) + [None] * bins)[:bins]
        for f in features
    )
    edges_expr = (
        f"{array(array(map(double, edges)) for edges in padded_edges)}[position]"
    )
    bin_expr = " + ".join(
        ["0", *(f"if(value > cuts[{k}], 1, 0)" for k in range(bins - 1))]
    )
    binned_df = (
        cells(
            _union_old_and_new(old, new, features),
            finite_exprs.values(),
            "value",
            "label",
        )
        .selectExpr("*", f"{edges_expr} AS cuts")
        .selectExpr("*", f"nvl2(value, {bin_expr}, NULL) AS bin_no")
    )
    return aggregate_by_feature(
        binned_df,
        features,
        "if(bin_no IS NULL, 'missing', 'range') AS kind",
        f"get({edges_expr}, bin_no - 1) AS lower_edge",
        f"get({edges_expr}, bin_no) AS upper_edge",
        "count_if(label = 0) AS old_count",
        "count_if(label = 1) AS new_count",
        by=["bin_no"],
    ).drop("bin_no")


def category_bins(
    old: DataFrame, new: DataFrame, features: Sequence[str], min_count: int = MIN_COUNT
) -> DataFrame:
    """Return ``feature, kind, category, old_count, new_count`` per non-empty bin.

    A value needs at least ``min_count`` old rows to get its own 'category' bin. Null and 'UNK'
    go in 'missing', and all remaining values in 'other'.
    """
    counts = filled_category_counts(
        _union_old_and_new(old, new, features), features
    ).selectExpr(
        "feature",
        "category",
        "row_count - click_count AS old_count",
        "click_count AS new_count",
    )
    kind_expr = f"""CASE WHEN {IS_UNKNOWN} THEN 'missing' WHEN old_count >= {min_count} THEN 'category'
                    ELSE 'other' END"""
    binned_df = counts.filter("old_count + new_count > 0").selectExpr(
        "* EXCEPT (category)",
        f"{kind_expr} kind",
        f"if({kind_expr} = 'category', category, NULL) category",
    )
    agg_exprs = ("sum(old_count) AS old_count", "sum(new_count) AS new_count")
    return summarise(binned_df, ["feature", "kind", "category"], *agg_exprs)


def rank_by_psi(
    bins: DataFrame, features: Sequence[str], old_row_count: int, new_row_count: int
) -> DataFrame:
    """Return each feature's ``psi`` and missing-value shares, ranked by descending PSI.

    An empty table has a share of 0 in every bin.
    """
    old_share = f"(old_count / {max(old_row_count, 1)}L)"
    new_share = f"(new_count / {max(new_row_count, 1)}L)"
    features_df = create_small_table(
        bins.sparkSession, [(name,) for name in features], "feature STRING"
    )
    psi_df = summarise(
        bins.unionByName(features_df, allowMissingColumns=True),
        ["feature"],
        "count(kind) AS bin_count",
        f"coalesce(sum({information_value_term(new_share, old_share)}), 0) AS psi",
        f"sum(if(kind = 'missing', {old_share}, 0)) AS old_missing_share",
        f"sum(if(kind = 'missing', {new_share}, 0)) AS new_missing_share",
    )
    return with_rank(psi_df, ["round(psi, 9) DESC", "feature"])


def _union_old_and_new(
    old: DataFrame, new: DataFrame, features: Sequence[str]
) -> DataFrame:
    return old.selectExpr("0 AS label", *features).union(
        new.selectExpr("1 AS label", *features)
    )
