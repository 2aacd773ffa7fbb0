"""Cramér's V between categorical columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.literals import name_at_index
from clickloom.operators.column_pairs import pair_chi_squared_sums
from clickloom.operators.counts import cells, summarise
from clickloom.operators.lookup import LookupTable, found
from clickloom.sources.tables import create_small_table


def cramers_v(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute bias-corrected Cramér's V (Bergsma, 2013) for every pair of columns.

    Each pair uses the rows where both columns are non-null. Chi-squared / n is the sum of
    count^2 / (row total * column total) over the contingency table, minus 1, so empty cells
    never need to be materialised.
    """
    value_exprs = {name: f"string({name})" for name in columns}
    stats_lookup = LookupTable(_repeated_value_stats(df, value_exprs), "facts")
    # All totals are 1 for a value that occurs once, so it needs no lookup entry.
    singleton_stats = "-1" + ",1" * len(columns)
    sums_df = pair_chi_squared_sums(
        stats_lookup.attach(df.select(*columns), value_exprs),
        [
            f"nvl2({name}, coalesce({found(name)}, '{singleton_stats}'), NULL)"
            for name in columns
        ],
        df.count(),
    )
    pairs_df = create_small_table(
        df.sparkSession,
        [(pair_id, *names) for pair_id, names in enumerate(combinations(columns, 2))],
        "pair BIGINT, feature_a STRING, feature_b STRING",
    )
    corrected_phi2 = "greatest(0, cell_sum - 1 - (r - 1D) * (k - 1) / (n - 1))"
    min_levels = "least(r - pow(r - 1, 2) / (n - 1), k - pow(k - 1, 2) / (n - 1))"
    is_defined = "least(r, k) > 1 AND greatest(r, k) < n"
    return pairs_df.join(F.broadcast(sums_df), "pair", "left").selectExpr(
        "feature_a",
        "feature_b",
        "coalesce(n, 0) AS pair_rows",
        "coalesce(r, 0) AS levels_a",
        "coalesce(k, 0) AS levels_b",
        f"if({is_defined}, sqrt({corrected_phi2} / ({min_levels} - 1)), NULL) AS cramers_v",
    )


def _repeated_value_stats(df: DataFrame, value_exprs: dict[str, str]) -> DataFrame:
    """Return a comma-separated ``facts`` string for each value that occurs more than once.

    It contains the value's level ID, then each column's non-null count over rows with that value.
    """
    not_null_flags = [f"{name} IS NOT NULL AS _has_{name}" for name in value_exprs]
    non_null_df = cells(df, value_exprs.values(), "category", *not_null_flags).filter(
        "category IS NOT NULL"
    )
    totals_expr = f"concat_ws(',', {', '.join(f'count_if(_has_{name})' for name in value_exprs)}) AS totals"
    return (
        summarise(
            non_null_df, ["position", "category"], "count(*) AS seen", totals_expr
        )
        .filter("seen > 1")
        .selectExpr(
            f"{name_at_index(value_exprs, 'position')} AS feature",
            "category",
            "concat(monotonically_increasing_id(), ',', totals) AS facts",
        )
    )
