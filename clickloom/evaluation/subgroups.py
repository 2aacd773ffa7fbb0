"""Model evaluation by subgroup, i.e. rows with the same value of a categorical feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.evaluation.metrics import GroupColumns, compute_auc_bounds, quality
from clickloom.functions.cleaning import fill_unknown
from clickloom.functions.literals import name_at_index
from clickloom.operators.counts import cells, summarise
from clickloom.operators.joins import size_aware_join
from clickloom.operators.ranking import top_n_per_group
from clickloom.sources.storage import materialize

# AUC is too noisy in smaller subgroups to rank them reliably.
MIN_SUBGROUP_ROWS = 100
TOP_K_SUBGROUPS = 10

# Grid resolution for screening subgroups, and the floating-point tolerance on their AUC bounds.
SCREENING_STEPS = 16
ROUNDING_TOLERANCE = 1e-9


def compute_subgroup_metrics(
    scored_df: DataFrame, model_cols: GroupColumns, feature: str
) -> DataFrame:
    """Compute ``quality`` metrics per feature value (scope 'group') and overall (scope 'all')."""
    scopes_expr = (
        f"stack(2, 'group', {fill_unknown(feature)}, 'all', 'ALL') AS (scope, subgroup)"
    )
    scoped_df = scored_df.selectExpr(*model_cols, "score", "label", scopes_expr)
    return quality(scoped_df, [*model_cols, "scope", "subgroup"]).drop(
        "positives", "negatives"
    )


def find_weakest_subgroups(
    scored_df: DataFrame,
    model_cols: GroupColumns,
    features: Sequence[str],
    min_rows: int = MIN_SUBGROUP_ROWS,
    listed: int = TOP_K_SUBGROUPS,
) -> DataFrame:
    """Return each model's ``listed`` subgroups with the lowest ROC AUC across all features.

    Ranking every score once per feature would dominate the cost, so subgroups are first pruned
    using cheap AUC bounds. Exact AUC is computed only when a subgroup's error bound is nonzero
    and fewer than ``listed`` other subgroups are guaranteed to have a lower AUC.
    """
    subgroup_cols = [*model_cols, "position", "category"]
    scored_df = materialize(scored_df.select(*model_cols, "score", "label", *features))
    unpivoted_df = cells(
        scored_df,
        map(fill_unknown, features),
        "category",
        *model_cols,
        "score",
        "label",
    )
    bounds_df = materialize(
        compute_auc_bounds(unpivoted_df, subgroup_cols, SCREENING_STEPS).filter(
            f"positives + negatives >= {min_rows} AND estimate IS NOT NULL"
        )
    )
    lowest_bounds_df = top_n_per_group(
        bounds_df, model_cols, ["estimate + error"], listed
    )
    cutoffs_df = summarise(lowest_bounds_df, model_cols, "max(estimate + error) AS bar")
    candidates_df = size_aware_join(bounds_df, cutoffs_df, model_cols).filter(
        f"estimate - error <= bar + {ROUNDING_TOLERANCE}"
    )
    inexact_groups_df = candidates_df.filter("error > 0").select(*subgroup_cols)
    exact_df = quality(
        size_aware_join(unpivoted_df, inexact_groups_df, subgroup_cols), subgroup_cols
    )
    metrics_df = exact_df.select(*subgroup_cols, "row_count", "positives", "auc").union(
        candidates_df.filter("error = 0").selectExpr(
            *subgroup_cols, "positives + negatives", "positives", "estimate"
        )
    )
    feature_metrics_df = metrics_df.selectExpr(
        "*", f"{name_at_index(features, 'position')} AS feature"
    )
    return top_n_per_group(
        feature_metrics_df, model_cols, ["auc", "feature", "category"], listed
    ).select(
        *model_cols, "rank_no", "feature", "category", "row_count", "positives", "auc"
    )
