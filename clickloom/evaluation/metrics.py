"""Exact evaluation metrics for scored rows, grouped by arbitrary columns.

Inputs must have ``score``, ``label`` and non-null grouping columns. Rows are first aggregated by
distinct score to handle ties, and rank-based metrics are then computed per slice (a contiguous
score range). This avoids task skew from a dominant model or a constant score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.functions import measures
from clickloom.functions.literals import double
from clickloom.operators.counts import summarise
from clickloom.operators.joins import size_aware_join, skew_join
from clickloom.operators.ranking import (
    SLICE_COLUMN,
    over,
    running_totals,
    sum_preceding,
    totals_within_slices,
)
from clickloom.sources.storage import materialize

GroupColumns = Sequence[str]

AUC_TOLERANCE = 0.002

# Binning grid for the AUC estimate: bins per unit of log-odds, and the maximum absolute log-odds.
GRID_STEPS = 512
GRID_MAX_LOG_ODDS = 20

# Partial aggregates that ``quality`` needs for each score slice, with their SQL types.
SLICE_SUM_TYPES = {
    "positives": "BIGINT",
    "negatives": "BIGINT",
    "score_sum": "DOUBLE",
    "correct": "BIGINT",
    "loss": "DOUBLE",
    "ordered_pairs": "DOUBLE",
}
SLICE_SUM_EXPRS = [f"sum({name}) AS {name}" for name in SLICE_SUM_TYPES]


def join_labels(
    scores_df: DataFrame, labels_df: DataFrame, row_id: str, *extra_cols: str
) -> DataFrame:
    """Join scores in [0, 1] to their label and ``extra_cols``, dropping unmatched scores."""
    valid_df = scores_df.filter(measures.is_probability("score"))
    return skew_join(valid_df, labels_df.select(row_id, "label", *extra_cols), [row_id])


def count_labels_by_score(scored_df: DataFrame, group_cols: GroupColumns) -> DataFrame:
    """Count positive and negative labels per group and distinct score."""
    return summarise(
        scored_df,
        [*group_cols, "score"],
        "count_if(label = 1) AS positives",
        "count_if(label = 0) AS negatives",
    )


def quality(scored_df: DataFrame, group_cols: GroupColumns) -> DataFrame:
    """Compute row count, click rate, mean score, accuracy, log loss and ROC AUC per group.

    AUC is the fraction of (positive, negative) pairs ranked correctly, with ties counting as half.
    Pairs are counted both within each score slice and between a slice and all lower slices.
    """
    sliced_df = totals_within_slices(
        count_labels_by_score(scored_df, group_cols), group_cols, ["score"], "negatives"
    )
    per_score_df = sliced_df.selectExpr(
        "*",
        "(positives + negatives) * score AS score_sum",
        f"if({measures.predicts_click('score')}, positives, negatives) AS correct",
        f"""positives * {measures.capped_negative_log("score")}
            + negatives * {measures.capped_negative_log("1 - score")} AS loss""",
        "positives * (negatives_before + negatives / 2) AS ordered_pairs",
    )
    return aggregate_slice_metrics(
        summarise(per_score_df, [*group_cols, SLICE_COLUMN], *SLICE_SUM_EXPRS),
        group_cols,
    )


def aggregate_slice_metrics(
    slices_df: DataFrame, group_cols: GroupColumns
) -> DataFrame:
    """Combine the per-slice aggregates in ``SLICE_SUM_TYPES`` into the ``quality`` metrics.

    Slices must be numbered in ascending score order.
    """
    preceding_negatives = sum_preceding("negatives", group_cols, [SLICE_COLUMN])
    per_slice_df = slices_df.selectExpr(
        "* EXCEPT (ordered_pairs)",
        f"ordered_pairs + double(positives) * {preceding_negatives} AS ordered_pairs",
    )
    return (
        summarise(per_slice_df, group_cols, *SLICE_SUM_EXPRS)
        .selectExpr("*", "positives + negatives AS row_count")
        .selectExpr(
            *group_cols,
            "row_count",
            "positives",
            "negatives",
            "positives / row_count AS click_rate",
            "score_sum / row_count AS mean_score",
            "correct / row_count AS accuracy",
            "loss / row_count AS log_loss",
            "try_divide(ordered_pairs, double(positives) * negatives) AS auc",
        )
    )


def compute_auc_bounds(
    scored_df: DataFrame, group_cols: GroupColumns, grid_steps: int = GRID_STEPS
) -> DataFrame:
    """Compute a ROC AUC ``estimate`` and its maximum ``error`` per group.

    Scores are binned on a fixed log-odds grid, so the bin count is bounded regardless of group
    size. Pairs within a bin count as half and are the only source of error. A bin with a single
    distinct score adds no error.
    """
    log_odds = f"if(score = 1, {GRID_MAX_LOG_ODDS}, coalesce(ln(score / (1 - score)), -{GRID_MAX_LOG_ODDS}))"
    bin_expr = f"floor({grid_steps} * greatest(least({log_odds}, {GRID_MAX_LOG_ODDS}), -{GRID_MAX_LOG_ODDS}))"
    histogram_df = summarise(
        scored_df.selectExpr("*", f"{bin_expr} AS step"),
        [*group_cols, "step"],
        "count_if(label = 1) AS positives",
        "count_if(label = 0) AS negatives",
        "min(score) < max(score) AS mixed",
    )
    pair_count = "double(sum(positives)) * sum(negatives)"
    return summarise(
        histogram_df.selectExpr(
            "*", f"{sum_preceding('negatives', group_cols, ['step'])} AS lower"
        ),
        group_cols,
        "sum(positives) AS positives",
        "sum(negatives) AS negatives",
        f"try_divide(sum(positives * (lower + negatives / 2)), {pair_count}) AS estimate",
        f"try_divide(sum(if(mixed, positives / 2 * negatives, 0)), {pair_count}) AS error",
    )


def estimate_auc(
    scored_df: DataFrame, group_cols: GroupColumns, tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Estimate ROC AUC to within ``tolerance``, usually without sorting the scores.

    Falls back to exact AUC only for groups whose scores are too tightly clustered for
    ``compute_auc_bounds`` to meet the tolerance.
    """
    bounds_df = materialize(compute_auc_bounds(scored_df, group_cols))
    exceeds_tolerance = f"error > {double(tolerance)}"
    approx_df = bounds_df.filter(f"({exceeds_tolerance}) IS NOT TRUE").drop("error")
    fallback_groups_df = bounds_df.filter(exceeds_tolerance).select(*group_cols)
    if fallback_groups_df.isEmpty():
        return approx_df
    exact_df = quality(
        size_aware_join(scored_df, fallback_groups_df, group_cols), group_cols
    )
    return approx_df.union(
        exact_df.select(*group_cols, "positives", "negatives", "auc")
    )


def compute_confusion_metrics(
    scored_df: DataFrame, group_cols: GroupColumns
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision and recall at the 0.5 threshold."""
    is_predicted_click = measures.predicts_click("score")
    return summarise(
        scored_df,
        group_cols,
        f"count_if({is_predicted_click} AND label = 1) AS true_pos",
        f"count_if({is_predicted_click} AND label = 0) AS false_pos",
        f"count_if(NOT {is_predicted_click} AND label = 1) AS false_neg",
        f"count_if(NOT {is_predicted_click} AND label = 0) AS true_neg",
    ).selectExpr(
        "*",
        "try_divide(true_pos + true_neg, true_pos + false_pos + false_neg + true_neg) AS accuracy",
        "try_divide(true_pos, true_pos + false_pos) AS precision_rate",
        "try_divide(true_pos, true_pos + false_neg) AS recall_rate",
    )


def compute_log_loss_with_baseline(
    scored_df: DataFrame, group_cols: GroupColumns
) -> DataFrame:
    """Compute log loss for the scores and for a baseline that predicts the group's click rate."""
    baseline_expr = f"""click_rate * {measures.capped_negative_log("click_rate")}
                   + (1 - click_rate) * {measures.capped_negative_log("1 - click_rate")}"""
    return summarise(
        scored_df,
        group_cols,
        "count(*) AS row_count",
        "avg(label) AS click_rate",
        f"avg({measures.log_loss('score', 'label')}) AS log_loss",
    ).selectExpr("*", f"{baseline_expr} AS baseline_log_loss")


def compute_pr_roc_curves(scored_df: DataFrame, group_cols: GroupColumns) -> DataFrame:
    """Compute the precision-recall and ROC curves, with one point per distinct score."""
    return _count_labels_by_threshold(scored_df, group_cols).selectExpr(
        *group_cols,
        "score AS threshold",
        "true_pos",
        "false_pos",
        "true_pos / (true_pos + false_pos) AS precision_rate",
        "try_divide(true_pos, positives_total) AS recall_rate",
        "try_divide(false_pos, negatives_total) AS false_pos_rate",
    )


def average_precision(scored_df: DataFrame, group_cols: GroupColumns) -> DataFrame:
    """Compute mean precision over positive rows, using each row's score as the threshold."""
    precision_sum = "sum(positives * (true_pos / (true_pos + false_pos)))"
    return summarise(
        _count_labels_by_threshold(scored_df, group_cols),
        group_cols,
        "sum(positives + negatives) AS row_count",
        "sum(positives) AS positives",
        f"try_divide({precision_sum}, sum(positives)) AS average_precision",
    )


def calibration(scored_df: DataFrame, group_cols: GroupColumns) -> DataFrame:
    """Compare predicted and observed click rates per score decile; tied scores share a decile."""
    counts_df = summarise(
        scored_df, [*group_cols, "score"], "count(*) AS size", "sum(label) AS clicks"
    )
    cumulative_df = running_totals(counts_df, group_cols, ["score"], ["size"])
    return summarise(
        cumulative_df.selectExpr("*", "int(10 * size_before div size_total) AS decile"),
        [*group_cols, "decile"],
        "sum(size) AS row_count",
        "min(score) AS min_score",
        "max(score) AS max_score",
        "least(greatest(sum(size * score) / sum(size), min(score)), max(score)) AS mean_score",
        "sum(clicks) AS click_count",
        "sum(clicks) / sum(size) AS click_rate",
    )


def compute_epoch_history(
    scored_df: DataFrame, run_cols: GroupColumns = ()
) -> DataFrame:
    """Compute validation metrics per run and ``epoch_no``, flagging each run's best epoch.

    The best epoch has the highest AUC; ties go to the earliest epoch.
    """
    epoch_metrics_df = quality(scored_df, [*run_cols, "epoch_no"])
    return epoch_metrics_df.selectExpr(
        *run_cols,
        "epoch_no",
        "row_count AS val_rows",
        "log_loss AS val_loss",
        "auc AS val_auc",
        "accuracy AS val_accuracy",
        f"coalesce(max(auc) {over(run_cols, ['epoch_no'])}, 0) AS best_auc_so_far",
        f"auc IS NOT NULL AND row_number() {over(run_cols, ['auc DESC', 'epoch_no'])} = 1 AS is_best",
    )


def summarise_scores(scores_df: DataFrame, group_cols: GroupColumns = ()) -> DataFrame:
    """Count valid and invalid scores and summarise the valid ones. Labels are not required."""
    valid_score_expr = f"if({measures.is_probability('score')}, score, NULL)"
    return summarise(
        scores_df.selectExpr(*group_cols, f"{valid_score_expr} AS score"),
        group_cols,
        "count(score) AS valid_count",
        "count_if(score IS NULL) AS invalid_count",
        "avg(score) AS mean_score",
        "min(score) AS min_score",
        "max(score) AS max_score",
        f"count_if({measures.predicts_click('score')}) AS predicted_clicks",
    )


def _count_labels_by_threshold(
    scored_df: DataFrame, group_cols: GroupColumns
) -> DataFrame:
    """Count the positives and negatives at or above each distinct score."""
    counts_df = count_labels_by_score(scored_df, group_cols)
    return running_totals(
        counts_df, group_cols, ["score DESC"], ["positives", "negatives"]
    ).selectExpr(
        "*",
        "positives_before + positives AS true_pos",
        "negatives_before + negatives AS false_pos",
    )
