"""Evaluation queries for served and logged scores. Each takes a session and a data directory.

A logged score is evaluated if it is in [0, 1] and matches an impression. Scores are not
deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.evaluation import metrics, subgroups
from clickloom.layout import IMPRESSIONS
from clickloom.sources.tables import read_table

MODEL_KEYS = ["model_name"]


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served model's confusion matrix, accuracy, precision and recall at 0.5."""
    return metrics.compute_confusion_metrics(
        _read_served_scores(spark, data_dir), MODEL_KEYS
    )


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served model's exact ROC AUC."""
    metrics_df = metrics.quality(_read_served_scores(spark, data_dir), MODEL_KEYS)
    return metrics_df.select(*MODEL_KEYS, "positives", "negatives", "auc")


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each served model's ROC AUC to within 0.002, usually without sorting the scores."""
    return metrics.estimate_auc(_read_served_scores(spark, data_dir), MODEL_KEYS)


def model_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each served model's log loss with a baseline that always predicts the click rate."""
    return metrics.compute_log_loss_with_baseline(
        _read_served_scores(spark, data_dir), MODEL_KEYS
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served model's precision-recall and ROC curves for threshold selection."""
    return metrics.compute_pr_roc_curves(
        _read_served_scores(spark, data_dir), MODEL_KEYS
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served model's exact area under the precision-recall curve."""
    return metrics.average_precision(_read_served_scores(spark, data_dir), MODEL_KEYS)


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted with observed click rates in each score decile of each served model."""
    return metrics.calibration(_read_served_scores(spark, data_dir), MODEL_KEYS)


def subgroup_metrics(
    spark: SparkSession, data_dir: str, feature: str = "c1"
) -> DataFrame:
    """Evaluate each served model overall and for each value of a feature (the site by default)."""
    return subgroups.compute_subgroup_metrics(
        _read_served_scores(spark, data_dir, feature, spread=True), MODEL_KEYS, feature
    )


def weakest_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each served model's ten lowest-AUC subgroups across all categorical features."""
    features = IMPRESSIONS.categorical
    return subgroups.find_weakest_subgroups(
        _read_served_scores(spark, data_dir, *features, spread=True),
        MODEL_KEYS,
        features,
    )


def epoch_validation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics for every logged epoch and flag each training run's best epoch."""
    return metrics.compute_epoch_history(
        _read_labelled_scores(spark, data_dir, "epoch_scores"), ["run_name"]
    )


def prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's served scores without labels, including the invalid score count."""
    return metrics.summarise_scores(
        read_table(spark, data_dir, "score_log"), MODEL_KEYS
    )


def _read_served_scores(
    spark: SparkSession, data_dir: str, *extra_cols: str, spread: bool = False
) -> DataFrame:
    return _read_labelled_scores(
        spark, data_dir, "score_log", *extra_cols, spread=spread
    )


def _read_labelled_scores(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    *extra_cols: str,
    spread: bool = False,
) -> DataFrame:
    scores_df = read_table(spark, data_dir, table_name, spread)
    impressions_df = read_table(spark, data_dir, "impressions", spread)
    return metrics.join_labels(
        scores_df, impressions_df, IMPRESSIONS.row_id, *extra_cols
    )
