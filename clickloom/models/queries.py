"""Scoring queries for the stored models. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.evaluation.metrics import quality
from clickloom.layout import LINES
from clickloom.models.layers import DEEPFM, MLP
from clickloom.models.saved import load_stored_linear_model, load_stored_networks
from clickloom.operators.concurrency import run_concurrently
from clickloom.plans.serving import export_models, score_lines, score_rows
from clickloom.sources.lines import read_lines
from clickloom.sources.storage import new_scratch_path
from clickloom.sources.tables import read_table, table_path


def score_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled impressions with the stored logistic model and write the probabilities."""
    model = load_stored_linear_model(spark, data_dir)
    return score_rows(
        model,
        _read_unlabelled_impressions(spark, data_dir),
        new_scratch_path(spark, "scores"),
    )


def score_test_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw test lines with the stored logistic model, quarantining malformed lines."""
    model = load_stored_linear_model(spark, data_dir).with_layout(LINES)
    lines_df = read_lines(spark, table_path(data_dir, "test_lines"))
    return score_lines(model, lines_df, new_scratch_path(spark, "scores"))


def score_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled impressions with the stored two-layer MLP and write the probabilities."""
    [model] = load_stored_networks(spark, data_dir, MLP)
    scored_df = score_rows(
        model,
        _read_unlabelled_impressions(spark, data_dir),
        new_scratch_path(spark, "scores"),
    )
    return scored_df.drop("predicted_label")


def score_deepfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled impressions with the stored DeepFM and write the probabilities."""
    [model] = load_stored_networks(spark, data_dir, DEEPFM)
    scored_df = score_rows(
        model,
        _read_unlabelled_impressions(spark, data_dir),
        new_scratch_path(spark, "scores"),
    )
    return scored_df.drop("predicted_label")


def fm_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored DeepFM's second-order score contribution per unlabelled impression."""
    [model] = load_stored_networks(spark, data_dir, DEEPFM)
    return model.pairwise_effect(_read_unlabelled_impressions(spark, data_dir))


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute evaluation metrics for the three stored models on all labelled impressions."""
    impressions_df = read_table(spark, data_dir, "impressions", spread=True)
    linear_scores_df, (mlp, deepfm) = run_concurrently(
        spark,
        lambda: load_stored_linear_model(spark, data_dir).score(impressions_df),
        lambda: load_stored_networks(spark, data_dir, MLP, DEEPFM),
    )
    network_scores_df = (
        mlp.preprocessor.vectors(impressions_df, "double")
        .withColumns(
            {
                "mlp": mlp.probability("features"),
                "deepfm": deepfm.probability("features"),
            }
        )
        .unpivot("label", ["mlp", "deepfm"], "model_name", "score")
    )
    scored_df = network_scores_df.union(
        linear_scores_df.select("label", F.lit("linear"), "probability")
    )
    return quality(scored_df, ["model_name"]).drop("positives", "negatives")


def portable_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored models as PMML and ONNX and validate each on all unlabelled impressions."""
    linear, (mlp, deepfm) = run_concurrently(
        spark,
        lambda: load_stored_linear_model(spark, data_dir),
        lambda: load_stored_networks(spark, data_dir, MLP, DEEPFM),
    )
    models = {"linear": linear, "mlp": mlp, "deepfm": deepfm}
    return export_models(
        models,
        _read_unlabelled_impressions(spark, data_dir),
        new_scratch_path(spark, "export"),
    )


def _read_unlabelled_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unlabelled_impressions", spread=True)
