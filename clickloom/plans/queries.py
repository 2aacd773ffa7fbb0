"""End-to-end jobs that take a SparkSession and a data folder and publish to the shared folder."""

from __future__ import annotations

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.literals import double, text
from clickloom.layout import IMPRESSIONS, LINES, Layout
from clickloom.models.base import ClickModel
from clickloom.models.layers import DEEPFM
from clickloom.models.linear import LogisticModel
from clickloom.models.saved import load_stored_linear_model, load_stored_networks
from clickloom.operators.concurrency import run_concurrently
from clickloom.operators.sampling import Holdout
from clickloom.plans import monitoring, reports, search, training
from clickloom.sources.storage import new_scratch_path
from clickloom.sources.tables import read_table, table_path

# Spark config key for the number of workers used to train a network in these jobs.
WORKERS_CONFIG_KEY = "spark.clickloom.trainingWorkers"


def feature_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature analysis of the raw training lines and return its summary."""
    source = table_path(data_dir, "train_lines")
    return reports.feature_report(spark, source, new_scratch_path(spark, "features"))[
        "summary"
    ]


def profile_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profile of the valid training lines and return its column catalogue."""
    source = table_path(data_dir, "train_lines")
    return reports.profile_report(spark, source, new_scratch_path(spark, "profile"))[
        "columns"
    ]


def lr_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model on all impressions, save it and return its coefficients."""
    model = LogisticModel().fit(_read_impressions(spark, data_dir))
    model.save(new_scratch_path(spark, "logistic"))
    objective_expr = f"{double(model.equation.objective)} AS objective"
    return model.equation.to_table(spark).selectExpr(
        "term", "coefficient", objective_expr
    )


def sparse_logistic_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the sparse logistic model's regularization and save the best model."""
    impressions_df = _read_impressions(spark, data_dir)
    return search.search_penalty(
        impressions_df, new_scratch_path(spark, "search")
    ).drop("c")


def calibrated_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the stored logistic model on observed clicks and score all impressions."""
    model = load_stored_linear_model(spark, data_dir)
    output = new_scratch_path(spark, "calibration")
    return monitoring.calibrate(model, *_read_old_and_new(spark, data_dir), output)


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features and the stored logistic model's score by drift in new traffic."""
    model = load_stored_linear_model(spark, data_dir)
    output = new_scratch_path(spark, "drift")
    return monitoring.drift_report(model, *_read_old_and_new(spark, data_dir), output)


def feature_outage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored DeepFM model with each feature set to null in turn."""
    [model] = load_stored_networks(spark, data_dir, DEEPFM)
    impressions_df = _read_impressions(spark, data_dir)
    return monitoring.outage_report(
        model, impressions_df, new_scratch_path(spark, "outages")
    )


class _InjectedFailure(Exception):
    """Raised to deliberately abort a training attempt."""


def _read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions", spread=True)


def _read_old_and_new(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    new_df = read_table(spark, data_dir, "unlabelled_impressions", spread=True)
    return _read_impressions(spark, data_dir), new_df
