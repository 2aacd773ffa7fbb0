"""Queries that run the streaming jobs on a data directory until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.models.saved import load_stored_linear_model
from clickloom.sources.storage import new_scratch_path
from clickloom.sources.tables import SCHEMAS, read_table, table_path
from clickloom.streaming import intake, runner, summaries


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw training lines as they arrive and return per-file ingestion counts."""
    job = intake.LineIntake(spark, new_scratch_path(spark, "lines"))
    return _run_streaming_job(job, data_dir, "train_lines")


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming requests and score them with the stored logistic model."""
    model = load_stored_linear_model(spark, data_dir)
    job = intake.RequestScoring(spark, new_scratch_path(spark, "requests"), model)
    return _run_streaming_job(job, data_dir, "score_requests")


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update category counts as impressions arrive and return the frequent categories."""
    job = summaries.RunningVocabulary(spark, new_scratch_path(spark, "vocabulary"))
    return _run_streaming_job(job, data_dir, "impressions")


def stream_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running profile of the numeric features per label as impressions arrive."""
    job = summaries.RunningNumericProfile(spark, new_scratch_path(spark, "profile"))
    return _run_streaming_job(job, data_dir, "impressions")


def stream_hourly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each served model's hourly accuracy and log loss, including late-arriving scores."""
    labelled_df = read_table(spark, data_dir, "impressions")
    job = summaries.HourlyQuality(
        spark, new_scratch_path(spark, "quality"), labelled_df
    )
    return _run_streaming_job(job, data_dir, "score_log")


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest score per impression and model from the score log stream."""
    job = summaries.LatestScores(spark, new_scratch_path(spark, "scores"))
    return _run_streaming_job(job, data_dir, "score_log")


def _run_streaming_job(job, data_dir: str, table_name: str) -> DataFrame:
    stream_df = runner.read_stream(
        job.spark, table_path(data_dir, table_name), SCHEMAS[table_name]
    )
    runner.await_termination(*job.start(stream_df))
    return job.result()
