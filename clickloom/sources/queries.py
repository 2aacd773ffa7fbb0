"""Ingestion and sampling queries, each taking a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.cleaning import finite_or_null
from clickloom.layout import IMPRESSIONS
from clickloom.operators.sampling import first_rows, sample_rows
from clickloom.plans.ingest import ingest
from clickloom.sources.lines import TEST_FORMAT, TRAIN_FORMAT, read_lines
from clickloom.sources.storage import new_scratch_path
from clickloom.sources.tables import read_table, table_path


def ingest_train_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw labelled lines into a typed table, quarantining malformed lines."""
    source_path = table_path(data_dir, "train_lines")
    return ingest(
        spark, source_path, new_scratch_path(spark, "train"), TRAIN_FORMAT
    ).rows


def ingest_test_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw unlabelled lines into a typed table that is ready for scoring."""
    source_path = table_path(data_dir, "test_lines")
    return ingest(spark, source_path, new_scratch_path(spark, "test"), TEST_FORMAT).rows


def ingest_strict_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the training lines that match the declared types, and quarantine the rest."""
    source_path = table_path(data_dir, "train_lines")
    return ingest(
        spark, source_path, new_scratch_path(spark, "strict"), bad_numbers="quarantine"
    ).rows


def validate_train_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first validation error for each training line that a strict load would reject."""
    lines_df = read_lines(spark, table_path(data_dir, "train_lines"))
    return TRAIN_FORMAT.faults(lines_df).drop("raw_line")


def ingest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the line counts of each raw file so that no line is silently dropped."""
    train_df, test_df = (
        line_format.audit(
            read_lines(spark, table_path(data_dir, f"{origin}_lines"))
        ).selectExpr(f"'{origin}' AS origin", "*")
        for origin, line_format in (("train", TRAIN_FORMAT), ("test", TEST_FORMAT))
    )
    return train_df.union(test_df)


def get_first_impressions(
    spark: SparkSession, data_dir: str, limit: int = 10_000
) -> DataFrame:
    """Return the first ``limit`` impressions in file order, for a preview or a trial run."""
    df = first_rows(read_table(spark, data_dir, "impressions"), "impression_id", limit)
    return df.selectExpr(
        "impression_id", "int(row_no) AS row_no", *_get_cleaned_columns()
    )


def sample_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Return a random sample of the impressions that is reproducible across runs."""
    df = sample_rows(
        read_table(spark, data_dir, "impressions"), "impression_id", fraction
    )
    return df.selectExpr("impression_id", *_get_cleaned_columns())


def _get_cleaned_columns() -> list[str]:
    numeric_exprs = (
        f"{finite_or_null(name)} AS {name}" for name in IMPRESSIONS.numeric
    )
    return ["label", *numeric_exprs, *IMPRESSIONS.categorical]
