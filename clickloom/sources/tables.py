"""Declared schemas and readers for the Parquet tables in a data directory."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.errors import InvalidInputError
from clickloom.layout import IMPRESSIONS
from clickloom.sources import storage

LINE_SCHEMA = "line_id BIGINT, file_name STRING, raw_line STRING"

SCHEMAS = {
    "impressions": IMPRESSIONS.schema(),
    "unlabelled_impressions": IMPRESSIONS.schema(labelled=False),
    "train_lines": LINE_SCHEMA,
    "test_lines": LINE_SCHEMA,
    "score_requests": "request_id BIGINT, requested_at TIMESTAMP, payload STRING",
    "score_log": "impression_id BIGINT, model_name STRING, score DOUBLE, scored_at TIMESTAMP",
    "epoch_scores": "impression_id BIGINT, run_name STRING, epoch_no INT, score DOUBLE",
    "saved_preprocessors": "artifact_name STRING, json_text STRING",
    "linear_terms": "term STRING, center DOUBLE, spread DOUBLE, coefficient DOUBLE",
    "linear_codes": "term STRING, code_in DOUBLE, code_out DOUBLE",
    "net_weights": "tensor_name STRING, dims ARRAY<INT>, weights ARRAY<FLOAT>",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name], spread)


def read_parquet(
    spark: SparkSession, path: str, schema: str, spread: bool = False
) -> DataFrame:
    """Read a Parquet file or directory, raising an error if a declared column is missing.

    Set ``spread`` for compute-heavy jobs: a table with too few row groups to occupy half the cores
    is then repartitioned across all of them. This option never shuffles larger tables.
    """
    storage.require_path_exists(spark, path)
    df = spark.read.schema(schema).parquet(path)
    footer, num_files = storage.read_first_footer(df)
    if footer is None:
        return df
    if missing_columns := [
        name for name in df.columns if name.lower() not in footer.columns
    ]:
        raise InvalidInputError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    parallelism = spark.sparkContext.defaultParallelism
    if spread and 2 * num_files * footer.row_groups < parallelism:
        return df.repartition(parallelism, df.columns[0])
    return df


def create_small_table(
    spark: SparkSession, records: list[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from local records, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )
