"""Versioned output directories, where a rerun supersedes earlier runs without deleting them.

Each run writes to its own subdirectory and adds a completion marker as its last step. An output
directory resolves to its latest complete run, so readers never see partial results or rows from
two runs, and a failed rerun leaves the last successful result in place.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from clickloom.errors import MissingInputError
from clickloom.sources import storage
from clickloom.sources.tables import create_small_table

COMPLETION_MARKER = "_COMPLETE"


@contextmanager
def publish(spark: SparkSession, output: str, name: str = "run") -> Iterator[str]:
    """Yield a new run directory under ``output`` and mark it complete if the block succeeds."""
    started_at = datetime.now(timezone.utc)
    run_dir = f"{output.rstrip('/')}/{name}-{started_at:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    yield run_dir
    storage.write_bytes(spark, f"{run_dir}/{COMPLETION_MARKER}", b"")


def list_published(spark: SparkSession, output: str, name: str = "run") -> list[str]:
    """List the complete run directories prefixed with ``name``, sorted by name, then start time."""
    markers = storage.find(spark, f"{output.rstrip('/')}/{name}-*/{COMPLETION_MARKER}")
    return [marker.removesuffix(f"/{COMPLETION_MARKER}") for marker in markers]


def get_latest_run(spark: SparkSession, output: str) -> str:
    """Return the directory of the latest complete run."""
    runs = list_published(spark, output)
    if not runs:
        raise MissingInputError(f"no complete run in {output}")
    return runs[-1]


def read_output(spark: SparkSession, output: str, table_name: str) -> DataFrame:
    """Read a table from a job's latest complete run."""
    return spark.read.parquet(f"{get_latest_run(spark, output)}/{table_name}")


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_table(
    df: DataFrame, table_name: str, output: str | None = None
) -> DataFrame:
    """Publish a single-table run to ``output``, which defaults to a new scratch path."""
    spark = df.sparkSession
    with publish(
        spark, output or storage.new_scratch_path(spark, table_name)
    ) as run_dir:
        return save_table(df, f"{run_dir}/{table_name}")


def write_text_file(
    template_lines: Sequence[str], entries_df: DataFrame, path: str
) -> None:
    """Write a single text file of any size without collecting it to the driver.

    Each row of ``entries_df`` holds a ``line`` to insert after the template line at index
    ``after``, ordered by ``place``. Executors sort and write the lines, and the resulting part
    files are then concatenated.
    """
    spark = entries_df.sparkSession
    template_df = create_small_table(
        spark, list(enumerate(template_lines)), "after INT, line STRING"
    )
    lines_df = template_df.unionByName(entries_df, allowMissingColumns=True).orderBy(
        "after", "place"
    )
    with storage.temporary_folder(spark, "document") as temp_dir:
        lines_df.select("line").write.text(temp_dir, compression="none")
        parts = storage.find(spark, f"{temp_dir}/part-*")
        storage.concatenate_files(
            spark, sorted(parts, key=lambda part: (len(part), part)), path
        )


def save_json(spark: SparkSession, path: str, document: dict) -> None:
    content = json.dumps(document, ensure_ascii=False, indent=2)
    storage.write_bytes(spark, path, content.encode("utf-8"))


def load_json(spark: SparkSession, path: str) -> dict:
    return json.loads(storage.read_bytes(spark, path))
