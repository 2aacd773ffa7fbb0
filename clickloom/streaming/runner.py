"""Helpers for running streaming queries over file sources."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickloom.sources import storage
from clickloom.sources.lines import is_parquet_path, with_file_metadata
from clickloom.sources.tables import LINE_SCHEMA

# Maximum number of files per micro-batch, so that a backlog is processed in resumable steps.
FILES_PER_BATCH = 1000

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(_to_stream_source_path(spark, path))


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a stream of raw lines from tab-separated files or a Parquet table of lines."""
    if is_parquet_path(spark, path):
        return read_stream(spark, path, LINE_SCHEMA, files_per_batch)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return with_file_metadata(
        reader.text(_to_stream_source_path(spark, path), lineSep="\n")
    )


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as "1 minute", or ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    return start(
        stream_df.writeStream.foreachBatch(process_batch),
        f"{output}/checkpoint",
        interval,
    )


def await_termination(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless another is set."""
    if spark.conf.get(STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)


def _to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, as the file source only accepts directories or globs."""
    storage.require_path_exists(spark, path)
    parent_dir, separator, name = path.rpartition("/")
    return (
        f"{parent_dir}{separator}{{{name}}}" if storage.is_file(spark, path) else path
    )
