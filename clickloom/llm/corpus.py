"""Corpus table readers, document keys and storage for intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.sources.storage import temporary_folder
from clickloom.sources.tables import read_parquet, table_path

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

DOCUMENT_KEY_COLUMNS = ("ordinal", "version")
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Intermediate rows can be megabytes each, so the writer checks the row group size after every row.
INTERMEDIATE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

# Spark's default batch sizes suit narrow rows. A text batch takes tens of megabytes in each of the
# JVM heap, the Arrow buffers and the Python worker, and executors rarely release that memory.
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": 64,
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20,
}

MaterialiseFn = Callable[[DataFrame], DataFrame]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(
        spark, table_path(data_dir, "documents"), DOCUMENTS_SCHEMA, spread=True
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``vec_id, embedding, label``, keeping the stored precision and label type."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def valid_utf8_text() -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return F.expr("make_valid_utf8(coalesce(string(text), ''))")


def build_document_key() -> list[Column]:
    """Build the non-null ``DOCUMENT_KEY_COLUMNS`` used to identify and sort documents.

    Documents sort by ID, nulls last. Rows with the same ID but different text are distinct
    documents, sorted by text hash. Rows with the same ID and text are the same document.
    """
    return [
        F.expr(f"coalesce(bigint(doc_id), {2**63 - 1}L)").alias("ordinal"),
        F.expr("xxhash64(text)").alias("version"),
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY_COLUMNS`` and nest the input in a ``row`` struct to avoid name clashes."""
    return docs.select(*build_document_key(), F.struct("*").alias("row"))


def with_text(docs: DataFrame, text_col: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    docs = docs.withColumn("text", text_col)
    if "n_chars" in docs.columns:
        return docs.withColumn("n_chars", F.length("text").cast("bigint"))
    return docs


def apply_small_batch_conf(spark: SparkSession) -> list[str]:
    """Apply the ``SMALL_BATCH_CONF`` entries not already set on the session and return their keys."""
    unset_keys = [key for key in SMALL_BATCH_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, SMALL_BATCH_CONF[key])
    return unset_keys


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Call ``apply_small_batch_conf`` on entry and revert its changes on exit."""
    applied_keys = apply_small_batch_conf(spark)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[MaterialiseFn]:
    """Yield a function that materialises DataFrames in a shared temporary folder, deleted on exit."""
    with temporary_folder(spark, purpose) as temp_dir:
        yield lambda df: materialise_table(df, f"{temp_dir}/{uuid.uuid4().hex}")


def materialise_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back.

    The table survives executor loss, so Spark can delete the upstream shuffle files immediately.
    A job then only needs enough disk for its largest step rather than for all steps combined.
    """
    spark = df.sparkSession
    if cleanup_was_disabled := spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false":
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**INTERMEDIATE_WRITE_OPTIONS).parquet(path)
    finally:
        if cleanup_was_disabled:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, "false")
    return spark.read.schema(df.schema).parquet(path)
