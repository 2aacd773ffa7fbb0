"""Small-file I/O and shared scratch storage on any file system that Spark can access.

PySpark has no file-system API of its own, so all of the library's calls into the JVM are here.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickloom.errors import MissingInputError, ConfigurationError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted lexicographically."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def require_path_exists(spark: SparkSession, pattern: str) -> None:
    fs, hadoop_path = _resolve_path(spark, pattern)
    if not fs.globStatus(hadoop_path):
        raise MissingInputError(f"input path does not exist: {pattern}")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    require_path_exists(spark, path)
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. An existing file is never overwritten."""
    with _create_file(spark, path) as stream:
        stream.write(content)


def concatenate_files(spark: SparkSession, parts: Iterable[str], path: str) -> None:
    """Concatenate ``parts`` into a new file, streaming them through a small buffer."""
    copy_bytes = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
    with _create_file(spark, path) as target:
        for part in parts:
            fs, hadoop_path = _resolve_path(spark, part)
            with closing(fs.open(hadoop_path)) as source:
                copy_bytes(source, target, spark._jsc.hadoopConfiguration(), False)


def _create_file(spark: SparkSession, path: str) -> closing:
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"refusing to replace {path}")
    return closing(fs.create(hadoop_path, False))


def is_parquet(spark: SparkSession, file: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, file)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(4)) == b"PAR1"


class ParquetFooter(NamedTuple):
    """A Parquet file's column names, including partition columns, and its row group count."""

    columns: set[str]
    row_groups: int


def read_first_footer(table: DataFrame) -> tuple[ParquetFooter | None, int]:
    """Return the footer of a Parquet table's first input file and the table's file count."""
    spark = table.sparkSession
    files = table._jdf.inputFiles()
    if not len(files):
        return None, 0
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    _, hadoop_path = _resolve_path(spark, getattr(spark._jvm, "java.net.URI")(files[0]))
    with closing(
        reader_class.open(spark._jsc.hadoopConfiguration(), hadoop_path)
    ) as reader:
        schema = reader.getFileMetaData().getSchema()
        data_columns = [
            schema.getFieldName(index) for index in range(schema.getFieldCount())
        ]
        columns = {
            name.lower() for name in data_columns + re.findall(r"/(\w+)=", files[0])
        }
        return ParquetFooter(columns, reader.getRowGroups().size()), len(files)


def pin_partitions(scan_df: DataFrame) -> DataFrame:
    """Return the scan with fixed partitioning, so that multiple passes see the same partitions.

    Spark otherwise recomputes file splits for each action, based on the cores currently available.
    """
    spark = scan_df.sparkSession
    pinned_jdf = spark._jsparkSession.createDataFrame(
        scan_df._jdf.javaRDD(), scan_df._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark)


def has_local_source(rows: DataFrame) -> bool:
    """Return whether ``rows`` derives from local Python data rather than a distributed source."""
    first_leaf = rows._jdf.queryExecution().analyzed().collectLeaves().head()
    return first_leaf.nodeName() == "LocalRelation"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that ``spark.checkpoint.dir`` names.

    Only a session on one machine may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="clickloom-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from ``new_scratch_path`` and delete it recursively on exit."""
    temp_dir = new_scratch_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _resolve_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to reliable storage so that the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
