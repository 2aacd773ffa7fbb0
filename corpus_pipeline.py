"""Convert raw documents into packed training sequences, materialising each stage.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input columns. Because results are evaluated lazily, each stage leaves the
session configured with small batches for long texts; ``run`` restores the settings on exit.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.corpus import (
    apply_small_batch_conf,
    read_documents,
    small_batches,
    materialise_table,
)
from clickloom.llm.credentials import redact_secrets
from clickloom.llm.jaccard import drop_near_duplicates
from clickloom.llm.packing import pack_documents
from clickloom.llm.quality import clean_documents
from clickloom.llm.queries import BYTE_VOCABULARY, END_ID
from clickloom.llm.repeats import remove_repeats
from clickloom.llm.tokens import vocabulary_path
from clickloom.session import build_session
from clickloom.sources.outputs import publish
from clickloom.sources.storage import new_scratch_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are null, short or mostly non-prose."""
    apply_small_batch_conf(spark)
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    apply_small_batch_conf(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes, keeping the first occurrence. No rows are dropped."""
    apply_small_batch_conf(spark)
    return remove_repeats(docs, min_bytes=100)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords with a redaction marker. No rows are dropped."""
    apply_small_batch_conf(spark)
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences of 2,048. Return one row per piece with its token IDs and CRC32."""
    apply_small_batch_conf(spark)
    pieces_df = pack_documents(
        docs, vocabulary_path(BYTE_VOCABULARY), END_ID, capacity=2048
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    The stage tables are published as a single run under ``output``, which defaults to a scratch
    path in the shared directory.
    """
    df = read_documents(spark, sf_dir)
    with small_batches(spark), publish(
        spark, output or new_scratch_path(spark, "corpus")
    ) as run_dir:
        for name, stage in STAGES:
            df = materialise_table(stage(spark, df, sf_dir), f"{run_dir}/{name}")
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder that gets one table per stage")
    parser.add_argument(
        "--cores", type=int, help="run on this machine instead of a cluster"
    )
    args = parser.parse_args()
    run(build_session(args.cores), args.data_dir, args.output)
