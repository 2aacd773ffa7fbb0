"""Parquet storage for a tokenised corpus, with selective reads by document or token range.

``documents`` holds one row per document, sorted by ``doc_id`` across and within files. Token ids
are stored in a list column alongside narrow metadata columns. Small row groups, small pages and
page indexes enable data skipping. Each row stores its ``offset`` within its shard, and the
``shards`` table stores each shard's global offset, so texts only need to be tokenised once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.errors import ConfigurationError
from clickloom.llm import columnar
from clickloom.llm.corpus import doc_id, valid_utf8_text
from clickloom.llm.tokens import TEXT_BYTES, read_vocabulary, broadcast_codec
from clickloom.operators.counts import summarise
from clickloom.operators.ranking import sum_preceding
from clickloom.sources.outputs import get_latest_run, publish

DOCUMENT_SCHEMA = "doc_id BIGINT, shard INT, offset BIGINT, stop BIGINT, ids ARRAY<INT>"
SHARD_SCHEMA = "shard INT, shard_start BIGINT, shard_tokens BIGINT"


@dataclass(frozen=True)
class FileLayout:
    """Parquet layout settings. ``encoding`` applies to the token ids: 'dictionary' or 'delta'.

    Dictionary encoding suits text, and delta suits sequential ids. Metadata is always delta-encoded.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ConfigurationError("encoding must be 'dictionary' or 'delta'")
        return {
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for the output of one completed ``write_tokens`` run."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, output_path: str) -> TokenFiles:
        return cls(spark, get_latest_run(spark, output_path))

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

        Filters on ``doc_id`` skip row groups and pages. Tokens are only read if ``ids`` is selected.
        """
        return self._placed(self._table("documents", DOCUMENT_SCHEMA))

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the document slices within the global token range ``[start, stop)``."""
        overlaps_range = f"greatest(shard_start, {start}) < least(shard_start + shard_tokens, {stop})"
        shards = self._table("shards", SHARD_SCHEMA).filter(overlaps_range)
        first, last = shards.selectExpr("min(struct(*))", "max(struct(*))").head()
        predicate = "false"
        if first is not None:
            predicate = (
                f"shard BETWEEN {first.shard} AND {last.shard} "
                f"AND (shard > {first.shard} OR stop > {start - first.shard_start}) "
                f"AND (shard < {last.shard} OR offset < {stop - last.shard_start})"
            )
        docs_with_bounds = self._placed(
            self._table("documents", DOCUMENT_SCHEMA).filter(predicate)
        ).selectExpr(
            "*",
            f"greatest({start} - start, 0) AS low",
            f"least({stop} - start, n_tokens) AS high",
        )
        return docs_with_bounds.selectExpr(
            "doc_id",
            "start + low AS start",
            "high - low AS n_tokens",
            "slice(ids, int(low + 1), int(high - low)) AS ids",
        )

    def _placed(self, docs: DataFrame) -> DataFrame:
        # The shards table is small enough to broadcast: at most one row per write task.
        return docs.join(
            F.broadcast(self._table("shards", SHARD_SCHEMA)), "shard"
        ).selectExpr(
            "doc_id",
            "shard_start + offset AS start",
            "stop - offset AS n_tokens",
            "ids",
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")


def write_tokens(
    docs: DataFrame,
    output_path: str,
    vocab_path: str,
    end_id: int,
    layout: FileLayout = FileLayout(),
) -> TokenFiles:
    """Tokenise each row, append ``end_id`` and publish the files as a new run in ``output_path``.

    Null text is treated as empty and yields only the end id. Null ids sort last, texts with the
    same id are ordered by hash, and duplicate rows are written consecutively.
    """
    spark = docs.sparkSession
    options = layout.options()
    get_codec = broadcast_codec(spark, read_vocabulary(spark, vocab_path))

    def encode_partition(batches: columnar.Batches) -> columnar.Batches:
        token_offset = 0
        for batch in columnar.rebatch(batches, "text", TEXT_BYTES):
            ids, offsets = get_codec().encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "offset": token_offset + offsets[:-1],
                    "stop": token_offset + offsets[1:],
                    "ids": columnar.to_list_array(ids.view(np.int32), offsets),
                }
            )
            token_offset += len(ids)

    # The source partition id is the final tiebreaker, so duplicates can be split across partitions.
    sort_keys = (F.asc_nulls_last("doc_id"), "version", "origin")
    sorted_docs = (
        docs.select(doc_id(), valid_utf8_text().alias("text"))
        .withColumns({"version": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr("doc_id", "spark_partition_id() AS shard", "text")
    )
    with publish(spark, output_path) as run_dir:
        sorted_docs.mapInArrow(encode_partition, DOCUMENT_SCHEMA).write.options(
            **options
        ).parquet(f"{run_dir}/documents")
        stored_docs = spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{run_dir}/documents")
        shard_sizes = summarise(stored_docs, ["shard"], "max(stop) AS shard_tokens")
        shard_start = f"{sum_preceding('shard_tokens', [], ['shard'])} AS shard_start"
        shard_sizes.selectExpr("shard", shard_start, "shard_tokens").write.parquet(
            f"{run_dir}/shards"
        )
    return TokenFiles(spark, run_dir)
