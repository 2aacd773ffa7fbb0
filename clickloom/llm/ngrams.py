"""Extract word n-grams and join them to their corpus-wide counts.

Documents are stored in blocks of a few megabytes. Each block's n-grams are exploded, pre-aggregated
within the block and hash-partitioned. Each partition sums them into its shard of the count table
and joins the totals back to the n-grams it received, so a frequent n-gram is shuffled only once per
block. The n-grams for one block and partition are packed into one row, at about nine bytes each.

An n-gram is identified by a 64-bit hash of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickloom.llm import columnar
from clickloom.llm.corpus import (
    MaterialiseFn,
    doc_id,
    build_document_key,
    valid_utf8_text,
)
from clickloom.operators.concurrency import shuffle_tasks

BLOCK_BYTES = 6 << 20
# Maximum number of blocks aggregated in one group. Above this, counts are pre-aggregated by stripe.
STRIPE_BLOCKS = 250_000

QUESTIONS = "bucket INT, block BIGINT, asking BOOLEAN, ngrams BINARY, counts BINARY"
ANSWERS = "block BIGINT, bucket INT, counts BINARY"


class WordBlock(NamedTuple):
    """A batch of documents, their word hashes in order, and the word count of each document."""

    documents: pa.RecordBatch
    words: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    non_empty = columnar.numbers(pc.binary_length(words)) > 0
    lengths = columnar.get_list_lengths(parts)
    return words.filter(non_empty), lengths - columnar.sum_by_row(
        ~non_empty, columnar.lengths_to_offsets(lengths)
    )


def hash_ngrams(block: WordBlock, end_positions: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words ending at each of ``end_positions``."""
    hashes = block.words[end_positions]
    for lag in range(1, size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
        hashes += block.words[end_positions - lag]
    return hashes


def build_word_blocks(docs: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """Encode documents as blocks of ASCII-lower-cased words. Materialise the result before use.

    Blocks from ``docs`` request counts (``asking``). They also contribute to the counts
    (``counted``), unless a separate ``corpus`` is given.
    """

    def to_blocks(
        rows: DataFrame, requests_counts: bool, is_counted: bool
    ) -> DataFrame:
        document = F.struct(doc_id(), *build_document_key()).alias("document")
        blocks = rows.select(document, valid_utf8_text().alias("text")).mapInArrow(
            _make_blocks,
            "documents ARRAY<STRUCT<doc_id BIGINT, ordinal BIGINT, version BIGINT>>, "
            "n_words BIGINT, lengths BINARY, vocabulary BINARY, codes BINARY",
        )
        return blocks.withColumns(
            {"asking": F.lit(requests_counts), "counted": F.lit(is_counted)}
        )

    blocks = to_blocks(docs, requests_counts=True, is_counted=corpus is None)
    if corpus is not None:
        blocks = blocks.union(to_blocks(corpus, requests_counts=False, is_counted=True))
    return blocks.withColumn("block", F.monotonically_increasing_id())


def join_ngram_counts(
    blocks: DataFrame,
    extractors: Sequence[Callable[[WordBlock], np.ndarray]],
    summarise: Callable[[WordBlock, Iterator[np.ndarray]], pa.RecordBatch],
    schema: str,
    materialise: MaterialiseFn,
) -> DataFrame:
    """Call ``summarise`` on each block flagged ``asking``, with the corpus counts of its n-grams.

    Each function in ``extractors`` returns one kind of n-gram for a block and has its own count
    table. ``summarise`` receives one array per extractor: the counts of the block's distinct
    n-grams, in ascending hash order.
    """
    # Keep each bucket to about one block's worth of n-grams, regardless of corpus size.
    n_buckets = max(n_blocks := blocks.count(), shuffle_tasks(blocks.sparkSession))
    responses = [
        materialise(
            _resolve_count_requests(
                _build_count_requests(blocks, extract_ngrams, n_buckets), n_blocks
            )
        ).withColumn("kind", F.lit(kind))
        for kind, extract_ngrams in enumerate(extractors)
    ]

    def summarise_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        block_counts = block_counts.sort_by("bucket")
        tables_by_kind = (
            block_counts.filter(pc.equal(block_counts["kind"], kind))
            for kind in range(len(extractors))
        )
        counts = (
            columnar.decode_varints(table["counts"].combine_chunks())
            for table in tables_by_kind
        )
        return pa.table(summarise(_deserialise_block(block.to_batches()[0]), counts))

    grouped_blocks = _group_with_fixed_partitions(blocks.filter("asking"), "block")
    grouped_responses = _group_with_fixed_partitions(
        reduce(DataFrame.union, responses), "block"
    )
    return grouped_blocks.cogroup(grouped_responses).applyInArrow(
        summarise_block, schema
    )


def _build_count_requests(
    blocks: DataFrame, extract_ngrams: Callable[[WordBlock], np.ndarray], n_buckets: int
) -> DataFrame:
    """Return one row per block and bucket, with its distinct ``ngrams`` and local ``counts``."""

    def bucket_ngrams(batches: columnar.Batches) -> columnar.Batches:
        for row in columnar.iter_single_row_batches(batches):
            ngrams, counts = np.unique(
                extract_ngrams(_deserialise_block(row)), return_counts=True
            )
            bucket_ids = (
                (ngrams >> np.uint64(32)) * np.uint64(n_buckets)
            ) >> np.uint64(32)
            offsets = columnar.find_run_offsets(bucket_ids)
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[offsets[:-1]].astype(np.int32),
                    "block": pa.repeat(row["block"][0], len(offsets) - 1),
                    "asking": pa.repeat(row["asking"][0], len(offsets) - 1),
                    "ngrams": columnar.pack_binary(ngrams, offsets),
                    "counts": columnar.encode_varints(
                        counts * row["counted"][0].as_py(), offsets
                    ),
                }
            )

    return blocks.mapInArrow(bucket_ngrams, QUESTIONS)


def _resolve_count_requests(requests: DataFrame, n_blocks: int) -> DataFrame:
    """Return the counts summed over all blocks for each request flagged ``asking``."""
    if n_blocks <= STRIPE_BLOCKS:
        by_bucket = _group_with_fixed_partitions(requests, "bucket")
        return by_bucket.applyInArrow(
            lambda rows: _join_bucket_counts(rows, None), ANSWERS
        )
    # Tree aggregation: resolve each stripe as one block, then join the totals back to its blocks.
    n_stripes = -(-n_blocks // STRIPE_BLOCKS)
    striped = requests.withColumn(
        "stripe", F.expr(f"pmod(xxhash64(block), {n_stripes})")
    )
    stripe_requests = _group_with_fixed_partitions(
        striped, "stripe", "bucket"
    ).applyInArrow(_aggregate_stripe_counts, QUESTIONS)
    totals = _group_with_fixed_partitions(
        _resolve_count_requests(stripe_requests, n_stripes), "block", "bucket"
    )
    grouped_requests = _group_with_fixed_partitions(striped, "stripe", "bucket")
    return grouped_requests.cogroup(totals).applyInArrow(_join_bucket_counts, ANSWERS)


def _build_count_table(
    rows: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, their total counts, the inverse indices and the row offsets."""
    ngrams, offsets = columnar.unpack_binary(rows["ngrams"].combine_chunks(), np.uint64)
    distinct_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    counts = np.bincount(
        inverse, columnar.decode_varints(rows["counts"].combine_chunks())
    )
    return distinct_ngrams, counts.astype(np.int64), inverse, offsets


def _join_bucket_counts(rows: pa.Table, totals: pa.Table | None) -> pa.Table:
    _, counts, inverse, offsets = _build_count_table(rows)
    if totals is not None:
        counts = columnar.decode_varints(totals["counts"].combine_chunks())
    encoded_counts = columnar.encode_varints(counts[inverse], offsets)
    return (
        rows.select(["block", "bucket"])
        .append_column("counts", encoded_counts)
        .filter(rows["asking"])
    )


def _aggregate_stripe_counts(rows: pa.Table) -> pa.Table:
    ngrams, counts, *_ = _build_count_table(rows)
    return pa.table(
        {
            "bucket": rows["bucket"][:1],
            "block": rows["stripe"][:1],
            "asking": [True],
            "ngrams": [ngrams.tobytes()],
            "counts": columnar.encode_varints(counts, np.array([0, len(counts)])),
        }
    )


def _group_with_fixed_partitions(rows: DataFrame, *columns: str) -> GroupedData:
    """Group with a fixed partition count, so Spark won't coalesce small, CPU-heavy partitions."""
    return rows.repartition(shuffle_tasks(rows.sparkSession), *columns).groupBy(
        *columns
    )


def _make_blocks(batches: columnar.Batches) -> columnar.Batches:
    for batch in columnar.rebatch(batches, "text", BLOCK_BYTES):
        words, lengths = split_words(pc.ascii_lower(batch["text"]))
        encoded = words.cast(pa.binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        yield pa.record_batch(
            {
                "documents": columnar.to_list_array(
                    batch["document"], np.array([0, len(batch)])
                ),
                "n_words": [len(words)],
                "lengths": columnar.encode_varints(
                    lengths, np.array([0, len(lengths)])
                ),
                "vocabulary": [hashes.tobytes()],
                "codes": columnar.encode_varints(
                    encoded.indices.to_numpy(), np.array([0, len(encoded)])
                ),
            }
        )
    # The Python worker is reused, and memory retained by Arrow's pool is unavailable to NumPy.
    pa.default_memory_pool().release_unused()


def _deserialise_block(row: pa.RecordBatch) -> WordBlock:
    vocabulary, _ = columnar.unpack_binary(row["vocabulary"], np.uint64)
    return WordBlock(
        pa.RecordBatch.from_struct_array(row["documents"].flatten()),
        vocabulary[columnar.decode_varints(row["codes"])],
        columnar.decode_varints(row["lengths"]),
    )
