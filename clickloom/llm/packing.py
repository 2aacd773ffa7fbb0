"""Pack tokenised documents into training sequences with little padding and few splits.

Spark tokenises the documents, counts their pieces by length and ranks the pieces of each length.
Only the length histogram is passed to the planner (``cutting_stock``), which assigns positions to
each range of ranks. The sizes of the histogram and the plan are bounded by the sequence capacity,
regardless of corpus size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickloom.errors import ConfigurationError
from clickloom.llm import columnar
from clickloom.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    doc_id,
    build_document_key,
    valid_utf8_text,
    materialise_table,
)
from clickloom.llm.cutting_stock import plan_placements
from clickloom.llm.joining import TOKEN_ID_DTYPE
from clickloom.llm.tokens import (
    TEXT_BYTES,
    ids_as_array,
    read_vocabulary,
    broadcast_codec,
)
from clickloom.operators.counts import summarise
from clickloom.operators.ranking import with_row_number
from clickloom.sources.storage import new_scratch_path
from clickloom.sources.tables import create_small_table

PLACEMENT_SCHEMA = (
    "length BIGINT, first_rank BIGINT, count BIGINT, origin BIGINT, stride BIGINT"
)


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenise documents, split them into pieces and assign each piece to a sequence.

    Returns one row per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset`` and the
    binary token ``ids``.

    Each document is encoded with the tokeniser at ``vocabulary_path`` and terminated by ``end_id``.
    Every token belongs to exactly one piece. Sequences are numbered from 0, hold up to ``capacity``
    tokens and have no gaps. A document is split every ``capacity`` tokens. Its last piece is split
    once more only if it fits no packing pattern with a padding fraction of at most ``max_padding``.

    Null text is treated as empty and yields only ``end_id``. Null ids and duplicate rows are packed
    like any other row. Pieces of equal length are ranked by document, so the result does not depend
    on partitioning.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ConfigurationError(
            "capacity must be at least 1, and max_padding between 0 and 1"
        )
    spark = docs.sparkSession
    tokeniser_json = read_vocabulary(spark, vocabulary_path)
    storage_dtype = np.min_scalar_type(
        max(end_id, *Tokenizer.from_str(tokeniser_json).get_vocab().values())
    )
    pieces = _split_documents(docs, tokeniser_json, end_id, capacity, storage_dtype)
    pieces = materialise_table(pieces, new_scratch_path(spark, "pieces"))

    histogram = dict(summarise(pieces, ["length"], "count(*)").collect())
    plan = create_small_table(
        spark, plan_placements(histogram, capacity, max_padding), PLACEMENT_SCHEMA
    )
    sort_columns = [*DOCUMENT_KEY_COLUMNS, "start", "piece"]
    positions = (
        with_row_number(
            pieces.select("length", *sort_columns), "length", sort_columns, "rank"
        )
        .join(F.broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < first_rank + count")
        .selectExpr("piece", "origin + (rank - first_rank) * stride AS position")
    )

    head_length = f"least(length, {capacity} - position % {capacity})"
    split_expr = f"stack(2, 0L, {head_length}, {head_length}, length - {head_length}) AS (skipped, taken)"
    bytes_per_id = storage_dtype.itemsize
    ids = columnar.apply_to_column(
        lambda packed_ids: _upcast_token_ids(packed_ids, storage_dtype),
        F.expr(
            f"substring(ids, int({bytes_per_id} * skipped + 1), int({bytes_per_id} * taken))"
        ),
        "BINARY",
    )
    placed_pieces = (
        pieces.join(positions, "piece").selectExpr("*", split_expr).filter("taken > 0")
    )
    return placed_pieces.withColumn("ids", ids).selectExpr(
        "doc_id",
        "start + skipped AS start",
        "taken AS length",
        "doc_tokens",
        f"(position + skipped) DIV {capacity} AS sequence_id",
        f"(position + skipped) % {capacity} AS offset",
        "ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into sequences: ``sequence_id, n_tokens, doc_ids, offsets, ids``.

    ``ids`` is padded to ``capacity`` with ``pad_id`` unless the token count is a power of two.
    """
    sequences = summarise(
        pieces.repartition("sequence_id").withColumn("ids", ids_as_array("ids")),
        ["sequence_id"],
        "sum(length) AS n_tokens",
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts",
    )
    pad_length = f"if(bit_count(n_tokens) = 1, 0, int({capacity} - n_tokens))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        f"concat(flatten(parts.ids), array_repeat({pad_id}, {pad_length})) AS ids",
    )


def _split_documents(
    docs: DataFrame,
    tokeniser_json: str,
    end_id: int,
    capacity: int,
    storage_dtype: np.dtype,
) -> DataFrame:
    get_codec = broadcast_codec(docs.sparkSession, tokeniser_json)

    def tokenise_and_split(batches: columnar.Batches) -> columnar.Batches:
        for batch in columnar.rebatch(batches, "text", TEXT_BYTES):
            ids, offsets = get_codec().encode(batch["text"], end_id)
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // capacity)
            row_indices, starts = columnar.lengths_to_row_indices(
                piece_counts
            ), capacity * columnar.concat_ranges(0, piece_counts)
            lengths = np.minimum(token_counts[row_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    name: batch[name].take(row_indices)
                    for name in ("doc_id", *DOCUMENT_KEY_COLUMNS)
                }
                | {
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[row_indices],
                }
                | {
                    "ids": columnar.pack_binary(
                        ids.astype(storage_dtype), columnar.lengths_to_offsets(lengths)
                    )
                }
            )

    pieces = docs.select(
        doc_id(), *build_document_key(), valid_utf8_text().alias("text")
    ).mapInArrow(
        tokenise_and_split,
        "doc_id BIGINT, ordinal BIGINT, version BIGINT, start BIGINT, length BIGINT, "
        "doc_tokens BIGINT, ids BINARY",
    )
    return pieces.withColumn("piece", F.monotonically_increasing_id())


def _upcast_token_ids(packed_ids: pa.Array, storage_dtype: np.dtype) -> pa.Array:
    ids, offsets = columnar.unpack_binary(packed_ids, storage_dtype)
    return columnar.pack_binary(ids.astype(TOKEN_ID_DTYPE), offsets)
