"""Distributed byte-pair encoding (BPE) and decoding for texts of any length.

Long texts are recursively split at the midpoint into short chunks, the leaves of a binary tree.
The chunks are shuffled across the cluster, encoded independently and merged bottom-up. At each
boundary, the surrounding text is re-encoded in a window that doubles until its tokens match the
existing tokens on both sides. Only the tokens in between are replaced. Short texts fit in a single
chunk and are encoded without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.errors import ConfigurationError
from clickloom.llm import columnar
from clickloom.llm.corpus import doc_id, valid_utf8_text
from clickloom.llm.joining import (
    TOKEN_ID_DTYPE,
    EncodedChunk,
    merge_encodings,
    split_into_chunks,
)
from clickloom.llm.tokens import TEXT_BYTES, Codec, read_vocabulary, broadcast_codec


def encode_documents(
    docs: DataFrame,
    vocabulary: str,
    leaf_chars: int = 16_384,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenise each row and return ``doc_id``, ``n_tokens`` and the binary-packed ``ids``.

    Regardless of ``leaf_chars``, the token IDs match what the ``tokenizers`` library produces for
    the whole text with the ``vocabulary`` file and no added special tokens. ``with_decoded`` adds
    the ``decoded`` column of ``decode_documents`` in the same pass. Null text is treated as empty
    and yields no tokens. Rows with a null ``doc_id`` and duplicate rows are encoded as usual.
    """
    if leaf_chars < 1:
        raise ConfigurationError("leaf_chars must be at least 1")
    get_codec = broadcast_codec(
        docs.sparkSession, read_vocabulary(docs.sparkSession, vocabulary)
    )

    def build_batch(
        doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        columns = {
            "doc_id": doc_ids,
            "n_tokens": np.diff(offsets),
            "ids": columnar.pack_binary(ids, offsets),
        }
        if with_decoded:
            columns["decoded"] = get_codec().decode(ids, offsets)
        return pa.record_batch(columns)

    def encode_short_texts(batches: columnar.Batches) -> columnar.Batches:
        for batch in columnar.rebatch(batches, "text", TEXT_BYTES):
            yield build_batch(batch["doc_id"], *get_codec().encode(batch["text"]))

    def merge_chunks(batches: columnar.Batches) -> columnar.Batches:
        for doc in columnar.iter_single_row_batches(batches):
            chunks = [
                EncodedChunk(chunk["text"], np.frombuffer(chunk["ids"], TOKEN_ID_DTYPE))
                for chunk in doc["leaves"][0].as_py()
            ]
            ids = merge_encodings(chunks, get_codec().encode_one).ids
            row = build_batch(doc["doc_id"], ids, np.array([0, len(ids)]))
            yield from (row for _ in range(doc["copies"][0].as_py()))

    schema = (
        "doc_id BIGINT, n_tokens BIGINT, ids BINARY" + ", decoded STRING" * with_decoded
    )
    texts_df = docs.select(doc_id(), valid_utf8_text().alias("text"))
    is_long = F.octet_length("text") > leaf_chars
    merged_df = _encode_chunks(
        texts_df.filter(is_long), get_codec, leaf_chars
    ).mapInArrow(merge_chunks, schema)
    return (
        texts_df.filter(~is_long)
        .mapInArrow(encode_short_texts, schema)
        .union(merged_df)
    )


def decode_documents(encoded_df: DataFrame, vocabulary: str) -> DataFrame:
    """Decode the binary ``ids`` into a ``decoded`` column, keeping special tokens.

    The output matches the ``tokenizers`` library. Null ``ids`` decode to an empty string.
    """
    get_codec = broadcast_codec(
        encoded_df.sparkSession, read_vocabulary(encoded_df.sparkSession, vocabulary)
    )
    decoded_col = columnar.apply_to_column(
        lambda packed_ids: get_codec().decode(
            *columnar.unpack_binary(packed_ids, TOKEN_ID_DTYPE)
        ),
        F.col("ids"),
        "STRING",
    )
    return encoded_df.withColumn("decoded", decoded_col)


def _encode_chunks(
    texts_df: DataFrame, get_codec: Callable[[], Codec], leaf_chars: int
) -> DataFrame:
    """Return each distinct row's ``doc_id``, count (``copies``) and encoded chunks (``leaves``)."""

    def split_texts(long_texts: pa.Array) -> pa.Array:
        chunks = [
            list(split_into_chunks(text, leaf_chars)) for text in long_texts.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    chunks_col = columnar.apply_to_column(split_texts, F.col("text"), "ARRAY<STRING>")
    ids_col = columnar.apply_to_column(
        lambda chunks: columnar.pack_binary(*get_codec().encode(chunks)),
        F.col("text"),
        "BINARY",
        TEXT_BYTES,
    )
    # The shuffle that counts duplicate rows also distributes the chunks across partitions.
    return (
        texts_df.select(
            "doc_id", F.xxhash64("text").alias("version"), chunks_col.alias("leaves")
        )
        .selectExpr("doc_id", "version", "posexplode(leaves) AS (place, text)")
        .groupBy("doc_id", "version", "place", "text")
        .agg(F.count("*").alias("copies"))
        .withColumn("ids", ids_col)
        .groupBy("doc_id", "version", "copies")
        .agg(F.expr("sort_array(collect_list(struct(place, text, ids))) AS leaves"))
    )
