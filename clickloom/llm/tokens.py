"""Batch tokenisation using a vocabulary file from the ``tokenizers`` library.

Token ids are passed between operators as binary values of little-endian unsigned 32-bit integers.
Trainers can memory-map this format, and Spark can shuffle and hash it without unpacking it.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickloom.errors import ConfigurationError
from clickloom.llm import columnar
from clickloom.llm.joining import (
    TOKEN_ID_DTYPE,
    EncodedChunk,
    merge_encodings,
    split_into_chunks,
)
from clickloom.sources import storage

FOLDER_VARIABLE = "TOKENIZER_DIR"
TEXT_BYTES = 4 << 20
MEMO_BYTES = 48 << 20
CALL_BYTES = 8 << 10
# The tokenizer uses hundreds of bytes of memory per character, so longer words are chunked.
LONG_WORD_CHARS = 128 << 10
# Single-token separator inserted between uncached words so they can be encoded as one text.
DIVIDER = " 7"

# Candidate sets of delimiter bytes to split words before, from finest to coarsest.
CUT_CHOICES = (b" \n\t.,;:!?)", b" ")
ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# Sample text used to check whether splitting on a delimiter set changes the tokenizer's output.
PROBE = "".join(
    f"{word}{punctuation}{whitespace}"
    for word in ("It's", "the", "1234", "état", "é", "'ll", "中文", "com")
    for punctuation in ("", ".", ",", ";", ":", "!", "?", ")", "...", "?!")
    for whitespace in ("", " ", "  ", "\n", "\n\n", " \n ", "\t")
)


class Codec:
    """Encodes and decodes like ``Tokenizer``, without added special tokens, truncation or padding.

    Where whitespace and punctuation already act as token boundaries, texts are split there and each
    distinct word is encoded only once. Words and their ids are cached up to ``MEMO_BYTES``.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.binary())
        self.spellings, self.divider = None, self.encode_one(DIVIDER)
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " x ".join([PROBE, *added_tokens, PROBE])
        self.cuts = next(
            (
                delimiters
                for delimiters in CUT_CHOICES
                if self._respects(delimiters, probe)
            ),
            None,
        )

    def encode_one(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_in_parts(self, text: str) -> np.ndarray:
        """Return the same ids as ``encode_one`` for text of any length by tree-merging its chunks."""
        chunks = split_into_chunks(text, LONG_WORD_CHARS)
        encoded_chunks = [
            EncodedChunk(chunk, np.array(self.encode_one(chunk), TOKEN_ID_DTYPE))
            for chunk in chunks
        ]
        return merge_encodings(encoded_chunks, self.encode_one).ids

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending ``end_id`` to each text if given."""
        if self.cuts:
            words, word_offsets = _split_into_words(texts, self.cuts)
            dict_encoded = words.dictionary_encode()
            word_ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
            ids, offsets = columnar.unpack_binary(word_ids, TOKEN_ID_DTYPE)
            offsets = offsets[word_offsets]
        else:
            encoded = [self.encode_in_parts(text) for text in texts.to_pylist()]
            ids = np.concatenate(encoded)
            offsets = columnar.lengths_to_offsets(list(map(len, encoded)))
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode rows of token ids to text, keeping special tokens and skipping unknown ids."""
        if self.tokenizer.decoder is not None:
            rows = np.split(ids, offsets[1:-1])
            texts = [
                self.tokenizer.decode(row.tolist(), skip_special_tokens=False)
                for row in rows
            ]
            return pa.array(texts, pa.string())
        # Without a decoder, the tokenizer joins the token strings with spaces.
        if self.spellings is None:
            id_range = range(max(self.tokenizer.get_vocab().values()) + 2)
            self.spellings = pa.array(
                map(self.tokenizer.id_to_token, id_range), pa.string()
            )
        tokens = self.spellings.take(np.minimum(ids, len(self.spellings) - 1))
        if tokens.null_count:
            offsets = columnar.lengths_to_offsets(np.asarray(tokens.is_valid()))[
                offsets
            ]
        return pc.binary_join(columnar.to_list_array(tokens.drop_null(), offsets), " ")

    def _respects(self, delimiters: bytes, probe: str) -> bool:
        word_ids = self._encode_words(
            _split_into_words(pa.array([probe]), delimiters)[0], delimiters
        )
        return columnar.unpack_binary(word_ids, TOKEN_ID_DTYPE)[
            0
        ].tolist() == self.encode_one(probe)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, calling the tokenizer only on cache misses."""
        input_idx = pc.index_in(self.words, value_set=words)
        hit_idx = input_idx.drop_null().to_numpy()
        cached_ids = self.word_ids.filter(input_idx.is_valid())
        miss_idx = np.setdiff1d(np.arange(len(words)), hit_idx, assume_unique=True)
        new_ids = self._encode_words(words.take(miss_idx), self.cuts)
        ids = pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate([hit_idx, miss_idx]))
        )
        if self.words.nbytes + self.word_ids.nbytes > MEMO_BYTES:
            self.words, self.word_ids = words, ids
        else:
            self.words = pa.concat_arrays([self.words, words.take(miss_idx)])
            self.word_ids = pa.concat_arrays([self.word_ids, new_ids])
        return ids

    def _encode_words(self, words: pa.Array, delimiters: bytes) -> pa.Array:
        # Most words keep a token boundary on both sides when placed between two separators.
        pattern = f"^[{delimiters.decode()}][^{DIVIDER}]*$"
        is_joinable = pc.and_(
            pc.match_substring_regex(words, pattern),
            pc.match_substring_regex(words, r"\pL$"),
        ).to_numpy(zero_copy_only=False)
        encoders = (self._encode_apart, self._encode_divided, self._encode_long)
        encoder_idx = np.where(
            columnar.numbers(pc.utf8_length(words)) > LONG_WORD_CHARS, 2, is_joinable
        )
        encoded = [pa.array([], pa.binary())]
        for i, encode in enumerate(encoders):
            sizes = columnar.estimate_row_bytes(group := words.filter(encoder_idx == i))
            encoded += [
                encode(group[chunk])
                for chunk in columnar.slice_by_size(sizes, CALL_BYTES)
            ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(encoder_idx, kind="stable"))
        )

    def _encode_long(self, words: pa.Array) -> pa.Array:
        return pa.array(
            [self.encode_in_parts(word).tobytes() for word in words.to_pylist()]
        )

    def _encode_divided(self, words: pa.Array) -> pa.Array:
        """Encode words joined by ``DIVIDER``. Twice as fast as ``_encode_apart``: no offset tracking."""
        text = DIVIDER.join(words.to_numpy(zero_copy_only=False))
        [encoding] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        separator_idx = (
            np.flatnonzero(ids == self.divider[0]) if len(self.divider) == 1 else None
        )
        if separator_idx is None or len(separator_idx) != len(words) - 1:
            return self._encode_apart(words)
        offsets = np.concatenate([[0], separator_idx + 1, [len(ids) + 1]]) - np.arange(
            len(words) + 1
        )
        return columnar.pack_binary(np.delete(ids, separator_idx), offsets)

    def _encode_apart(self, words: pa.Array) -> pa.Array:
        word_list = words.to_pylist()
        encoding = self.tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(word_list)
        )
        return columnar.pack_binary(
            np.array(encoding.ids, TOKEN_ID_DTYPE), columnar.lengths_to_offsets(lengths)
        )


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the local ``TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get(FOLDER_VARIABLE)):
        raise ConfigurationError(
            f"set {FOLDER_VARIABLE} to the folder that holds {name}"
        )
    return f"{folder.rstrip('/')}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a vocabulary file from a local path or a URI on any file system that Spark supports."""
    return (
        storage.read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
    ).decode()


def broadcast_codec(spark: SparkSession, definition: str) -> Callable[[], Codec]:
    """Broadcast the vocabulary so executors do not need the file, and return a ``Codec`` getter."""
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_codec() -> Codec:
        # Python workers reuse broadcast values across tasks, which also preserves the word cache.
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = Codec(broadcast.value["definition"])
        return broadcast.value["codec"]

    return get_codec


def ids_as_array(ids: str) -> Column:
    """Convert a binary column of token ids to ``ARRAY<INT>``."""
    return columnar.apply_to_column(
        lambda rows: columnar.to_list_array(*columnar.unpack_binary(rows, np.int32)),
        F.col(ids),
        "ARRAY<INT>",
    )


def ids_as_binary(ids: str) -> Column:
    """Convert an array column of token ids to the packed binary format."""

    def pack_ids(rows: pa.Array) -> pa.Array:
        offsets = columnar.lengths_to_offsets(columnar.get_list_lengths(rows))
        return columnar.pack_binary(
            rows.flatten().to_numpy().astype(TOKEN_ID_DTYPE), offsets
        )

    return columnar.apply_to_column(pack_ids, F.col(ids), "BINARY")


def _split_into_words(
    texts: pa.Array, delimiters: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split before whitespace that follows non-whitespace, and before punctuation that ends a word."""
    content, offsets = columnar.unpack_binary(texts)
    positions = np.flatnonzero(columnar.isin_bytes(content, delimiters))
    prev1, prev2, prev3 = (
        content.take(positions - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace starts with C2 or E1 to E3. C3 starts a letter, × or ÷.
    after_non_space = (prev1 > 0x20) & (
        (prev1 < 0x80) | (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_word_char = columnar.isin_bytes(prev1, ALPHANUMERIC) | (prev2 == 0xC3) & (
        prev1 | 0x20 != 0xB7
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[offsets] = is_boundary[
        positions[
            np.where(content[positions] <= 0x20, after_non_space, after_word_char)
        ]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return columnar.pack_binary(content, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )
