import json
import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clickloom.llm import bpe, joining, queries, tokens
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, collect_multiset, documents

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "'",
    "s",
    "ll",
    "!",
    "7",
]
FRAGMENTS += [
    "a",
    "the",
    "Σ",
    "İ",
    "e",
    "\u0301",
    "\u0316",
    "\u1100",
    "\u1161",
    "\u11a8",
    "中",
    "à",
]
FRAGMENTS += ["😀", "<|endoftext|>", "<|", "ab", ".", ",", ")", "\t", "×", "÷"]


def generate_edge_case_texts(count):
    """Generate texts with contractions, combining marks, special tokens and long repeated runs."""
    rng = random.Random(0)
    return [
        "".join(
            rng.choice(FRAGMENTS) * rng.choice([1] * 12 + [2, 3, 150])
            for _ in range(60)
        )
        for _ in range(count)
    ]


def test_merged_chunks_match_full_text_encoding(vocabulary):
    encode = tokens.Codec(Path(vocabulary).read_text()).encode_one
    repetitive_texts = [
        "a" * 1001,
        "=" * 3333,
        "x" + "ab" * 900,
        "e" + "\u0316" * 400 + "\u0301",
        "!'s" * 300,
    ]
    for index, text in enumerate([*repetitive_texts, *generate_edge_case_texts(120)]):
        chunks = list(joining.split_into_chunks(text, (11, 90, 300)[index % 3]))
        encoded_chunks = [
            joining.EncodedChunk(chunk, np.array(encode(chunk), joining.TOKEN_ID_DTYPE))
            for chunk in chunks
        ]
        merged = joining.merge_encodings(encoded_chunks, encode)
        assert (merged.text, merged.ids.tolist()) == (text, encode(text))


def test_cached_word_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 200_000)
    codec = tokens.Codec(Path(vocabulary).read_text())
    texts = ["", *generate_edge_case_texts(300)]
    assert codec.cuts == tokens.CUT_CHOICES[0]
    for start in range(0, len(texts), 20):
        batch = texts[start : start + 30]
        ids, offsets = codec.encode(pa.array(batch))
        ids_per_text = [row.tolist() for row in np.split(ids, offsets[1:-1])]
        assert ids_per_text == list(map(codec.encode_one, batch))


def test_long_words_are_encoded_in_chunks(vocabulary, monkeypatch):
    codec = tokens.Codec(Path(vocabulary).read_text())
    input_lengths = []
    original_encode = codec.encode_one
    word = "".join(random.Random(0).choices("abcé中文", k=50_000))

    def encode_spy(text):
        input_lengths.append(len(text))
        return original_encode(text)

    monkeypatch.setattr(tokens, "LONG_WORD_CHARS", 200)
    monkeypatch.setattr(codec, "encode_one", encode_spy)
    assert codec.encode(pa.array([f"a {word} b"]))[0].tolist() == original_encode(
        f"a {word} b"
    )
    assert max(input_lengths) < 1000
    ids, offsets = codec.encode(pa.array(texts := generate_edge_case_texts(100)))
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == list(
        map(original_encode, texts)
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(
        Path(tokens.vocabulary_path(queries.BYTE_VOCABULARY)).read_text()
    )
    tokenizer_config["normalizer"] = {"type": "Prepend", "prepend": "_"}
    codec = tokens.Codec(json.dumps(tokenizer_config))
    assert codec.encode(pa.array(["two words"]))[0].tolist() == codec.encode_one(
        "two words"
    )


def test_edge_case_round_trip_matches_reference_tokenizer(spark, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    rows = [*EDGE_CASE_ROWS, *enumerate(generate_edge_case_texts(10), 100)]
    encoded_df = bpe.encode_documents(
        documents(spark, rows), vocabulary, leaf_chars=500
    )
    expected = Counter(
        (
            doc_id,
            len(ids),
            plain.token_ids_to_bytes(ids),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        for doc_id, ids in (
            (doc_id, plain.encode_text(tokenizer, text)) for doc_id, text in rows
        )
    )
    assert collect_multiset(bpe.decode_documents(encoded_df, vocabulary)) == expected
    assert bpe.encode_documents(documents(spark, []), vocabulary).collect() == []


def test_query_matches_reference_tokenizer(spark, tiny_dir, corpus):
    tokenizer = Tokenizer.from_file(tokens.vocabulary_path(queries.WORD_VOCABULARY))
    expected = Counter()
    for doc_id, text in corpus:
        ids = plain.encode_text(tokenizer, text)
        payloads = (
            plain.token_ids_to_bytes(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[
            doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads)
        ] += 1
    assert collect_multiset(queries.encoded_documents(spark, tiny_dir)) == expected
