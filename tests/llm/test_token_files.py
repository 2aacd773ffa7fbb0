import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from clickloom.llm import queries
from clickloom.llm.token_files import FileLayout, TokenFiles, write_tokens
from clickloom.llm.tokens import vocabulary_path
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import physical_plan


@pytest.fixture(scope="module")
def words() -> str:
    return vocabulary_path(queries.WORD_VOCABULARY)


def test_edge_case_rows_round_trip_by_document_and_token_range(
    spark, tmp_path, words, as_if_large
):
    write_tokens(documents(spark, EDGE_CASE_ROWS), str(tmp_path), words, end_id=1)
    token_files = TokenFiles.open(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(words)
    stored_rows = token_files.documents().orderBy("start").collect()
    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == Counter(
        (doc_id, *plain.encode_text(tokenizer, text, 1))
        for doc_id, text in EDGE_CASE_ROWS
    )
    non_null_ids = sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*non_null_ids, None, None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows[:-1]),
    ]

    all_tokens = [token for row in stored_rows for token in row.ids]
    for start, stop in [
        (0, 1),
        (stored_rows[2].start, 2000),
        (7, 7),
        (len(all_tokens) - 3, 10**12),
    ]:
        segments = token_files.token_range(start, stop).orderBy("start").collect()
        assert [token for segment in segments for token in segment.ids] == all_tokens[
            start:stop
        ]
    plan = physical_plan(token_files.documents().filter("doc_id = 7").drop("ids"))
    assert "EqualTo(doc_id,7)" in plan and "ids#" not in plan


@pytest.mark.parametrize(
    "encoding, name",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_file_layout(spark, tmp_path, words, encoding, name):
    docs_df = documents(
        spark, [(n, generate_text(n, 300)) for n in reversed(range(200))]
    )
    write_tokens(
        docs_df, str(tmp_path), words, 1, FileLayout(encoding, 16 << 10, 2 << 10)
    )
    files = [
        pq.ParquetFile(path) for path in sorted(tmp_path.glob("*/documents/*.parquet"))
    ]
    assert [n for file in files for n in file.read()["doc_id"].to_pylist()] == list(
        range(200)
    )
    assert files[0].num_row_groups > 1
    doc_id_metadata, ids_metadata = (
        files[0].metadata.row_group(0).column(index) for index in (0, 4)
    )
    assert (
        "DELTA_BINARY_PACKED" in doc_id_metadata.encodings
        and doc_id_metadata.has_column_index
    )
    assert name in ids_metadata.encodings and ids_metadata.has_offset_index


def test_stored_tokens_query_matches_reference_tokenizer(
    spark, tiny_dir, corpus, words
):
    tokenizer = Tokenizer.from_file(words)
    start = 0
    expected = []
    for doc_id, text in sorted(corpus):
        token_ids = plain.encode_text(tokenizer, text, 1)
        expected.append(
            (
                doc_id,
                start,
                len(token_ids),
                zlib.crc32(plain.token_ids_to_bytes(token_ids)),
            )
        )
        start += len(token_ids)
    assert sorted(queries.stored_tokens(spark, tiny_dir).collect()) == expected


def test_write_tokens_handles_empty_input(spark, tmp_path, words):
    assert (
        write_tokens(documents(spark, []), str(tmp_path), words, 1)
        .documents()
        .collect()
        == []
    )
