import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from clickloom.llm.corpus import DOCUMENTS_SCHEMA
from clickloom.llm.queries import BYTE_VOCABULARY
from clickloom.llm.tokens import vocabulary_path
from clickloom.sources.outputs import read_output
from clickloom.sources.tables import create_small_table, table_path
from tests.llm import plain
from tests.llm.samples import documents, apply_random_edits, generate_text


def test_each_stage_produces_expected_output(spark, tmp_path):
    def make_paragraph(seed, num_words=200):
        return generate_text(seed, num_words).replace("\n", " ")

    passage = make_paragraph(0, 60)
    texts = {
        1: make_paragraph(1),
        2: make_paragraph(1),
        3: apply_random_edits(make_paragraph(1), 0, 2),
        4: make_paragraph(4).replace(" ", "!! "),
        5: None,
        6: f"{passage} {make_paragraph(6)}",
        7: f"{make_paragraph(7)} {passage}",
        # Dummy API key, not a real credential.
        8: f"{make_paragraph(8)} api_key=Zq81LmX0pW4t then.",
    }
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    docs_df = create_small_table(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA)
    docs_df.write.parquet(table_path(str(tmp_path), "documents"))
    output_dir = str(tmp_path / "output")
    segments = (
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
        .orderBy("doc_id", "start")
        .collect()
    )

    def read_stage_output(stage):
        stage_df = read_output(spark, output_dir, stage)
        assert (
            stage_df.dtypes == docs_df.dtypes
            and not stage_df.filter("n_chars != length(text)").count()
        )
        return sorted((row.doc_id, row.text) for row in stage_df.collect())

    assert read_stage_output("quality") == [
        (doc_id, texts[doc_id]) for doc_id in (1, 1, 2, 3, 6, 7, 8)
    ]
    expected = {doc_id: texts[doc_id] for doc_id in (1, 6, 7, 8)}
    assert read_stage_output("near_duplicates") == list(expected.items())
    expected[7] = f"{make_paragraph(7)} "
    assert read_stage_output("repeated_passages") == list(expected.items())
    expected[8] = f"{make_paragraph(8)} api_key=[REDACTED] then."
    assert read_stage_output("secrets") == list(expected.items())

    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))
    packed_ids = np.frombuffer(
        b"".join(segment.ids for segment in segments), "<u4"
    ).tolist()
    assert packed_ids == [
        token
        for text in expected.values()
        for token in plain.encode_text(tokenizer, text, 1)
    ]


def test_each_stage_handles_empty_input(spark, tmp_path):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), str(tmp_path)).collect() == []
