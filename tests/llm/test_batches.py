import pyarrow as pa
import pytest

import corpus_pipeline
from clickloom.llm import jaccard, linking, ngrams
from tests.llm.samples import documents, generate_text

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
READER_BATCH_SIZE_SETTING = "spark.sql.parquet.columnarReaderBatchSize"


@pytest.fixture
def session(spark):
    return spark.newSession()


@pytest.fixture
def long_texts(session):
    """Return a single-partition DataFrame with several megabytes of text."""
    df = documents(session, [(0, generate_text(1, 4000))]).coalesce(1)
    return df.selectExpr("explode(sequence(0L, 399L)) AS doc_id", "text")


def test_pipeline_uses_small_batches_for_long_texts(session, long_texts):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [len(b)], "size": [b.nbytes]}) for b in batches
        )

    cleaned_df = corpus_pipeline.quality(session, long_texts, "")
    row_counts, batch_bytes = zip(
        *cleaned_df.mapInArrow(measure_batches, "rows BIGINT, size BIGINT").collect()
    )
    assert sum(row_counts) == 400 and max(batch_bytes) < 3 << 20 < sum(batch_bytes)


def test_deduplication_reads_long_texts_in_small_batches(
    session, long_texts, monkeypatch
):
    make_blocks = ngrams._make_blocks

    def check_batch_size(batch):
        if batch.nbytes > 3 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        ngrams,
        "_make_blocks",
        lambda batches: make_blocks(map(check_batch_size, batches)),
    )
    assert [
        row.doc_id for row in jaccard.drop_near_duplicates(long_texts).collect()
    ] == [0]
    assert [
        session.conf.get(name, None)
        for name in (ARROW_BATCH_BYTES_SETTING, READER_BATCH_SIZE_SETTING)
    ] == [None, None]


def test_run_restores_session_settings(session, tmp_path, monkeypatch):
    row = (1, generate_text(1, 100), "en", "web", 0)
    docs = session.createDataFrame(
        [row], ["doc_id", "text", "lang", "source", "n_chars"]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    session.conf.set(READER_BATCH_SIZE_SETTING, 8)
    assert corpus_pipeline.run(session, str(tmp_path)).count() == 1
    assert [
        session.conf.get(name, None)
        for name in (ARROW_BATCH_BYTES_SETTING, READER_BATCH_SIZE_SETTING)
    ] == [None, "8"]


def test_small_link_tallies_are_coalesced_into_one_file(spark, monkeypatch):
    tally_files = []

    def label_rows_spy(rows, nodes, tallies, store):
        tally_files.extend(tallies.inputFiles())
        return linking.label_rows(rows, nodes, tallies, store)

    monkeypatch.setattr(jaccard, "GROUP_MEMBERS", 4)
    monkeypatch.setattr(jaccard, "label_rows", label_rows_spy)
    rows = [(n, f"{generate_text(30, 200)} copy{n}") for n in range(40)]
    linked_df = jaccard.link_documents(documents(spark, rows))
    assert [(row.component_id, row.n_links) for row in linked_df.collect()] == [
        (0, 39)
    ] * 40
    assert len(tally_files) == 1
