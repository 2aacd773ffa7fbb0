import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm import language, queries
from clickloom.llm.corpus import read_documents
from clickloom.llm.language import TrainingConfig, fit_language_model
from clickloom.sources.tables import create_small_table
from tests.llm.samples import EDGE_CASE_ROWS, collect_multiset, documents


def generate_similar_language_texts(spark, seed, count):
    """Generate short texts in two synthetic languages that differ only in letter frequencies."""
    rng = random.Random(seed)
    weights = {"x": (5, 4, 3, 3, 2), "y": (3, 3, 4, 5, 2)}
    rows = [
        (doc_id, "".join(rng.choices("abcd ", weights[lang], k=20)), lang)
        for doc_id, lang in enumerate(rng.choices("xy", k=count))
    ]
    return create_small_table(spark, rows, "doc_id BIGINT, text STRING, lang STRING")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(0, None, "z"), (0, "12", "z"), (0, "abc", None)]
    docs = generate_similar_language_texts(spark, 0, 3000)
    return fit_language_model(
        docs.union(create_small_table(spark, edge_case_rows, docs.schema.toDDL()))
    )


def test_held_out_accuracy(spark, small_dir):
    labelled_df = read_documents(spark, small_dir)
    rows = (
        queries.document_languages(spark, small_dir)
        .join(labelled_df, "doc_id")
        .collect()
    )
    assert len(rows) == labelled_df.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97


def test_scores_are_calibrated(spark, model):
    test_df = generate_similar_language_texts(spark, 1, 3000)
    predictions_df = model.predict(test_df).join(test_df, "doc_id")
    accuracy, confidence = predictions_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).head()
    assert 0.7 < accuracy < 0.9 and confidence == pytest.approx(accuracy, abs=0.05)


def test_predict_handles_edge_cases(spark, model):
    predictions = model.predict(
        documents(spark, [*EDGE_CASE_ROWS, (11, "12 + 3")])
    ).collect()
    undetermined = [row for row in predictions if row.lang_pred == "und"]
    assert model.languages == ("x", "y") and len(predictions) == len(EDGE_CASE_ROWS) + 1
    assert {row.doc_id for row in undetermined} == {1, 2, 3, 11, None}
    assert all(
        row.score == 0 if row in undetermined else 0.5 <= row.score <= 1
        for row in predictions
    )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    path = str(tmp_path / "languages.npz")
    docs = generate_similar_language_texts(spark, 2, 50)
    language.save_language_model(spark, model, path)
    assert collect_multiset(
        language.load_language_model(spark, path).predict(docs)
    ) == collect_multiset(model.predict(docs))


def test_handles_empty_training_set(spark):
    model = fit_language_model(generate_similar_language_texts(spark, 0, 0))
    assert list(collect_multiset(model.predict(documents(spark, [(1, "words")])))) == [
        (1, "und", 0.0)
    ]
    assert model.predict(documents(spark, [])).collect() == []


def test_l1_penalty_makes_weights_sparse():
    texts = pa.array(["aaa aaa aaa q", "bbb bbb bbb z"])
    labels = np.array([0, 1])
    vectors = language.compute_tf_idf(texts, np.ones(1024))
    nonzero_counts = []
    for config in (replace(TrainingConfig(), l1=0), replace(TrainingConfig(), l1=0.1)):
        state = np.zeros((2, 2, 1024))
        language.ftrl_step(state, vectors, labels, config)
        weights = language.compute_ftrl_weights(state, config)
        assert vectors.times(weights).argmax(axis=1).tolist() == [0, 1]
        nonzero_counts.append(np.count_nonzero(weights))
    assert nonzero_counts[1] < nonzero_counts[0]


def test_ngram_counts_are_independent_of_tile_size(monkeypatch):
    texts = pa.array(["Ab ab, abc", "", "é中 a" * 9])
    expected = language.count_hashed_ngrams(texts, 1024)
    monkeypatch.setattr(language, "TILE", 4)
    assert all(map(np.array_equal, language.count_hashed_ngrams(texts, 1024), expected))
    assert expected.values[: expected.offsets[1]].sum() == 3 * 7
