import math

import pytest

from clickloom.llm import ngrams, queries
from clickloom.llm.backoff import score_documents
from clickloom.sources.tables import create_small_table
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

SCHEMA = "doc_id BIGINT, n_words BIGINT, log10_score DOUBLE, n_unseen BIGINT, n_matched ARRAY<LONG>"


def test_score_against_reference_corpus_matches_manual_calculation(spark):
    corpus_df = documents(spark, [(1, "a b c a b d"), (2, "c b")])
    result = score_documents(documents(spark, [(3, "A b c b x a")]), corpus_df).head()
    factors = [2 / 8, 2 / 2, 1 / 2, 0.4 * 1 / 2, 0.4**3 / 8, 0.4**2 * 2 / 8]
    assert result.log10_score == pytest.approx(math.log10(math.prod(factors)))
    assert result.perplexity == pytest.approx(math.prod(factors) ** (-1 / 6))
    assert (result.n_unseen, result.n_matched) == (1, [2, 2, 1])


@pytest.mark.parametrize("stripe_blocks", [1000, 4])
def test_edge_cases_across_blocks_match_brute_force(spark, monkeypatch, stripe_blocks):
    monkeypatch.setattr(ngrams, "STRIPE_BLOCKS", stripe_blocks)
    monkeypatch.setattr(ngrams, "BLOCK_BYTES", 1500)
    rows = EDGE_CASE_ROWS + [
        (100 + seed, generate_text(seed, 150, vocabulary=12)) for seed in range(40)
    ]
    scores_df = score_documents(documents(spark, rows), order=4).drop("perplexity")
    assert_same_rows(
        scores_df,
        create_small_table(spark, plain.backoff_scores(rows, order=4), SCHEMA),
    )


def test_query_matches_brute_force(spark, tiny_dir, corpus):
    scores_df = queries.backoff_scores(spark, tiny_dir)
    scores_df = scores_df.selectExpr(
        "*", "array(n_unigram, n_bigram, n_trigram) AS n_matched"
    )
    expected_df = create_small_table(spark, plain.backoff_scores(corpus), SCHEMA)
    assert_same_rows(scores_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    scores = score_documents(documents(spark, rows), order=2).collect()
    assert scores == [(1, 0, 0.0, None, 0, [0, 0])] * len(rows)
