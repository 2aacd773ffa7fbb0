import pytest

from clickloom.llm import queries, sql
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", ["backoff_scores", "similar_documents", "similar_embeddings"]
)
def test_query_matches_reference_sql(spark, small_dir, name):
    expected = run_sql(getattr(sql, name.upper()), small_dir)
    assert_same_rows(getattr(queries, name)(spark, small_dir), expected)
