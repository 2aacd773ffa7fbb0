"""Check that each query with a reference SQL implementation returns the same result as that SQL."""

from importlib import import_module

import pytest

from clickloom.cli import discover_queries
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, configured, run_sql

REFERENCE_SQL = {
    name: getattr(
        import_module(query.__module__.replace(".queries", ".sql")), name.upper(), None
    )
    for name, query in discover_queries().items()
}
QUERIES_WITH_SQL = [name for name, statement in REFERENCE_SQL.items() if statement]


class TestOrdinaryData:
    @pytest.fixture(scope="class")
    @classmethod
    def setting(cls, spark, small_dir):
        return spark, small_dir

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, results, setting, name):
        assert_same_rows(
            results[name].result(), run_sql(REFERENCE_SQL[name], setting[1])
        )


class TestEdgeCasesWithLargeDataSettings(TestOrdinaryData):
    @pytest.fixture(scope="class")
    @classmethod
    def setting(cls, spark, awkward_dir):
        with configured(spark, LARGE_DATA_SETTINGS):
            yield spark, awkward_dir
