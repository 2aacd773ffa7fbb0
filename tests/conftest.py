import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path

import pytest

from clickloom.cli import discover_queries
from clickloom.session import build_session
from clickloom.sources.tables import create_small_table
from tests.awkward import write_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    TOY_LAYOUT,
    configured,
    physical_plan,
    generate_toy_records,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(tiny_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def toy_rows(spark):
    return create_small_table(spark, generate_toy_records(3000), TOY_LAYOUT.schema())


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture(scope="class")
def results(request, setting):
    """Run a test class's queries in a thread pool and yield their futures, keyed by query name.

    The class's ``setting`` fixture provides the session and the data directory.
    """

    def run_query(name):
        df = discover_queries()[name](*setting)
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert operator not in physical_plan(df)
        return df.toArrow()

    tests = (item for item in request.session.items if item.cls is request.cls)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name)
        for name in (t.callspec.params["name"] for t in tests)
    }
    pool.shutdown(cancel_futures=True)
