"""Test helpers for comparing results and computing reference values."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.layout import Layout
from clickloom.operators.joins import BROADCAST_CONFIG_KEY

TOY_LAYOUT = Layout(
    numeric=("views", "noise", "never"), categorical=("site", "visitor"), row_id="id"
)

# Limit broadcasts and disable partition coalescing so small inputs exercise large-data code paths.
LARGE_DATA_SETTINGS = {
    BROADCAST_CONFIG_KEY: 1500,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@contextmanager
def configured(spark, settings: dict[str, object]):
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def generate_toy_records(count: int) -> list[tuple]:
    """Generate ``TOY_LAYOUT`` rows, including edge cases. Clicks depend on ``views`` and ``site``."""
    rng = np.random.default_rng(7)
    views = rng.lognormal(2, 1, count).round()
    site = rng.choice(3, count, p=[0.5, 0.3, 0.2])
    clicked = rng.logistic(size=count) < 1.5 * np.log1p(views) + site - 5.5
    edge_case_views = {1: None, 2: math.nan, 3: math.inf, 4: -5.0}
    return [
        (
            3 * index - 100,
            int(clicked[index]),
            edge_case_views.get(index % 97, views[index]),
            rng.normal(),
            None,
            None if index % 89 == 0 else ("news", "", "shop")[site[index]],
            f"visitor-{index}",
        )
        for index in range(count)
    ]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use ``tolerance``."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (value, expected_row[name])
            for name, value in actual_row.items()
            if not _is_close(value, expected_row[name], tolerance)
        }
        assert not mismatches, actual_row


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            field.type.value_type if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[dict]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys]).to_pylist()


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
