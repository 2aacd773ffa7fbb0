import math
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.operators import selection
from clickloom.operators.selection import exact_quantiles, select_ranks
from clickloom.sources.tables import create_small_table


def select_all_ranks(spark, values, sql_type):
    df = create_small_table(
        spark, [(value,) for value in [*values, None]], f"x {sql_type}"
    )
    order_stats = select_ranks(
        df, {"x": "x"}, lambda counts: {"x": range(counts["x"])}
    )["x"]
    return [order_stats.at_rank[rank] for rank in range(order_stats.size)]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=20, max_size=60)
)
def test_ranks_of_arbitrary_doubles_match_sorted_order(spark, values):
    assert select_all_ranks(spark, values, "DOUBLE") == sorted(values)


def test_distinguishes_adjacent_doubles_across_magnitudes(spark):
    starts = (sys.float_info.max, -sys.float_info.max, 1.0, -0.1, 1e-300, 2e-323)
    values = [
        math.nextafter(start, 0, steps=step) for start in starts for step in range(5)
    ]
    assert select_all_ranks(spark, values, "DOUBLE") == sorted(values)


def test_preserves_64_bit_integer_precision(spark):
    values = [
        start + step for start in (-(2**63), -2, 2**53, 2**63 - 5) for step in range(5)
    ]
    assert select_all_ranks(spark, values, "BIGINT") == sorted(values)


def test_quantile_interpolation_matches_numpy(spark):
    rng = np.random.default_rng(1)
    columns = {
        "smooth": rng.lognormal(size=20_001),
        "tied": rng.poisson(2, 20_001) - 1.0,
    }
    df = create_small_table(
        spark, list(zip(*columns.values())), "smooth DOUBLE, tied DOUBLE"
    )
    quantiles = exact_quantiles(df, {name: name for name in columns}, range(8), 7)
    for name, values in columns.items():
        assert quantiles[name] == pytest.approx(
            np.quantile(values, np.arange(8) / 7), rel=1e-12
        )


def test_quantiles_ignore_null_and_non_finite_values(spark):
    records = [(x, math.nan) for x in (1.0, 2.0, 4.0, 10.0, None, math.inf, math.nan)]
    df = create_small_table(spark, records, "x DOUBLE, nothing DOUBLE")
    assert exact_quantiles(df, {"x": "x", "nothing": "nothing"}, [1, 2], 4) == {
        "x": [1.75, 3.0]
    }
    assert exact_quantiles(df, {}, [1], 2) == {}


def test_driver_collection_is_bounded_for_high_cardinality_input(spark, monkeypatch):
    histogram_sizes = []
    original_histogram = selection._histogram

    def histogram_spy(*args):
        buckets = original_histogram(*args)
        histogram_sizes.append(len(buckets))
        return buckets

    monkeypatch.setattr(selection, "_histogram", histogram_spy)
    df = spark.range(3_000_001).selectExpr("sqrt(id) AS x")
    assert exact_quantiles(df, {"x": "x"}, [1], 2) == {"x": [math.sqrt(1_500_000)]}
    assert len(histogram_sizes) <= 3 and max(histogram_sizes) < 5000
