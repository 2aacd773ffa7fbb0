from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pandas as pd
import pytest

from clickloom.features import binning
from clickloom.functions import measures
from clickloom.layout import IMPRESSIONS
from clickloom.profiling import queries
from clickloom.profiling.correlation import correlations
from clickloom.sources.tables import create_small_table


def column(spark, values):
    return create_small_table(spark, [(value,) for value in values], "x DOUBLE")


def test_percentage_rounds_exact_quotient_half_even(spark):
    cases = [(numerator, 20_000) for numerator in range(2000)] + [
        (10**12 + 1, 3 * 10**12),
        (1, 3),
        (7, 7),
    ]
    df = create_small_table(spark, cases, "part BIGINT, whole BIGINT")
    percentages_df = df.selectExpr("*", measures.percentage("part", "whole"))
    for numerator, denominator, actual in percentages_df.collect():
        expected = (Decimal(100 * numerator) / denominator).quantize(
            Decimal("0.01"), ROUND_HALF_EVEN
        )
        assert actual == float(expected)


def test_correlation_and_information_value_band_boundaries(spark):
    def assign_bands(values, build_expr):
        return [
            row[0]
            for row in column(spark, values).selectExpr(build_expr("x")).collect()
        ]

    correlation_bands = [None, None, "Very Weak", "Weak", "Strong", "Very Strong"]
    assert (
        assign_bands([None, 0, -0.2, 0.21, 0.8, 1], measures.correlation_strength)
        == correlation_bands
    )
    information_bands = ["none", "weak", "moderate", "moderate", "strong"]
    assert (
        assign_bands([0.019, 0.02, 0.1, 0.3, 0.31], measures.information_band)
        == information_bands
    )


@pytest.mark.parametrize(
    "values", [[0, 0, 0, 0, 1, 2, 3, None], [5, 5, 5], [0, 2.5, 5, 10], [0, 0]]
)
def test_binning_matches_pandas(spark, values):
    df = column(spark, values)
    series = pd.Series(values, dtype=float)
    for compute_edges, expected in (
        (
            binning.equal_frequency_edges,
            pd.qcut(series, 4, labels=False, duplicates="drop"),
        ),
        (binning.equal_width_edges, pd.cut(series, 4, labels=False)),
    ):
        actual = (
            binning.assign_bins(df, ["x"], compute_edges(df, ["x"], 4)).toPandas().x
        )
        np.testing.assert_array_equal(actual.astype(float), expected)


def test_correlation_is_numerically_stable_with_large_offset(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 10, 500).astype(float)
    y = x + rng.normal(size=500)
    df = create_small_table(spark, list(zip(x + 4e9, y)), "x DOUBLE, y DOUBLE")
    assert correlations(df, [("x", "y")]).head().r == pytest.approx(
        np.corrcoef(x, y)[0, 1]
    )


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(data_dir):
    impressions_pdf = pd.read_parquet(f"{data_dir}/impressions.parquet")
    numeric_pdf = impressions_pdf[list(IMPRESSIONS.numeric)]
    return impressions_pdf.assign(**numeric_pdf.where(np.isfinite(numeric_pdf)))


def is_within_quantile_tolerance(values, estimate, p):
    n = values.count()
    count_below = (values < estimate).sum()
    count_at_or_below = (values <= estimate).sum()
    return (
        count_below <= (p + 0.001) * n + 1 and count_at_or_below >= (p - 0.001) * n - 1
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir, table):
    estimates_pdf = (
        queries.approx_quantiles(spark, data_dir).toPandas().sort_values("percent")
    )
    assert len(estimates_pdf) == 13 * 21
    for feature, feature_pdf in estimates_pdf.groupby("feature"):
        values = table[feature].dropna()
        assert set(feature_pdf.value_count) == {len(values)}
        if values.empty:
            assert feature_pdf.estimate.isna().all()
            continue
        assert feature_pdf.estimate.is_monotonic_increasing
        assert feature_pdf.estimate.iloc[[0, -1]].tolist() == [
            values.min(),
            values.max(),
        ]
        assert all(
            is_within_quantile_tolerance(values, row.estimate, row.percent / 100)
            for row in feature_pdf.itertuples()
        )


def test_approx_woe_bins_have_exact_counts(spark, data_dir, table):
    bins_pdf = queries.approx_woe(spark, data_dir).toPandas()
    assert set(bins_pdf.feature) == {
        name for name in IMPRESSIONS.numeric if table[name].nunique() > 1
    }
    for feature, feature_pdf in bins_pdf.groupby("feature"):
        values = table[feature]
        assert feature_pdf.total.sum() == values.count()
        for row in feature_pdf.itertuples():
            in_bin = values.between(
                row.lower_edge, row.upper_edge, "right" if row.bin_no else "both"
            )
            assert (row.total, row.bad) == (in_bin.sum(), table.label[in_bin].sum())
            assert any(
                is_within_quantile_tolerance(values, row.upper_edge, k / 10)
                for k in range(1, 11)
            )


def test_approx_cardinality_is_within_five_percent(spark, data_dir, table):
    estimates = queries.approx_cardinality(spark, data_dir).collect()
    assert len(estimates) == 26
    for feature, value_count, estimate in estimates:
        distinct_count = table[feature].nunique()
        assert value_count == table[feature].count()
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_approx_top_categories_include_all_heavy_hitters(spark, data_dir, table):
    top_pdf = queries.approx_top_categories(spark, data_dir).toPandas()
    for feature in IMPRESSIONS.categorical:
        frequencies = table[feature].value_counts() / len(table)
        estimates = top_pdf[top_pdf.feature == feature].set_index(
            "category"
        ).estimate / len(table)
        assert set(frequencies[frequencies >= 0.01].index) <= set(estimates.index)
        assert (frequencies[estimates.index] >= 0.008).all()
        assert ((estimates - frequencies[estimates.index]).abs() <= 0.001).all()
