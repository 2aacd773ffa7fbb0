"""Profiling queries for the ``impressions`` table. Each takes a session and a data directory."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from clickloom.features.binning import equal_width_edges
from clickloom.layout import IMPRESSIONS
from clickloom.operators.counts import category_counts, numeric_counts
from clickloom.profiling import (
    categorical,
    correlation,
    evidence,
    numeric,
    overview,
    sketches,
)
from clickloom.profiling.alerts import feature_alerts
from clickloom.profiling.association import cramers_v
from clickloom.sources.tables import read_table

NUMERIC = IMPRESSIONS.numeric
CATEGORICAL = IMPRESSIONS.categorical


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of clicks and non-clicks."""
    return overview.label_distribution(_table(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features with missing values by missing count, flagging those above 20 percent."""
    return overview.missing_values(_table(spark, data_dir), IMPRESSIONS)


def missingness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which features tend to be missing together."""
    return overview.missingness_correlation(_table(spark, data_dir), IMPRESSIONS)


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the table's size, missing cells and duplicate rows."""
    return overview.table_overview(_read_repartitioned(spark, data_dir), IMPRESSIONS)


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag constant, unique, sparse, skewed, imbalanced, high-cardinality and correlated features."""
    df = _table(spark, data_dir)
    return feature_alerts(
        numeric.moments(df, NUMERIC),
        numeric_counts(df, NUMERIC),
        category_counts(df, CATEGORICAL),
        correlation.correlations(df, combinations(NUMERIC, 2)),
    )


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's missing ratio, mean, stddev, range and exact quartiles."""
    return numeric.statistics(_table(spark, data_dir), NUMERIC)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric feature: counts, moments, percentiles and robust dispersion."""
    df = _table(spark, data_dir)
    return numeric.full_profile(df, NUMERIC, numeric_counts(df, NUMERIC))


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram with 50 equal-width bins for each numeric feature."""
    return numeric.histograms(_table(spark, data_dir), NUMERIC)


def profile_common_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent values of the label and of each numeric feature."""
    counts = numeric_counts(_table(spark, data_dir), ["label", *NUMERIC])
    return numeric.common_values(counts, _table(spark, data_dir).count())


def profile_extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each numeric feature's ten smallest and largest values to reveal sentinel values."""
    return numeric.extreme_values(numeric_counts(_table(spark, data_dir), NUMERIC))


def label_interaction_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and non-clicks per histogram bin for each numeric feature."""
    return numeric.histogram_by_label(_table(spark, data_dir), NUMERIC)


def boxplot_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label box plots for the top five numeric features by information value."""
    top_features = evidence.get_top_features(iv_ranking(spark, data_dir))
    return numeric.box_plots(_table(spark, data_dir), top_features)


def category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent values of each categorical feature."""
    return categorical.top_categories(
        _count_categories(spark, data_dir), _table(spark, data_dir).count()
    )


def category_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical feature's exact cardinality and most frequent value."""
    return categorical.overview(_count_categories(spark, data_dir))


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each categorical feature: missing, distinct and singleton counts, and string lengths."""
    return categorical.full_profile(_count_categories(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise-complete correlation matrix of the numeric features and the label."""
    return correlation.symmetric_matrix(
        correlation.all_correlations(_table(spark, data_dir), NUMERIC)
    )


def label_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by absolute correlation with the label."""
    pairs = [(name, "label") for name in NUMERIC]
    return correlation.rank_by_label_correlation(
        correlation.correlations(_table(spark, data_dir), pairs)
    )


def high_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs of numeric features, where one may be redundant."""
    pairs = correlation.correlations(_table(spark, data_dir), combinations(NUMERIC, 2))
    return correlation.highly_correlated_pairs(pairs)


def cramers_v_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Cramér's V for the categorical features and the label."""
    return cramers_v(_read_repartitioned(spark, data_dir), [*CATEGORICAL, "label"])


def woe_equal_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's weight of evidence (WoE) over exact decile bins."""
    return evidence.quantile_woe_table(_table(spark, data_dir), NUMERIC)


def woe_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's weight of evidence over ten equal-width bins."""
    df = _table(spark, data_dir)
    return evidence.woe_table(df, NUMERIC, equal_width_edges(df, NUMERIC))


def iv_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by information value (IV) and classify their predictive power."""
    return evidence.rank_numeric_by_iv(woe_equal_frequency(spark, data_dir), NUMERIC)


def woe_trend_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return WoE curves for the top five numeric features by information value."""
    return evidence.top_woe_trends(woe_equal_frequency(spark, data_dir), NUMERIC)


def woe_detail_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full WoE tables for the five numeric features most correlated with the label."""
    return evidence.top_woe_details(
        woe_equal_frequency(spark, data_dir),
        label_correlation_ranking(spark, data_dir),
        _table(spark, data_dir).count(),
    )


def categorical_iv_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categorical features by information value after merging rare categories."""
    return evidence.rank_categorical_by_iv(_table(spark, data_dir), IMPRESSIONS)


def category_cross_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all pairwise categorical feature crosses by information value."""
    return evidence.screen_feature_crosses(
        _read_repartitioned(spark, data_dir), IMPRESSIONS
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every fifth percentile of each numeric feature in one scan, without sorting."""
    return sketches.estimate_percentiles(_read_repartitioned(spark, data_dir), NUMERIC)


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each categorical feature's cardinality for vocabulary sizing."""
    return sketches.estimate_cardinalities(
        _read_repartitioned(spark, data_dir), CATEGORICAL
    )


def approx_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in roughly 1 percent of rows or more, without counting every category."""
    return sketches.find_heavy_hitters(
        _read_repartitioned(spark, data_dir), CATEGORICAL
    )


def approx_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact weight of evidence over bins with approximate decile edges."""
    edges = sketches.quantile_edges(_read_repartitioned(spark, data_dir), NUMERIC)
    return evidence.woe_table(_table(spark, data_dir), NUMERIC, edges)


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions")


def _read_repartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions", spread=True)


def _count_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_counts(_table(spark, data_dir), CATEGORICAL)
