"""Distribution statistics for numeric features, computed over finite values.

Tables broadcast in this module have one row per feature and bin, or per feature and label.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.features.binning import compute_value_ranges
from clickloom.functions.cleaning import finite_or_null
from clickloom.functions.literals import double, double_at_index
from clickloom.operators.counts import (
    filter_finite,
    unpivot_numeric,
    aggregate_by_feature,
    summarise,
)
from clickloom.operators.ranking import top_n_per_group
from clickloom.operators.selection import exact_quantiles
from clickloom.sources.tables import create_small_table

HISTOGRAM_BINS = 50
TOP_N_VALUES = 10
PERCENTS = (5, 25, 50, 75, 95)

# Maximum box plot whisker length, as a multiple of the interquartile range.
WHISKER_IQR_FACTOR = 1.5


def moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute counts, range, mean, sample variance and bias-corrected skewness and excess kurtosis.

    Constant features are detected by min and max, since rounding error can leave a tiny variance.
    """
    stats_df = aggregate_by_feature(
        unpivot_numeric(df, features).selectExpr(
            "*", f"{finite_or_null('value')} AS x"
        ),
        features,
        "sum(row_count) AS all_rows",
        "sum(row_count) - count(value) AS missing_count",
        "count(value) - count(x) AS infinite_count",
        "count_if(x = 0) AS zero_count",
        "count_if(x < 0) AS negative_count",
        "count(x) AS n",
        "min(x) AS minimum",
        "max(x) AS maximum",
        "sum(x) AS total",
        "if(min(x) = max(x), min(x), try_divide(sum(x), count(x))) AS mean",
        "var_samp(x) * int(min(x) < max(x)) AS variance",
        "skewness(x) AS g1",
        "kurtosis(x) AS g2",
    )
    return stats_df.selectExpr(
        "* EXCEPT (g1, g2)",
        "sqrt(variance) AS std",
        """CASE WHEN n < 3 THEN NULL WHEN variance = 0 THEN 0
                ELSE g1 * sqrt(n * (n - 1D)) / (n - 2) END AS skewness""",
        """CASE WHEN n < 4 THEN NULL WHEN variance = 0 THEN 0
                ELSE ((n + 1) * g2 + 6) * (n - 1) / (n - 2) / (n - 3) END AS kurtosis""",
    )


def count_distinct_values(counts: DataFrame) -> DataFrame:
    """Return ``feature, distinct_count`` from the output of ``numeric_counts``."""
    return summarise(
        counts, ["feature"], f"count({finite_or_null('value')}) AS distinct_count"
    )


def statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's missing ratio, mean, standard deviation, range and exact quartiles."""
    quartiles = exact_quantiles(df, {name: name for name in features}, [1, 2, 3], 4)
    return statistics_from_moments(moments(df, features), quartiles)


def statistics_from_moments(
    moments_df: DataFrame, quartiles: Mapping[str, list[float]]
) -> DataFrame:
    """Build the ``statistics`` table from precomputed ``moments`` and quartiles."""
    quartile_cols = ("q25", "median", "q75")
    return _with_feature_stats(moments_df, quartiles, quartile_cols).selectExpr(
        "feature",
        "missing_count",
        "try_divide(missing_count, all_rows) AS missing_ratio",
        "mean",
        "std",
        "minimum",
        *quartile_cols,
        "maximum",
    )


def full_profile(
    df: DataFrame, features: Sequence[str], counts: DataFrame
) -> DataFrame:
    """Return ``moments`` plus distinct counts, exact percentiles and median absolute deviation."""
    percentile_cols = [f"p{percent:02d}" for percent in PERCENTS]
    percentiles = exact_quantiles(df, {name: name for name in features}, PERCENTS, 100)
    deviation_exprs = {
        name: f"abs({name} - {double(values[PERCENTS.index(50)])})"
        for name, values in percentiles.items()
    }
    median_deviations = exact_quantiles(df, deviation_exprs, [1], 2)
    robust_stats = {
        name: values + median_deviations[name] for name, values in percentiles.items()
    }
    stats_df = moments(df, features).join(count_distinct_values(counts), "feature")
    return _with_feature_stats(
        stats_df, robust_stats, [*percentile_cols, "mad"]
    ).selectExpr(
        "feature",
        *(
            f"{kind}_count"
            for kind in ("missing", "infinite", "distinct", "zero", "negative")
        ),
        "minimum",
        "maximum",
        "maximum - minimum AS value_range",
        "total",
        "mean",
        "variance",
        "std",
        "try_divide(std, mean) AS cv",
        "skewness",
        "kurtosis",
        *percentile_cols,
        "p75 - p25 AS iqr",
        "mad",
    )


def histograms(
    df: DataFrame, features: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms, including empty bins. A constant feature has one bin."""
    ranges = compute_value_ranges(df, features)
    all_bins_df = create_small_table(
        df.sparkSession,
        [
            (
                name,
                j,
                low + j * (high - low) / bins,
                low + (j + 1) * (high - low) / bins,
            )
            for name, (low, high) in ranges.items()
            for j in range(bins if low < high else 1)
        ],
        "feature STRING, bin_no INT, lower_edge DOUBLE, upper_edge DOUBLE",
    )
    binned_df = _assign_bins(df, features, ranges, bins)
    bin_counts = aggregate_by_feature(
        binned_df, features, "count(*) AS n", by=["bin_no"]
    )
    return all_bins_df.join(
        F.broadcast(bin_counts), ["feature", "bin_no"], "left"
    ).selectExpr(*all_bins_df.columns, "coalesce(n, 0) AS row_count")


def histogram_by_label(
    df: DataFrame, features: Sequence[str], bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return the row count, mean value and share of each label within each histogram bin."""
    bin_stats_df = aggregate_by_feature(
        _assign_bins(df, features, compute_value_ranges(df, features), bins),
        features,
        "count(*) AS row_count",
        "avg(value) AS mean_value",
        by=["bin_no", "label"],
    )
    share_expr = "row_count / sum(row_count) OVER (PARTITION BY feature, bin_no)"
    return bin_stats_df.selectExpr("*", f"{share_expr} AS label_share")


def common_values(
    counts: DataFrame, total_rows: int, top_n: int = TOP_N_VALUES
) -> DataFrame:
    """Return each feature's most frequent values from the output of ``numeric_counts``."""
    top_df = top_n_per_group(
        filter_finite(counts), ["feature"], ["row_count DESC", "value"], top_n
    )
    return top_df.selectExpr(
        "feature",
        "rank_no",
        "value AS feature_value",
        "row_count",
        f"try_divide(row_count, {total_rows}) AS share",
    )


def extreme_values(counts: DataFrame, top_n: int = TOP_N_VALUES) -> DataFrame:
    """Return each feature's smallest and largest values from the output of ``numeric_counts``."""
    stacked_df = filter_finite(counts).selectExpr(
        "*", "stack(2, 'smallest', value, 'largest', -value) AS (side, inward)"
    )
    return top_n_per_group(
        stacked_df, ["feature", "side"], ["inward"], top_n
    ).selectExpr("feature", "side", "rank_no", "value AS feature_value", "row_count")


def mask_by_label(features: Sequence[str]) -> dict[tuple[str, int], str]:
    """Map each (feature, label) to an expression that nulls the feature for the other label."""
    return {
        (name, label): f"if(label = {label}, {name}, NULL)"
        for name in features
        for label in (0, 1)
    }


def box_plots(
    df: DataFrame,
    features: Sequence[str],
    quartiles: Mapping[tuple[str, int], list[float]] | None = None,
) -> DataFrame:
    """Return quartiles and whiskers per feature and label, computing ``quartiles`` if not given."""
    if quartiles is None:
        quartiles = exact_quantiles(df, mask_by_label(features), [1, 2, 3], 4)
    quartiles_df = create_small_table(
        df.sparkSession,
        [
            (features.index(name), label, *values)
            for (name, label), values in quartiles.items()
            if name in features
        ],
        "position INT, label INT, q1 DOUBLE, median DOUBLE, q3 DOUBLE",
    )
    max_whisker_length = f"{double(WHISKER_IQR_FACTOR)} * (q3 - q1)"
    values_df = filter_finite(unpivot_numeric(df, features))
    return aggregate_by_feature(
        values_df.join(F.broadcast(quartiles_df), ["position", "label"]),
        features,
        "count(*) AS value_count",
        f"min(if(value >= q1 - {max_whisker_length}, least(value, q1), q1)) AS whisker_low",
        *(f"max({name}) AS {name}" for name in ("q1", "median", "q3")),
        f"max(if(value <= q3 + {max_whisker_length}, greatest(value, q3), q3)) AS whisker_high",
        by=["label"],
    )


def _assign_bins(
    df: DataFrame,
    features: Sequence[str],
    ranges: Mapping[str, tuple[float, float]],
    bins: int,
) -> DataFrame:
    lows, highs = zip(*(ranges.get(name, (0, 0)) for name in features))
    low = double_at_index(lows, "position")
    high = double_at_index(highs, "position")
    bin_expr = f"least(floor({bins} * (value - {low}) / ({high} - {low})), {bins - 1})"
    values_df = filter_finite(unpivot_numeric(df, features))
    return values_df.selectExpr(
        "*", f"int(if({low} < {high}, {bin_expr}, 0)) AS bin_no"
    )


def _with_feature_stats(
    df: DataFrame, feature_stats: Mapping[str, Sequence[float]], columns: Sequence[str]
) -> DataFrame:
    """Left-join per-feature statistics as ``columns``; features with no statistics get nulls."""
    schema = ", ".join(["feature STRING", *(f"{name} DOUBLE" for name in columns)])
    records = [(feature, *values) for feature, values in feature_stats.items()]
    return df.join(
        create_small_table(df.sparkSession, records, schema), "feature", "left"
    )
