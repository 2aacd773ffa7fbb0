"""Data quality alerts for features that should be reviewed before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickloom.functions.literals import array
from clickloom.operators.counts import summarise
from clickloom.profiling import categorical, correlation, numeric

# Rules map an alert name to its (measure expression, trigger condition).
COMMON_RULES = {
    "constant": ("distinct_count", "measure = 1"),
    "unique": ("distinct_count", "measure = n AND measure > 1"),
    "missing": ("try_divide(missing_count, all_rows)", "measure > 0.01"),
}
NUMERIC_RULES = {
    "zeros": ("try_divide(zero_count, all_rows)", "measure > 0.01"),
    "skewed": ("nanvl(abs(skewness), NULL)", "measure > 20"),
}
CATEGORICAL_RULES = {
    "high_cardinality": ("distinct_count", "measure > 50"),
    "imbalance": ("1 - try_divide(entropy, ln(distinct_count))", "measure > 0.5"),
}
CORRELATION_RULES = {
    "high_correlation": ("strongest", f"measure > {correlation.HIGH_CORRELATION}"),
}


def feature_alerts(
    moments_df: DataFrame,
    numeric_counts: DataFrame,
    category_counts: DataFrame,
    corr_df: DataFrame,
) -> DataFrame:
    """Return ``feature, alert, measure`` rows based on moments, value counts and correlations."""
    feature_corr_df = correlation.filter_feature_pairs(corr_df).selectExpr(
        "explode(array(feature_a, feature_b)) AS feature", "r"
    )
    return (
        _evaluate_rules(
            moments_df.join(numeric.count_distinct_values(numeric_counts), "feature"),
            COMMON_RULES | NUMERIC_RULES,
        )
        .union(
            _evaluate_rules(
                categorical.diversity(category_counts), COMMON_RULES | CATEGORICAL_RULES
            )
        )
        .union(
            _evaluate_rules(
                summarise(feature_corr_df, ["feature"], "max(abs(r)) AS strongest"),
                CORRELATION_RULES,
            )
        )
    )


def _evaluate_rules(
    stats_df: DataFrame, rules: dict[str, tuple[str, str]]
) -> DataFrame:
    measures_expr = array(
        f"struct('{alert}' AS alert, double({measure}) AS measure)"
        for alert, (measure, _) in rules.items()
    )
    predicate = " OR ".join(
        f"(alert = '{alert}' AND {cond})" for alert, (_, cond) in rules.items()
    )
    alerts_df = stats_df.selectExpr("*", f"inline({measures_expr})").filter(predicate)
    return alerts_df.select("feature", "alert", "measure")
