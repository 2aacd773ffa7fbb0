"""Pairwise Pearson correlations, computed over the rows where both columns are finite."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.literals import double
from clickloom.functions.measures import correlation_strength
from clickloom.operators.column_pairs import pair_moments
from clickloom.operators.ranking import with_rank
from clickloom.sources.tables import create_small_table

# Two features whose absolute correlation exceeds this may be redundant.
HIGH_CORRELATION = 0.7


def correlations(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Compute ``feature_a, feature_b, pair_rows, r`` for the given column pairs in one scan.

    ``r`` is null if either column is constant. Constant columns are detected by min and max,
    because rounding error can leave their variance above zero.
    """
    pairs = list(pairs)
    columns = sorted({name for pair in pairs for name in pair})
    moments_df = pair_moments(
        df, columns, [(columns.index(a), columns.index(b)) for a, b in pairs]
    )
    pairs_df = create_small_table(
        df.sparkSession,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "pair INT, feature_a STRING, feature_b STRING",
    )
    corr_df = moments_df.selectExpr("*", "try_divide(xy, sqrt(xx) * sqrt(yy)) AS r")
    return pairs_df.join(F.broadcast(corr_df), "pair", "left").selectExpr(
        "feature_a",
        "feature_b",
        "coalesce(n, 0) AS pair_rows",
        """CASE WHEN vary IS NOT TRUE THEN NULL WHEN feature_a = feature_b THEN 1
                WHEN isnan(r) THEN NULL WHEN abs(r) > 1 OR n = 2 THEN sign(r) ELSE r END AS r""",
    )


def all_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Correlate every unordered pair among the features and the label, including self-pairs."""
    return correlations(df, combinations_with_replacement([*features, "label"], 2))


def symmetric_matrix(corr_df: DataFrame) -> DataFrame:
    """Expand the output of ``all_correlations`` to include each pair in both orders."""
    orderings = "array_distinct(array(array(feature_a, feature_b), array(feature_b, feature_a)))"
    return corr_df.selectExpr(
        f"explode({orderings}) AS names", "pair_rows", "r"
    ).selectExpr("names[0] AS feature_a", "names[1] AS feature_b", "pair_rows", "r")


def rank_by_label_correlation(corr_df: DataFrame) -> DataFrame:
    """Rank features by their absolute correlation with the label."""
    label_corr_df = corr_df.filter("feature_b = 'label' AND feature_a != 'label'")
    ranked_df = with_rank(
        label_corr_df.selectExpr("feature_a AS feature", "r"),
        ["abs(r) DESC NULLS LAST", "feature"],
    )
    return ranked_df.selectExpr("*", f"{correlation_strength('r')} AS strength")


def filter_feature_pairs(corr_df: DataFrame) -> DataFrame:
    return corr_df.filter("feature_a != feature_b AND feature_b != 'label'").drop(
        "pair_rows"
    )


def highly_correlated_pairs(
    corr_df: DataFrame, threshold: float = HIGH_CORRELATION
) -> DataFrame:
    high_corr_df = filter_feature_pairs(corr_df).filter(f"abs(r) > {double(threshold)}")
    return with_rank(high_corr_df, ["abs(r) DESC", "feature_a", "feature_b"])
