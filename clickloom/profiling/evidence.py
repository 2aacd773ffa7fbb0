"""Weight of evidence (WoE) and information value (IV): how well a feature predicts clicks.

As in credit scoring, "bad" counts label 1 and "good" counts label 0, so WoE is positive where
the click rate is below average. Tables broadcast or collected in this module have one row per
feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.features.binning import (
    NUM_BINS,
    BinEdges,
    compute_bin_counts,
    equal_frequency_edges,
)
from clickloom.features.vocabulary import IS_UNKNOWN, MIN_COUNT
from clickloom.functions import measures
from clickloom.functions.cleaning import fill_unknown
from clickloom.functions.literals import name_at_index
from clickloom.layout import Layout
from clickloom.operators.column_pairs import pair_counts
from clickloom.operators.counts import filled_category_counts, label_totals, summarise
from clickloom.operators.lookup import LookupTable, found
from clickloom.operators.ranking import over, with_rank
from clickloom.sources.tables import create_small_table

# Number of top-ranked features whose WoE curves and bin tables are included in a report.
TOP_N_FEATURES = 5

FEATURE_WINDOW = over(["feature"])


def woe_table(df: DataFrame, features: Sequence[str], edges: BinEdges) -> DataFrame:
    """Return the counts, class shares, WoE and IV contribution of each non-empty bin."""
    shares_df = (
        compute_bin_counts(df, features, edges)
        .selectExpr("*", "total - bad AS good", "bad / total AS bad_rate")
        .selectExpr(
            "*",
            f"{measures.class_share('good', f'sum(good) {FEATURE_WINDOW}')} AS good_pct",
            f"{measures.class_share('bad', f'sum(bad) {FEATURE_WINDOW}')} AS bad_pct",
            f"count(*) {FEATURE_WINDOW} = 1 AS alone",
        )
    )
    return shares_df.selectExpr(
        "* EXCEPT (alone)",
        f"if(alone, 0, {measures.weight_of_evidence('good_pct', 'bad_pct')}) AS woe",
        f"if(alone, 0, {measures.information_value_term('good_pct', 'bad_pct')}) AS iv_part",
    )


def quantile_woe_table(
    df: DataFrame, features: Sequence[str], bins: int = NUM_BINS
) -> DataFrame:
    """Compute ``woe_table`` using equal-frequency bins."""
    return woe_table(df, features, equal_frequency_edges(df, features, bins))


def rank_numeric_by_iv(woe_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank numeric features by IV. Features with no bins have an IV of 0."""
    iv_df = summarise(
        _with_placeholder_rows(woe_df, features),
        ["feature"],
        "int(count(bin_no)) AS bin_count",
        "coalesce(sum(iv_part), 0) AS iv",
    )
    return _rank_by_iv(iv_df)


def top_woe_trends(
    woe_df: DataFrame, features: Sequence[str], top_n: int = TOP_N_FEATURES
) -> DataFrame:
    """Return the WoE curves of the ``top_n`` features with the highest IV."""
    return (
        _with_placeholder_rows(woe_df, features)
        .selectExpr(
            "*",
            f"coalesce(sum(iv_part) {FEATURE_WINDOW}, 0) AS iv",
            f"row_number() {over(['feature'], ['bin_no NULLS LAST'])} - 1 AS point_no",
        )
        .selectExpr("*", f"dense_rank() {over([], ['iv DESC', 'feature'])} AS rank_no")
        .filter(f"rank_no <= {top_n} AND bin_no IS NOT NULL")
        .select(
            "feature", "point_no", "rank_no", "iv", "lower_edge", "upper_edge", "woe"
        )
    )


def top_woe_details(
    woe_df: DataFrame,
    ranked_df: DataFrame,
    total_rows: int,
    top_n: int = TOP_N_FEATURES,
) -> DataFrame:
    """Return the bin tables of the top-ranked features, with each bin's share of all rows."""
    top_features_df = ranked_df.filter(f"rank_no <= {top_n}").select(
        "feature", "rank_no"
    )
    return woe_df.join(F.broadcast(top_features_df), "feature").selectExpr(
        "feature",
        "bin_no",
        "rank_no",
        "lower_edge",
        "upper_edge",
        "total AS sample_count",
        f"try_divide(100 * total, {total_rows}) AS sample_pct",
        "bad",
        "good",
        "100 * bad / total AS bad_rate_pct",
        "woe",
        "iv_part",
        f"sum(iv_part) {FEATURE_WINDOW} AS iv",
    )


def get_top_features(ranked_df: DataFrame, top_n: int = TOP_N_FEATURES) -> list[str]:
    return [row.feature for row in ranked_df.filter(f"rank_no <= {top_n}").collect()]


def rank_categorical_by_iv(
    df: DataFrame, layout: Layout, min_count: int = MIN_COUNT
) -> DataFrame:
    """Rank categorical features by IV, treating rare and missing values as one group."""
    counts = filled_category_counts(df, layout.categorical)
    frequent_df = counts.filter(f"row_count >= {min_count}")
    return _rank_by_iv(
        _single_feature_iv(frequent_df, layout, label_totals(df)).drop("covered_rows")
    )


def screen_feature_crosses(
    df: DataFrame, layout: Layout, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the IV of each categorical feature cross and the higher of its two individual IVs.

    A combination can only be frequent if both its values are, so rare values are never paired.
    Counts for the rare group are derived by subtracting frequent combinations from the totals.
    """
    features = layout.categorical
    totals = label_totals(df)
    frequent_df = filled_category_counts(df, features).filter(
        f"row_count >= {min_count}"
    )
    level_lookup = LookupTable(
        frequent_df.withColumn("level", F.monotonically_increasing_id()), "level"
    )
    lookup_keys = {name: fill_unknown(name) for name in features}
    encoded_df = level_lookup.attach(df, lookup_keys)
    cross_counts = pair_counts(
        encoded_df, list(map(found, features)), "label", min_count, totals[0]
    )
    pairs = list(combinations(range(len(features)), 2))
    cross_iv_df = _compute_iv(
        cross_counts, create_small_table(df.sparkSession, pairs, "a INT, b INT"), totals
    )
    cross_iv_df = cross_iv_df.selectExpr(
        f"{name_at_index(features, 'int(a)')} AS feature_a",
        f"{name_at_index(features, 'int(b)')} AS feature_b",
        "* EXCEPT (a, b)",
    )
    single_iv_df = _single_feature_iv(level_lookup.entries, layout, totals).select(
        "feature", "iv"
    )
    return (
        cross_iv_df.join(
            F.broadcast(single_iv_df.toDF("feature_a", "iv_a")), "feature_a"
        )
        .join(F.broadcast(single_iv_df.toDF("feature_b", "iv_b")), "feature_b")
        .selectExpr(*cross_iv_df.columns, "greatest(iv_a, iv_b) AS best_single_iv")
    )


def _single_feature_iv(
    frequent_df: DataFrame, layout: Layout, totals: tuple[int, int]
) -> DataFrame:
    features_df = _feature_names_df(frequent_df, layout.categorical)
    return _compute_iv(frequent_df.filter(f"NOT {IS_UNKNOWN}"), features_df, totals)


def _compute_iv(
    group_counts: DataFrame, keys_df: DataFrame, totals: tuple[int, int]
) -> DataFrame:
    """Compute the IV per key, treating rows not covered by ``group_counts`` as one extra group."""
    total_rows, total_clicks = (f"{total}L" for total in totals)

    def build_iv_term(row_count: str, click_count: str) -> str:
        return measures.information_value_term(
            measures.class_share(
                f"({row_count}) - ({click_count})", f"{total_rows} - {total_clicks}"
            ),
            measures.class_share(click_count, total_clicks),
        )

    covered_df = summarise(
        group_counts.unionByName(keys_df, allowMissingColumns=True),
        keys_df.columns,
        f"count(row_count) + int(coalesce(sum(row_count), 0) < {total_rows}) AS group_count",
        "coalesce(sum(row_count), 0) AS covered_rows",
        "coalesce(sum(click_count), 0) AS covered_clicks",
        f"coalesce(sum({build_iv_term('row_count', 'click_count')}), 0) AS listed_iv",
    )
    remainder_iv = build_iv_term(
        f"{total_rows} - covered_rows", f"{total_clicks} - covered_clicks"
    )
    return covered_df.selectExpr(
        *keys_df.columns,
        "group_count",
        "covered_rows",
        f"if(group_count < 2, 0, listed_iv + {remainder_iv}) AS iv",
    )


def _feature_names_df(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return create_small_table(
        df.sparkSession, [(name,) for name in features], "feature STRING"
    )


def _with_placeholder_rows(woe_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a row of nulls per feature so that features with no bins still appear in rankings."""
    return woe_df.unionByName(
        _feature_names_df(woe_df, features), allowMissingColumns=True
    )


def _rank_by_iv(iv_df: DataFrame) -> DataFrame:
    ranked_df = with_rank(iv_df, ["iv DESC", "feature"])
    return ranked_df.selectExpr("*", f"{measures.information_band('iv')} AS band")
