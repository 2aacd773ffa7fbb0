"""Build vocabularies that map frequent categories to integer codes.

All results are derived from ``filled_category_counts`` and remain DataFrames, since category
cardinality grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from clickloom.layout import UNKNOWN, UNKNOWN_CODE
from clickloom.operators.counts import filled_category_counts, summarise
from clickloom.operators.ranking import with_row_number
from clickloom.sources.storage import materialize

# Minimum row count for a frequent category. Ordinal encoding requires strictly more than this.
MIN_COUNT = 100
IS_UNKNOWN = f"category = '{UNKNOWN}'"


def build_frequency_codes(
    counts_df: DataFrame, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the frequent categories and 'UNK', with ``position`` and ``code`` columns.

    ``position`` is the zero-based rank by descending count. ``code`` equals ``position``, except
    that 'UNK' is always -1. A frequent 'UNK' still occupies a position; a rare one gets null.
    """
    filtered_df = counts_df.filter(f"row_count >= {min_count} OR {IS_UNKNOWN}")
    return with_row_number(
        filtered_df, "feature", ["row_count DESC", "category"], "place"
    ).selectExpr(
        *counts_df.columns,
        f"if(row_count >= {min_count}, place, NULL) AS position",
        f"int(if({IS_UNKNOWN}, {UNKNOWN_CODE}, place)) AS code",
    )


def build_ordinal_codes(
    counts_df: DataFrame, min_count: int = MIN_COUNT + 1
) -> DataFrame:
    """Return each observed category with its lexicographic rank ``code`` and ``frequent`` flag."""
    return with_row_number(
        counts_df.filter("row_count > 0"), "feature", ["category"], "code"
    ).selectExpr("feature", "category", "code", f"row_count >= {min_count} AS frequent")


def compute_coverage(
    train_df: DataFrame,
    new_df: DataFrame,
    features: Sequence[str],
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Count the new rows with a known, rare, unseen or missing value for each feature."""
    # Use the label column to flag new rows, so both tables are counted in one shuffle with no join.
    combined_df = train_df.selectExpr("0 AS label", *features).unionByName(
        new_df.selectExpr("1 AS label", *features)
    )
    counts_df = filled_category_counts(combined_df, features).selectExpr(
        "feature",
        "click_count AS new",
        f"""CASE WHEN {IS_UNKNOWN} THEN 'missing' WHEN row_count = click_count THEN 'unseen'
                 WHEN row_count - click_count < {min_count} THEN 'rare' ELSE 'known' END AS kind""",
    )
    kinds = ("known", "rare", "unseen", "missing")
    return summarise(
        counts_df,
        ["feature"],
        *(f"sum(if(kind = '{kind}', new, 0)) AS {kind}_rows" for kind in kinds),
        "count_if(kind = 'unseen') AS unseen_categories",
        "1 - try_divide(sum(if(kind = 'known', new, 0)), sum(new)) AS unknown_share",
    )


def diff_frequency_codes(
    old_codes_df: DataFrame, counts_df: DataFrame, min_count: int = MIN_COUNT
) -> DataFrame:
    """Report which frequency codes a refit on ``counts_df`` would add, drop, keep or change."""
    join_keys = ["feature", "category"]
    old_df = old_codes_df.selectExpr(*join_keys, "int(code) AS old_code")
    joined_df = counts_df.join(old_df, join_keys, "left").filter(
        f"row_count >= {min_count} OR old_code IS NOT NULL"
    )
    candidates_df = materialize(
        summarise(
            joined_df.unionByName(old_df, allowMissingColumns=True),
            join_keys,
            "max(old_code) AS old_code",
            "coalesce(max(row_count), 0) AS row_count",
        )
    )
    new_codes_df = build_frequency_codes(candidates_df, min_count).drop("position")
    dropped_df = candidates_df.filter(f"row_count < {min_count}")
    return (
        new_codes_df.unionByName(dropped_df, allowMissingColumns=True)
        .filter(f"NOT {IS_UNKNOWN}")
        .selectExpr(
            *join_keys,
            "old_code",
            "code AS new_code",
            "row_count AS freq",
            """CASE WHEN old_code IS NULL THEN 'added' WHEN code IS NULL THEN 'dropped'
                    WHEN code = old_code THEN 'kept' ELSE 'recoded' END AS status""",
        )
    )
