"""Distribution statistics for categorical features, computed from ``category_counts``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickloom.functions.measures import percentage
from clickloom.operators.counts import summarise
from clickloom.operators.ranking import top_n_per_group

TOP_N_CATEGORIES = 10


def top_categories(
    counts: DataFrame, total_rows: int, top_n: int = TOP_N_CATEGORIES
) -> DataFrame:
    """Return each feature's most frequent values and their percentage of all rows, null or not."""
    non_null_df = counts.filter("category IS NOT NULL")
    return top_n_per_group(
        non_null_df, ["feature"], ["row_count DESC", "category"], top_n
    ).selectExpr(
        "feature",
        "rank_no",
        "category",
        "row_count",
        f"{percentage('row_count', f'{total_rows}L')} AS percentage",
    )


def overview(counts: DataFrame) -> DataFrame:
    """Return the cardinality and most frequent value of each feature."""
    return summarise(
        counts,
        ["feature"],
        "count(category) AS cardinality",
        "sum(row_count) AS all_rows",
        "min(struct(-row_count, category, row_count)) FILTER (WHERE category IS NOT NULL) AS top",
    ).selectExpr(
        "feature",
        "cardinality",
        "top.category AS top_category",
        f"{percentage('top.row_count', 'all_rows')} AS top_percentage",
    )


def full_profile(counts: DataFrame) -> DataFrame:
    """Return missing, distinct and singleton counts, and string lengths in code points."""
    return summarise(
        counts.selectExpr("*", "length(category) AS size"),
        ["feature"],
        "sum(if(category IS NULL, row_count, 0)) AS missing_count",
        "count(category) AS distinct_count",
        "count_if(category IS NOT NULL AND row_count = 1) AS unique_count",
        "min(size) AS min_length",
        "try_divide(sum(row_count * size), sum(if(size IS NULL, 0, row_count))) AS mean_length",
        "max(size) AS max_length",
    )


def diversity(counts: DataFrame) -> DataFrame:
    """Return each feature's counts, as in ``numeric.moments``, and natural-log ``entropy``."""
    return summarise(
        counts.selectExpr("*", "if(category IS NULL, NULL, row_count) AS held"),
        ["feature"],
        "sum(row_count) AS all_rows",
        "sum(if(category IS NULL, row_count, 0)) AS missing_count",
        "count(category) AS distinct_count",
        "sum(held) AS n",
        "ln(sum(held)) - sum(held * ln(held)) / sum(held) AS entropy",
    )
