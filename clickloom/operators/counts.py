"""Unpivot feature columns to long format to aggregate them all in one scan and one shuffle.

Each feature is identified by its 0-based ``position`` in the input list, which is cheaper to group
by than its name. Names are restored after aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.cleaning import fill_unknown, is_finite, nan_as_null
from clickloom.functions.literals import array, name_at_index, text
from clickloom.layout import UNKNOWN


def summarise(df: DataFrame, group_cols: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy().agg()`` with SQL aggregate expressions."""
    return df.groupBy(*group_cols).agg(*map(F.expr, agg_exprs))


def cells(
    df: DataFrame, value_exprs: Iterable[str], value_col: str, *id_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and expression: ``id_cols``, ``position``, ``value_col``."""
    return df.selectExpr(
        *id_cols, f"posexplode({array(value_exprs)}) AS (position, {value_col})"
    )


def unpivot_with_placeholders(
    df: DataFrame, value_exprs: Sequence[str], value_col: str, placeholder: str = "NULL"
) -> DataFrame:
    """Unpivot with ``label`` and a ``row_count`` of 1, adding one placeholder row per feature.

    Placeholders have a ``row_count`` of 0. They ensure that every feature appears in aggregated
    results, even if the input is empty.
    """
    label_expr = "label" if "label" in df.columns else "0 AS label"
    placeholders_df = df.sparkSession.range(
        len(value_exprs), numPartitions=1
    ).selectExpr(
        "0 AS row_count",
        "0 AS label",
        "int(id) AS position",
        f"{placeholder} AS {value_col}",
    )
    return cells(df, value_exprs, value_col, "1 AS row_count", label_expr).unionByName(
        placeholders_df
    )


def aggregate_by_feature(
    long_df: DataFrame, features: Iterable[str], *agg_exprs: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate unpivoted rows by ``feature`` and the ``by`` columns."""
    agg_df = summarise(long_df, ["position", *by], *agg_exprs)
    return agg_df.selectExpr(
        f"{name_at_index(features, 'position')} AS feature", "* EXCEPT (position)"
    )


def unpivot_numeric(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot numeric features into ``value`` with placeholder rows, converting NaN to null."""
    return unpivot_with_placeholders(
        df, [nan_as_null(f"double({name})") for name in features], "value"
    )


def filter_finite(df: DataFrame) -> DataFrame:
    return df.filter(is_finite("value"))


def numeric_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``feature, value, row_count, click_count``, with a null row for every feature."""
    return _count(unpivot_numeric(df, features), features, "value")


def category_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``feature, category, row_count, click_count``, with a null row for every feature."""
    return _count(
        unpivot_with_placeholders(df, features, "category"), features, "category"
    )


def filled_category_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``category_counts`` with nulls counted as 'UNK' and an 'UNK' row for every feature."""
    categories_df = unpivot_with_placeholders(df, features, "category", text(UNKNOWN))
    filled_df = categories_df.withColumn("category", F.expr(fill_unknown("category")))
    return _count(filled_df, features, "category")


def label_totals(df: DataFrame) -> tuple[int, int]:
    """Return the total row count and click count."""
    return tuple(df.selectExpr("count(*)", "count_if(label = 1)").collect()[0])


def _count(long_df: DataFrame, features: Sequence[str], value_col: str) -> DataFrame:
    agg_exprs = ("sum(row_count) AS row_count", "sum(label) AS click_count")
    return aggregate_by_feature(long_df, features, *agg_exprs, by=[value_col])
