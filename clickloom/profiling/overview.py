"""Table-level profiling: label distribution, missing values, duplicates and column metadata."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.cleaning import nan_as_null
from clickloom.functions.literals import array, name_at_index
from clickloom.functions.measures import percentage
from clickloom.layout import Layout
from clickloom.operators.counts import summarise
from clickloom.operators.ranking import with_rank
from clickloom.sources.tables import create_small_table

# Features whose missing percentage exceeds this threshold are flagged as severe.
SEVERE_MISSING_PERCENT = 20


def label_distribution(df: DataFrame) -> DataFrame:
    """Return the row count, share and rounded percentage of each observed label."""
    return _label_shares(summarise(df, ["label"], "count(*) AS row_count"))


def label_distribution_from_moments(moments: DataFrame) -> DataFrame:
    """Compute ``label_distribution`` from precomputed label moments."""
    stack_expr = "stack(2, 0, zero_count, 1, n - zero_count) AS (label, row_count)"
    return _label_shares(
        moments.filter("feature = 'label'")
        .selectExpr(stack_expr)
        .filter("row_count > 0")
    )


def _label_shares(counts: DataFrame) -> DataFrame:
    return counts.selectExpr("*", "sum(row_count) OVER () AS total").selectExpr(
        "label",
        "if(label = 1, 'Positive(1)', 'Negative(0)') AS class_name",
        "row_count",
        "row_count / total AS share",
        f"{percentage('row_count', 'total')} AS percentage",
    )


def missing_values(df: DataFrame, layout: Layout) -> DataFrame:
    """Rank features with null or NaN values by descending missing count within each kind."""
    feature_structs = array(
        f"struct('{name}' AS feature, '{_column_kind(layout, name)}' AS kind,"
        f" count(*) - count({expr}) AS missing_count)"
        for name, expr in _values(layout).items()
    )
    counts = df.selectExpr("count(*) AS total", f"{feature_structs} AS features")
    return _rank_missing(counts.selectExpr("total", "inline(features)"))


def missing_values_from_stats(
    moments: DataFrame, category_counts: DataFrame
) -> DataFrame:
    """Compute ``missing_values`` from precomputed numeric moments and category counts."""
    numeric_missing = moments.selectExpr(
        "all_rows total", "feature", "'numeric' kind", "missing_count"
    )
    categorical_missing = summarise(
        category_counts,
        ["feature"],
        "sum(row_count) AS total",
        "'categorical' AS kind",
        "sum(if(category IS NULL, row_count, 0)) AS missing_count",
    )
    return _rank_missing(numeric_missing.unionByName(categorical_missing))


def _rank_missing(counts: DataFrame) -> DataFrame:
    missing = (
        counts.filter("missing_count > 0")
        .selectExpr(
            "* EXCEPT (total)", f"{percentage('missing_count', 'total')} AS missing_pct"
        )
        .selectExpr("*", f"missing_pct > {SEVERE_MISSING_PERCENT} AS severe")
    )
    return with_rank(missing, ["missing_count DESC", "feature"], ["kind"])


def missingness_correlation(df: DataFrame, layout: Layout) -> DataFrame:
    """Correlate the missing-value indicators of each pair of partially missing features.

    Rows are first grouped by missingness pattern, so pairs are generated once per pattern.
    """
    num_features = len(layout.features)
    null_flags = ", ".join(
        f"if({expr} IS NULL, '1', '0')" for expr in _values(layout).values()
    )
    # Append an always-set flag so the total row count is computed as just another pair count.
    patterns = (
        df.selectExpr(f"concat({null_flags}, '1') AS pattern")
        .groupBy("pattern")
        .count()
    )
    missing_indices = (
        f"filter(sequence(0, {num_features}), i -> substr(pattern, i + 1, 1) = '1')"
    )
    # Use explode_outer: with explode, Spark infers a filter and evaluates it for every input row.
    pair_counts = summarise(
        patterns.selectExpr("count", f"{missing_indices} AS gaps")
        .selectExpr("*", "explode_outer(gaps) AS a")
        .selectExpr("*", "explode_outer(gaps) AS b")
        .filter("a <= b"),
        ["a", "b"],
        "sum(count) AS row_count",
    )
    pairs = array(f"array({a}, {b})" for a, b in combinations(range(num_features), 2))
    return (
        pair_counts.selectExpr(
            "map_from_entries(collect_list((array(a, b), row_count))) AS seen"
        )
        .selectExpr("seen", f"explode({pairs}) AS pair")
        .selectExpr(
            f"{name_at_index(layout.features, 'pair[0]')} AS feature_a",
            f"{name_at_index(layout.features, 'pair[1]')} AS feature_b",
            "seen[array(pair[0], pair[0])] AS missing_a",
            "seen[array(pair[1], pair[1])] AS missing_b",
            "coalesce(seen[pair], 0) AS missing_both",
            f"double(seen[array({num_features}, {num_features})]) AS n",
        )
        .filter("missing_a < n AND missing_b < n")
        .selectExpr(
            "* EXCEPT (n)",
            """(n * missing_both - double(missing_a) * missing_b)
               / sqrt((missing_a * (n - missing_a)) * (missing_b * (n - missing_b))) AS r""",
        )
    )


def table_overview(df: DataFrame, layout: Layout) -> DataFrame:
    """Return a one-row summary of table size, missing cells and duplicates, ignoring the ID column.

    Rows are compared by their SHA-256 hash, so only 32 bytes per row are shuffled instead of
    the whole table.
    """
    value_exprs = _values(layout)
    # Adding zero normalises -0.0 to 0.0.
    numeric_exprs = (f"{value_exprs[name]} + 0D AS {name}" for name in layout.numeric)
    row_json = (
        f"to_json(struct(label, {', '.join([*numeric_exprs, *layout.categorical])}))"
    )
    missing_count = " + ".join(f"int({expr} IS NULL)" for expr in value_exprs.values())
    row_hashes = df.selectExpr(
        f"unhex(sha2({row_json}, 256)) AS digest", f"{missing_count} AS gaps"
    )
    num_columns = len(layout.features) + 1
    return (
        summarise(row_hashes, ["digest"], "count(*) AS copies", "sum(gaps) AS gaps")
        .selectExpr(
            "coalesce(sum(copies), 0) AS row_count",
            "coalesce(sum(gaps), 0) AS missing_cells",
            "coalesce(sum(copies - 1), 0) AS duplicate_rows",
            "count_if(copies > 1) AS duplicate_groups",
        )
        .selectExpr(
            "row_count",
            f"{num_columns} AS column_count",
            f"{len(layout.numeric)} AS numeric_features",
            f"{len(layout.categorical)} AS categorical_features",
            "missing_cells",
            f"try_divide(missing_cells, {num_columns} * row_count) AS missing_share",
            "duplicate_rows",
            "try_divide(duplicate_rows, row_count) AS duplicate_share",
            "duplicate_groups",
        )
    )


def column_descriptions(layout: Layout) -> dict[str, str]:
    return (
        {"label": "Target variable (classification label)"}
        | {name: f"Numerical feature {name.upper()}" for name in layout.numeric}
        | {name: f"Categorical feature {name.upper()}" for name in layout.categorical}
    )


def with_descriptions(df: DataFrame, layout: Layout) -> DataFrame:
    """Attach each column's description as comment metadata, which is preserved in Parquet."""
    descriptions = column_descriptions(layout)
    return df.select(
        *(
            (
                F.col(name).alias(name, metadata={"comment": descriptions[name]})
                if name in descriptions
                else name
            )
            for name in df.columns
        )
    )


def column_catalogue(
    numeric_counts: DataFrame, category_counts: DataFrame, layout: Layout
) -> DataFrame:
    """Return each column's kind, description and counts, given label and feature value counts."""
    value_counts = numeric_counts.selectExpr(
        "feature", "row_count", "value IS NOT NULL AS present"
    ).union(category_counts.selectExpr("feature", "row_count", "category IS NOT NULL"))
    column_stats = summarise(
        value_counts.withColumnRenamed("feature", "column_name"),
        ["column_name"],
        "sum(row_count) AS row_count",
        "sum(if(present, 0, row_count)) AS missing_count",
        "count_if(present) AS distinct_count",
    )
    columns = [
        (name, _column_kind(layout, name), text)
        for name, text in column_descriptions(layout).items()
    ]
    schema = "column_name STRING, kind STRING, description STRING"
    return create_small_table(numeric_counts.sparkSession, columns, schema).join(
        column_stats, "column_name"
    )


def _values(layout: Layout) -> dict[str, str]:
    """Map each feature to a SQL expression that is null exactly when the value is missing."""
    return {
        name: nan_as_null(name) if name in layout.numeric else name
        for name in layout.features
    }


def _column_kind(layout: Layout, name: str) -> str:
    if name == "label":
        return "target"
    return "numeric" if name in layout.numeric else "categorical"
