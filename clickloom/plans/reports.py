"""Feature analysis and data profile reports for raw training lines.

Both process the full input. They parse the lines once into a typed table, materialize the value
counts and correlations shared by several report tables, and write the tables concurrently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickloom.features.binning import deduplicate_edges
from clickloom.layout import LINES, Layout
from clickloom.operators.concurrency import run_concurrently
from clickloom.operators.counts import category_counts, numeric_counts
from clickloom.operators.ranking import over
from clickloom.operators.selection import exact_quantiles
from clickloom.plans.ingest import load_lines
from clickloom.plans.report_page import render_report
from clickloom.profiling import categorical, correlation, evidence, numeric, overview
from clickloom.profiling.alerts import feature_alerts
from clickloom.profiling.association import cramers_v
from clickloom.sources import outputs, storage
from clickloom.sources.lines import LineFormat
from clickloom.sources.storage import materialize
from clickloom.sources.tables import create_small_table

Tables = dict[str, DataFrame]

PREVIEW_ROWS = 10

# Thresholds above which the summary counts an information value or label correlation as strong.
STRONG_IV = 0.3
STRONG_CORRELATION = 0.5

SUMMARY_SCHEMA = """records BIGINT, positive_share DOUBLE, negative_share DOUBLE,
    features_with_missing INT, numeric_with_missing INT, categorical_with_missing INT,
    top_iv_feature STRING, top_iv DOUBLE, strong_iv_features INT,
    top_corr_feature STRING, top_corr DOUBLE, strong_corr_features INT"""


def feature_report(
    spark: SparkSession, source: str, output: str, layout: Layout = LINES
) -> Tables:
    """Publish and return tables showing how well each feature predicts clicks."""
    with outputs.publish(spark, output) as folder:
        load_result = load_lines(spark, source, f"{folder}/input", LineFormat(layout))
        df = load_result.rows
        total = load_result.row_count
        (
            all_moments_df,
            (woe_df, quartiles, label_quartiles),
            category_counts_df,
            correlations_df,
        ) = run_concurrently(
            spark,
            lambda: materialize(numeric.moments(df, ["label", *layout.numeric])),
            lambda: _compute_woe_and_quartiles(df, layout),
            lambda: materialize(category_counts(df, layout.categorical)),
            lambda: materialize(correlation.all_correlations(df, layout.numeric)),
        )
        moments_df = all_moments_df.filter("feature != 'label'")
        missing_df = materialize(
            overview.missing_values_from_stats(moments_df, category_counts_df)
        )
        iv_ranking_df = evidence.rank_numeric_by_iv(woe_df, layout.numeric)
        corr_ranking_df = correlation.rank_by_label_correlation(correlations_df)
        tables = _save_all(
            spark,
            folder,
            {
                "label_distribution": lambda: overview.label_distribution_from_moments(
                    all_moments_df
                ),
                "preview": lambda: _preview(df, layout.row_id),
                "missing_numbers": lambda: missing_df.filter("kind = 'numeric'"),
                "missing_categories": lambda: missing_df.filter("kind = 'categorical'"),
                "iv_ranking": lambda: iv_ranking_df,
                "box_plots": lambda: numeric.box_plots(
                    df, evidence.get_top_features(iv_ranking_df), label_quartiles
                ),
                "woe_trends": lambda: evidence.top_woe_trends(woe_df, layout.numeric),
                "category_overview": lambda: categorical.overview(category_counts_df),
                "top_categories": lambda: categorical.top_categories(
                    category_counts_df, total
                ),
                "correlation_matrix": lambda: correlation.symmetric_matrix(
                    correlations_df
                ),
                "label_correlation": lambda: corr_ranking_df,
                "high_correlation": lambda: correlation.highly_correlated_pairs(
                    correlations_df
                ),
                "numeric_statistics": lambda: numeric.statistics_from_moments(
                    moments_df, quartiles
                ),
                "woe_details": lambda: evidence.top_woe_details(
                    woe_df, corr_ranking_df, total
                ),
            },
        )
        arrow_tables = _collect_tables(spark, tables)
        summary_df = outputs.save_table(
            _build_summary(spark, total, arrow_tables), f"{folder}/summary"
        )
        _save_page(
            spark,
            folder,
            "Feature analysis",
            {"summary": summary_df.toArrow()} | arrow_tables,
        )
    return {"summary": summary_df} | tables


def profile_report(
    spark: SparkSession, source: str, output: str, layout: Layout = LINES
) -> Tables:
    """Publish a profile of the lines that conform to the schema, and return its tables.

    All invalid lines, including those with malformed numbers, are written to ``input/quarantine``.
    """
    with outputs.publish(spark, output) as folder:
        load_result = load_lines(
            spark, source, f"{folder}/input", LineFormat(layout), "quarantine"
        )
        df = load_result.rows
        total = load_result.row_count
        counts_with_label_df, category_counts_df, correlations_df = run_concurrently(
            spark,
            lambda: materialize(numeric_counts(df, ["label", *layout.numeric])),
            lambda: materialize(category_counts(df, layout.categorical)),
            lambda: materialize(correlation.all_correlations(df, layout.numeric)),
        )
        moments_df = numeric.moments(df, layout.numeric)
        numeric_counts_df = counts_with_label_df.filter("feature != 'label'")
        tables = _save_all(
            spark,
            folder,
            {
                "overview": lambda: overview.table_overview(df, layout),
                "alerts": lambda: feature_alerts(
                    moments_df, numeric_counts_df, category_counts_df, correlations_df
                ),
                "columns": lambda: overview.column_catalogue(
                    counts_with_label_df, category_counts_df, layout
                ),
                "numeric_profile": lambda: numeric.full_profile(
                    df, layout.numeric, numeric_counts_df
                ),
                "categorical_profile": lambda: categorical.full_profile(
                    category_counts_df
                ),
                "histograms": lambda: numeric.histograms(df, layout.numeric),
                "common_values": lambda: numeric.common_values(
                    counts_with_label_df, total
                ),
                "common_categories": lambda: categorical.top_categories(
                    category_counts_df, total
                ),
                "extreme_values": lambda: numeric.extreme_values(numeric_counts_df),
                "pearson": lambda: correlation.symmetric_matrix(correlations_df),
                "cramers_v": lambda: cramers_v(df, [*layout.categorical, "label"]),
                "missingness": lambda: overview.missingness_correlation(df, layout),
                "label_interactions": lambda: numeric.histogram_by_label(
                    df, layout.numeric
                ),
            },
        )
        _save_page(spark, folder, "Data profile", _collect_tables(spark, tables))
    return tables


def _compute_woe_and_quartiles(
    df: DataFrame, layout: Layout
) -> tuple[DataFrame, dict, dict]:
    """Return weight of evidence (WoE) per decile bin, overall quartiles and per-label quartiles.

    All three share a single ``exact_quantiles`` call.
    """
    overall_exprs = {name: name for name in layout.numeric}
    per_label_exprs = numeric.mask_by_label(layout.numeric)
    quartile_steps = [5, 10, 15]
    decile_steps = [*range(0, 21, 2)]
    steps = dict.fromkeys(overall_exprs, quartile_steps + decile_steps) | dict.fromkeys(
        per_label_exprs, quartile_steps
    )
    quantiles = exact_quantiles(df, overall_exprs | per_label_exprs, steps, 20)
    label_quartiles = {
        key: quantiles.pop(key) for key in per_label_exprs if key in quantiles
    }
    edges = deduplicate_edges({name: values[3:] for name, values in quantiles.items()})
    woe_df = materialize(evidence.woe_table(df, layout.numeric, edges))
    return (
        woe_df,
        {name: values[:3] for name, values in quantiles.items()},
        label_quartiles,
    )


def _preview(df: DataFrame, row_id: str) -> DataFrame:
    preview_df = df.orderBy(row_id).limit(PREVIEW_ROWS)
    return preview_df.selectExpr(
        "*", f"bigint(row_number() {over([], [row_id])}) AS row_no"
    )


def _save_all(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> Tables:
    def save(name: str) -> DataFrame:
        return outputs.save_table(builders[name](), f"{folder}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(spark, *(partial(save, name) for name in builders)),
        )
    )


def _collect_tables(spark: SparkSession, tables: Tables) -> dict[str, pa.Table]:
    """Collect the report tables to the driver as Arrow tables.

    This is safe because they have a fixed number of rows per feature or feature pair.
    """
    return dict(
        zip(
            tables,
            run_concurrently(spark, *(table.toArrow for table in tables.values())),
        )
    )


def _save_page(
    spark: SparkSession, folder: str, title: str, tables: dict[str, pa.Table]
) -> None:
    storage.write_bytes(
        spark, f"{folder}/report.html", render_report(title, tables).encode("utf-8")
    )


def _build_summary(
    spark: SparkSession, total: int, tables: dict[str, pa.Table]
) -> DataFrame:
    label_shares = {
        row["label"]: row["share"] for row in tables["label_distribution"].to_pylist()
    }
    incomplete_feature_counts = [
        tables[name].num_rows for name in ("missing_numbers", "missing_categories")
    ]
    iv_ranking = tables["iv_ranking"].sort_by("rank_no").to_pylist()
    correlations = tables["label_correlation"].sort_by("rank_no").to_pylist()
    summary = (
        total,
        *(label_shares.get(label, 0.0) if total else None for label in (1, 0)),
        sum(incomplete_feature_counts),
        *incomplete_feature_counts,
        iv_ranking[0]["feature"],
        iv_ranking[0]["iv"],
        sum(row["iv"] > STRONG_IV for row in iv_ranking),
        None if correlations[0]["r"] is None else correlations[0]["feature"],
        correlations[0]["r"],
        sum(abs(row["r"] or 0) > STRONG_CORRELATION for row in correlations),
    )
    return create_small_table(spark, [summary], SUMMARY_SCHEMA)
