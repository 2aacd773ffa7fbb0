"""Single-pass, per-feature sketches for statistics that are too expensive to compute exactly."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from clickloom.errors import ConfigurationError
from clickloom.features.binning import NUM_BINS, BinEdges, deduplicate_edges
from clickloom.functions.cleaning import finite_or_null
from clickloom.functions.literals import array, double
from clickloom.operators.concurrency import shuffle_tasks
from clickloom.operators.counts import unpivot_with_placeholders, aggregate_by_feature

# The rank error of an approximate quantile is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000

# 2^16 HyperLogLog registers give a standard error of 0.4 percent.
REGISTER_BITS = 16

# Tracking this many categories bounds the count error at 0.04 percent of the row count.
TRACKED_CATEGORIES = 10_000

HEAVY_HITTER_FRACTION = 0.01

# Maximum number of scan tasks per task slot in the cluster.
SKETCHES_PER_TASK = 4


def quantiles(df: DataFrame, features: Sequence[str], steps: int) -> DataFrame:
    """Return each feature's ``value_count`` and approximate ``quantiles`` at 0, 1/steps, ..., 1.

    The minimum and maximum are exact.
    """
    probabilities = array(double(step / steps) for step in range(1, steps))
    estimates = f"approx_percentile(value, {probabilities}, {QUANTILE_ACCURACY})"
    return _aggregate_sketches(
        df,
        {name: f"{finite_or_null(name)} + 0D" for name in features},
        "count(value) AS value_count",
        f"concat(array(min(value)), {estimates}, array(max(value))) AS quantiles",
    )


def estimate_percentiles(
    df: DataFrame, features: Sequence[str], step_size: int = 5
) -> DataFrame:
    """Estimate percentiles 0, ``step_size``, ..., 100, with one row per feature and percentile."""
    if 100 % step_size:
        raise ConfigurationError(f"{step_size} does not divide 100")
    return (
        quantiles(df, features, 100 // step_size)
        .selectExpr(
            "*", f"posexplode(sequence(0, 100, {step_size})) AS (step, percent)"
        )
        .selectExpr("feature", "percent", "value_count", "quantiles[step] AS estimate")
    )


def quantile_edges(
    df: DataFrame, features: Sequence[str], num_bins: int = NUM_BINS
) -> BinEdges:
    """Compute approximate equal-frequency bin edges."""
    quantiles_df = quantiles(df, features, num_bins).filter("value_count > 0")
    return deduplicate_edges(
        dict(quantiles_df.select("feature", "quantiles").collect())
    )


def estimate_cardinalities(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's exact non-null count and approximate distinct count."""
    # Hash the values first because the HLL sketch ignores empty strings.
    return _aggregate_sketches(
        df,
        {name: f"if({name} IS NULL, NULL, xxhash64({name}))" for name in features},
        "count(value) AS value_count",
        f"hll_sketch_estimate(hll_sketch_agg(value, {REGISTER_BITS})) AS estimate",
    )


def find_heavy_hitters(
    df: DataFrame, features: Sequence[str], share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Find categories with a relative frequency of roughly ``share`` or more.

    The threshold is lowered by 10 percent, more than the sketch's error, to avoid false negatives.
    """
    threshold = 0.9 * share
    top_k = math.ceil(1 / threshold)
    max_tracked = max(TRACKED_CATEGORIES, math.ceil(100 / share))
    return (
        _aggregate_sketches(
            df,
            {name: name for name in features},
            "sum(row_count) AS all_rows",
            f"approx_top_k(value, {top_k}, {max_tracked}) FILTER (WHERE value IS NOT NULL) AS top",
        )
        .selectExpr("feature", "all_rows", "inline(top) AS (category, estimate)")
        .filter(f"estimate >= {double(threshold)} * all_rows")
        .drop("all_rows")
    )


def _aggregate_sketches(
    df: DataFrame, value_exprs: Mapping[str, str], *aggregates: str
) -> DataFrame:
    """Aggregate sketches per feature over a bounded number of partitions.

    A single task merges each feature's sketches, so their number scales with cluster size rather
    than data size.
    """
    spark = df.sparkSession
    max_partitions = SKETCHES_PER_TASK * max(
        spark.sparkContext.defaultParallelism, shuffle_tasks(spark)
    )
    long_df = unpivot_with_placeholders(
        df.coalesce(max_partitions), list(value_exprs.values()), "value"
    )
    return aggregate_by_feature(long_df, value_exprs, *aggregates)
