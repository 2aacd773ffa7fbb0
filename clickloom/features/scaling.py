"""Median imputation, log transformation and standardisation of numeric features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from clickloom.functions.cleaning import finite_or_null, log_scale
from clickloom.functions.literals import array, double, double_at_index
from clickloom.operators.counts import unpivot_numeric, aggregate_by_feature
from clickloom.operators.selection import exact_quantiles

# Lower bound on the scale, to avoid division by zero for constant features.
MIN_SCALE = 1e-9


@dataclass(frozen=True)
class ScalingParams:
    """Scaling parameters for one feature. ``median`` is None if fitting found no finite values."""

    median: float | None
    mean: float | None
    scale: float | None

    def apply(self, column: str, decimals: int | None = None) -> str:
        """Return a SQL expression that imputes, log-transforms and standardises the column."""
        if self.median is None:
            return double(None)
        imputed_expr = f"coalesce({finite_or_null(column)}, {double(self.median)})"
        scaled_expr = f"(({log_scale(imputed_expr)} - {double(self.mean)}) / {double(self.scale)})"
        return (
            scaled_expr
            if decimals is None
            else f"(rint({scaled_expr} * 1e{decimals}) / 1e{decimals})"
        )


def compute_scaling_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row of ``feature, median, mean, scale, population_scale`` per feature.

    Moments are computed around the log-transformed median, so a constant feature has a mean of
    exactly its transformed value and a standard deviation of exactly 0. Any floating-point error
    would otherwise be amplified when dividing by ``MIN_SCALE``.
    """
    medians = exact_quantiles(df, {name: name for name in features}, [1], 2)
    fill_values = [medians.get(name, [None])[0] for name in features]
    median_expr = double_at_index(fill_values, "position")
    log_medians = array(
        double(None) if value is None else log_scale(double(value))
        for value in fill_values
    )
    log_median_expr = f"get({log_medians}, position)"
    log_value_expr = log_scale(f"coalesce({finite_or_null('value')}, {median_expr})")
    deviation_expr = f"if(row_count > 0, {log_value_expr} - {log_median_expr}, NULL)"
    return aggregate_by_feature(
        unpivot_numeric(df, features).selectExpr(
            "position", f"{deviation_expr} AS gap"
        ),
        features,
        f"{median_expr} AS median",
        f"{log_median_expr} + avg(gap) AS mean",
        f"greatest(stddev_samp(gap), {double(MIN_SCALE)}) AS scale",
        "if(stddev_pop(gap) = 0, 1, stddev_pop(gap)) AS population_scale",
    )


def fit_scaling_params(
    df: DataFrame, features: Sequence[str], population: bool = False
) -> dict[str, ScalingParams]:
    """Fit each feature's scaling parameters using the sample or population standard deviation."""
    scale_col = "population_scale" if population else "scale"
    params_by_feature = {
        row.feature: ScalingParams(row["median"], row["mean"], row[scale_col])
        for row in compute_scaling_stats(df, features).collect()
    }
    return {name: params_by_feature[name] for name in features}
