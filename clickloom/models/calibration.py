"""Probability calibration against observed clicks using isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession

from clickloom.errors import InvalidInputError
from clickloom.operators.counts import summarise
from clickloom.sources import outputs, storage

CURVE_NAME = "calibration"


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing calibration curve that minimises squared error against the label.

    The curve interpolates linearly between training scores and is constant outside their range.
    Only the endpoints of its constant segments are stored. The segments' click rates are distinct
    fractions, so n rows yield at most about n^(2/3) segments and typically about n^(1/3): roughly
    ten thousand for a trillion rows.
    """

    curve: IsotonicRegressionModel

    @classmethod
    def fit(cls, scored_df: DataFrame) -> Calibration:
        """Fit the curve on all ``probability`` and ``label`` pairs, without rounding or binning.

        Tied scores are first aggregated into one weighted point to avoid data skew. Each task then
        pools adjacent violators within its score range, and only the pooled results are merged.
        """
        if scored_df.isEmpty():
            raise InvalidInputError(
                "calibration needs labelled rows, but there are none"
            )
        weighted_df = summarise(
            scored_df.selectExpr("probability AS raw_probability", "label"),
            ["raw_probability"],
            "avg(label) AS label",
            "count(*) AS weight",
        )
        regression = IsotonicRegression(
            featuresCol="raw_probability",
            weightCol="weight",
            predictionCol="probability",
        )
        return cls(regression.fit(weighted_df))

    def apply(self, scored_df: DataFrame) -> DataFrame:
        """Calibrate ``probability``, keeping the original score as ``raw_probability``."""
        return self.curve.transform(
            scored_df.withColumnRenamed("probability", "raw_probability")
        )

    def save(self, model_dir: str) -> None:
        self.curve.save(f"{model_dir}/{CURVE_NAME}")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Calibration:
        """Load the curve from a directory, using the current run if it is a job's output."""
        path = (
            f"{[model_dir, *outputs.list_published(spark, model_dir)][-1]}/{CURVE_NAME}"
        )
        storage.require_path_exists(spark, path)
        return cls(IsotonicRegressionModel.load(path))
