"""Streaming jobs that incrementally maintain aggregate tables.

Partial aggregates can be merged in any order, so results do not depend on arrival order, batch
boundaries or restarts, and late rows are never dropped. Each job writes its table and checkpoint to
a single output directory. Restarting a job with the same directory resumes from its checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.evaluation.metrics import join_labels
from clickloom.features.vocabulary import MIN_COUNT, build_frequency_codes
from clickloom.functions import measures
from clickloom.functions.cleaning import finite_or_null, nan_as_null
from clickloom.layout import IMPRESSIONS, Layout
from clickloom.operators.counts import (
    cells,
    filled_category_counts,
    aggregate_by_feature,
    summarise,
)
from clickloom.operators.joins import size_aware_join
from clickloom.streaming import runner
from clickloom.streaming.table import MergedTable

# A batch's ids are split into ID_BUCKETS buckets, which are merged into at most ID_RANGES ranges.
ID_BUCKETS = 4096
ID_RANGES = 64


@dataclass(frozen=True)
class RunningVocabulary:
    """Maintains counts for all categories, including rare ones, which may become frequent later."""

    spark: SparkSession
    output: str
    layout: Layout = IMPRESSIONS
    min_count: int = MIN_COUNT

    @property
    def counts(self) -> MergedTable:
        def merge_counts(counts_df: DataFrame) -> DataFrame:
            sum_exprs = (
                "sum(row_count) AS row_count",
                "sum(click_count) AS click_count",
            )
            return summarise(counts_df, ["feature", "category"], *sum_exprs)

        schema = "feature STRING, category STRING, row_count BIGINT, click_count BIGINT"
        return MergedTable(self.spark, f"{self.output}/counts", schema, merge_counts)

    def start(
        self, impressions_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.counts.upsert(
                filled_category_counts(batch_df, self.layout.categorical), batch_id
            )

        # Select explicitly because Spark does not prune columns across the foreachBatch boundary.
        pruned_df = impressions_df.select("label", *self.layout.categorical)
        return [
            runner.start_foreach_batch(pruned_df, process_batch, self.output, interval)
        ]

    def result(self) -> DataFrame:
        """Return the categories that are currently frequent, with their codes."""
        codes_df = build_frequency_codes(self.counts.read(), self.min_count).filter(
            "position IS NOT NULL"
        )
        return codes_df.selectExpr(
            "feature", "category", "row_count AS freq", "click_count", "code"
        )


@dataclass(frozen=True)
class RunningNumericProfile:
    """Maintains counts, mean, stddev, min and max per feature and label in aggregation state."""

    spark: SparkSession
    output: str
    layout: Layout = IMPRESSIONS

    @property
    def profile(self) -> MergedTable:
        schema = """feature STRING, label INT, row_count BIGINT, missing_count BIGINT,
            value_count BIGINT, mean DOUBLE, std DOUBLE, minimum DOUBLE, maximum DOUBLE"""
        return MergedTable(self.spark, f"{self.output}/profile", schema)

    def start(
        self, impressions_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        value_exprs = map(nan_as_null, self.layout.numeric)
        profile_df = aggregate_by_feature(
            cells(impressions_df, value_exprs, "value", "label").selectExpr(
                "*", f"{finite_or_null('value')} AS x"
            ),
            self.layout.numeric,
            "count(*) AS row_count",
            "count(*) - count(value) AS missing_count",
            "count(x) AS value_count",
            "avg(x) AS mean",
            "stddev_samp(x) * int(min(x) < max(x)) AS std",
            "min(x) AS minimum",
            "max(x) AS maximum",
            by=["label"],
        )
        writer = profile_df.writeStream.outputMode("complete").foreachBatch(
            self.profile.replace
        )
        return [runner.start(writer, f"{self.output}/checkpoint", interval)]

    def result(self) -> DataFrame:
        return self.profile.read()


@dataclass(frozen=True)
class HourlyQuality:
    """Evaluates each model against the static ``labelled`` table, per UTC hour of ``scored_at``."""

    spark: SparkSession
    output: str
    labelled: DataFrame
    row_id: str = IMPRESSIONS.row_id

    @property
    def hours(self) -> MergedTable:
        schema = """model_name STRING, hour_start TIMESTAMP, row_count BIGINT, clicks BIGINT,
            correct BIGINT, score_sum DOUBLE, loss DOUBLE, min_score DOUBLE, max_score DOUBLE"""
        return MergedTable(self.spark, f"{self.output}/hours", schema, self._merge)

    def start(
        self, scores_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            joined_df = join_labels(batch_df, self._labels_for(batch_df), self.row_id)
            row_metrics_df = joined_df.withColumn(
                "hour", F.window("scored_at", "1 hour")
            ).selectExpr(
                "model_name",
                "hour.start AS hour_start",
                "1 AS row_count",
                "label AS clicks",
                f"int({measures.predicts_click('score')} = (label = 1)) AS correct",
                "score AS score_sum",
                f"{measures.log_loss('score', 'label')} AS loss",
                "score AS min_score",
                "score AS max_score",
            )
            self.hours.upsert(self._merge(row_metrics_df), batch_id)

        return [
            runner.start_foreach_batch(scores_df, process_batch, self.output, interval)
        ]

    def result(self) -> DataFrame:
        return self.hours.read().selectExpr(
            "model_name",
            "hour_start",
            "row_count",
            "score_sum / row_count AS mean_score",
            "min_score",
            "max_score",
            "clicks / row_count AS click_rate",
            "correct / row_count AS accuracy",
            "loss / row_count AS log_loss",
        )

    def _labels_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the labels for the batch's ids, using id range predicates to limit the scan."""
        predicates = (
            f"{self.row_id} BETWEEN {low}L AND {high}L"
            for low, high in compute_id_ranges(batch_df, self.row_id)
        )
        labels_df = self.labelled.select(self.row_id, "label").filter(
            " OR ".join(["false", *predicates])
        )
        return size_aware_join(
            labels_df, batch_df.select(self.row_id).distinct(), [self.row_id]
        )

    @staticmethod
    def _merge(metrics_df: DataFrame) -> DataFrame:
        additive_columns = ("row_count", "clicks", "correct", "score_sum", "loss")
        return summarise(
            metrics_df,
            ["model_name", "hour_start"],
            *(f"sum({name}) AS {name}" for name in additive_columns),
            "min(min_score) AS min_score",
            "max(max_score) AS max_score",
        )


@dataclass(frozen=True)
class LatestScores:
    """Maintains the latest valid score per impression and model, breaking ties by highest score."""

    spark: SparkSession
    output: str

    @property
    def scores(self) -> MergedTable:
        schema = (
            "impression_id BIGINT, model_name STRING, score DOUBLE, scored_at TIMESTAMP"
        )
        return MergedTable(self.spark, f"{self.output}/scores", schema, self._newest)

    def start(
        self, scores_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.scores.upsert(self._newest(batch_df), batch_id)

        valid_df = scores_df.filter(measures.is_probability("score"))
        return [
            runner.start_foreach_batch(valid_df, process_batch, self.output, interval)
        ]

    def result(self) -> DataFrame:
        return self.scores.read()

    @staticmethod
    def _newest(scores_df: DataFrame) -> DataFrame:
        key_columns = ["impression_id", "model_name"]
        latest_df = summarise(
            scores_df, key_columns, "max(struct(scored_at, score)) AS newest"
        )
        return latest_df.select(*key_columns, "newest.score", "newest.scored_at")


def compute_id_ranges(df: DataFrame, row_id: str) -> list[tuple[int, int]]:
    """Return up to ``ID_RANGES`` inclusive ranges covering all ids, split at the largest gaps."""
    bound_exprs = (f"min({row_id})", f"max({row_id})")
    min_id, max_id = df.selectExpr(*bound_exprs).head()
    if min_id is None:
        return []
    bucketed_df = df.selectExpr(
        row_id, f"{row_id} DIV {(max_id - min_id) // ID_BUCKETS + 1} AS _bucket"
    )
    bounds = sorted(
        row[1:]
        for row in summarise(bucketed_df.dropna(), ["_bucket"], *bound_exprs).collect()
    )
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_indices = [0, *sorted(indices_by_gap[: ID_RANGES - 1]), len(bounds)]
    return [
        (bounds[start][0], bounds[stop - 1][1])
        for start, stop in pairwise(split_indices)
    ]
