"""Base class and shared helpers for click models."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.errors import ArtifactError, InvalidInputError, NotFittedError
from clickloom.features.preprocessor import Preprocessor
from clickloom.layout import IMPRESSIONS, Layout
from clickloom.operators.counts import label_totals, summarise
from clickloom.operators.sampling import FIT, subset
from clickloom.sources import outputs
from clickloom.sources.storage import materialize
from clickloom.sources.tables import create_small_table

MANIFEST_FILE = "model.json"
PREPROCESSOR_FILE = "preprocessor.json"

# Below this many rows per task, scheduling overhead dominates each training iteration.
MIN_TASK_ROWS = 20_000
# Approximate cap on rows per task, since model inputs are much larger than their source files.
MAX_TASK_ROWS = 250_000


@dataclass(frozen=True)
class ClickModel(ABC):
    """A preprocessor and a classifier that together predict click probabilities from raw rows.

    Models are immutable: ``fit`` and ``load`` return a new fitted instance.
    """

    family: ClassVar[str]
    preprocessor: Preprocessor = Preprocessor()

    @property
    def layout(self) -> Layout:
        return self.preprocessor.layout

    def with_layout(self, layout: Layout) -> Self:
        """Return a copy with the given layout. For a fitted model, only the row ID may differ."""
        return replace(self, preprocessor=replace(self.preprocessor, layout=layout))

    def fit(self, df: DataFrame) -> Self:
        """Learn from labelled rows; if they have a ``subset``, only from its 'fit' rows.

        The preprocessor is fitted on the same rows unless it has been fitted already.
        """
        if "subset" not in df.columns:
            df = df.selectExpr("*", f"'{FIT}' AS subset")
        require_both_labels(*label_totals(subset(df, FIT)))
        preprocessor = self.preprocessor
        if not preprocessor.is_fitted:
            preprocessor = preprocessor.fit(subset(df, FIT))
        return replace(self, preprocessor=preprocessor)._fit(df)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the raw feature columns with ``probability``; other columns pass through."""
        self.require_fitted()
        return self._score(df).select(
            *self.layout.other_columns(df.columns), "probability"
        )

    def score_one(self, features: dict[str, float | str | None]) -> float:
        """Return the click probability of one impression, treating omitted features as null."""
        self.require_fitted()
        record = (0, *(features.get(name) for name in self.layout.features))
        df = create_small_table(
            self.spark, [record], self.layout.schema(labelled=False)
        )
        return self.score(df).collect()[0].probability

    def outage_scores(self, df: DataFrame) -> DataFrame:
        """Return each row's ``label`` and feature ablation ``probabilities``.

        The array holds the baseline score, then the score with each feature set to null in turn.
        """
        features = self.layout.features
        indexed_df = df.selectExpr(
            "monotonically_increasing_id() AS _serial", "label", *features
        )
        ablated_df = (
            materialize(indexed_df)
            .selectExpr("*", f"explode(sequence(0, {len(features)})) AS _absent")
            .selectExpr(
                f"* EXCEPT ({', '.join(features)})",
                *(
                    f"if(_absent = {i}, NULL, {name}) {name}"
                    for i, name in enumerate(features, 1)
                ),
            )
        )
        sorted_scores_expr = (
            "sort_array(collect_list(struct(_absent, probability))).probability"
        )
        scored_df = summarise(
            self.score(ablated_df),
            ["_serial", "label"],
            f"{sorted_scores_expr} probabilities",
        )
        return scored_df.drop("_serial")

    def save(self, model_dir: str) -> None:
        """Save all artifacts needed to score in another process. The manifest is written last."""
        self.require_fitted()
        self.preprocessor.save(f"{model_dir}/{PREPROCESSOR_FILE}")
        manifest = {"family": self.family, **self._save(model_dir)}
        outputs.save_json(self.spark, f"{model_dir}/{MANIFEST_FILE}", manifest)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, layout: Layout = IMPRESSIONS
    ) -> Self:
        """Load a saved model, raising on a family mismatch, column mismatch or corrupt weights."""
        manifest = outputs.load_json(spark, f"{model_dir}/{MANIFEST_FILE}")
        if manifest["family"] != cls.family:
            raise ArtifactError(
                f"{model_dir} holds a {manifest['family']} model, not {cls.family}"
            )
        preprocessor = Preprocessor.load(
            spark, f"{model_dir}/{PREPROCESSOR_FILE}", layout
        )
        return cls._load(spark, model_dir, manifest, preprocessor)

    def require_fitted(self) -> None:
        if not (self.preprocessor.is_fitted and self.is_fitted):
            raise NotFittedError(
                f"the {self.family} model is not fitted; call fit() or load()"
            )

    @property
    def spark(self) -> SparkSession:
        return self.preprocessor.codes.entries.sparkSession

    @property
    @abstractmethod
    def is_fitted(self) -> bool: ...

    @abstractmethod
    def _fit(self, df: DataFrame) -> Self:
        """Train on the 'fit' subset. The preprocessor is already fitted."""

    @abstractmethod
    def _score(self, df: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _save(self, model_dir: str) -> dict:
        """Save the classifier and return its manifest entries."""

    @classmethod
    @abstractmethod
    def _load(
        cls,
        spark: SparkSession,
        model_dir: str,
        manifest: dict,
        preprocessor: Preprocessor,
    ) -> Self: ...


def require_both_labels(total: int, clicks: int) -> None:
    if not 0 < clicks < total:
        raise InvalidInputError(
            f"training needs clicks and non-clicks, but {clicks} of {total} rows are clicks"
        )


def coalesce_small_input(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a small DataFrame to reduce task overhead in an iterative estimator."""
    return df.coalesce(max(2, row_count // MIN_TASK_ROWS))


def repartition_large_input(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition a large DataFrame before materialization so task count scales with row count.

    Sorting each partition by a hash keeps row order, and thus sampling, independent of the shuffle.
    """
    num_partitions = math.ceil(row_count / MAX_TASK_ROWS)
    if num_partitions < 2:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_partitions, parallelism)).sortWithinPartitions(
        F.xxhash64(*df.columns)
    )
