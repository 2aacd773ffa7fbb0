"""Class-balanced logistic regression with an L2 penalty, scored as a plain SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from functools import cached_property

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.errors import ArtifactError
from clickloom.features.examples import balanced_weight_expr
from clickloom.features.preprocessor import (
    ORDINAL_CONFIG,
    CategoryMapping,
    Preprocessor,
)
from clickloom.functions.literals import array, double, name_at_index
from clickloom.functions.measures import sigmoid
from clickloom.layout import UNKNOWN_CODE
from clickloom.models.base import (
    ClickModel,
    repartition_large_input,
    coalesce_small_input,
    require_both_labels,
)
from clickloom.operators.counts import cells, label_totals, aggregate_by_feature
from clickloom.operators.ranking import with_row_number
from clickloom.operators.sampling import FIT, subset
from clickloom.sources.storage import materialize
from clickloom.sources.tables import SCHEMAS, read_table, create_small_table, table_path

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for minimising ``c`` * sum(weight * log loss) + sum(coefficient^2) / 2."""

    c: float = 0.1
    max_iterations: int = 5000
    tolerance: float = 1e-4


@dataclass(frozen=True)
class Term:
    """One feature's logit term: coefficient * (input - center) / spread. Null inputs become 0."""

    center: float = 0.0
    spread: float = 1.0
    coefficient: float = 0.0

    def standardise(self, column: str) -> str:
        return (
            f"((coalesce({column}, 0) - {double(self.center)}) / {double(self.spread)})"
        )

    def contribution(self, column: str) -> str:
        return f"{double(self.coefficient)} * {self.standardise(column)}"


@dataclass(frozen=True)
class Equation:
    """A fitted logistic regression. ``objective`` is the minimised loss, set only by ``fit``."""

    terms: dict[str, Term]
    intercept: float
    objective: float | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        cols_to_standardise: Sequence[str] = (),
        settings: LogisticSettings = LogisticSettings(),
    ) -> Equation:
        """Fit a logistic regression of ``label`` on ``feature_cols`` with balanced class weights.

        ``df`` is scanned more than once, so it should be materialized.
        """
        total, clicks = label_totals(df)
        require_both_labels(total, clicks)
        terms = dict.fromkeys(feature_cols, Term())
        if cols_to_standardise:
            values_df = cells(
                df,
                (f"double(coalesce({name}, 0))" for name in cols_to_standardise),
                "x",
            )
            stddev_expr = "if(min(x) < max(x), stddev_pop(x), 1)"
            feature_stats = aggregate_by_feature(
                values_df, cols_to_standardise, "avg(x)", stddev_expr
            ).collect()
            terms |= {name: Term(*stats) for name, *stats in feature_stats}
        features_expr = array(term.standardise(name) for name, term in terms.items())
        train_df = df.select(
            "label",
            F.expr(balanced_weight_expr(total, clicks)).alias("weight"),
            array_to_vector(F.expr(features_expr)).alias("features"),
        )
        # MLlib minimises the same objective divided by (c * sum of weights).
        lr_model = LogisticRegression(
            weightCol="weight",
            family="binomial",
            regParam=1 / (settings.c * total),
            standardization=False,
            maxIter=settings.max_iterations,
            tol=settings.tolerance,
        ).fit(coalesce_small_input(train_df, total))
        return cls(
            {
                name: replace(term, coefficient=float(coefficient))
                for (name, term), coefficient in zip(
                    terms.items(), lr_model.coefficients.toArray()
                )
            },
            lr_model.intercept,
            lr_model.summary.objectiveHistory[-1] * settings.c * total,
        )

    def probability(self) -> str:
        term_exprs = (term.contribution(name) for name, term in self.terms.items())
        return sigmoid(" + ".join([double(self.intercept), *term_exprs]))

    def to_table(self, spark: SparkSession) -> DataFrame:
        terms = self.terms | {INTERCEPT: Term(coefficient=self.intercept)}
        records = [(name, *astuple(term)) for name, term in terms.items()]
        return create_small_table(spark, records, SCHEMAS["linear_terms"])

    @classmethod
    def from_table(cls, terms_df: DataFrame, feature_cols: Sequence[str]) -> Equation:
        """Build an equation from ``term, center, spread, coefficient`` rows.

        Raises ``ArtifactError`` unless the terms are exactly ``feature_cols`` plus the intercept.
        """
        expected_terms = [*feature_cols, INTERCEPT]
        rows = terms_df.take(len(expected_terms) + 1)
        if sorted(row.term for row in rows) != sorted(expected_terms):
            raise ArtifactError(f"the saved terms are not exactly {expected_terms}")
        terms = {
            row.term: Term(row.center, row.spread, row.coefficient) for row in rows
        }
        return cls(
            {name: terms[name] for name in feature_cols}, terms[INTERCEPT].coefficient
        )


@dataclass(frozen=True)
class LogisticModel(ClickModel):
    """Logistic regression on standardised numeric and ordinal-encoded categorical features.

    The preprocessor's codes are not contiguous, so ``recoding`` maps each code seen in training to
    its rank, and unseen codes become -1. ``restandardise`` standardises the numeric features again
    on the training data, for use when the preprocessor was fitted on different data.
    """

    family = "logistic"
    preprocessor: Preprocessor = Preprocessor(ORDINAL_CONFIG)
    settings: LogisticSettings = LogisticSettings()
    restandardise: bool = False
    recoding: DataFrame | None = None
    equation: Equation | None = None

    @classmethod
    def from_tables(
        cls, preprocessor: Preprocessor, terms_df: DataFrame, codes_df: DataFrame
    ) -> LogisticModel:
        equation = Equation.from_table(terms_df, preprocessor.layout.features)
        return cls(preprocessor, recoding=codes_df, equation=equation)

    @property
    def is_fitted(self) -> bool:
        return self.equation is not None

    @cached_property
    def _encoder(self) -> Preprocessor:
        """The preprocessor with ``recoding`` merged into its vocabulary to save a second lookup."""
        recoding_df = self.recoding.selectExpr("term AS feature", "code_in", "code_out")
        vocabulary_df = (
            self.preprocessor.codes.entries.selectExpr("*", "double(code) AS code_in")
            .join(recoding_df, ["feature", "code_in"], "left")
            .selectExpr(
                "feature", "category", f"coalesce(code_out, {UNKNOWN_CODE}) AS code"
            )
        )
        return replace(self.preprocessor, codes=CategoryMapping(vocabulary_df))

    def _fit(self, df: DataFrame) -> LogisticModel:
        layout, df = self.layout, subset(df, FIT)
        model = replace(self, recoding=self._rank_codes(df))
        encoded_df = model._encoder.transform(df).select("label", *layout.features)
        encoded_df = materialize(repartition_large_input(encoded_df, df.count()))
        cols_to_standardise = layout.numeric if self.restandardise else ()
        equation = Equation.fit(
            encoded_df, layout.features, cols_to_standardise, self.settings
        )
        return replace(model, equation=equation)

    def _rank_codes(self, df: DataFrame) -> DataFrame:
        categorical_cols = self.layout.categorical
        codes_df = cells(
            self.preprocessor.transform(df), categorical_cols, "code"
        ).distinct()
        term_codes_df = codes_df.selectExpr(
            f"{name_at_index(categorical_cols, 'position')} AS term", "code"
        )
        ranked_df = with_row_number(term_codes_df, "term", ["code"], "rank")
        return materialize(
            ranked_df.selectExpr(
                "term", "double(code) AS code_in", "double(rank) AS code_out"
            )
        )

    def _score(self, df: DataFrame) -> DataFrame:
        encoded_df = self._encoder.transform(df)
        return encoded_df.selectExpr(
            "*", f"{self.equation.probability()} AS probability"
        )

    def _save(self, model_dir: str) -> dict:
        terms_df = self.equation.to_table(self.spark).coalesce(1)
        terms_df.write.parquet(table_path(model_dir, "linear_terms"))
        self.recoding.write.parquet(table_path(model_dir, "linear_codes"))
        return {"objective": self.equation.objective}

    @classmethod
    def _load(cls, spark, model_dir, manifest, preprocessor) -> LogisticModel:
        terms_df = read_table(spark, model_dir, "linear_terms")
        codes_df = read_table(spark, model_dir, "linear_codes")
        return cls.from_tables(preprocessor, terms_df, codes_df)
