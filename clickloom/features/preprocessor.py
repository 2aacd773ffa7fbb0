"""Fit, apply, save and load the preprocessor that turns raw impressions into model inputs."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clickloom.errors import ArtifactError, NotFittedError
from clickloom.features.document import (
    VOCABULARY_SCHEMA,
    extract_vocabulary,
    parse_preprocessor_json,
    read_preprocessor_json,
    write_preprocessor_json,
)
from clickloom.features.scaling import ScalingParams, fit_scaling_params
from clickloom.features.vocabulary import (
    IS_UNKNOWN,
    MIN_COUNT,
    build_frequency_codes,
    build_ordinal_codes,
)
from clickloom.functions.literals import array
from clickloom.layout import IMPRESSIONS, UNKNOWN, UNKNOWN_CODE, Layout
from clickloom.operators.concurrency import run_concurrently
from clickloom.operators.counts import filled_category_counts, summarise
from clickloom.operators.lookup import LookupTable, found
from clickloom.sources.tables import create_small_table


@dataclass(frozen=True)
class PreprocessorConfig:
    """Options for fitting a preprocessor.

    ``ordinal`` encodes categories in lexicographic order instead of by frequency, and scales
    numeric features by the population instead of the sample standard deviation. ``decimals``
    rounds the standardised values.
    """

    ordinal: bool = False
    min_count: int = MIN_COUNT
    decimals: int | None = None


FREQUENCY_CONFIG = PreprocessorConfig()
ROUNDED_FREQUENCY_CONFIG = PreprocessorConfig(decimals=6)
STRICT_FREQUENCY_CONFIG = PreprocessorConfig(min_count=MIN_COUNT + 1)
ORDINAL_CONFIG = PreprocessorConfig(ordinal=True, min_count=MIN_COUNT + 1)


class CategoryMapping:
    """Maps frequent categories to codes. All others fall back to the 'UNK' code (default -1)."""

    def __init__(self, vocabulary: DataFrame):
        self.table = LookupTable(vocabulary, "code")
        self.entries = self.table.entries

    @cached_property
    def unknown_codes(self) -> dict[str, float]:
        return dict(self.entries.filter(IS_UNKNOWN).select("feature", "code").collect())

    def code_of(self, feature: str) -> str:
        """Return a SQL expression for the feature's code, valid on ``table.attach`` output."""
        code_type = self.entries.schema["code"].dataType.simpleString()
        fallback = self.unknown_codes.get(feature, UNKNOWN_CODE)
        return f"coalesce({found(feature)}, CAST({fallback!r} AS {code_type}))"


@dataclass(frozen=True)
class Preprocessor:
    """Standardises numeric features and encodes categorical features.

    ``fit`` and ``load`` return a new fitted instance. Scaling parameters are stored as Python
    values; the vocabulary is a DataFrame.
    """

    recipe: PreprocessorConfig = FREQUENCY_CONFIG
    layout: Layout = IMPRESSIONS
    scalings: dict[str, ScalingParams] | None = None
    codes: CategoryMapping | None = None

    @property
    def is_fitted(self) -> bool:
        return self.scalings is not None and self.codes is not None

    def fit(self, df: DataFrame) -> Preprocessor:
        """Fit the scaling parameters and vocabulary concurrently. Labels do not affect the fit."""
        scalings, codes = run_concurrently(
            df.sparkSession,
            lambda: fit_scaling_params(
                df, self.layout.numeric, population=self.recipe.ordinal
            ),
            lambda: CategoryMapping(self._fit_vocabulary(df)),
        )
        return replace(self, scalings=scalings, codes=codes)

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale and encode the feature columns. Other columns come first, unchanged.

        A numeric feature that had no finite values during fitting becomes null.
        """
        self._require_fitted()
        layout = self.layout
        lookup_keys = {name: name for name in layout.categorical}
        return self.codes.table.attach(df, lookup_keys).selectExpr(
            *layout.other_columns(df.columns),
            *(
                f"{self.scalings[name].apply(name, self.recipe.decimals)} AS {name}"
                for name in layout.numeric
            ),
            *(f"{self.codes.code_of(name)} AS {name}" for name in layout.categorical),
        )

    def vectors(self, df: DataFrame, element_type: str = "float") -> DataFrame:
        """Transform the features and replace them with a ``features`` array, using 0 for null."""
        vector_expr = array(
            f"{element_type}(coalesce({name}, 0))" for name in self.layout.features
        )
        passthrough_cols = self.layout.other_columns(df.columns)
        return self.transform(df).selectExpr(
            *passthrough_cols, f"{vector_expr} AS features"
        )

    def describe(self) -> DataFrame:
        """Return one row of parameters per feature. See ``codes.entries`` for per-category rows."""
        self._require_fitted()
        empty_params = ScalingParams(None, None, None)
        features_df = create_small_table(
            self.codes.entries.sparkSession,
            [
                (
                    name,
                    feature_no,
                    *asdict(self.scalings.get(name, empty_params)).values(),
                )
                for feature_no, name in enumerate(self.layout.features, start=1)
            ],
            "feature STRING, feature_no INT, median DOUBLE, mean DOUBLE, scale DOUBLE",
        )
        high_freq_expr = "collect_list(struct(position, category)) FILTER (WHERE position IS NOT NULL)"
        vocabulary_summary_df = summarise(
            self.codes.entries,
            ["feature"],
            f"sort_array({high_freq_expr}).category AS high_freq",
            "int(count(*)) AS code_count",
        )
        return features_df.join(vocabulary_summary_df, "feature", "left")

    def save(self, path: str) -> None:
        """Save the preprocessor, including its full vocabulary, as a single UTF-8 JSON file."""
        self._require_fitted()
        config = {
            "num_cols": list(self.layout.numeric),
            "cat_cols": list(self.layout.categorical),
        }
        if self.recipe != FREQUENCY_CONFIG:
            config["recipe"] = asdict(self.recipe)
        num_params = {name: asdict(params) for name, params in self.scalings.items()}
        write_preprocessor_json(num_params, config, self.codes.entries, path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, layout: Layout = IMPRESSIONS
    ) -> Preprocessor:
        """Load a saved preprocessor, rejecting one whose columns do not match ``layout``."""
        return cls._restore(*read_preprocessor_json(spark, path, layout), layout)

    @classmethod
    def from_json(
        cls, spark: SparkSession, content: str | bytes, layout: Layout = IMPRESSIONS
    ) -> Preprocessor:
        """Load a preprocessor from JSON text, with the same validation as ``load``."""
        document = parse_preprocessor_json(content, layout)
        return cls._restore(
            document, extract_vocabulary(spark, document, layout), layout
        )

    @classmethod
    def _restore(
        cls, document: dict, vocabulary: DataFrame, layout: Layout
    ) -> Preprocessor:
        try:
            config = PreprocessorConfig(**document["config"].get("recipe", {}))
            scalings = {
                name: _parse_scaling_params(document["num_params"][name])
                for name in layout.numeric
            }
        except (KeyError, TypeError, AttributeError) as error:
            raise ArtifactError(
                f"the saved preprocessor is incomplete: {error!r}"
            ) from error
        return cls(config, layout, scalings, CategoryMapping(vocabulary))

    def _fit_vocabulary(self, df: DataFrame) -> DataFrame:
        features = self.layout.categorical
        min_count = self.recipe.min_count
        counts_df = filled_category_counts(df, features).drop("click_count")
        if not self.recipe.ordinal:
            codes_df = build_frequency_codes(counts_df, min_count)
            return codes_df.selectExpr(
                "feature", "category", "position", "bigint(code) AS code"
            )
        ordinal_codes_df = build_ordinal_codes(counts_df, min_count).filter(
            f"frequent OR {IS_UNKNOWN}"
        )
        unknown_rows = [(name, UNKNOWN, None, UNKNOWN_CODE) for name in features]
        entries_df = ordinal_codes_df.selectExpr(
            "feature", "category", "if(frequent, code, NULL) AS position", "code"
        ).union(create_small_table(df.sparkSession, unknown_rows, VOCABULARY_SCHEMA))
        return summarise(
            entries_df,
            ["feature", "category"],
            "max(position) AS position",
            "max(code) AS code",
        )

    def _require_fitted(self) -> None:
        if not self.is_fitted:
            raise NotFittedError(
                "the preprocessor is not fitted; call fit() or load() first"
            )


def _parse_scaling_params(section: dict) -> ScalingParams:
    """Parse and validate one feature's scaling parameters.

    NaN is read as None because other writers use it for features with no values.
    """
    values = (section["median"], section["mean"], section["scale"])
    params = ScalingParams(
        *(None if v is None or math.isnan(v) else float(v) for v in values)
    )
    if params.median is not None and (params.mean is None or (params.scale or 0) <= 0):
        raise ArtifactError(
            f"the saved preprocessor holds the unusable parameters {section}"
        )
    return params
