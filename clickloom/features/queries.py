"""Preprocessing, encoding and splitting queries. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.features import binning, catalogue, examples, vocabulary
from clickloom.features.preprocessor import (
    FREQUENCY_CONFIG,
    ORDINAL_CONFIG,
    ROUNDED_FREQUENCY_CONFIG,
    Preprocessor,
)
from clickloom.features.scaling import fit_scaling_params, compute_scaling_stats
from clickloom.layout import IMPRESSIONS
from clickloom.operators.concurrency import run_concurrently
from clickloom.operators.counts import filled_category_counts
from clickloom.operators.sampling import Holdout
from clickloom.sources.outputs import publish_table
from clickloom.sources.storage import materialize, new_scratch_path
from clickloom.sources.tables import read_table

NUMERIC = IMPRESSIONS.numeric
CATEGORICAL = IMPRESSIONS.categorical
ROW_ID = IMPRESSIONS.row_id


def fit_numeric_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the median, mean and scales used to impute and standardise numeric features."""
    return publish_table(
        compute_scaling_stats(_read_impressions(spark, data_dir), NUMERIC),
        "numeric_params",
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per feature and category, treating null as 'UNK'."""
    counts_df = _count_categories(spark, data_dir).filter("row_count > 0")
    return counts_df.selectExpr("feature", "category", "row_count AS freq")


def fit_code_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each feature's frequent categories by descending count and save the codes."""
    codes_df = vocabulary.build_frequency_codes(_count_categories(spark, data_dir))
    return publish_table(
        codes_df.selectExpr("feature", "category", "row_count freq", "code"), "codes"
    )


def fit_ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all of each feature's categories in lexicographic order and save the codes."""
    return publish_table(
        vocabulary.build_ordinal_codes(_count_categories(spark, data_dir)), "codes"
    )


def preprocessor_save_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor, round-trip it through a JSON file and return the loaded parameters."""
    path = f"{new_scratch_path(spark, 'preprocessor')}/preprocessor.json"
    Preprocessor(FREQUENCY_CONFIG).fit(_read_impressions(spark, data_dir)).save(path)
    return Preprocessor.load(spark, path).describe()


def saved_preprocessor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which saved preprocessors are readable and match the feature layout."""
    return catalogue.validate_preprocessors(_read_saved_preprocessors(spark, data_dir))


def frequency_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the neural network inputs: standardised numeric features and frequency codes."""
    df = _read_impressions(spark, data_dir)
    features_df = Preprocessor(ROUNDED_FREQUENCY_CONFIG).fit(df).transform(df)
    return features_df.selectExpr(ROW_ID, "label", *_feature_exprs_with_int_codes())


def ordinal_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the linear model inputs: standardised numeric features and ordinal codes."""
    df = _read_impressions(spark, data_dir)
    return Preprocessor(ORDINAL_CONFIG).fit(df).transform(df)


def unlabelled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on labelled impressions and build a feature vector for each unlabelled impression."""
    preprocessor = Preprocessor(FREQUENCY_CONFIG).fit(
        _read_impressions(spark, data_dir)
    )
    return preprocessor.vectors(_read_unlabelled_impressions(spark, data_dir))


def transform_with_saved_preprocessor(
    spark: SparkSession, data_dir: str, artifact: str = "network"
) -> DataFrame:
    """Apply a saved preprocessor to the unlabelled impressions without refitting."""
    preprocessor = catalogue.load_preprocessor(
        _read_saved_preprocessors(spark, data_dir), artifact
    )
    return preprocessor.transform(
        _read_unlabelled_impressions(spark, data_dir)
    ).selectExpr(ROW_ID, *_feature_exprs_with_int_codes())


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each vocabulary's coverage of new traffic to help decide when to refit."""
    return vocabulary.compute_coverage(
        _read_impressions(spark, data_dir),
        _read_unlabelled_impressions(spark, data_dir),
        CATEGORICAL,
    )


def vocabulary_refresh(
    spark: SparkSession, data_dir: str, artifact: str = "network"
) -> DataFrame:
    """List the codes that a refit would add, drop, keep or change in a saved preprocessor."""
    old_codes_df = catalogue.load_category_codes(
        _read_saved_preprocessors(spark, data_dir), artifact
    )
    return vocabulary.diff_frequency_codes(
        old_codes_df, _count_categories(spark, data_dir)
    )


def equal_frequency_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each numeric feature value with its decile bin."""
    df = _read_impressions(spark, data_dir).select(ROW_ID, "label", *NUMERIC)
    return binning.assign_bins(df, NUMERIC, binning.equal_frequency_edges(df, NUMERIC))


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a reproducible random 20% of the impressions for validation."""
    return Holdout(stratified=False).split(_read_labels(spark, data_dir), ROW_ID)


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 20% of the impressions, stratified by label to preserve the click rate."""
    return Holdout().split(_read_labels(spark, data_dir), ROW_ID)


def training_batches(spark: SparkSession, data_dir: str, epoch: int = 1) -> DataFrame:
    """Assign feature vectors to training and validation batches for one epoch."""
    df = _read_impressions(spark, data_dir)
    preprocessor, split_df = run_concurrently(
        spark,
        lambda: Preprocessor(FREQUENCY_CONFIG).fit(df),
        lambda: Holdout().split(df, ROW_ID),
    )
    batches_df = examples.with_batch_numbers(
        materialize(preprocessor.vectors(split_df)), ROW_ID, epoch
    )
    return batches_df.select(ROW_ID, "label", "subset", "batch_no", "features")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each impression so that clicks and non-clicks contribute equally to training."""
    return examples.with_balanced_weights(_read_labels(spark, data_dir))


def _read_impressions(
    spark: SparkSession, data_dir: str, repartition: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "impressions", repartition)


def _read_unlabelled_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unlabelled_impressions")


def _read_saved_preprocessors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_preprocessors")


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_impressions(spark, data_dir).select(ROW_ID, "label")


def _count_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return filled_category_counts(_read_impressions(spark, data_dir), CATEGORICAL).drop(
        "click_count"
    )


def _feature_exprs_with_int_codes() -> list[str]:
    return [*NUMERIC, *(f"int({name}) AS {name}" for name in CATEGORICAL)]
