"""Load fitted models from a model directory or from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from clickloom.errors import ArtifactError
from clickloom.features.catalogue import load_preprocessor
from clickloom.features.preprocessor import Preprocessor
from clickloom.layout import IMPRESSIONS, Layout
from clickloom.models.base import MANIFEST_FILE, ClickModel
from clickloom.models.layers import Architecture
from clickloom.models.linear import LogisticModel
from clickloom.models.mllib import (
    BoostedTreesModel,
    FactorizationModel,
    SparseLogisticModel,
)
from clickloom.models.network import NetworkModel
from clickloom.sources import outputs, storage
from clickloom.sources.tables import read_table

MODEL_CLASSES = (
    LogisticModel,
    SparseLogisticModel,
    NetworkModel,
    BoostedTreesModel,
    FactorizationModel,
)
MODEL_CLASS_BY_FAMILY = {
    model_class.family: model_class for model_class in MODEL_CLASSES
}


def load_model(
    spark: SparkSession, model_dir: str, layout: Layout = IMPRESSIONS
) -> ClickModel:
    """Load a model from its directory, or from the latest published run of a training job."""
    if runs := outputs.list_published(spark, model_dir):
        model_dir = next(
            iter(storage.find(spark, f"{runs[-1]}/{{model,best}}")), runs[-1]
        )
    family = outputs.load_json(spark, f"{model_dir}/{MANIFEST_FILE}").get("family")
    if family not in MODEL_CLASS_BY_FAMILY:
        raise ArtifactError(
            f"{model_dir} holds a model of the unknown family {family!r}"
        )
    return MODEL_CLASS_BY_FAMILY[family].load(spark, model_dir, layout)


def load_stored_preprocessor(
    spark: SparkSession, data_dir: str, name: str
) -> Preprocessor:
    return load_preprocessor(read_table(spark, data_dir, "saved_preprocessors"), name)


def load_stored_linear_model(spark: SparkSession, data_dir: str) -> LogisticModel:
    """Load the model from ``linear_terms`` and ``linear_codes`` with the 'linear' preprocessor."""
    return LogisticModel.from_tables(
        load_stored_preprocessor(spark, data_dir, "linear"),
        read_table(spark, data_dir, "linear_terms"),
        read_table(spark, data_dir, "linear_codes"),
    )


def load_stored_networks(
    spark: SparkSession, data_dir: str, *architectures: Architecture
) -> list[NetworkModel]:
    """Load networks from ``net_weights``, all sharing the 'network' preprocessor."""
    preprocessor = load_stored_preprocessor(spark, data_dir, "network")
    weights_df = read_table(spark, data_dir, "net_weights")
    return [
        NetworkModel.from_table(preprocessor, weights_df, arch)
        for arch in architectures
    ]
