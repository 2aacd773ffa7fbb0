"""Model serving jobs: batch scoring and export to other runtimes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.errors import ArtifactError
from clickloom.features.preprocessor import Preprocessor
from clickloom.functions.literals import text
from clickloom.functions.measures import predicts_click
from clickloom.models.base import PREPROCESSOR_FILE, ClickModel
from clickloom.models.calibration import Calibration
from clickloom.models.linear import LogisticModel
from clickloom.models.network import NetworkModel
from clickloom.models.onnx import onnx_probability, to_onnx
from clickloom.models.pmml import from_pmml, save_pmml
from clickloom.operators.concurrency import run_concurrently
from clickloom.sources import outputs, storage
from clickloom.sources.lines import LineFormat

# Maximum absolute difference between exported and Spark probabilities; ONNX uses single precision.
EXPORT_TOLERANCE = {"pmml": 1e-9, "onnx": 1e-4}


def score_rows(model: ClickModel, rows: DataFrame, output: str) -> DataFrame:
    """Publish ``scores``: each row's click ``probability`` and ``predicted_label``."""
    return outputs.publish_table(_predict(model, rows), "scores", output)


def score_lines(
    model: ClickModel,
    lines_df: DataFrame,
    output: str,
    calibration: Calibration | None = None,
) -> DataFrame:
    """Score raw unlabelled lines like ``score_rows``, publishing malformed ones as ``quarantine``.

    If given, ``calibration`` is applied to the probabilities before labels are predicted.
    """
    line_format = LineFormat(model.layout, labelled=False)
    predictions_df = _predict(model, line_format.accepted(lines_df), calibration)
    with outputs.publish(lines_df.sparkSession, output) as folder:
        outputs.save_table(line_format.rejected(lines_df), f"{folder}/quarantine")
        return outputs.save_table(predictions_df, f"{folder}/scores")


def export_models(
    models: Mapping[str, ClickModel], rows: DataFrame, output: str
) -> DataFrame:
    """Publish each model's PMML or ONNX export and preprocessor, plus a ``checks`` table.

    Each export is reloaded and its scores on all ``rows`` are compared with the original model's.
    Nothing is published if a probability differs by more than the tolerance for its format.
    """
    spark = rows.sparkSession
    with outputs.publish(spark, output) as folder:
        export_tasks = (
            partial(_export_and_verify, name, model, rows, folder)
            for name, model in models.items()
        )
        checks_df = reduce(DataFrame.union, run_concurrently(spark, *export_tasks))
        checks_df = outputs.save_table(checks_df, f"{folder}/checks")
        for check in checks_df.filter("scored_rows > 0").collect():
            if not check.max_difference <= EXPORT_TOLERANCE[check.file_format]:
                raise ArtifactError(
                    f"an exported file disagrees with its model: {check}"
                )
    return checks_df


def _predict(
    model: ClickModel, rows: DataFrame, calibration: Calibration | None = None
) -> DataFrame:
    scores_df = (
        calibration.apply(model.score(rows)) if calibration else model.score(rows)
    )
    return scores_df.selectExpr(
        "*", f"int({predicts_click('probability')}) AS predicted_label"
    )


def _export_and_verify(
    name: str, model: ClickModel, rows: DataFrame, folder: str
) -> DataFrame:
    if not isinstance(model, LogisticModel | NetworkModel):
        raise ArtifactError(f"the {model.family} model {name!r} has no portable form")
    spark, layout = model.spark, model.layout
    file_format = "onnx" if isinstance(model, NetworkModel) else "pmml"
    path = f"{folder}/{name}/model.{file_format}"
    model.preprocessor.save(f"{folder}/{name}/{PREPROCESSOR_FILE}")
    preprocessor = Preprocessor.load(
        spark, f"{folder}/{name}/{PREPROCESSOR_FILE}", layout
    )
    scores_df = model.score(
        rows.select(F.struct(*layout.features).alias("_raw"), *layout.features)
    )
    expected_df = scores_df.selectExpr("probability AS _expected", "_raw.*")
    if file_format == "onnx":
        storage.write_bytes(spark, path, to_onnx(model))
        probability = onnx_probability(storage.read_bytes(spark, path), "features")
        actual_df = preprocessor.vectors(expected_df, "double").withColumn(
            "probability", probability
        )
    else:
        save_pmml(model, path)
        actual_df = from_pmml(storage.read_bytes(spark, path), preprocessor).score(
            expected_df
        )
    return actual_df.selectExpr(
        f"{text(name)} AS model_name",
        f"{text(file_format)} AS file_format",
        "count(*) AS scored_rows",
        "avg(probability) AS mean_probability",
        "min(probability) AS min_probability",
        "max(probability) AS max_probability",
        "max(coalesce(abs(probability - _expected), double('inf'))) AS max_difference",
    )
