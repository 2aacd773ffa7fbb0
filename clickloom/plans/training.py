"""Jobs that train, save and evaluate a single click model."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from clickloom.errors import ArtifactError
from clickloom.evaluation import metrics
from clickloom.features.preprocessor import Preprocessor
from clickloom.models.base import PREPROCESSOR_FILE, ClickModel, require_both_labels
from clickloom.models.network import NetworkModel
from clickloom.models.training import Monitor, best_epoch, log_block, read_log
from clickloom.operators.concurrency import run_concurrently
from clickloom.operators.counts import label_totals
from clickloom.operators.sampling import FIT, Holdout, subset
from clickloom.plans.ingest import ingest, load_lines
from clickloom.sources import outputs, storage
from clickloom.sources.lines import LineFormat, read_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """A published run: the model, the stored probabilities and what ``metrics.json`` says."""

    folder: str
    model: ClickModel
    scores: DataFrame
    metrics: dict


def train_from_lines(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str,
    model: ClickModel,
    holdout: Holdout = Holdout(),
    max_lines: int | None = None,
) -> TrainingResult:
    """Train ``model`` on raw lines, save it, then reload it and score every line.

    The preprocessor does not use labels and is fitted on all training lines; the classifier
    excludes the holdout set. The run contains the typed ``train`` and ``test`` tables, ``model``,
    ``train_scores``, ``test_scores`` and ``metrics.json``. Networks checkpoint each epoch to
    ``progress``, next to the run directories, so a rerun on the same input resumes from there.
    ``max_lines`` reads only the first N training lines, for trial runs.
    """
    layout = model.layout
    train_format = LineFormat(layout)
    test_format = LineFormat(layout, labelled=False)
    for path in (train_path, test_path):
        storage.require_path_exists(spark, path)
    if isinstance(model, NetworkModel):
        model = replace(model, progress_root=f"{output_dir}/progress")
    with outputs.publish(spark, output_dir) as run_dir:
        train, test = run_concurrently(
            spark,
            lambda: load_lines(
                spark, train_path, f"{run_dir}/train", train_format, "null", max_lines
            ),
            lambda: load_lines(spark, test_path, f"{run_dir}/test", test_format),
        )
        preprocessor, split_df = run_concurrently(
            spark,
            lambda: model.preprocessor.fit(train.rows),
            lambda: holdout.split(train.rows, layout.row_id),
        )
        replace(model, preprocessor=preprocessor).fit(split_df).save(f"{run_dir}/model")
        model = model.load(spark, f"{run_dir}/model", layout)
        train_scores, test_scores = model.score(split_df), model.score(test.rows)
        (train_scores, report), (test_scores, test_summary) = run_concurrently(
            spark,
            lambda: _save_labelled(train_scores, f"{run_dir}/train_scores"),
            lambda: _save_unlabelled(test_scores, f"{run_dir}/test_scores"),
        )
        report = _save_report(model, report | {"test": test_summary}, run_dir)
    scores = train_scores.selectExpr("'train' AS origin", "*").unionByName(
        test_scores.selectExpr("'test' AS origin", "'test' AS subset", "*"),
        allowMissingColumns=True,
    )
    columns = ("origin", layout.row_id, "subset", "label", "probability")
    return TrainingResult(run_dir, model, scores.select(*columns), report)


def train_from_rows(
    df: DataFrame, output_dir: str, model: ClickModel, holdout: Holdout = Holdout()
) -> TrainingResult:
    """Fit the preprocessor and model on typed rows outside the holdout set, then score all rows.

    The run contains ``model``, ``scores`` and ``metrics.json``.
    """
    spark = df.sparkSession
    df = holdout.split(df, model.layout.row_id)
    with outputs.publish(spark, output_dir) as run_dir:
        model = model.fit(df)
        (scores, report), _ = run_concurrently(
            spark,
            lambda: _save_labelled(model.score(df), f"{run_dir}/scores"),
            lambda: model.save(f"{run_dir}/model"),
        )
        report = _save_report(model, report, run_dir)
    return TrainingResult(run_dir, model, scores, report)


def train_resumable(
    df: DataFrame,
    output_dir: str,
    model: NetworkModel,
    holdout: Holdout = Holdout(),
    stop_after: int | None = None,
) -> NetworkModel:
    """Train a network with checkpointing; call again with the same ``output_dir`` to resume.

    The preprocessor and the split input vectors are saved in ``prepared``, and the state and
    history of every epoch in ``progress``. After the final epoch, a run is published with
    the ``best`` and ``last`` models and the ``history`` table.
    """
    prepared_dir = _ensure_prepared(df, f"{output_dir}/prepared", model, holdout)
    return _train_prepared(
        df.sparkSession, prepared_dir, output_dir, model, stop_after=stop_after
    )


def train_monitored(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    model: NetworkModel,
    holdout: Holdout = Holdout(),
    monitor: Monitor = log_block,
) -> DataFrame:
    """Run resumable training on raw lines and return the training log.

    Checkpoints as in ``train_resumable`` and preprocesses as in ``train_from_lines``. An epoch
    starts only after the previous one is validated, saved and visible to ``read_training_log``.
    ``monitor`` is called for every block and aborts the attempt if it raises. Later attempts read
    the input only to reject changed labels or features. Only the ``epochs`` setting may change
    between attempts.
    """
    line_format = LineFormat(model.layout)
    prepared_dir = f"{output_dir}/prepared"
    if outputs.list_published(spark, prepared_dir):
        df = line_format.accepted(read_lines(spark, input_path))
    else:
        df = ingest(spark, input_path, f"{output_dir}/input", line_format).rows
    prepared_dir = _ensure_prepared(
        df, prepared_dir, model, holdout, preprocess_all=True
    )
    _train_prepared(spark, prepared_dir, output_dir, model, monitor=monitor)
    return read_training_log(spark, output_dir)


def read_training_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the epochs completed so far by a resumable or monitored job; see ``read_log``."""
    return read_log(spark, f"{output_dir}/progress")


def _train_prepared(
    spark: SparkSession,
    prepared_dir: str,
    output_dir: str,
    model: NetworkModel,
    stop_after: int | None = None,
    monitor: Monitor | None = None,
) -> NetworkModel:
    preprocessor = Preprocessor.load(
        spark, f"{prepared_dir}/{PREPROCESSOR_FILE}", model.layout
    )
    model = replace(model, preprocessor=preprocessor).train(
        spark.read.parquet(f"{prepared_dir}/vectors"),
        f"{output_dir}/progress",
        stop_after,
        monitor,
    )
    if len(model.history) >= model.settings.epochs:
        with outputs.publish(spark, output_dir) as run_dir:
            run_concurrently(
                spark,
                lambda: model.save(f"{run_dir}/last"),
                lambda: model.at_best_epoch().save(f"{run_dir}/best"),
                lambda: outputs.save_table(
                    model.history_table().coalesce(1), f"{run_dir}/history"
                ),
            )
    return model


def _ensure_prepared(
    df: DataFrame,
    output_dir: str,
    model: NetworkModel,
    holdout: Holdout,
    preprocess_all: bool = False,
) -> str:
    """Return the directory containing the training vectors, creating it if needed.

    Raises ``ArtifactError`` if existing vectors were built from different rows or settings.
    ``preprocess_all`` includes the holdout set when fitting the preprocessor.
    """
    spark = df.sparkSession
    row_id = model.layout.row_id
    # xxhash64 skips nulls, so add null flags to detect a value moving between columns.
    hash_inputs = ", ".join(
        f"{name} IS NULL, {name}" for name in ("label", *model.layout.features)
    )
    checksum_df = df.selectExpr(
        "count(*)", f"bit_xor(xxhash64({row_id}, {hash_inputs}))"
    )
    row_count, checksum = checksum_df.head()
    fingerprint = {
        "rows": row_count,
        "checksum": checksum,
        "preprocess_all": preprocess_all,
    }
    fingerprint |= asdict(holdout) | asdict(model.preprocessor.recipe)
    if outputs.list_published(spark, output_dir):
        run_dir = outputs.get_latest_run(spark, output_dir)
        if outputs.load_json(spark, f"{run_dir}/origin.json") != fingerprint:
            raise ArtifactError(
                f"{output_dir} was prepared from other rows or with other settings"
            )
        return run_dir
    df = holdout.split(df, row_id)
    require_both_labels(*label_totals(subset(df, FIT)))
    with outputs.publish(spark, output_dir) as run_dir:
        fit_df = df if preprocess_all else subset(df, FIT)
        model = replace(model, preprocessor=model.preprocessor.fit(fit_df))
        model.preprocessor.save(f"{run_dir}/{PREPROCESSOR_FILE}")
        outputs.save_table(model.training_vectors(df), f"{run_dir}/vectors")
        outputs.save_json(spark, f"{run_dir}/origin.json", fingerprint)
    return run_dir


def _save_labelled(scores: DataFrame, path: str) -> tuple[DataFrame, dict]:
    """Save the scores and return them with the evaluation metrics for each subset."""
    scores = outputs.save_table(scores, path)
    metrics_df = metrics.quality(
        scores.withColumnRenamed("probability", "score"), ["subset"]
    )
    return scores, {row.pop("subset"): row for row in metrics_df.toArrow().to_pylist()}


def _save_unlabelled(scores: DataFrame, path: str) -> tuple[DataFrame, dict]:
    """Save the scores and return them with their mean and range."""
    scores = outputs.save_table(scores, path)
    summary_df = metrics.summarise_scores(
        scores.withColumnRenamed("probability", "score")
    )
    return scores, summary_df.head().asDict()


def _save_report(model: ClickModel, report: dict, run_dir: str) -> dict:
    log.info("%s: %s", run_dir, report)
    if isinstance(model, NetworkModel):
        best = best_epoch(model.history)
        epochs = [epoch._asdict() for epoch in model.history]
        report = report | {
            "best_val_auc": best.val_auc if best else None,
            "epochs": epochs,
        }
    outputs.save_json(model.spark, f"{run_dir}/metrics.json", report)
    return report
