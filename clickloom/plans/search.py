"""Tune the sparse logistic model's regularization penalty with k-fold cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.errors import ConfigurationError
from clickloom.evaluation.metrics import quality
from clickloom.models.base import require_both_labels
from clickloom.models.mllib import SparseLogisticModel, click_probability, is_large
from clickloom.operators.concurrency import run_concurrently
from clickloom.operators.counts import label_totals
from clickloom.operators.sampling import FIT, VALIDATION, subset
from clickloom.sources import outputs
from clickloom.sources.tables import create_small_table

# Candidate values of ``c``. Larger values mean weaker regularization.
PENALTIES = (0.001, 0.01, 0.1, 1.0)
FOLDS = 3


class Trial(NamedTuple):
    """Cross-validation result for one penalty on one held-out fold."""

    setting_no: int
    fold: int
    c: float
    fit_rows: int
    val_rows: int
    input_count: int
    objective: float
    auc: float | None
    log_loss: float | None


TRIAL_SCHEMA = (
    "setting_no INT, fold INT, c DOUBLE, fit_rows BIGINT, val_rows BIGINT, input_count BIGINT,"
    " objective DOUBLE, auc DOUBLE, log_loss DOUBLE, is_best BOOLEAN"
)


def search_penalty(
    rows: DataFrame,
    output: str,
    model: SparseLogisticModel = SparseLogisticModel(),
    penalties: Sequence[float] = PENALTIES,
    folds: int = FOLDS,
) -> DataFrame:
    """Cross-validate each penalty, refit the best on all rows, and return the trials.

    A row's fold is its id modulo ``folds``. The preprocessor is refitted on each training split.
    The best penalty has the lowest mean log loss over the non-empty folds, with ties broken by
    input order. Publishes ``trials`` and ``model``.
    """
    if folds < 2 or not penalties or min(penalties) <= 0:
        raise ConfigurationError(
            "a search needs at least two folds and one penalty, all above 0"
        )
    spark = rows.sparkSession
    fold_tasks = (
        partial(_evaluate_fold, rows, model, penalties, fold, folds)
        for fold in range(folds)
    )
    trials = sorted(
        trial
        for fold_trials in run_concurrently(spark, *fold_tasks)
        for trial in fold_trials
    )

    def compute_mean_loss(setting_no: int) -> float:
        return fmean(
            t.log_loss for t in trials if t.setting_no == setting_no and t.val_rows
        )

    best_setting_no = min(range(1, len(penalties) + 1), key=compute_mean_loss)
    trials_df = create_small_table(
        spark, [(*t, t.setting_no == best_setting_no) for t in trials], TRIAL_SCHEMA
    )
    with outputs.publish(spark, output) as folder:
        model.with_penalty(penalties[best_setting_no - 1]).fit(
            rows.drop("subset")
        ).save(f"{folder}/model")
        return outputs.save_table(trials_df.coalesce(1), f"{folder}/trials")


def _evaluate_fold(
    rows: DataFrame,
    model: SparseLogisticModel,
    penalties: Sequence[float],
    fold: int,
    folds: int,
) -> list[Trial]:
    """Evaluate every penalty on one fold, encoding and materializing the rows only once."""
    is_validation = f"pmod({model.layout.row_id}, {folds}) = {fold}"
    rows = rows.withColumn(
        "subset", F.expr(f"if({is_validation}, '{VALIDATION}', '{FIT}')")
    )
    fit_count, click_count = label_totals(subset(rows, FIT))
    require_both_labels(fit_count, click_count)
    model = replace(model, preprocessor=model.preprocessor.fit(subset(rows, FIT)))
    if is_large(fit_count):
        fitted_models = model.train_together(subset(rows, FIT), penalties)
        examples_df = model.examples(subset(rows, VALIDATION))
    else:
        examples_df = model.examples(rows)
        fit_tasks = (
            partial(model.with_penalty(c).train, subset(examples_df, FIT))
            for c in penalties
        )
        fitted_models = run_concurrently(rows.sparkSession, *fit_tasks)
    score_dfs = (
        candidate.classifier.transform(subset(examples_df, VALIDATION)).select(
            F.lit(setting_no).alias("setting_no"),
            "label",
            click_probability().alias("score"),
        )
        for setting_no, candidate in enumerate(fitted_models, start=1)
    )
    metric_rows = quality(reduce(DataFrame.union, score_dfs), ["setting_no"]).collect()
    metrics = {
        row.setting_no: (row.row_count, row.auc, row.log_loss) for row in metric_rows
    }
    input_count, trials = model.input_count(), []
    for setting_no, (c, candidate) in enumerate(zip(penalties, fitted_models), start=1):
        val_count, auc, loss = metrics.get(setting_no, (0, None, None))
        objective = candidate.objective(fit_count)
        trials.append(
            Trial(
                setting_no,
                fold,
                c,
                fit_count,
                val_count,
                input_count,
                objective,
                auc,
                loss,
            )
        )
    return trials
