"""Production model monitoring jobs: calibration, drift and feature outages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from clickloom.evaluation.variants import compute_variant_metrics
from clickloom.features.vocabulary import MIN_COUNT
from clickloom.functions.literals import name_at_index, text
from clickloom.models.base import ClickModel
from clickloom.models.calibration import Calibration
from clickloom.operators.concurrency import run_concurrently
from clickloom.operators.counts import summarise
from clickloom.operators.ranking import over
from clickloom.profiling import drift
from clickloom.sources import outputs
from clickloom.sources.storage import materialize

# Placeholder feature name for the baseline scores, where every feature is present.
NO_OUTAGE = "none"


def calibrate(
    model: ClickModel, labelled_df: DataFrame, new_df: DataFrame, output: str
) -> DataFrame:
    """Fit a ``Calibration`` on the labelled rows, save it, load it again and score both tables.

    The run holds ``calibration``, ``train_scores`` and ``test_scores``. The result has the rows of
    both, told apart by ``origin``.
    """
    spark = labelled_df.sparkSession
    row_id = model.layout.row_id
    labelled_scores_df = materialize(
        model.score(labelled_df).select(row_id, "label", "probability")
    )
    new_scores_df = model.score(new_df).select(row_id, "probability")
    with outputs.publish(spark, output) as folder:
        Calibration.fit(labelled_scores_df).save(folder)
        calibration = Calibration.load(spark, folder)

        def save_calibrated(origin: str, scores_df: DataFrame) -> DataFrame:
            saved_df = outputs.save_table(
                calibration.apply(scores_df), f"{folder}/{origin}_scores"
            )
            return saved_df.selectExpr(f"{text(origin)} AS origin", "*")

        train_df, test_df = run_concurrently(
            spark,
            partial(save_calibrated, "train", labelled_scores_df),
            partial(save_calibrated, "test", new_scores_df),
        )
    return train_df.unionByName(test_df, allowMissingColumns=True)


def drift_report(
    model: ClickModel,
    old_df: DataFrame,
    new_df: DataFrame,
    output: str,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Rank the features and the model's ``probability`` by drift from ``old_df`` to ``new_df``.

    Publishes the population stability index (PSI) ``ranking`` and the underlying ``bins``, with
    their old and new counts.
    """
    spark, layout = old_df.sparkSession, model.layout

    def compute_score_bins() -> DataFrame:
        old_scores_df, new_scores_df = (
            model.score(df).select("probability") for df in (old_df, new_df)
        )
        return drift.numeric_bins(
            materialize(old_scores_df), new_scores_df, ["probability"]
        )

    score_bins_df, numeric_bins_df, old_count, new_count = run_concurrently(
        spark,
        compute_score_bins,
        partial(drift.numeric_bins, old_df, new_df, layout.numeric),
        old_df.count,
        new_df.count,
    )
    category_bins_df = drift.category_bins(
        old_df, new_df, layout.categorical, min_count
    )
    bins_df = numeric_bins_df.union(score_bins_df).unionByName(
        category_bins_df, allowMissingColumns=True
    )
    with outputs.publish(spark, output) as folder:
        bins_df = outputs.save_table(bins_df, f"{folder}/bins")
        features = [*layout.features, "probability"]
        ranking_df = drift.rank_by_psi(bins_df, features, old_count, new_count)
        return outputs.save_table(ranking_df, f"{folder}/ranking")


def outage_report(model: ClickModel, df: DataFrame, output: str) -> DataFrame:
    """Publish ``outages``: model metrics on all rows with each feature set to null in turn.

    ``mean_shift`` is the mean absolute change in score, and rank 1 is the feature whose outage
    increases log loss the most. The feature 'none' is the baseline and has no rank.
    Empty input produces an empty report.
    """
    outage_scores_df = materialize(model.outage_scores(df))
    exploded_df = outage_scores_df.selectExpr(
        "label",
        "probabilities[0] AS unchanged",
        "posexplode(probabilities) AS (position, score)",
    )
    shifts_df = summarise(
        exploded_df, ["position"], "avg(abs(score - unchanged)) AS mean_shift"
    )
    rank_window = over(["position = 0"], ["log_loss DESC", "position"])
    metrics_df = compute_variant_metrics(outage_scores_df, "probabilities").join(
        shifts_df, "position"
    )
    report_df = metrics_df.selectExpr(
        f"{name_at_index([NO_OUTAGE, *model.layout.features], 'position')} AS feature",
        "row_count",
        "mean_score",
        "log_loss",
        "auc",
        "mean_shift",
        f"if(position = 0, NULL, row_number() {rank_window}) AS rank_no",
    )
    return outputs.publish_table(report_df, "outages", output)
