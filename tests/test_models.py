from dataclasses import replace

import numpy as np
import pytest

from clickloom.errors import ArtifactError
from clickloom.features.queries import ordinal_feature_matrix
from clickloom.layout import IMPRESSIONS
from clickloom.models import queries
from clickloom.models.linear import Equation
from clickloom.operators.sampling import Holdout
from clickloom.plans.queries import lr_coefficients
from clickloom.sources.tables import read_table


@pytest.fixture(scope="module")
def split(toy_rows):
    return Holdout().split(toy_rows, "id")


class ReferenceLogisticRegression:
    """Class-balanced L2 logistic regression fitted by Newton's method, with the intercept last."""

    def __init__(self, features, labels):
        self.x = np.column_stack([features, np.ones(len(labels))])
        self.y = np.asarray(labels)
        self.weights = 0.1 * len(self.y) / (2 * np.bincount(self.y)[self.y])
        self.penalised = np.append(np.ones(features.shape[1]), 0)
        self.best = np.zeros(len(self.penalised))
        for _ in range(20):
            p = 1 / (1 + np.exp(-self.x @ self.best))
            gradient = (
                self.x.T @ (self.weights * (p - self.y)) + self.penalised * self.best
            )
            hessian = (self.x.T * (self.weights * p * (1 - p))) @ self.x + np.diag(
                self.penalised
            )
            self.best -= np.linalg.solve(hessian, gradient)

    def objective(self, beta):
        z = self.x @ beta
        return (
            self.weights @ (np.logaddexp(0, z) - self.y * z)
            + self.penalised @ beta**2 / 2
        )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_logistic_regression_converges_to_reference_optimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    matrix = ordinal_feature_matrix(spark, data_dir).toPandas()
    numeric_features = matrix[list(IMPRESSIONS.numeric)].astype(float).fillna(0)
    category_ranks = matrix[list(IMPRESSIONS.categorical)].rank(method="dense") - 1
    reference = ReferenceLogisticRegression(
        numeric_features.join(category_ranks), matrix.label
    )

    result = lr_coefficients(spark, data_dir).toPandas().set_index("term")
    actual_loss = reference.objective(
        result.coefficient[[*IMPRESSIONS.features, "intercept"]].to_numpy()
    )
    assert result.objective.tolist() == pytest.approx([actual_loss] * 40, rel=1e-10)
    assert actual_loss == pytest.approx(reference.objective(reference.best), rel=1e-5)


def test_rejects_terms_that_do_not_match_features(spark, tiny_dir):
    terms_df = read_table(spark, tiny_dir, "linear_terms")
    with pytest.raises(ArtifactError, match="terms"):
        Equation.from_table(terms_df.where("term != 'c7'"), IMPRESSIONS.features)


def test_exported_models_match_stored_models(spark, tiny_dir):
    checks = (
        queries.portable_model_export(spark, tiny_dir)
        .toPandas()
        .set_index("model_name")
    )
    assert checks.file_format.to_dict() == {
        "linear": "pmml",
        "mlp": "onnx",
        "deepfm": "onnx",
    }
    unlabelled_df = read_table(spark, tiny_dir, "unlabelled_impressions")
    assert set(checks.scored_rows) == {unlabelled_df.count()}
    assert checks.max_difference.max() < 1e-5 and checks.max_difference["linear"] < 1e-9
    scores = queries.score_deepfm(spark, tiny_dir).toPandas().probability
    score_stats = checks.loc[
        "deepfm", ["mean_probability", "min_probability", "max_probability"]
    ]
    assert score_stats.tolist() == pytest.approx(
        [scores.mean(), scores.min(), scores.max()], rel=1e-4
    )
