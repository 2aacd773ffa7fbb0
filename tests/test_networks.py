import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from clickloom.models import layers
from clickloom.models.layers import DEEPFM, MLP, Architecture
from clickloom.operators.sampling import subset
from clickloom.plans.training import train_resumable
from clickloom.sources import storage
from clickloom.sources.tables import read_table, create_small_table

SMALL_MLP = Architecture("mlp", (5, 3))
SMALL_DEEPFM = Architecture("deepfm", (5, 3), embedding=2)

RNG = np.random.default_rng(5)
X = (RNG.normal(size=(1200, 3)) * [1, 500, 0] + [0, 9000, 4]).astype(np.float32)
LABELS = (RNG.logistic(size=1200) < 2 * X[:, 0] + (X[:, 1] - 9000) / 250).astype(
    np.int32
)


@pytest.fixture
def vectors(spark):
    records = [
        (n, LABELS[n], "fit" if n < 1000 else "validation", X[n]) for n in range(1200)
    ]
    return create_small_table(
        spark, records, "row_id BIGINT, label INT, subset STRING, features ARRAY<FLOAT>"
    )


@pytest.mark.parametrize(
    "architecture", [SMALL_MLP, SMALL_DEEPFM, replace(SMALL_DEEPFM, first_order=True)]
)
def test_gradients_match_finite_differences(architecture):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(16, 4))
    labels = rng.integers(0, 2, 16)
    tensors = {
        name: rng.normal(size=shape) for name, shape in architecture.shapes(4).items()
    }

    def evaluate():
        dropout_rng = np.random.default_rng(1)
        return layers.loss_and_gradients(
            architecture, tensors, x, labels, 0.2, dropout_rng
        )

    gradients = evaluate()[1]
    for name, tensor in tensors.items():
        numerical_gradient = np.zeros_like(tensor)
        for index in np.ndindex(tensor.shape):
            original = tensor[index]
            for sign in (1, -1):
                tensor[index] = original + sign * 1e-6
                numerical_gradient[index] += sign * evaluate()[0] / 2e-6
            tensor[index] = original
        np.testing.assert_allclose(
            numerical_gradient, gradients.get(name, 0), atol=1e-6, err_msg=name
        )


@pytest.mark.parametrize("architecture", [MLP, DEEPFM])
def test_batch_scores_match_single_row_scores(architecture):
    tensors = layers.init_tensors(architecture, 39, RNG)
    x = RNG.normal(size=(700, 39))
    single_row_scores = [
        layers.probabilities(architecture, tensors, row[None])[0] for row in x[-20:]
    ]
    assert (
        layers.probabilities(architecture, tensors, x)[-20:].tolist()
        == single_row_scores
    )
