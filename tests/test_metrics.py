import numpy as np
import pytest

from clickloom.evaluation import metrics, queries
from clickloom.sources.tables import create_small_table
from tests.support import pairwise_auc

RNG = np.random.default_rng(3)
LABELS = RNG.integers(0, 2, 3000)
BASE_SCORES = (RNG.random(3000) + 0.4 * LABELS) / 1.4
SCORES = {
    "plain": BASE_SCORES,
    "squared": BASE_SCORES**2,
    "reversed": 1 - BASE_SCORES,
    "tied": BASE_SCORES.round(1),
    "constant": np.full(3000, 0.25),
    "crowded": 0.25 + BASE_SCORES * 1e-9,
    "tiny": BASE_SCORES * 1e-30,
}


@pytest.fixture
def scored(spark):
    records = [
        (name, *row) for name, scores in SCORES.items() for row in zip(LABELS, scores)
    ]
    return create_small_table(
        spark,
        [*records, ("no clicks", 0, 0.3)],
        "model STRING, label INT, score DOUBLE",
    )


def test_exact_auc_matches_pairwise_reference(scored, as_if_large):
    actual = dict(metrics.quality(scored, ["model"]).select("model", "auc").collect())
    assert actual.pop("no clicks") is None
    assert actual == pytest.approx(
        {name: pairwise_auc(LABELS, s) for name, s in SCORES.items()}
    )
    assert actual["constant"] == 0.5
    assert actual["squared"] == actual["plain"]


def test_auc_estimate_is_within_tolerance_even_for_clustered_scores(scored):
    estimates = (
        metrics.estimate_auc(scored, ["model"]).select("model", "estimate").collect()
    )
    expected = {name: pairwise_auc(LABELS, scores) for name, scores in SCORES.items()}
    assert len(estimates) == len(SCORES) + 1
    assert dict(estimates) == pytest.approx(expected | {"no clicks": None}, abs=0.002)


def test_approx_auc_is_close_to_exact_for_served_models(spark, small_dir):
    exact, estimated = (
        sorted(query(spark, small_dir).collect())
        for query in (queries.model_auc, queries.approx_auc)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], abs=0.002
    )
