from dataclasses import replace

import numpy as np
import pytest

from clickloom.evaluation import variants
from clickloom.evaluation.metrics import quality
from clickloom.models import layers
from clickloom.models.layers import DEEPFM, MLP
from clickloom.operators import column_pairs
from clickloom.sources.tables import create_small_table
from tests.support import assert_same_rows, physical_plan


def test_variant_metrics_are_exact_without_exploding_scores(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    monkeypatch.setattr(column_pairs, "CHUNK_BYTES", 900)
    monkeypatch.setattr(variants, "SLICE_ROWS", 100)
    rng = np.random.default_rng(0)
    records = [
        (rng.choice([0, 1, int(x > 0.5), None]), [x, round(x, 1), 0.5, float(x > 0.3)])
        for x in rng.random(600)
    ]
    df = create_small_table(spark, records, "label INT, scores ARRAY<DOUBLE>")
    metrics_df = variants.compute_variant_metrics(df, "scores")
    assert "posexplode" not in physical_plan(metrics_df)
    exploded_df = df.selectExpr("label", "posexplode(scores) AS (position, score)")
    assert_same_rows(metrics_df, quality(exploded_df, ["position"]))
    assert variants.compute_variant_metrics(df.limit(0), "scores").isEmpty()


@pytest.mark.parametrize(
    "architecture", [MLP, DEEPFM, replace(DEEPFM, first_order=True)]
)
def test_folded_network_matches_unfolded_predictions(architecture):
    rng = np.random.default_rng(1)
    tensors = layers.init_tensors(architecture, 39, rng)
    x = rng.normal(size=(700, 39))
    for name in (name for name in tensors if name.startswith("norm")):
        tensors[name] += rng.uniform(0, 0.5, tensors[name].shape)
    folded = layers.FoldedNetwork(architecture, tensors)
    scores = folded.probabilities(x)
    np.testing.assert_allclose(
        scores, layers.probabilities(architecture, tensors, x), rtol=1e-12
    )
    assert scores[-20:].tolist() == [
        folded.probabilities(row[None])[0] for row in x[-20:]
    ]
