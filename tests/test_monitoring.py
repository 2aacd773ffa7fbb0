import math

import numpy as np
import pytest
from clickloom.errors import InvalidInputError, MissingInputError
from clickloom.models.calibration import Calibration
from clickloom.profiling import drift
from clickloom.sources.tables import create_small_table

SCORED_SCHEMA = "probability DOUBLE, label INT"


def brute_force_isotonic(scores, labels):
    """Return the distinct scores and their isotonic regression fit, using the max-min formula."""
    distinct_scores, inverse = np.unique(scores, return_inverse=True)
    cum_counts, cum_clicks = (
        np.cumsum([0, *np.bincount(inverse, weights)]) for weights in (None, labels)
    )

    def compute_fitted_value(index):
        clicks, counts = (
            total[index + 1 :] - total[: index + 1, None]
            for total in (cum_clicks, cum_counts)
        )
        return (clicks / counts).min(axis=1).max()

    return distinct_scores, [
        compute_fitted_value(index) for index in range(len(distinct_scores))
    ]


def test_saved_calibration_matches_isotonic_regression(spark, as_if_large, tmp_path):
    rng = np.random.default_rng(5)
    scores = np.concatenate(
        [rng.random(400), np.full(300, 0.5), np.full(50, np.nextafter(0.5, 1))]
    )
    labels = (rng.random(750) < scores**2).astype(int)
    labels[-50:] = 1
    Calibration.fit(
        create_small_table(spark, list(zip(scores, labels)), SCORED_SCHEMA)
    ).save(str(tmp_path))
    input_df = create_small_table(
        spark, [(score,) for score in [*scores, *np.linspace(0, 1, 999)]], SCORED_SCHEMA
    )
    actual = Calibration.load(spark, str(tmp_path)).apply(input_df).toPandas()
    expected = np.interp(actual.raw_probability, *brute_force_isotonic(scores, labels))
    assert actual.probability.tolist() == pytest.approx(expected.tolist(), abs=1e-12)
    assert actual.sort_values("raw_probability").probability.is_monotonic_increasing
    assert actual.probability[:750].mean() == pytest.approx(labels.mean())


def test_calibration_with_constant_score_empty_input_or_missing_file(spark, tmp_path):
    calibration = Calibration.fit(
        create_small_table(spark, [(0.3, 0), (0.3, 1)], SCORED_SCHEMA)
    )
    endpoints_df = calibration.apply(
        create_small_table(spark, [(0.0,), (1.0,)], SCORED_SCHEMA)
    )
    assert [row.probability for row in endpoints_df.collect()] == [0.5, 0.5]
    with pytest.raises(InvalidInputError, match="labelled rows"):
        Calibration.fit(create_small_table(spark, [], SCORED_SCHEMA))
    with pytest.raises(MissingInputError):
        Calibration.load(spark, str(tmp_path))


def test_drift_matches_hand_computed_values(spark):
    schema = "x DOUBLE, site STRING"
    baseline_df = create_small_table(
        spark, [(1.0, "a"), (2.0, "a"), (3.0, "A"), (math.inf, "UNK")], schema
    )
    current_df = create_small_table(
        spark, [(2.0, "a"), (9.0, "b"), (9.0, "b"), (math.nan, None)], schema
    )
    numeric_bins_df = drift.numeric_bins(baseline_df, current_df, ["x"], bins=2)
    category_bins_df = drift.category_bins(
        baseline_df, current_df, ["site"], min_count=2
    )
    assert {row[1:] for row in numeric_bins_df.collect()} == {
        ("range", None, 2, 2, 1),
        ("range", 2, None, 1, 2),
        ("missing", None, None, 1, 1),
    }
    bins_df = numeric_bins_df.unionByName(category_bins_df, allowMissingColumns=True)
    ranking_df = drift.rank_by_psi(bins_df, ["x", "site", "empty"], 4, 4).orderBy(
        "rank_no"
    )
    psi = pytest.approx(math.log(2) / 2)
    assert list(map(tuple, ranking_df.collect())) == [
        ("site", 3, psi, 0.25, 0.25, 1),
        ("x", 3, psi, 0.25, 0.25, 2),
        ("empty", 0, 0, 0, 0, 3),
    ]
    empty_baseline_bins = {
        row[1:]
        for row in drift.numeric_bins(baseline_df.limit(0), current_df, ["x"]).collect()
    }
    assert empty_baseline_bins == {
        ("range", None, None, 0, 3),
        ("missing", None, None, 0, 1),
    }
