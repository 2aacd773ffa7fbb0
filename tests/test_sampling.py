import math

import numpy as np
import pytest

from clickloom.features import queries
from clickloom.features.examples import with_balanced_weights
from clickloom.layout import IMPRESSIONS
from clickloom.operators import sampling
from clickloom.operators.sampling import Holdout, first_rows, sample_rows
from clickloom.sources.queries import sample_fraction
from clickloom.sources.tables import read_table
from tests.support import physical_plan


def create_labelled_rows(spark, count):
    return spark.range(count).selectExpr(
        "id * 3 - 50 AS id", "int(id % 7 < 2) AS label"
    )


def held_out(holdout, df):
    return {
        row.id
        for row in holdout.split(df, "id").where("subset = 'validation'").collect()
    }


@pytest.mark.parametrize("count", [0, 1, 4, 15, 1001, 300_007])
@pytest.mark.parametrize("stratified", [False, True])
def test_holdout_has_exact_size(spark, count, stratified):
    split_pdf = (
        Holdout(stratified=stratified)
        .split(create_labelled_rows(spark, count), "id")
        .toArrow()
        .to_pandas()
    )
    is_validation = split_pdf.sort_values("id").subset == "validation"
    assert len(split_pdf) == count
    assert is_validation.sum() == math.ceil(count / 5)
    for quarter in np.array_split(is_validation.to_numpy(), 4):
        assert abs(quarter.sum() - len(quarter) / 5) <= 2 * math.sqrt(len(quarter)) + 1
    if stratified:
        for _, stratum in is_validation.groupby(split_pdf.label):
            assert abs(stratum.sum() - is_validation.sum() * len(stratum) / count) < 1


def test_holdout_depends_on_seed_but_not_partitioning(spark):
    df = create_labelled_rows(spark, 2000)
    assert held_out(Holdout(), df) == held_out(Holdout(), df.repartition(5))
    assert held_out(Holdout(), df) != held_out(Holdout(seed=43), df)
    assert "Exchange" not in physical_plan(Holdout().split(df, "id"))


def test_sample_is_uniform_and_independent_of_holdout(spark, small_dir):
    impressions_df = read_table(spark, small_dir, "impressions").select(
        "impression_id", "label"
    )
    sampled_ids = [
        row.impression_id for row in sample_fraction(spark, small_dir).collect()
    ]
    repartitioned_sample_df = sample_rows(
        impressions_df.repartition(3), "impression_id", 0.1
    )
    assert sorted(sampled_ids) == sorted(
        row.impression_id for row in repartitioned_sample_df.collect()
    )
    split_pdf = (
        queries.split_random(spark, small_dir).toPandas().sort_values("impression_id")
    )
    is_sampled = split_pdf.impression_id.isin(sampled_ids).to_numpy()
    subsets = [
        is_sampled[split_pdf.label == 1],
        is_sampled[split_pdf.subset == "validation"],
        *np.array_split(is_sampled, 4),
    ]
    for subset in [is_sampled, *subsets]:
        assert abs(subset.sum() - len(subset) / 10) <= 1.5 * math.sqrt(len(subset)) + 1


@pytest.mark.parametrize("cap", [0, 5, 700, 5000])
def test_first_rows_are_numbered_in_id_order(spark, as_if_large, monkeypatch, cap):
    monkeypatch.setattr(sampling, "SMALL_CAP", 100)
    limited_df = first_rows(create_labelled_rows(spark, 1000).repartition(4), "id", cap)
    expected = {index + 1: index * 3 - 50 for index in range(min(cap, 1000))}
    assert dict(limited_df.select("row_no", "id").collect()) == expected


def test_balanced_weights_sum_equally_per_class(spark, tiny_dir):
    weights_pdf = queries.balanced_class_weights(spark, tiny_dir).toPandas()
    assert weights_pdf.groupby("label").weight.sum().tolist() == pytest.approx(
        [len(weights_pdf) / 2] * 2
    )
    single_class_df = with_balanced_weights(create_labelled_rows(spark, 2))
    assert [row.weight for row in single_class_df.collect()] == [1, 1]


def test_training_batches_are_full_and_reshuffled(spark, small_dir, as_if_large):
    epoch1_pdf, epoch2_pdf = (
        queries.training_batches(spark, small_dir, epoch)
        .toPandas()
        .set_index("impression_id")
        for epoch in (1, 2)
    )
    epoch1_pdf, epoch2_pdf = epoch1_pdf.sort_index(), epoch2_pdf.sort_index()
    train_pdf, validation_pdf = (
        epoch1_pdf[epoch1_pdf.subset == name] for name in ("fit", "validation")
    )
    assert validation_pdf.batch_no.tolist() == [
        index // 512 for index in range(len(validation_pdf))
    ]
    assert sorted(train_pdf.batch_no) == [
        index // 256 for index in range(len(train_pdf))
    ]
    assert epoch1_pdf.subset.equals(epoch2_pdf.subset)
    for covariate in (
        np.arange(len(train_pdf)),
        train_pdf.label,
        epoch2_pdf.batch_no[train_pdf.index],
    ):
        assert abs(np.corrcoef(train_pdf.batch_no, covariate)[0, 1]) < 0.05
    matrix_pdf = queries.frequency_feature_matrix(spark, small_dir).toPandas()
    expected_pdf = matrix_pdf.sort_values("impression_id")[list(IMPRESSIONS.features)]
    np.testing.assert_allclose(np.stack(epoch1_pdf.features), expected_pdf, atol=2e-6)
