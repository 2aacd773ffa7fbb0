import numpy as np
import pytest

from clickloom.operators import ranking
from clickloom.sources.tables import create_small_table
from tests.support import physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with half its rows in one group and the rest in groups of two or three."""
    weights = np.random.default_rng(0).integers(0, 9, 4000).tolist()
    records = [
        ("hot" if n % 2 else f"g{n // 5}", n * 7919 % 4001, weights[n])
        for n in range(4000)
    ]
    return create_small_table(spark, records, "name STRING, key INT, weight BIGINT")


def test_running_totals_match_cumulative_sum(skewed):
    totals_pdf = ranking.running_totals(
        skewed, ["name"], ["key DESC"], ["weight"]
    ).toPandas()
    totals_pdf = totals_pdf.sort_values("key", ascending=False)
    grouped_weights = totals_pdf.groupby("name").weight
    assert len(totals_pdf) == 4000
    assert (
        totals_pdf.weight_before.tolist()
        == (grouped_weights.cumsum() - totals_pdf.weight).tolist()
    )
    assert totals_pdf.weight_total.tolist() == grouped_weights.transform("sum").tolist()


@pytest.mark.parametrize("groups", [[], ["name"]])
def test_totals_within_slices_use_single_shuffle(skewed, configure, groups):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    totals = ranking.totals_within_slices(skewed, groups, ["key"], "weight")
    assert physical_plan(totals).count("Exchange") == 1
    totals = totals.toPandas().sort_values("key")
    expected = (
        totals.groupby([*groups, ranking.SLICE_COLUMN]).weight.cumsum() - totals.weight
    )
    assert len(totals) == 4000
    assert totals.weight_before.tolist() == expected.tolist()


def test_rows_are_numbered_without_gaps(skewed):
    numbered_pdf = ranking.with_row_number(
        skewed, "name", ["weight DESC", "key"], "place"
    ).toPandas()
    numbered_pdf = numbered_pdf.sort_values(["weight", "key"], ascending=[False, True])
    assert len(numbered_pdf) == 4000
    assert (
        numbered_pdf.place.tolist() == numbered_pdf.groupby("name").cumcount().tolist()
    )


def test_hot_key_is_split_across_range_slices(skewed):
    sliced_pdf = ranking.assign_range_slices(skewed, ["name", "key"]).toPandas()
    assert sliced_pdf[ranking.SLICE_COLUMN].value_counts().max() < 4000 / 5


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    top_df = ranking.top_n_per_group(skewed, ["name"], ["key"], 2)
    assert "row_number(), 2, Partial" in physical_plan(top_df)
    keys = sorted(row.key for row in skewed.where("name = 'hot'").collect())
    assert dict(top_df.where("name = 'hot'").select("rank_no", "key").collect()) == {
        1: keys[0],
        2: keys[1],
    }
