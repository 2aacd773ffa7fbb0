"""Small test cases with expected results calculated by hand, independently of the SQL queries."""

import math

import numpy as np
import pytest

from clickloom.evaluation import metrics, subgroups
from clickloom.layout import IMPRESSIONS
from clickloom.profiling.association import cramers_v
from clickloom.profiling.queries import profile_alerts
from clickloom.sources.tables import create_small_table, table_path

SCORES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.2, 1)]


@pytest.fixture
def scored(spark):
    return create_small_table(spark, SCORES, "score DOUBLE, label INT").selectExpr(
        "'m' AS model", "*"
    )


def test_average_precision_groups_tied_scores(scored):
    [row] = metrics.average_precision(scored, ["model"]).collect()
    assert row[1:] == pytest.approx((5, 3, (1 / 1 + 2 / 3 + 3 / 5) / 3))


def test_calibration_assigns_deciles_by_count_of_lower_scores(scored):
    deciles_df = metrics.calibration(scored, ["model"])
    assert sorted(
        deciles_df.select("decile", "row_count", "mean_score", "click_rate").collect()
    ) == [
        (0, 1, 0.2, 1),
        (2, 1, 0.4, 0),
        (4, 2, 0.8, 0.5),
        (8, 1, 0.9, 1),
    ]


def test_ranks_worst_performing_subgroups(spark):
    groups = [("x", "p"), ("x", None), ("x", None), ("y", "p"), ("y", "p")]
    records = [("m", *score, *group) for score, group in zip(SCORES, groups)]
    df = create_small_table(
        spark, records, "model STRING, score DOUBLE, label INT, a STRING, b STRING"
    )
    assert sorted(
        subgroups.find_weakest_subgroups(
            df, ["model"], ["a", "b"], 2, listed=3
        ).collect()
    ) == [
        ("m", 1, "a", "y", 2, 1, 0.0),
        ("m", 2, "b", "UNK", 2, 1, 0.5),
        ("m", 3, "b", "p", 3, 2, 0.5),
    ]


def test_cramers_v_for_two_by_two_contingency_table(spark):
    records = (
        [("a", "p")] * 4 + [("a", "q"), ("b", "p"), ("c", None)] + [("b", "q")] * 4
    )
    [row] = cramers_v(
        create_small_table(spark, records, "x STRING, y STRING"), ["x", "y"]
    ).collect()
    # Chi-squared is 4 * 1.5^2 / 2.5 = 3.6 over the ten rows without nulls.
    assert row[2:] == pytest.approx((10, 2, 2, math.sqrt((0.36 - 1 / 9) / (1 - 1 / 9))))


def test_profile_alerts_report_data_quality_issues(spark, tmp_path):
    column_exprs = {
        "i1": "double(id)",
        "i2": "double(2 * id)",
        "i3": "double(id = 500)",
        "c1": "if(id < 900, 'a', 'b')",
        "c2": "string(id % 51)",
        "c3": "if(id < 11, NULL, 'same')",
        "c4": "if(id < 10, NULL, string(id % 50))",
    }
    df = spark.range(1000).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    empty_df = create_small_table(spark, [], IMPRESSIONS.schema())
    empty_df.unionByName(df, True).write.parquet(
        table_path(str(tmp_path), "impressions")
    )
    alerts = profile_alerts(spark, str(tmp_path)).collect()
    measures = {row[:2]: row.measure for row in alerts if row.feature in column_exprs}
    assert measures == pytest.approx(
        {
            ("i1", "unique"): 1000,
            ("i2", "unique"): 1000,
            ("i1", "high_correlation"): 1,
            ("i2", "high_correlation"): 1,
            ("i3", "zeros"): 0.999,
            ("i3", "skewed"): math.sqrt(1000),
            ("c1", "imbalance"): 1 + 0.9 * math.log2(0.9) + 0.1 * math.log2(0.1),
            ("c2", "high_cardinality"): 51,
            ("c3", "constant"): 1,
            ("c3", "missing"): 0.011,
        }
    )
