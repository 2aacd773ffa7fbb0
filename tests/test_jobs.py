import math

import pytest
from clickloom.plans import reports
from clickloom.profiling import numeric, overview
from clickloom.sources import outputs
from clickloom.sources.sql import INGEST_TEST_LINES, INGEST_TRAIN_LINES
from tests.support import (
    TOY_LAYOUT,
    assert_same_rows,
    pairwise_auc,
    generate_toy_records,
)


def held_out_auc(scores):
    validation_scores = scores[scores.subset == "validation"]
    return pairwise_auc(validation_scores.label, validation_scores.probability)


def test_shared_scan_tables_match_standalone_results(spark, tmp_path):
    source = tmp_path / "train.txt"
    fields = (
        ("" if value is None else str(value) for value in row[1:])
        for row in generate_toy_records(500)
    )
    source.write_text("\n".join(map("\t".join, fields)))
    tables = reports.feature_report(
        spark, str(source), str(tmp_path / "out"), TOY_LAYOUT
    )
    df = outputs.read_output(spark, str(tmp_path / "out"), "input/rows")
    missing_df = tables["missing_numbers"].union(tables["missing_categories"])
    assert_same_rows(missing_df, overview.missing_values(df, TOY_LAYOUT))
    assert_same_rows(tables["label_distribution"], overview.label_distribution(df))
    assert_same_rows(
        tables["numeric_statistics"], numeric.statistics(df, TOY_LAYOUT.numeric)
    )
    assert_same_rows(tables["box_plots"], numeric.box_plots(df, TOY_LAYOUT.numeric))


# Synthetic inputs: empty file, no valid lines, label only, and HTML markup as a category.
@pytest.mark.parametrize(
    "content, rows",
    [("", 0), ("label\n", 0), ("1\n", 1), ("0\t1e308\t\t\t<b>\n1\t-1e308\n", 2)],
)
def test_reports_handle_empty_and_minimal_input(spark, tmp_path, content, rows):
    source = tmp_path / "train.txt"
    source.write_text(content)
    summary = reports.feature_report(
        spark, str(source), str(tmp_path / "a"), TOY_LAYOUT
    )["summary"].head()
    assert summary.records == rows and (summary.positive_share is None) == (rows == 0)
    columns_df = reports.profile_report(
        spark, str(source), str(tmp_path / "b"), TOY_LAYOUT
    )["columns"]
    assert [row.row_count for row in columns_df.collect()] == [rows] * 6
    pages = [page.read_text() for page in tmp_path.glob("*/*/report.html")]
    assert len(pages) == 2 and not any("<b>" in page for page in pages)
