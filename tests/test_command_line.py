import json
from pathlib import Path

import pytest

from clickloom import cli
from clickloom.sources import outputs
from clickloom.streaming.summaries import RunningVocabulary
from tests.support import TOY_LAYOUT, assert_same_rows, generate_toy_records

TOY_OPTIONS = [
    "--numeric",
    *TOY_LAYOUT.numeric,
    "--categorical",
    *TOY_LAYOUT.categorical,
]


@pytest.fixture
def toy_files(tmp_path):
    for name, first_field in (("train.txt", 1), ("test.txt", 2)):
        lines = (
            "\t".join(map(str, record[first_field:])) + "\n"
            for record in generate_toy_records(1000)
        )
        (tmp_path / name).write_text("".join(lines))
    return str(tmp_path / "train.txt"), str(tmp_path / "test.txt")


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command with ``TOY_LAYOUT`` and returns its stdout."""

    def run_command(*args) -> str:
        assert cli.main([*map(str, args), *TOY_OPTIONS]) == 0
        return capsys.readouterr().out.strip().removeprefix("file:")

    return run_command


def test_score_command_reproduces_train_command_scores(spark, run, toy_files, tmp_path):
    output_dir = Path(
        run("train", "mlp", *toy_files, tmp_path / "mlp", "--set", "epochs=2")
    )
    report = json.loads((output_dir / "metrics.json").read_text())
    assert len(report["epochs"]) == 2 and report["test"]["valid_count"] == 1000
    assert report["validation"]["auc"] == pytest.approx(
        report["epochs"][-1]["val_auc"], abs=1e-3
    )
    assert len(list(tmp_path.glob("mlp/progress/*/epoch-*/state.npz"))) == 2

    scored_dir = run("score", tmp_path / "mlp", toy_files[1], tmp_path / "scored")
    rescored_df = spark.read.parquet(f"{scored_dir}/scores").drop("predicted_label")
    assert_same_rows(rescored_df, spark.read.parquet(str(output_dir / "test_scores")))


def test_cli_reports_missing_input(spark, tmp_path, capsys):
    assert (
        cli.main(["train", "logistic", "absent.txt", "absent.txt", str(tmp_path)]) == 1
    )
    assert "does not exist: absent.txt" in capsys.readouterr().err


def test_rerun_replaces_feature_report(spark, run, toy_files, tmp_path):
    run("feature-report", toy_files[1], tmp_path / "report")
    output_dir = Path(run("feature-report", toy_files[0], tmp_path / "report"))
    [summary] = outputs.read_output(
        spark, str(tmp_path / "report"), "summary"
    ).collect()
    assert (summary.records, summary.top_iv_feature) == (1000, "views")
    assert spark.read.parquet(str(output_dir / "preview")).count() == 10
    assert "<td>views</td>" in (output_dir / "report.html").read_text()


def test_ingested_table_supports_training_export_and_streaming(
    spark, run, toy_files, tmp_path
):
    table_dir = run("ingest", toy_files[0], tmp_path / "loaded") + "/rows"
    row_id_option = "--row-id=line_id"
    run(
        "train-resumable",
        "mlp",
        table_dir,
        tmp_path / "mlp",
        "--set",
        "epochs=1",
        row_id_option,
    )
    run("export", tmp_path / "mlp", toy_files[1], tmp_path / "export")
    [check] = outputs.read_output(spark, str(tmp_path / "export"), "checks").collect()
    assert (check.file_format, check.scored_rows) == (
        "onnx",
        1000,
    ) and check.max_difference < 1e-4

    run("stream", "vocabulary", table_dir, tmp_path / "vocabulary", row_id_option)
    vocabulary_df = RunningVocabulary(
        spark, str(tmp_path / "vocabulary"), TOY_LAYOUT
    ).result()
    # The second most frequent site is "", which the raw format cannot distinguish from null.
    assert dict(vocabulary_df.select("category", "code").collect()) == {
        "news": 0,
        "UNK": -1,
        "shop": 2,
    }


def test_query_command_publishes_output(spark, tiny_dir, tmp_path):
    assert (
        cli.main(["query", "label_distribution", tiny_dir, "--output", str(tmp_path)])
        == 0
    )
    assert outputs.read_output(spark, str(tmp_path), "label_distribution").count() == 2
