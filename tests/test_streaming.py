from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clickloom.models.saved import load_stored_linear_model
from clickloom.sources import outputs
from clickloom.sources.tables import SCHEMAS, read_table, create_small_table
from clickloom.streaming import intake, runner, sql, summaries
from clickloom.streaming.table import MergedTable
from tests.support import assert_same_rows, run_sql


def run_streaming_job(job, input_path, table):
    runner.await_termination(
        *job.start(runner.read_stream(job.spark, str(input_path), SCHEMAS[table], 1))
    )


def delete_last_commits(output_dir):
    """Delete each checkpoint's last commit to simulate a crash just after the sink write."""
    commit_dirs = list(output_dir.glob("checkpoint/**/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_commit = max(commit_dir.glob("[0-9]*"))
        last_commit.unlink()
        (commit_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "kind, table, statement",
    [
        (intake.LineIntake, "train_lines", sql.STREAM_INGEST_LINES),
        (intake.RequestScoring, "score_requests", sql.STREAM_SCORE_REQUESTS),
        (summaries.RunningVocabulary, "impressions", sql.STREAM_VOCABULARY),
        (summaries.RunningNumericProfile, "impressions", sql.STREAM_NUMERIC_PROFILE),
        (summaries.HourlyQuality, "score_log", sql.STREAM_HOURLY_MODEL_QUALITY),
        (summaries.LatestScores, "score_log", sql.STREAM_LATEST_SCORES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_result_is_unaffected_by_arrival_order_batching_and_crash_recovery(
    spark, awkward_dir, tmp_path, kind, table, statement
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    extra_arg_factories = {
        intake.RequestScoring: lambda: [load_stored_linear_model(spark, awkward_dir)],
        summaries.HourlyQuality: lambda: [
            read_table(spark, awkward_dir, "impressions")
        ],
    }
    job = kind(spark, str(output_dir), *extra_arg_factories.get(kind, list)())
    assert job.result().count() == 0
    source_table = pq.read_table(f"{awkward_dir}/{table}.parquet")
    batch_indices = np.array_split(
        np.random.default_rng(4).permutation(source_table.num_rows), 3
    )

    for batch_id in (0, 1):
        pq.write_table(
            source_table.take(batch_indices[batch_id]),
            input_dir / f"{batch_id}.parquet",
        )
    run_streaming_job(job, input_dir, table)
    delete_last_commits(output_dir)
    pq.write_table(source_table.take(batch_indices[2]), input_dir / "2.parquet")
    run_streaming_job(job, input_dir, table)

    assert_same_rows(job.result(), run_sql(statement, awkward_dir))
    if kind is intake.RequestScoring:
        rejected_df = job.result().filter("status = 'rejected'")
        assert_same_rows(
            job.quarantine().select("request_id"), rejected_df.select("request_id")
        )


def test_partially_written_batch_is_not_visible_to_readers(
    spark, tiny_dir, tmp_path, monkeypatch
):
    job = summaries.RunningVocabulary(spark, str(tmp_path))
    input_path = f"{tiny_dir}/impressions.parquet"

    def raise_storage_error(*_):
        raise OSError("the storage is unreachable")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(outputs.storage, "write_bytes", raise_storage_error)
        run_streaming_job(job, input_path, "impressions")
    assert list(tmp_path.glob("counts/**/*.parquet")) and job.result().count() == 0
    run_streaming_job(job, input_path, "impressions")
    assert_same_rows(job.result(), run_sql(sql.STREAM_VOCABULARY, tiny_dir))


def test_tiered_compaction_bounds_read_and_write_amplification(spark, tmp_path):
    schema = "key INT, total BIGINT"

    def sum_by_key(df):
        return df.groupBy("key").sum("total").toDF("key", "total")

    table = MergedTable(spark, str(tmp_path), schema, sum_by_key, fan_in=4)
    batch_ids = range(976, 1016)
    for batch_id in sorted([*batch_ids, 977, 979, 991]):
        table.upsert(
            create_small_table(spark, [(0, 1), (batch_id, 10)], schema).coalesce(1),
            batch_id,
        )
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 7
    assert dict(table.read().collect()) == {0: 40} | dict.fromkeys(batch_ids, 10)
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.glob("**/*.parquet")
    )
    assert rows_written < 2 * 2 * len(batch_ids)


def test_label_pruning_ranges_cover_batch_ids(spark):
    ids = [*range(500_000, 500_900), -(2**63), 3, 2**63 - 1, None]
    batch_df = create_small_table(spark, [(n,) for n in ids], "id BIGINT")
    for df in (batch_df, batch_df.filter("id BETWEEN 0 AND 1000000")):
        ranges = summaries.compute_id_ranges(df, "id")
        assert all(
            any(lower <= n <= upper for lower, upper in ranges)
            for (n,) in df.dropna().collect()
        )
    assert sum(upper - lower + 1 for lower, upper in ranges) == 901


def test_text_file_ingestion_recovers_from_crash(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    job = intake.LineIntake(spark, str(output_dir))
    # Synthetic input lines, one of which has an invalid label.
    for name, content in (("a.txt", "1\t5\n0\t6\nx\n"), ("b.txt", "1\t5\n")):
        (input_dir / name).write_text(content)
        runner.await_termination(
            *job.start(runner.read_line_stream(spark, str(input_dir)))
        )
        delete_last_commits(output_dir)
    ingested_rows = job.rows().orderBy("line_id").select("file_name", "i1").collect()
    assert ingested_rows == [("a.txt", 5), ("a.txt", 6), ("b.txt", 5)]
    assert job.quarantine().collect() == [(3, "a.txt", "bad_label", "x")]


def test_line_ingestion_deduplicates_redelivered_file(spark, tiny_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name in ("first", "again"):
        pq.write_table(
            pq.read_table(f"{tiny_dir}/train_lines.parquet"),
            input_dir / f"{name}.parquet",
        )
    job = intake.LineIntake(spark, str(tmp_path / "output"))
    run_streaming_job(job, input_dir, "train_lines")
    assert_same_rows(job.result(), run_sql(sql.STREAM_INGEST_LINES, tiny_dir))


def test_late_and_duplicate_requests_are_scored_exactly_once(spark, tiny_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    base_time = datetime(2025, 1, 1, tzinfo=timezone.utc)
    input_dir.mkdir()
    for batch_id, request_ids in enumerate([(1, 2), (2, 3)]):
        requests = [
            {
                "request_id": n,
                "requested_at": base_time - timedelta(days=99 * n),
                "payload": "{}",
            }
            for n in request_ids
        ]
        pq.write_table(
            pa.Table.from_pylist(requests), input_dir / f"{batch_id}.parquet"
        )
    model = load_stored_linear_model(spark, tiny_dir)
    job = intake.RequestScoring(spark, str(tmp_path / "output"), model)
    run_streaming_job(job, input_dir, "score_requests")
    assert sorted(row.request_id for row in job.result().collect()) == [1, 2, 3]
    assert spark.conf.get(runner.STATE_STORE_SETTING, None) is None
