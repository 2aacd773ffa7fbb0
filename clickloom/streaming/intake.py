"""Streaming jobs that ingest raw training lines and score online requests.

Each job writes its tables and checkpoint to a single output directory. Restarting a job with the
same directory resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.models.base import ClickModel
from clickloom.operators.counts import summarise
from clickloom.sources.lines import TRAIN_FORMAT, LineFormat, assign_line_ids
from clickloom.sources.requests import parse_requests
from clickloom.streaming import runner
from clickloom.streaming.table import MergedTable

# Size of the id range reserved for each micro-batch when assigning ids to lines from text files.
MAX_LINES_PER_BATCH = 1 << 36


@dataclass(frozen=True)
class LineIntake:
    """Appends valid incoming lines to a typed table and malformed lines to a quarantine table.

    Lines that already have a ``line_id`` are deduplicated on it, so redeliveries are dropped.
    """

    spark: SparkSession
    output: str
    line_format: LineFormat = TRAIN_FORMAT

    def start(
        self, lines_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start ingesting a stream returned by ``runner.read_line_stream``."""
        has_line_id = "line_id" in lines_df.columns

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with _cached(
                batch_df if has_line_id else _assign_line_ids(batch_df, batch_id)
            ) as cached_df:
                self._rows.upsert(
                    self.line_format.accepted(cached_df, "file_name"), batch_id
                )
                self._rejected.upsert(self.line_format.rejected(cached_df), batch_id)

        deduped_df = lines_df.dropDuplicates(["line_id"]) if has_line_id else lines_df
        with runner.state_on_disk(self.spark):
            return [
                runner.start_foreach_batch(
                    deduped_df, process_batch, self.output, interval
                )
            ]

    def rows(self) -> DataFrame:
        return self._rows.read()

    def quarantine(self) -> DataFrame:
        return self._rejected.read()

    def result(self) -> DataFrame:
        """Summarise the loaded and quarantined lines per source file."""
        null_count_expr = " + ".join(
            f"int({name} IS NULL)" for name in self.line_format.layout.features
        )
        label_expr = "label" if self.line_format.labelled else "0 AS label"
        loaded_df = self.rows().selectExpr(
            "file_name", "true AS loaded", label_expr, f"{null_count_expr} AS nulls"
        )
        return summarise(
            loaded_df.union(
                self.quarantine().selectExpr("file_name", "false", "0", "0")
            ),
            ["file_name"],
            "count_if(loaded) AS loaded_lines",
            "sum(label) AS click_lines",
            "sum(nulls) AS null_cells",
            "count_if(NOT loaded) AS rejected_lines",
        )

    @property
    def _rows(self) -> MergedTable:
        schema = self.line_format.layout.schema(self.line_format.labelled)
        return MergedTable(
            self.spark, f"{self.output}/rows", f"{schema}, file_name STRING"
        )

    @property
    def _rejected(self) -> MergedTable:
        schema = "line_id BIGINT, file_name STRING, reason STRING, raw_line STRING"
        return MergedTable(self.spark, f"{self.output}/quarantine", schema)


@dataclass(frozen=True)
class RequestScoring:
    """Scores each online request once and quarantines malformed payloads.

    Deduplication state is kept on disk and never expires, so a redelivered request id is dropped
    however late it arrives.
    """

    spark: SparkSession
    output: str
    model: ClickModel

    def start(
        self, requests_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        self.model.require_fitted()
        layout = replace(self.model.layout, row_id="request_id")
        model = self.model.with_layout(layout)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with _cached(parse_requests(batch_df, layout)) as parsed_df:
                results_df = model.score(parsed_df.drop("payload")).selectExpr(
                    "request_id",
                    "requested_at",
                    "if(readable, 'scored', 'rejected') AS status",
                    "if(readable, probability, NULL) AS probability",
                )
                self._results.upsert(results_df, batch_id)
                self._rejected.upsert(
                    parsed_df.filter("NOT readable").select(batch_df.columns), batch_id
                )

        deduped_df = requests_df.dropDuplicates(["request_id"])
        with runner.state_on_disk(self.spark):
            return [
                runner.start_foreach_batch(
                    deduped_df, process_batch, self.output, interval
                )
            ]

    def result(self) -> DataFrame:
        return self._results.read()

    def quarantine(self) -> DataFrame:
        return self._rejected.read()

    @property
    def _results(self) -> MergedTable:
        schema = "request_id BIGINT, requested_at TIMESTAMP, status STRING, probability DOUBLE"
        return MergedTable(self.spark, f"{self.output}/results", schema)

    @property
    def _rejected(self) -> MergedTable:
        schema = "request_id BIGINT, requested_at TIMESTAMP, payload STRING"
        return MergedTable(self.spark, f"{self.output}/quarantine", schema)


def _assign_line_ids(batch_df: DataFrame, batch_id: int) -> DataFrame:
    line_id_expr = f"{batch_id}L * {MAX_LINES_PER_BATCH}L + line_id AS line_id"
    return assign_line_ids(batch_df).selectExpr(line_id_expr, "file_name", "raw_line")


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
