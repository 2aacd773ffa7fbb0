"""Ingest raw tab-separated lines into a typed table and a quarantine table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.concurrency import run_concurrently
from clickloom.profiling.overview import with_descriptions
from clickloom.sources import outputs
from clickloom.sources.lines import (
    TRAIN_FORMAT,
    LineFormat,
    read_with_reject_candidates,
)

log = logging.getLogger(__name__)

BadNumberPolicy = Literal["null", "quarantine", "fail"]


@dataclass(frozen=True)
class LoadResult:
    """The tables written by a load, with their row counts."""

    rows: DataFrame
    row_count: int
    quarantine: DataFrame
    quarantined_count: int


def ingest(
    spark: SparkSession,
    source: str,
    output: str,
    line_format: LineFormat = TRAIN_FORMAT,
    bad_numbers: BadNumberPolicy = "null",
    max_lines: int | None = None,
) -> LoadResult:
    """Publish ``rows``, ``quarantine`` and ``counts.json`` in ``output``; see ``load_lines``."""
    with outputs.publish(spark, output) as folder:
        return load_lines(spark, source, folder, line_format, bad_numbers, max_lines)


def load_lines(
    spark: SparkSession,
    source: str,
    folder: str,
    line_format: LineFormat = TRAIN_FORMAT,
    bad_numbers: BadNumberPolicy = "null",
    max_lines: int | None = None,
) -> LoadResult:
    """Write accepted lines as typed rows and quarantine the rest unchanged, with a reject reason.

    ``bad_numbers`` controls how malformed numeric fields are handled: "null" sets the field to
    null, "quarantine" rejects the line, and "fail" raises on this or any other validation error
    before anything is written. ``max_lines`` limits the load to the first N lines and is recorded
    in ``counts.json``.
    """
    lines_df, reject_candidates_df = read_with_reject_candidates(
        spark, source, line_format, bad_numbers != "null", max_lines
    )
    if bad_numbers == "fail":
        line_format.require_sound(reject_candidates_df)
    strict = bad_numbers == "quarantine"
    accepted_df = line_format.accepted(lines_df, strict=strict)
    rejected_df = (
        line_format.faults(reject_candidates_df)
        if strict
        else line_format.rejected(reject_candidates_df)
    )

    def save_and_count(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        saved_df = outputs.save_table(df, f"{folder}/{name}")
        return saved_df, saved_df.count()

    accepted_result, quarantine_result = run_concurrently(
        spark,
        lambda: save_and_count(
            with_descriptions(accepted_df, line_format.layout), "rows"
        ),
        lambda: save_and_count(rejected_df, "quarantine"),
    )
    result = LoadResult(*accepted_result, *quarantine_result)
    counts = {
        "loaded_lines": result.row_count,
        "quarantined_lines": result.quarantined_count,
    }
    outputs.save_json(spark, f"{folder}/counts.json", counts | {"max_lines": max_lines})
    log.info("%s: %s", folder, counts)
    return result
