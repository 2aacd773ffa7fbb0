"""Read, parse and validate raw tab-separated lines.

Each line contains the label (in labelled files), the numeric features and the categorical features,
with no header or quoting. Parsing after ``read_lines`` is row-wise, so it also works on streams.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.errors import InvalidInputError, ConfigurationError
from clickloom.functions.cleaning import (
    finite_or_null,
    is_missing_token,
    parse_category,
    parse_number,
)
from clickloom.functions.literals import name_at_index, without_whole_stage_codegen
from clickloom.layout import LINES, Layout
from clickloom.operators.counts import summarise
from clickloom.operators.joins import size_aware_join
from clickloom.operators.ranking import running_totals
from clickloom.operators.sampling import first_rows
from clickloom.sources import storage
from clickloom.sources.tables import LINE_SCHEMA, read_parquet

BLOCK_KEYS = ("file_path", "block_start")
BLOCK_AGGREGATES = ("count(*) AS size", "min(line_id) AS first")


def read_lines(
    spark: SparkSession, path: str, max_lines: int | None = None
) -> DataFrame:
    """Read ``line_id, file_name, raw_line`` from text or Parquet, detecting the format by content.

    ``max_lines`` limits a trial run to the first lines and avoids scanning most of the rest.
    """
    if max_lines is not None and max_lines < 0:
        raise ConfigurationError("max_lines cannot be negative")
    if is_parquet_path(spark, path):
        lines = read_parquet(spark, path, LINE_SCHEMA, spread=max_lines is None)
        if max_lines is None:
            return lines
        return first_rows(lines, "line_id", max_lines).drop("row_no")
    if max_lines is None:
        return assign_line_ids(storage.pin_partitions(_scan_text(spark, path)))
    return _read_first_lines(spark, path, max_lines)


def read_with_reject_candidates(
    spark: SparkSession,
    path: str,
    line_format: LineFormat,
    strict: bool,
    max_lines: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``read_lines`` result and a subset that includes every line not accepted.

    Text files need an initial pass to assign line IDs. That pass also materializes the malformed
    lines, so reporting or quarantining them needs no extra scan.
    """
    if max_lines is not None or is_parquet_path(spark, path):
        lines = read_lines(spark, path, max_lines)
        return lines, lines
    lines = _with_provisional_ids(storage.pin_partitions(_scan_text(spark, path)))
    flagged = line_format.with_verdict(lines, *BLOCK_KEYS, strict=strict).selectExpr(
        "*", "if(accepted, NULL, struct(line_id, file_name, raw_line)) AS refused"
    )
    block_stats = storage.materialize(
        summarise(flagged, [*BLOCK_KEYS, "refused"], *BLOCK_AGGREGATES)
    )
    offsets = _compute_block_offsets(
        summarise(block_stats, BLOCK_KEYS, "sum(size) AS size", "min(first) AS first")
    )
    reject_candidates = block_stats.filter("refused IS NOT NULL").select(
        *BLOCK_KEYS, "refused.*"
    )
    return _apply_block_offsets(lines, offsets), _apply_block_offsets(
        reject_candidates, offsets
    )


def is_parquet_path(spark: SparkSession, path: str) -> bool:
    """Check whether the first file is Parquet, or use the path's extension if it has no files."""
    first_file = next(_list_files(spark, path), None)
    return (
        storage.is_parquet(spark, first_file)
        if first_file
        else path.rstrip("/").endswith(".parquet")
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file and block metadata."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS block_start",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "value AS raw_line",
    )


def assign_line_ids(df: DataFrame) -> DataFrame:
    """Assign 1-based line IDs in file order to the output of ``with_file_metadata``.

    An initial pass counts the lines in each file block to find its starting ID, so the input
    partitioning must be the same in every pass.
    """
    lines = _with_provisional_ids(df)
    return _apply_block_offsets(
        lines, _compute_block_offsets(summarise(lines, BLOCK_KEYS, *BLOCK_AGGREGATES))
    )


def _with_provisional_ids(df: DataFrame) -> DataFrame:
    """Add a provisional ``line_id`` that is consecutive within each block."""
    return df.withColumn("line_id", F.monotonically_increasing_id())


def _compute_block_offsets(block_stats: DataFrame) -> DataFrame:
    cumulative_sizes = running_totals(block_stats, [], BLOCK_KEYS, ["size"])
    return cumulative_sizes.selectExpr(*BLOCK_KEYS, "size_before + 1 - first AS shift")


def _apply_block_offsets(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    joined = size_aware_join(lines, offsets, BLOCK_KEYS)
    return joined.selectExpr("line_id + shift AS line_id", "file_name", "raw_line")


def _scan_text(spark: SparkSession, *paths: str) -> DataFrame:
    return with_file_metadata(spark.read.text(list(paths), lineSep="\n"))


def _list_files(spark: SparkSession, path: str) -> Iterator[str]:
    storage.require_path_exists(spark, path)
    return map(unquote, sorted(spark.read.text(path).inputFiles()))


def _read_first_lines(spark: SparkSession, path: str, max_lines: int) -> DataFrame:
    """Read files in order until ``max_lines`` is reached, stopping each task early at that limit."""

    def limit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining = max_lines
        for batch in batches:
            yield batch[:remaining]
            if (remaining := remaining - len(batch)) <= 0:
                return

    lines = _scan_text(spark, path).limit(0)
    line_count = 0
    for file in _list_files(spark, path):
        if line_count >= max_lines:
            break
        scan = _scan_text(spark, re.sub(r"[][{}*?\\]", r"\\\g<0>", file))
        file_lines = storage.materialize(scan.mapInArrow(limit_batches, scan.schema))
        lines = lines.union(file_lines)
        line_count = line_count + file_lines.count()
    return assign_line_ids(lines).filter(f"line_id <= {max_lines}")


@dataclass(frozen=True)
class LineFormat:
    """Schema and parsing rules for a raw file.

    One trailing carriage return is stripped and blank lines are skipped. A line is rejected if it
    has too many fields or a label other than 0 or 1. Short lines are padded with nulls, and
    unparseable or non-finite numeric values are coerced to null.
    """

    layout: Layout = LINES
    labelled: bool = True

    @property
    def columns(self) -> tuple[str, ...]:
        return ("label",) * self.labelled + self.layout.features

    def accepted(
        self, lines: DataFrame, *extra_cols: str, strict: bool = False
    ) -> DataFrame:
        """Parse accepted lines into typed rows. ``strict`` also drops lines with invalid numbers."""
        parsed = self._parse(lines).filter("NOT _blank AND _rejection IS NULL")
        if strict:
            # Filter with explode: predicate pushdown would repeat the parsing per numeric field.
            valid_marker = "if(_bad_field IS NULL, array(true), array())"
            parsed = parsed.selectExpr("*", f"explode({valid_marker}) AS _sound")
        return parsed.selectExpr(
            f"line_id AS {self.layout.row_id}", *extra_cols, *self.columns
        )

    def with_verdict(
        self, lines: DataFrame, *extra_cols: str, strict: bool = False
    ) -> DataFrame:
        """Return the raw lines with a boolean ``accepted`` column."""
        classified = (
            self._parse(lines, *extra_cols)
            if strict
            else self._classify(lines, *extra_cols)
        )
        is_valid = (
            "NOT _blank AND _rejection IS NULL" + " AND _bad_field IS NULL" * strict
        )
        return classified.selectExpr(
            "line_id", "file_name", "raw_line", *extra_cols, f"{is_valid} AS accepted"
        )

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Return the rejected raw lines with their rejection ``reason``."""
        return (
            self._classify(lines)
            .filter("NOT _blank AND _rejection IS NOT NULL")
            .selectExpr("line_id", "file_name", "_rejection AS reason", "raw_line")
        )

    def faults(self, lines: DataFrame) -> DataFrame:
        """Return the first schema violation in each invalid line, with the offending field."""
        field_index = """CASE WHEN _rejection IS NULL THEN _bad_field
                        WHEN _rejection = 'bad_label' THEN 0 END"""
        reasons = """CASE WHEN _rejection IS NOT NULL THEN array(_rejection)
                          WHEN _bad_field IS NOT NULL THEN array('bad_number') END"""
        return (
            self._parse(lines)
            .filter("NOT _blank")
            .selectExpr(
                "*", f"{field_index} AS _place", f"explode({reasons}) AS _reason"
            )
            .selectExpr(
                "line_id",
                "file_name",
                "_reason AS reason",
                f"{name_at_index(self.columns, '_place')} AS column_name",
                "get(_fields, _place) AS raw_value",
                "_field_count AS field_count",
                "raw_line",
            )
        )

    def require_sound(self, lines: DataFrame) -> None:
        """Raise ``InvalidInputError`` for the first line that violates the schema, if any."""
        violation = self.faults(lines).drop("raw_line").orderBy("line_id").first()
        if violation:
            detail = (
                f" in {violation.column_name}: {violation.raw_value!r}"
                if violation.column_name
                else ""
            )
            raise InvalidInputError(
                f"line {violation.line_id} (in {violation.file_name}): {violation.reason}{detail}"
            )

    def audit(self, lines: DataFrame) -> DataFrame:
        """Return per-file counts of lines by load status and of invalid numbers coerced to null."""
        is_loaded = "NOT _blank AND _rejection IS NULL"
        is_short = f"_field_count < {len(self.columns)}"
        coerced_count = " + ".join(
            f"int({self._is_bad(name)})" for name in self.layout.numeric
        )
        return (
            self._parse(lines)
            .groupBy("file_name")
            .agg(
                F.expr("count(*) AS total_lines"),
                F.expr("count_if(_blank) AS blank_lines"),
                F.expr(
                    "count_if(NOT _blank AND _rejection IS NOT NULL) AS rejected_lines"
                ),
                F.expr(f"count_if({is_loaded}) AS loaded_lines"),
                F.expr(f"count_if({is_loaded} AND {is_short}) AS short_lines"),
                F.expr(f"sum(if({is_loaded}, {coerced_count}, 0)) AS coerced_cells"),
            )
        )

    def _classify(self, lines: DataFrame, *extra_cols: str) -> DataFrame:
        """Flag blank and rejected lines without splitting them, so filtering on status is cheap."""
        stripped_line = r"if(endswith(raw_line, '\r'), left(raw_line, length(raw_line) - 1), raw_line)"
        label_expr = parse_number(r"substring_index(_line, '\t', 1)")
        bad_label_clause = (
            "WHEN label IS NULL THEN 'bad_label'" if self.labelled else ""
        )
        return (
            lines.selectExpr(
                "line_id",
                "file_name",
                "raw_line",
                *extra_cols,
                f"{stripped_line} AS _line",
            )
            .selectExpr(
                "*",
                "coalesce(_line, '') = '' AS _blank",
                r"octet_length(_line) - octet_length(replace(_line, '\t', '')) + 1 AS _field_count",
                f"CASE {label_expr} WHEN 0 THEN 0 WHEN 1 THEN 1 END AS label",
            )
            .selectExpr(
                "*",
                f"""CASE WHEN _field_count > {len(self.columns)} THEN 'too_many_fields'
                         {bad_label_clause} END AS _rejection""",
            )
        )

    def _parse(self, lines: DataFrame, *extra_cols: str) -> DataFrame:
        numeric = self.layout.numeric
        categorical = self.layout.categorical
        bad_field_clauses = " ".join(
            f"WHEN {self._is_bad(name)} THEN {self.columns.index(name)}"
            for name in numeric
        )
        return (
            self._classify(lines, *extra_cols)
            .selectExpr("*", r"split(_line, '\t', -1) AS _fields")
            .selectExpr(
                "*",
                *(f"{parse_number(self._field(n))} AS _number_{n}" for n in numeric),
            )
            .selectExpr(
                "*",
                *(f"{finite_or_null(f'_number_{name}')} AS {name}" for name in numeric),
                *without_whole_stage_codegen(
                    {name: parse_category(self._field(name)) for name in categorical}
                ),
            )
            .selectExpr("*", f"CASE {bad_field_clauses} END AS _bad_field")
        )

    def _field(self, name: str) -> str:
        return f"get(_fields, {self.columns.index(name)})"

    def _is_bad(self, name: str) -> str:
        return f"({name} IS NULL AND {is_missing_token(self._field(name))} IS FALSE)"


TRAIN_FORMAT = LineFormat(labelled=True)
TEST_FORMAT = LineFormat(labelled=False)
