"""Copy the source tables and inject synthetic edge cases for testing."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickloom.layout import IMPRESSIONS
from clickloom.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
BOUNDARY_TIMESTAMP = datetime(2025, 3, 9, 23, 59, 59, 999999, tzinfo=timezone.utc)

EDGE_CASE_NUMBERS = (None, NAN, INF, -INF, -0.0, 0.0, -7.5, -1.0, 0.1, 3e9)
EDGE_CASE_STRINGS = (
    None,
    "",
    "UNK",
    "unk ",
    "é",
    "é",
    "￮",
    "\U0001f600",
    "it's \\ {x}",
)

EDGE_CASE_FIELDS = (
    None,
    "",
    "\r",
    "\r\r",
    "\t",
    " ",
    "1",
    "0\r",
    "1.0\t+3\t.5\t4.\t1e2\t 7 \t-0",
    "-0\t1e999",
    "2\t1",
    "NA\t1",
    "label\ti1",
    "1e0\t3d\t0x10\tinf\tNaN\t1_0\t٣\t.\t1e\t--1\t3\r\t 1 2",
    "0" + "\t" * 38,
    "0" + "\t" * 39,
    "0" + "\t" * 40,
    "1" + "\t5" * 13 + '\tNA\t NA\tnull\t007\t"q',
)

EDGE_CASE_PAYLOADS = (
    None,
    "",
    "{}",
    " { } ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"i1": 1}]',
    '{"i1": 1',
    '{"i1": 1}}',
    '{"i1": 1} x',
    '{"i1": 1},{"i1": 2}',
    '{"i1": 1}]',
    "{'i1': 1}",
    '{"c1": "\\q"}',
    '{"i1": 01}',
    '{"i1": "3", "i2": "soon", "i3": true, "i4": [1], "i5": {"a": 1}, "i6": "1e999", "i7": 1e2}',
    '{"i1": NaN, "i2": "Infinity"}',
    '{"c5": "\\u00620b0f34c", "I1": 900, "extra": {"i1": 50}}',
)


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    injectors = {
        "impressions": _inject_feature_edge_cases,
        "unlabelled_impressions": _inject_feature_edge_cases,
        "train_lines": _inject_line_edge_cases,
        "test_lines": _inject_line_edge_cases,
        "score_requests": _inject_payload_edge_cases,
        "score_log": _inject_served_score_edge_cases,
        "epoch_scores": _inject_epoch_score_edge_cases,
    }
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = injectors.get(name, list)(table.to_pylist())
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], table.schema),
            target_dir / f"{name}.parquet",
        )


def _inject_feature_edge_cases(rows: list[dict]) -> list[dict]:
    for index, row in enumerate(rows):
        row.update(
            i3=EDGE_CASE_NUMBERS[index % len(EDGE_CASE_NUMBERS)],
            i6=0.1 if index % 3 else None,
            i9=float(index) if index < 2 else NAN,
            i13=None,
            c5=("a", "ab")[index % 2],
            c6=("bc", "c")[index // 2 % 2],
            c7=f"only-{index}",
            c8=(
                "hundred"
                if index < 100
                else "one more" if index < 201 else f"rare-{index % 20}"
            ),
            c9=EDGE_CASE_STRINGS[index % len(EDGE_CASE_STRINGS)],
            c20=None,
        )
    null_row = rows[0] | dict.fromkeys(IMPRESSIONS.features)
    duplicates = [rows[4] | {"i3": 0.0}, rows[10] | {"i3": NAN}]
    return rows + [
        row | {"impression_id": -index}
        for index, row in enumerate([null_row, null_row, *duplicates], 1)
    ]


def _inject_line_edge_cases(rows: list[dict]) -> list[dict]:
    injected_lines = [("odd.txt", line) for line in EDGE_CASE_FIELDS] + [
        ("blank.txt", ""),
        ("blank.txt", None),
    ]
    return rows + [
        {"line_id": index, "file_name": file_name, "raw_line": line}
        for index, (file_name, line) in enumerate(injected_lines)
    ]


def _inject_payload_edge_cases(rows: list[dict]) -> list[dict]:
    injected_rows = [
        {"request_id": index, "requested_at": BOUNDARY_TIMESTAMP, "payload": payload}
        for index, payload in enumerate(EDGE_CASE_PAYLOADS)
    ]
    return injected_rows + rows + injected_rows


def _inject_served_score_edge_cases(rows: list[dict]) -> list[dict]:
    scores = (0.0, 1.0, 0.5, 1e-300, NAN, None, -0.1, 1.1, INF)
    edge_case_rows = [
        row | {"model_name": "edge", "score": scores[index % len(scores)]}
        for index, row in enumerate(rows[:200])
    ]
    timestamps = (
        BOUNDARY_TIMESTAMP + timedelta(microseconds=index % 2) for index in range(400)
    )
    hot_key_rows = [
        {
            "impression_id": -1,
            "model_name": "Edge",
            "score": index / 400,
            "scored_at": timestamp,
        }
        for index, timestamp in enumerate(timestamps)
    ]
    return (
        rows
        + edge_case_rows
        + hot_key_rows
        + [rows[0] | {"model_name": "unusable", "score": None}]
    )


def _inject_epoch_score_edge_cases(rows: list[dict]) -> list[dict]:
    single_class_row = {"impression_id": -1, "run_name": "one label", "score": 0.5}
    return rows + [single_class_row | {"epoch_no": epoch} for epoch in (1, 2)]
