import gzip
import json
import random

import pyarrow.parquet as pq
import pytest

from clickloom.errors import InvalidInputError, MissingInputError
from clickloom.layout import Layout
from clickloom.plans.ingest import ingest
from clickloom.sources import outputs
from clickloom.sources.lines import LineFormat, read_with_reject_candidates, read_lines
from clickloom.sources.requests import parse_requests
from clickloom.sources.tables import create_small_table

NARROW_FORMAT = LineFormat(Layout(("a", "b"), ("c",), "line_id"))

# Synthetic lines: valid, invalid number, too few fields, blank, too many fields, header, embedded CR.
RAW_TEXT = (
    "1\t5\t\t007\r\n0\tx\t3\tNA\n0\t7\n\n1\t1\t1\tq\t\nlabel\ta\tb\tc\n1\t.5\t1e2\ta\rb"
)
EXPECTED_ROWS = [
    (1, 1, 5.0, None, "007"),
    (2, 0, None, 3.0, None),
    (3, 0, 7.0, None, None),
    (7, 1, 0.5, 100.0, "a\rb"),
]


@pytest.fixture
def load(spark, tmp_path):
    source = tmp_path / "train.txt"
    source.write_bytes(RAW_TEXT.encode())
    yield lambda **options: ingest(
        spark, str(source), str(tmp_path / "out"), NARROW_FORMAT, **options
    )
    assert source.read_bytes() == RAW_TEXT.encode()


def get_quarantine_reasons(result):
    return dict(result.quarantine.select("line_id", "reason").collect())


def test_ingest_is_idempotent(spark, load, tmp_path):
    load()
    result = load()
    stored_df = outputs.read_output(spark, str(tmp_path / "out"), "rows")
    assert sorted(map(tuple, stored_df.collect())) == EXPECTED_ROWS
    assert stored_df.schema["a"].metadata == {"comment": "Numerical feature A"}
    assert (result.row_count, result.quarantined_count) == (4, 2)
    assert get_quarantine_reasons(result) == {5: "too_many_fields", 6: "bad_label"}


def test_bad_numbers_can_be_quarantined(load):
    result = load(bad_numbers="quarantine")
    assert sorted(row.line_id for row in result.rows.collect()) == [1, 3, 7]
    assert get_quarantine_reasons(result) == {
        2: "bad_number",
        5: "too_many_fields",
        6: "bad_label",
    }


def test_strict_mode_reports_first_error_and_writes_nothing(load, tmp_path):
    with pytest.raises(
        InvalidInputError, match="line 2 .*train.txt.*bad_number in a: 'x'"
    ):
        load(bad_numbers="fail")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("strict, places", [(False, {3, 4, 5}), (True, {1, 3, 4, 5})])
def test_reject_candidates_do_not_rescan_source(
    spark, tmp_path, configure, strict, places
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 200, "spark.sql.files.openCostInBytes": 1}
    )
    source = tmp_path / "train.txt"
    lines = RAW_TEXT.split("\n") * 20
    source.write_bytes("\n".join(lines).encode())
    _, candidates_df = read_with_reject_candidates(
        spark, str(source), NARROW_FORMAT, strict, None
    )
    source.write_bytes(b"")
    expected = [
        (n + 1, "train.txt", line) for n, line in enumerate(lines) if n % 7 in places
    ]
    assert sorted(candidates_df.collect()) == expected


def test_max_lines_loads_first_lines_and_records_limit(load, tmp_path):
    result = load(max_lines=5)
    assert sorted(map(tuple, result.rows.collect())) == EXPECTED_ROWS[:3]
    assert get_quarantine_reasons(result) == {5: "too_many_fields"}
    [counts_path] = tmp_path.glob("out/*/counts.json")
    assert json.loads(counts_path.read_text())["max_lines"] == 5


@pytest.mark.parametrize("count", [0, 2, 4])
def test_max_lines_skips_remaining_files(spark, tmp_path, count):
    (tmp_path / "a [1].txt").write_text("1\n2\n3\n")
    (tmp_path / "b.txt").write_text("4\n5\n")
    # Deliberately not a gzip file: reading it would fail.
    (tmp_path / "c.txt.gz").write_text("damaged")
    lines_df = read_lines(spark, str(tmp_path), count).select("line_id", "raw_line")
    assert sorted(lines_df.collect()) == [(n + 1, str(n + 1)) for n in range(count)]


def test_parquet_input_is_detected_without_extension(spark, tiny_dir, tmp_path):
    lines_df = read_lines(spark, f"{tiny_dir}/train_lines.parquet")
    copy_path = str(tmp_path / "lines")
    lines_df.write.parquet(copy_path)
    assert sorted(read_lines(spark, copy_path).collect()) == sorted(lines_df.collect())
    assert (
        sorted(read_lines(spark, copy_path, 9).collect())
        == sorted(lines_df.collect())[:9]
    )


@pytest.mark.parametrize("name", ["absent.txt", "absent-*.txt", "absent.parquet"])
def test_missing_input_error_includes_path(spark, tmp_path, name):
    with pytest.raises(MissingInputError, match="absent"):
        ingest(spark, str(tmp_path / name), str(tmp_path / "out"))


@pytest.mark.parametrize("block_bytes", [3000, 1 << 27])
def test_line_ids_follow_file_order_regardless_of_partitioning(
    spark, tiny_dir, tmp_path, as_if_large, configure, block_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    raw_lines = pq.read_table(f"{tiny_dir}/train_lines.parquet")["raw_line"].to_pylist()
    lines = [line or "" for line in raw_lines]
    files = {
        "day 1.txt": lines[:5],
        "day 2.txt.gz": lines[5:90],
        "day 3.txt": [],
        "day 4.txt": lines[90:],
    }
    for name, file_lines in files.items():
        content = "".join(f"{line}\n" for line in file_lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    actual = read_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [row.line_id for row in actual] == list(range(1, len(lines) + 1))
    assert [row[1:] for row in actual] == [
        (name, line) for name in files for line in files[name]
    ]


def test_payloads_are_readable_iff_they_are_json_objects(spark):
    # Fuzz the parser by randomly corrupting a synthetic request.
    valid_payload = '{"a": 1.5, "b": "2", "x": [1, {"y": null}], "c": "é\\n\\u0041"}'
    rng = random.Random(0)
    payloads = [valid_payload[:end] for end in range(len(valid_payload) + 1)]
    for _ in range(4000):
        chars = list(valid_payload)
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *"{}[]\",:\\ 0e.'\n"]
            )
        payloads.append("".join(chars))

    def try_parse_json(payload):
        try:
            return json.loads(payload)
        except ValueError:
            return None

    requests_df = create_small_table(
        spark, [(payload,) for payload in payloads], "payload STRING"
    )
    for row in parse_requests(requests_df, NARROW_FORMAT.layout).collect():
        expected = try_parse_json(row.payload)
        assert row.readable == isinstance(expected, dict), row.payload
        if row.readable:
            assert row.c == expected.get("c"), row.payload
