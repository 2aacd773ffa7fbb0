"""Serialise and deserialise preprocessors as JSON.

The document always contains the full vocabulary, however large, with one entry per line. Entries
are therefore written and read on the executors. Only the skeleton (the few lines of JSON around
the entries) is handled on the driver.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.errors import ArtifactError
from clickloom.features.vocabulary import IS_UNKNOWN
from clickloom.functions.literals import name_at_index
from clickloom.layout import UNKNOWN, UNKNOWN_CODE, Layout
from clickloom.operators.counts import summarise
from clickloom.sources import outputs, storage
from clickloom.sources.tables import create_small_table

VOCABULARY_SCHEMA = "feature STRING, category STRING, position BIGINT, code BIGINT"

ENTRY_INDENT = " " * 8
LIST_OPENING = '      "high_freq": ['
MAP_OPENING = '      "code_map": {'


def write_preprocessor_json(
    num_params: dict, config: dict, vocabulary: DataFrame, path: str
) -> None:
    skeleton = _build_json_skeleton(num_params, config)
    section_starts = [
        index
        for index, line in enumerate(skeleton)
        if line in (LIST_OPENING, MAP_OPENING)
    ]
    sections_df = create_small_table(
        vocabulary.sparkSession,
        list(zip(config["cat_cols"], section_starts[::2], section_starts[1::2])),
        "feature STRING, list_line INT, map_line INT",
    )
    entries_df = vocabulary.selectExpr(
        "*",
        f"coalesce(position, {2**63 - 1}L) AS place",
        "btrim(to_json(array(category)), '[]') AS quoted",
    )
    section_ends_df = summarise(
        entries_df, ["feature"], "max(position) AS last_listed", "max(place) AS last"
    )
    list_entry_expr = (
        f"concat('{ENTRY_INDENT}', quoted, if(place = last_listed, '', ','))"
    )
    map_entry_expr = (
        f"concat('{ENTRY_INDENT}', quoted, ': ', code, if(place = last, '', ','))"
    )
    stack_expr = f"stack(2, list_line, nvl2(position, {list_entry_expr}, NULL), map_line, {map_entry_expr}) (after, line)"
    lines_df = entries_df.join(
        F.broadcast(section_ends_df.join(sections_df, "feature")), "feature"
    )
    outputs.write_text_file(
        skeleton,
        lines_df.selectExpr("place", stack_expr).filter("line IS NOT NULL"),
        path,
    )


def read_preprocessor_json(
    spark: SparkSession, path: str, layout: Layout
) -> tuple[dict, DataFrame]:
    """Read a saved preprocessor and return the parsed document and its vocabulary.

    A file not formatted like ``write_preprocessor_json`` output is parsed entirely on the driver.
    """
    storage.require_path_exists(spark, path)
    raw_df = spark.read.text(path, lineSep="\n").withColumn(
        "place", F.monotonically_increasing_id()
    )
    lines_df = storage.materialize(raw_df)
    is_entry = F.col("value").startswith(ENTRY_INDENT)
    skeleton = sorted(lines_df.filter(~is_entry).collect(), key=lambda line: line.place)
    if not _is_json_skeleton([line.value for line in skeleton]):
        document = parse_preprocessor_json(storage.read_bytes(spark, path), layout)
        return document, extract_vocabulary(spark, document, layout)
    document = parse_preprocessor_json(
        "\n".join(line.value for line in skeleton), layout
    )
    section_starts = [
        line.place for line in skeleton if line.value in (LIST_OPENING, MAP_OPENING)
    ]
    return document, _parse_vocabulary_entries(
        lines_df.filter(is_entry), section_starts, layout
    )


def parse_preprocessor_json(content: str | bytes, layout: Layout) -> dict:
    """Parse a saved preprocessor's JSON and validate its required sections and column lists."""
    try:
        document = json.loads(content)
    except ValueError as error:
        raise ArtifactError(
            f"the saved preprocessor is not valid JSON: {error}"
        ) from error
    for section in ("num_params", "cat_params", "config"):
        if not isinstance(document, dict) or not isinstance(
            document.get(section), dict
        ):
            raise ArtifactError(f"the saved preprocessor has no section {section!r}")
    for key, expected_cols in (
        ("num_cols", layout.numeric),
        ("cat_cols", layout.categorical),
    ):
        saved_cols = document["config"].get(key)
        if saved_cols != list(expected_cols):
            raise ArtifactError(
                f"the saved {key} are {saved_cols}, but {list(expected_cols)} are expected"
            )
    return document


def extract_vocabulary(
    spark: SparkSession, document: dict, layout: Layout
) -> DataFrame:
    """Build the vocabulary DataFrame from an in-memory document."""
    entries = []
    try:
        for feature in layout.categorical:
            section = document["cat_params"][feature]
            positions = {UNKNOWN: None} | {
                name: i for i, name in enumerate(section["high_freq"])
            }
            entries += [
                (
                    feature,
                    category,
                    position,
                    section["code_map"].get(category, UNKNOWN_CODE),
                )
                for category, position in positions.items()
            ]
    except (KeyError, TypeError, AttributeError) as error:
        raise ArtifactError(
            f"the saved preprocessor is incomplete: {error!r}"
        ) from error
    return create_small_table(spark, entries, VOCABULARY_SCHEMA)


def _build_json_skeleton(num_params: dict, config: dict) -> list[str]:
    """Return the lines of the JSON document, excluding vocabulary entries."""
    cat_params = dict.fromkeys(
        config["cat_cols"], {"high_freq": [""], "code_map": {"": 0}}
    )
    document = {"num_params": num_params, "cat_params": cat_params, "config": config}
    lines = json.dumps(document, indent=2).split("\n")
    return [line for line in lines if not line.startswith(ENTRY_INDENT)]


def _is_json_skeleton(lines: list[str]) -> bool:
    try:
        document = json.loads("\n".join(lines))
        return lines == _build_json_skeleton(document["num_params"], document["config"])
    except (ValueError, KeyError, TypeError):
        return False


def _parse_vocabulary_entries(
    lines_df: DataFrame, section_starts: list[int], layout: Layout
) -> DataFrame:
    """Parse entry lines into a vocabulary DataFrame.

    ``section_starts`` has two line IDs per feature: the start of its ``high_freq`` list, then the
    start of its ``code_map``.
    """
    section_expr = " + ".join(f"int(place > {start}L)" for start in section_starts[1:])
    json_expr = "concat('{', rtrim(',', value), if(section % 2 = 0, ': null}', '}'))"
    entries_df = lines_df.selectExpr("*", f"{section_expr} AS section").selectExpr(
        f"{name_at_index(layout.categorical, 'int(section DIV 2)')} AS feature",
        "if(section % 2 = 0, place, NULL) AS position",
        f"explode_outer(from_json({json_expr}, 'MAP<STRING, BIGINT>')) AS (category, code)",
    )
    unknown_rows = [(feature, UNKNOWN, None, None) for feature in layout.categorical]
    merged_df = summarise(
        entries_df.unionByName(
            create_small_table(lines_df.sparkSession, unknown_rows, VOCABULARY_SCHEMA)
        ),
        ["feature", "category"],
        "max(position) AS position",
        f"coalesce(max(code), {UNKNOWN_CODE}) AS code",
    )
    if not entries_df.filter("category IS NULL").isEmpty():
        raise ArtifactError("the saved preprocessor holds a damaged vocabulary entry")
    return merged_df.filter(f"position IS NOT NULL OR {IS_UNKNOWN}")
