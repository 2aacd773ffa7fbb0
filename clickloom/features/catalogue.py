"""Query the catalogue of saved preprocessors, a table of ``artifact_name`` and ``json_text``."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.errors import MissingInputError
from clickloom.features.document import parse_preprocessor_json
from clickloom.features.preprocessor import Preprocessor
from clickloom.functions.documents import with_json_object
from clickloom.functions.literals import text
from clickloom.layout import IMPRESSIONS, Layout
from clickloom.sources.tables import create_small_table


def load_preprocessor(
    catalogue_df: DataFrame, name: str, layout: Layout = IMPRESSIONS
) -> Preprocessor:
    return Preprocessor.from_json(
        catalogue_df.sparkSession, _get_preprocessor_json(catalogue_df, name), layout
    )


def load_category_codes(
    catalogue_df: DataFrame, name: str, layout: Layout = IMPRESSIONS
) -> DataFrame:
    """Return a saved preprocessor's code maps as ``feature, category, code`` rows."""
    cat_params = parse_preprocessor_json(
        _get_preprocessor_json(catalogue_df, name), layout
    )["cat_params"]
    entries = [
        (feature, category, code)
        for feature in layout.categorical
        for category, code in cat_params[feature]["code_map"].items()
    ]
    schema = "feature STRING, category STRING, code BIGINT"
    return create_small_table(catalogue_df.sparkSession, entries, schema)


def validate_preprocessors(
    catalogue_df: DataFrame, layout: Layout = IMPRESSIONS
) -> DataFrame:
    """Validate each saved preprocessor against the layout.

    Return its ``status`` and, if that is 'ok', its ``vocabulary_size``.
    """
    sections = ("num_params", "cat_params", "config")
    fields_ddl = ", ".join(f"{name} VARIANT" for name in sections)
    is_readable = " AND ".join(
        f"startswith(to_json(document.{name}), '{{')" for name in sections
    )

    def config_mismatch_expr(key: str, expected_cols: tuple[str, ...]) -> str:
        expected_json = text(json.dumps(expected_cols, separators=(",", ":")))
        return f"to_json(try_variant_get(document.config, '$.{key}')) IS DISTINCT FROM {expected_json}"

    status_expr = f"""CASE WHEN ({is_readable}) IS NOT TRUE THEN 'unreadable'
                      WHEN {config_mismatch_expr("num_cols", layout.numeric)} THEN 'numeric_mismatch'
                      WHEN {config_mismatch_expr("cat_cols", layout.categorical)} THEN 'categorical_mismatch'
                      ELSE 'ok' END"""
    size_expr = """aggregate(
        map_values(try_cast(document.cat_params AS MAP<STRING, VARIANT>)), 0L,
        (total, section) -> total
            + coalesce(array_size(try_variant_get(section, '$.high_freq', 'ARRAY<VARIANT>')), 0)
    )"""
    return (
        with_json_object(catalogue_df, "json_text", fields_ddl, "document")
        .selectExpr("artifact_name", "document", f"{status_expr} AS status")
        .selectExpr(
            "* EXCEPT (document)",
            f"if(status = 'ok', {size_expr}, NULL) AS vocabulary_size",
        )
    )


def _get_preprocessor_json(catalogue_df: DataFrame, name: str) -> str:
    row = (
        catalogue_df.filter(F.col("artifact_name") == name).select("json_text").first()
    )
    if row is None:
        raise MissingInputError(f"there is no saved preprocessor named {name!r}")
    return row.json_text
