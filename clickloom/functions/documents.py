"""Strict JSON parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_json_object(
    df: DataFrame, json_col: str, fields_ddl: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``, or null unless it is one valid object.

    ``from_json`` ignores anything after the first object. To detect trailing content, the input is
    wrapped in an array whose second element must be a sentinel. The sentinel is the input's own
    hash, so the input cannot forge it. ``from_json`` also skips malformed content inside a value,
    but reports it in the corrupt record column, which is checked too.
    """
    sentinel_expr = f"string(xxhash64({json_col}))"
    wrapped_json = F.expr(
        f"""concat('{{"list":[', {json_col}, ',{{"_seal":"', {sentinel_expr}, '"}}]}}')"""
    )
    schema = f"list ARRAY<STRUCT<{fields_ddl}, _seal STRING>>, fault STRING"
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"}
    parsed_df = df.withColumn(output_col, F.from_json(wrapped_json, schema, options))
    is_valid = f"{output_col}.fault IS NULL AND get({output_col}.list, 1)._seal = {sentinel_expr}"
    return parsed_df.withColumn(
        output_col, F.expr(f"if({is_valid}, get({output_col}.list, 0), NULL)")
    )
