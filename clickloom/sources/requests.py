"""Parsing of online scoring requests: JSON objects that map feature names to raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickloom.functions.cleaning import finite_or_null, parse_number
from clickloom.functions.documents import with_json_object
from clickloom.layout import Layout


def parse_requests(requests_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse ``payload`` into typed feature columns and add a ``readable`` flag.

    ``readable`` is true if the payload is exactly one valid JSON object. Numbers may be quoted or
    unquoted; any other value for a numeric feature becomes null, as do absent keys and JSON nulls.
    Unknown keys are ignored.
    """
    schema = ", ".join(f"{name} STRING" for name in layout.features)
    return with_json_object(requests_df, "payload", schema, "sent").selectExpr(
        *requests_df.columns,
        "sent IS NOT NULL AS readable",
        *(
            f"{finite_or_null(parse_number(f'sent.{name}'))} AS {name}"
            for name in layout.numeric
        ),
        *(f"sent.{name} AS {name}" for name in layout.categorical),
    )
