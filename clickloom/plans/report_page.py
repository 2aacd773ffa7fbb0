"""Render a report's tables as a self-contained HTML page."""

from __future__ import annotations

from collections.abc import Mapping
from html import escape

import pyarrow as pa

STYLE = """
body { font: 14px system-ui, sans-serif; margin: 2rem auto; max-width: 75rem; padding: 0 1rem }
nav a { margin-right: 1rem; white-space: nowrap }
section div { max-height: 30rem; overflow: auto }
table { border-collapse: collapse; font-variant-numeric: tabular-nums }
th { position: sticky; top: 0; background: Canvas }
th, td { border-bottom: 1px solid #8884; padding: .25rem .6rem; text-align: right }
td { max-width: 24rem; overflow-wrap: break-word; white-space: pre-wrap }
"""

# Sort keys in priority order. Each table is sorted by the ones it contains.
ORDER = (
    "kind",
    "feature",
    "feature_a",
    "feature_b",
    "column_name",
    "side",
    "rank_no",
    "row_no",
    "point_no",
    "bin_no",
    "label",
    "alert",
)


def render_report(title: str, tables: Mapping[str, pa.Table]) -> str:
    """Render a page with navigation links and one section per table. All values are escaped."""
    links = " ".join(
        f'<a href="#{name}">{_render_heading(name)}</a>' for name in tables
    )
    sections = "\n".join(
        f'<section id="{name}"><h2>{_render_heading(name)}</h2><div>{_table(table)}</div></section>'
        for name, table in tables.items()
    )
    return (
        f'<!doctype html>\n<html lang="en"><meta charset="utf-8"><title>{escape(title)}</title>'
        f"<style>{STYLE}</style>\n<h1>{escape(title)}</h1><nav>{links}</nav>\n{sections}\n</html>\n"
    )


def _render_heading(name: str) -> str:
    return escape(name.replace("_", " ").capitalize())


def _table(table: pa.Table) -> str:
    sort_keys = [name for name in ORDER if name in table.column_names]
    if "rank_no" in sort_keys and len(table["rank_no"].unique()) == table.num_rows:
        sort_keys = ["rank_no"]
    # Sort by string length first, so 2 precedes 10 and c2 precedes c10.
    rows = sorted(
        table.to_pylist(),
        key=lambda row: [(len(str(row[k])), row[k]) for k in sort_keys],
    )
    header = "".join(f"<th>{escape(name)}</th>" for name in table.column_names)
    body = "\n".join(
        f"<tr>{''.join(map(_render_cell, row.values()))}</tr>" for row in rows
    )
    return f"<table><tr>{header}</tr>\n{body}</table>"


def _render_cell(value: object) -> str:
    formatted = (
        ""
        if value is None
        else f"{value:.6g}" if isinstance(value, float) else str(value)
    )
    return f"<td>{escape(formatted)}</td>"
