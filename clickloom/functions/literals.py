"""Helpers for rendering Python values as Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def double(value: float | None) -> str:
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def number(value: float) -> str:
    return f"{value}L" if isinstance(value, int) else double(value)


def text(value: str) -> str:
    """Return a string literal. Also escapes '$', since Spark substitutes ${...} in SQL text."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def array(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def name_at_index(names: Iterable[str], index: str) -> str:
    """Return SQL that looks up a name by 0-based index. A null index yields null."""
    return f"get({array(map(text, names))}, {index})"


def double_at_index(values: Iterable[float | None], index: str) -> str:
    return f"get({array(map(double, values))}, {index})"


def without_whole_stage_codegen(columns: Mapping[str, str]) -> list[str]:
    """Return aliased expressions for a projection that opts out of whole-stage code generation.

    Whole-stage codegen fuses dozens of features into one method that is too large for the JVM to
    JIT-compile and runs several times slower. Spark excludes projections that contain a lambda and
    generates many small methods instead, so the first expression is wrapped in an identity lambda.
    """
    (name, first_expr), *other_columns = columns.items()
    wrapped_expr = f"transform(array({first_expr}), same -> same)[0]"
    return [
        f"{expr} AS {name}" for name, expr in [(name, wrapped_expr), *other_columns]
    ]
