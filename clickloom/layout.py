"""Column roles and schema of an impression table."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from clickloom.errors import ConfigurationError

# Placeholder category for missing and rare values, and its default code.
UNKNOWN = "UNK"
UNKNOWN_CODE = -1

# Non-feature columns that jobs read or return.
RESERVED_COLUMNS = "subset features probability predicted_label line_id file_name raw_line row_no".split()


@dataclass(frozen=True)
class Layout:
    """A table's feature columns and its BIGINT row ID column.

    A labelled table also has the column ``label``: 1 for a click, otherwise 0.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    row_id: str = "impression_id"

    def __post_init__(self) -> None:
        names = (self.row_id, "label", *self.features)
        for name in names:
            if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
                raise ConfigurationError(
                    f"column name {name!r} is not a plain identifier"
                )
        if len({name.lower() for name in names}) < len(names):
            raise ConfigurationError(
                "column names must differ from each other and from 'label'"
            )
        if conflicts := [
            name for name in self.features if name.lower() in RESERVED_COLUMNS
        ]:
            raise ConfigurationError(
                f"a feature cannot be called {conflicts[0]!r}; jobs use that column"
            )
        if not self.numeric or not self.categorical:
            raise ConfigurationError(
                "a layout needs at least one numeric and one categorical feature"
            )

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def schema(self, labelled: bool = True) -> str:
        return ", ".join(
            [f"{self.row_id} BIGINT"]
            + ["label INT"] * labelled
            + [f"{name} DOUBLE" for name in self.numeric]
            + [f"{name} STRING" for name in self.categorical]
        )

    def other_columns(self, columns: list[str]) -> list[str]:
        """Return the non-feature columns, which transforms and models pass through."""
        return [name for name in columns if name not in self.features]


IMPRESSIONS = Layout(
    numeric=tuple(f"i{number}" for number in range(1, 14)),
    categorical=tuple(f"c{number}" for number in range(1, 27)),
)
LINES = replace(IMPRESSIONS, row_id="line_id")
