"""SQL expressions for parsing and cleaning raw numeric and categorical fields."""

from __future__ import annotations

from clickloom.functions.literals import double, text
from clickloom.layout import UNKNOWN

# Tokens treated as missing values in raw files.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A decimal number, optionally space-padded. A cast alone would also accept '3d', '0x1p3' and 'inf'.
NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# Values are clipped to this lower bound so that ln(1 + x) is always defined.
LOG_FLOOR = -0.999


def is_finite(number: str) -> str:
    """Return a predicate for finite values. NaN fails it because Spark orders it above infinity."""
    return f"(abs({number}) < double('inf'))"


def finite_or_null(number: str) -> str:
    return f"if({is_finite(number)}, {number}, NULL)"


def nan_as_null(number: str) -> str:
    return f"nanvl({number}, NULL)"


def parse_number(field: str) -> str:
    """Parse a decimal string as a double, or null if invalid. It may overflow to infinity."""
    return (
        f"if({field} RLIKE {text(NUMBER_PATTERN)}, try_cast({field} AS DOUBLE), NULL)"
    )


def is_missing_token(field: str) -> str:
    return f"({field} IN ({', '.join(map(text, MISSING_TOKENS))}))"


def parse_category(field: str) -> str:
    return f"if({is_missing_token(field)}, NULL, {field})"


def fill_unknown(category: str) -> str:
    return f"coalesce({category}, {text(UNKNOWN)})"


def log_scale(number: str) -> str:
    """Clip a non-null number at ``LOG_FLOOR`` and apply ln(1 + x) to compress long tails."""
    return f"log1p(greatest({number}, {double(LOG_FLOOR)}))"
