"""Detect and redact secrets using regex patterns and password strength estimation.

Documents are scanned without a shuffle. A single vectorised regex prefilter selects the few texts
that may contain a secret, and only those are scanned in detail.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import columnar
from clickloom.llm.corpus import doc_id, valid_utf8_text, with_text
from clickloom.llm.guesses import COMMON_WORDS, PasswordStrengthEstimator

# Known secret formats as (kind, regex, minimum length). The capture group holds the secret.
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)

# Contexts where credentials appear: config settings, CLI options, prose, HTTP headers and URLs.
NAME = (
    r"(?i:passw(?:or)?d|passphrase|passcode|pwd|secret|token|credentials?"
    r"|(?:api|access|secret|private)[_-]?key)"
)
VALUE_PATTERN = (
    r"""(?:"([^"\s]+)"|'([^'\s]+)'|([^\s"'<>\[\]{}(),;]*[^\s"'<>\[\]{}(),;.:]))"""
)
CONTEXT_PATTERNS = (
    rf"""{NAME}["']?[ \t]*(?::=|=>|[:=])[ \t]*{VALUE_PATTERN}""",
    rf"--{NAME} +{VALUE_PATTERN}",
    rf"(?i:\bpass(?:word|phrase|code) is) +{VALUE_PATTERN}",
    r"\b(?:Bearer|Authorization: Basic) +([A-Za-z0-9+/_.~-]*[A-Za-z0-9+/_~-]=*)",
    r"://[^\s:/@]+:([^\s/@]+)@",
)
# Placeholders, variable references and single plain words are not credentials, whatever their strength.
ALLOWLIST_PATTERN = r"[<\[{].*[>\]}]|\$\{.*\}|\$[A-Z_]+|[A-Z]?[a-z]{1,14}"

SECRET_KINDS = ("assign", "access", "hex", "credential")
FINDINGS_SCHEMA = (
    "ARRAY<STRUCT<kind STRING, start BIGINT, stop BIGINT, log10_guesses DOUBLE,"
    " match_start BIGINT>>"
)


class Finding(NamedTuple):
    """A detected secret. ``log10_guesses`` is null for keys identified by their format alone.

    The secret spans ``start`` to ``stop``. ``match_start`` is the start of the full match: the
    key name for an assignment, and ``start`` for every other kind.
    """

    kind: str
    start: int
    stop: int
    log10_guesses: float | None
    match_start: int


class SecretScanner:
    """Detects secrets by format (``SECRET_PATTERNS``) and by context (``CONTEXT_PATTERNS``).

    Format matches are leftmost and non-overlapping within each kind. A context match is reported
    as a 'credential' if guessing it takes at least ``10 ** min_log10_guesses`` attempts and no
    earlier finding covers it. Weaker values are treated as placeholders, such as 'changeme' or
    'xxxxxx'. ``words`` is the ranked dictionary used by the strength estimator.
    """

    def __init__(
        self, min_log10_guesses: float = 5.0, words: Sequence[str] = COMMON_WORDS
    ):
        self.least = min_log10_guesses
        self.guesser = PasswordStrengthEstimator(words)

    def findings(self, text: str) -> list[Finding]:
        """Return findings sorted by start and kind, with code point offsets (``stop`` exclusive)."""
        results, covered = [], bytearray(len(text))

        def estimate_strength(start: int, stop: int) -> float:
            return self.guesser.cheapest(text[start:stop])[0]

        def add_finding(
            kind: str,
            start: int,
            stop: int,
            log10_guesses: float | None,
            match_start: int,
        ) -> None:
            results.append(Finding(kind, start, stop, log10_guesses, match_start))
            covered[start:stop] = b"\1" * (stop - start)

        for kind, pattern, min_length in SECRET_PATTERNS:
            for match in re.finditer(pattern, text, re.ASCII):
                start, stop = match.span(1)
                if stop - start >= min_length:
                    log10_guesses = (
                        estimate_strength(start, stop) if kind == "assign" else None
                    )
                    add_finding(kind, start, stop, log10_guesses, match.start())
        for start, stop in (
            span for pattern in CONTEXT_PATTERNS for span in _values(pattern, text)
        ):
            is_candidate = 0 in covered[start:stop] and not re.fullmatch(
                ALLOWLIST_PATTERN, text[start:stop]
            )
            if (
                is_candidate
                and (log10_guesses := estimate_strength(start, stop)) >= self.least
            ):
                add_finding("credential", start, stop, log10_guesses, start)
        return sorted(
            results,
            key=lambda finding: (
                finding.start,
                SECRET_KINDS.index(finding.kind),
                finding.stop,
            ),
        )


def scan_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, which locate secrets without including them.

    Null text is treated as empty. Rows with a null ``doc_id`` and duplicates are scanned as usual.
    """
    scanner = scanner or SecretScanner()
    fields = zip(
        Finding._fields, (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64())
    )
    arrow_type = pa.list_(pa.struct(fields))

    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [[]] * len(texts)
        for row_idx in pc.indices_nonzero(_may_contain_secret(texts)).to_pylist():
            results[row_idx] = scanner.findings(texts[row_idx].as_py())
        return pa.array(results, arrow_type)

    findings_col = columnar.apply_to_column(
        scan_batch, valid_utf8_text(), FINDINGS_SCHEMA
    )
    return docs.select(doc_id(), findings_col.alias("findings"))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner | None = None, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``, keeping all rows and columns of ``docs``.

    Overlapping findings are merged into one marker. Null text stays null.
    """
    scanner = scanner or SecretScanner()

    def redact_text(text: str) -> str:
        parts, cursor = [], 0
        for finding in scanner.findings(text):
            if finding.start > cursor or not parts:
                parts += [text[cursor : finding.start], marker]
            cursor = max(cursor, finding.stop)
        return "".join(parts) + text[cursor:]

    def redact_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = _may_contain_secret(texts)
        redacted = pa.array(
            map(redact_text, texts.filter(candidate_mask).to_pylist()), texts.type
        )
        return pc.replace_with_mask(texts, candidate_mask, redacted)

    text_col = F.expr("make_valid_utf8(string(text))")
    return with_text(docs, columnar.apply_to_column(redact_batch, text_col, "STRING"))


def _may_contain_secret(texts: pa.Array) -> pa.Array:
    combined_pattern = "|".join(
        [*(pattern for _, pattern, _ in SECRET_PATTERNS), *CONTEXT_PATTERNS]
    )
    return pc.match_substring_regex(texts, combined_pattern).fill_null(False)


def _values(pattern: str, text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span(match.lastindex) for match in re.finditer(pattern, text, re.ASCII)
    )
