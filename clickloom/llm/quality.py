"""Quality filtering: remove non-prose lines, then drop documents that lost too much text.

Each document is assessed independently in the task that reads it, so no shuffle is needed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm import columnar
from clickloom.llm.corpus import doc_id, valid_utf8_text, with_text
from clickloom.llm.ngrams import split_words

SYMBOLS = b"#*$%&|<>"
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？।۔؟]"""
MENU_SEPARATOR_PATTERN = r"[|•·›]| [>»/] "

# Common web page boilerplate. NAVIGATION_LINES match whole lines; BOILERPLATE_PHRASES, substrings.
NAVIGATION_LINES = (
    "home",
    "menu",
    "next",
    "previous",
    "search",
    "share",
    "log in",
    "sign in",
    "sign up",
    "read more",
    "back to top",
    "skip to content",
    "skip to main content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

ASSESSMENT_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, base_failed BOOLEAN, kept BOOLEAN, n_navigation_lines BIGINT, "
    "n_boilerplate_lines BIGINT, n_punctuation_lines BIGINT, lost_share DOUBLE, cleaned_text STRING"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter settings. A non-blank line is removed under the first rule it violates.

    - *navigation*: it is a menu of short entries, or just a link label.
    - *boilerplate*: it duplicates an earlier line, or contains a boilerplate phrase and has at
      most ``notice_words`` words.
    - *punctuation*: it has no sentence-ending punctuation, or it has two or more symbols or
      exclamation marks and at least one for every two words.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are covered by repeated trigrams. Otherwise it is kept
    unless the removed lines account for more than ``max_loss`` of its non-whitespace characters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss: float = 0.4
    menu_entry_words: int = 3
    notice_words: int = 25
    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, ``kept`` flag and ``cleaned_text``.

    See ``ASSESSMENT_SCHEMA`` for the columns. Words are split on ASCII whitespace, and lines on
    line feeds. Base metrics are computed on the original text. Null text is treated as empty and
    therefore fails. Null ids and duplicate rows are assessed like any other row.
    """
    return docs.select(doc_id(), _build_assessment_column(rules).alias("found")).select(
        "doc_id", "found.*"
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all their columns and the cleaned text."""
    passing_docs = docs.withColumn("text", _build_assessment_column(rules)).filter(
        "text.kept"
    )
    return with_text(passing_docs, F.col("text.cleaned_text"))


def _build_assessment_column(rules: QualityRules) -> Column:
    return columnar.apply_to_column(
        lambda texts: _assess_batch(texts, rules), valid_utf8_text(), ASSESSMENT_SCHEMA
    )


def _assess_batch(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    doc_lines = pc.split_pattern(texts, "\n")
    lines = doc_lines.flatten()
    line_counts = columnar.get_list_lengths(doc_lines)
    words, words_per_line = split_words(lines)
    chars_per_line = columnar.sum_by_row(
        pc.utf8_length(words).to_numpy(), columnar.lengths_to_offsets(words_per_line)
    )

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return columnar.sum_by_row(values, columnar.lengths_to_offsets(line_counts))

    is_duplicate = words_per_line > 0
    line_keys = columnar.lengths_to_row_indices(line_counts) << 32 | _dictionary_encode(
        lines
    )
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    violations = _flag_line_violations(lines, words_per_line, is_duplicate, rules)
    is_valid = ~np.logical_or.reduce(list(violations.values()))
    valid_lines = columnar.to_list_array(
        lines.filter(is_valid), columnar.lengths_to_offsets(sum_by_document(is_valid))
    )

    n_words = sum_by_document(words_per_line)
    word_chars = sum_by_document(chars_per_line)
    n_repeat_words = _count_repeated_words(_dictionary_encode(words), n_words)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    removed_fraction = sum_by_document(chars_per_line * ~is_valid) / np.maximum(
        word_chars, 1
    )
    return columnar.to_struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=_count_bytes(texts, SYMBOLS),
        n_dup_lines=sum_by_document(is_duplicate),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (removed_fraction <= rules.max_loss),
        **{
            f"n_{name}_lines": sum_by_document(mask)
            for name, mask in violations.items()
        },
        lost_share=removed_fraction,
        cleaned_text=pc.binary_join(valid_lines, "\n"),
    )


def _flag_line_violations(
    lines: pa.Array, n_words: np.ndarray, is_duplicate: np.ndarray, rules: QualityRules
) -> dict[str, np.ndarray]:
    def matches(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)

    def matches_any(phrases: tuple[str, ...], template: str) -> np.ndarray:
        return matches(template.format("|".join(map(re.escape, phrases)))) & bool(
            phrases
        )

    n_separators = columnar.numbers(
        pc.count_substring_regex(lines, MENU_SEPARATOR_PATTERN)
    )
    is_menu = (n_separators >= 2) & (
        n_words - n_separators <= rules.menu_entry_words * (n_separators + 1)
    )
    is_navigation = is_menu | matches_any(
        rules.navigation_lines, r"(?i)^[\pP\pS\s]*(?:{})[\pP\pS\s]*$"
    )
    is_notice = (n_words <= rules.notice_words) & matches_any(
        rules.boilerplate_phrases, "(?i){}"
    )
    is_boilerplate = (is_duplicate | is_notice) & ~is_navigation
    n_symbols = _count_bytes(lines, SYMBOLS + b"!")
    fails_punctuation = (n_words > 0) & (
        ~matches(SENTENCE_END_PATTERN) | ((n_symbols >= 2) & (2 * n_symbols >= n_words))
    )
    return {
        "navigation": is_navigation,
        "boilerplate": is_boilerplate,
        "punctuation": fails_punctuation & ~is_navigation & ~is_boilerplate,
    }


def _count_repeated_words(word_ids: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
    """Count, per document, the words covered by a trigram that repeats within that document."""
    offsets = columnar.lengths_to_offsets(doc_lengths)
    n_trigrams = np.maximum(doc_lengths - 2, 0)
    starts = columnar.concat_ranges(offsets[:-1], n_trigrams)
    vocab_size = word_ids.max(initial=0) + 1
    bigram_keys = (
        columnar.lengths_to_row_indices(n_trigrams) * vocab_size + word_ids[starts]
    ) * vocab_size + word_ids[starts + 1]
    trigram_keys = (
        np.unique(bigram_keys, return_inverse=True)[1] * vocab_size
        + word_ids[starts + 2]
    )
    _, inverse, occurrences = np.unique(
        trigram_keys, return_inverse=True, return_counts=True
    )
    covered = np.zeros(len(word_ids), bool)
    covered[starts[occurrences[inverse] > 1, None] + np.arange(3)] = True
    return columnar.sum_by_row(covered, offsets)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return columnar.numbers(values.dictionary_encode().indices)


def _count_bytes(texts: pa.Array, target_bytes: bytes) -> np.ndarray:
    content, offsets = columnar.unpack_binary(texts)
    return columnar.sum_by_row(columnar.isin_bytes(content, target_bytes), offsets)
