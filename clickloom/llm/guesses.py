"""Estimate password strength as the guesses needed by an attacker who knows common patterns.

Based on zxcvbn (Wheeler, 2016): the value is segmented into words, dates, repeats, keyboard walks
and brute-force spans so as to minimise the product of their guess counts. Costs are base-10
logarithms of guess counts, and the running time is linear in the length of the value.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator, Sequence
from math import inf, log10
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

# Words commonly used in passwords and placeholders, most likely first.
COMMON_WORDS = tuple("""
    password 123456 qwerty 123 1234 12345 admin test secret changeme example default none null true
    false your my the here token key api user pass root guest login welcome letmein dummy sample
    placeholder redacted hidden required optional string value insert replace enter todo foo bar abc
    hello love iloveyou master access dragon monkey shadow sunshine princess football baseball
    soccer hockey superman batman freedom whatever trust money computer internet server database
    system service company office private public local demo temp new old spring summer autumn winter
    january february march april may june july august september october november december monday
    friday sunday red blue green black white orange purple apple banana coffee cookie cheese pepper
    tiger horse cat dog angel flower happy lucky magic star moon world home family michael daniel
    thomas robert jessica
    """.split())
# US keyboard rows as (unshifted, shifted). Each row is offset half a key right of the one above.
KEYBOARD_ROWS = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
KEY_POSITIONS = {
    key: complex(2 * column + row, row)
    for row, layers in enumerate(KEYBOARD_ROWS)
    for layer in layers
    for column, key in enumerate(layer)
}
ADJACENT_KEY_OFFSETS = (2, -2, 1 + 1j, 1 - 1j, -1 + 1j, -1 - 1j)
# Maps uppercase letters and leetspeak substitutions to lowercase letters.
LEET_TRANSLATION = str.maketrans(
    ascii_uppercase + "@4310$57!", ascii_lowercase + "aaeiossti"
)

YEAR = r"(?:19|20)\d\d"
MONTH = "(?:0[1-9]|1[0-2])"
DAY = r"(?:0[1-9]|[12]\d|3[01])"
DATE_PATTERNS = (
    (re.compile(YEAR, re.ASCII), 200),
    (re.compile(rf"{YEAR}([-./]?){MONTH}\1{DAY}", re.ASCII), 200 * 366),
    (re.compile(rf"{DAY}([-./]?){MONTH}\1(?:{YEAR}|\d\d)", re.ASCII), 200 * 366),
    (re.compile(rf"{MONTH}([-./]?){DAY}\1(?:{YEAR}|\d\d)", re.ASCII), 200 * 366),
)
LAZY_REPEAT_PATTERN = re.compile(r"(.{1,32}?)\1+", re.DOTALL)
GREEDY_REPEAT_PATTERN = re.compile(r"(.{1,32})\1+", re.DOTALL)
MAX_KEYBOARD_WALK_LENGTH = 24
SEGMENT_KINDS = ("brute", "word", "date", "walk", "repeat")
# Penalty for each additional segment, since it could be of any kind.
SEGMENT_COST = log10(len(SEGMENT_KINDS))


class Segment(NamedTuple):
    kind: str
    start: int
    stop: int
    cost: float


class PasswordStrengthEstimator:
    """Estimates the cost of guessing a value from a ranked word list, most likely word first."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        normalised = [word.translate(LEET_TRANSLATION) for word in words]
        self.ranks = {
            word: rank for rank, word in reversed(list(enumerate(normalised, 1)))
        }
        self.beginnings = {
            word[:size] for word in normalised for size in range(1, len(word) + 1)
        }

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum cost of ``value`` and the segmentation that achieves it."""
        # For each i, track the minimum cost of value[:i] and its last segment's start and kind.
        min_costs = array("d", [-SEGMENT_COST]) + array("d", [inf]) * len(value)
        starts = array("i", [0]) * len(min_costs)
        kinds = bytearray(len(min_costs))

        def update_min_cost(kind: str, start: int, stop: int, cost: float) -> None:
            if (total := min_costs[start] + SEGMENT_COST + cost) < min_costs[stop]:
                min_costs[stop], starts[stop], kinds[stop] = (
                    total,
                    start,
                    SEGMENT_KINDS.index(kind),
                )

        repeats = self.repeats(value)
        repeat = next(repeats, None)
        brute_start, brute_cost = 0, 0.0
        for pos, character in enumerate(value):
            # Brute-force cost is additive per character, so only the best open span is tracked.
            if min_costs[pos] < min_costs[brute_start] + brute_cost:
                brute_start, brute_cost = pos, 0.0
            brute_cost += brute_force_cost(character)
            update_min_cost("brute", brute_start, pos + 1, brute_cost)
            for segment in self.patterns_at(value, pos):
                update_min_cost(*segment)
            while repeat and repeat.start == pos:
                update_min_cost(*repeat)
                repeat = next(repeats, None)

        segments, stop = [], len(value)
        while stop:
            cost = min_costs[stop] - min_costs[starts[stop]] - SEGMENT_COST
            segments.append(
                Segment(SEGMENT_KINDS[kinds[stop]], starts[stop], stop, cost)
            )
            stop = starts[stop]
        return max(min_costs[-1], 0.0), segments[::-1]

    def patterns_at(self, value: str, start: int) -> Iterator[Segment]:
        """Yield the dictionary words, dates and keyboard walks that begin at ``start``."""
        for stop in range(start + 1, len(value) + 1):
            token = value[start:stop]
            if (word := token.translate(LEET_TRANSLATION)) not in self.beginnings:
                break
            if word in self.ranks:
                yield Segment(
                    "word",
                    start,
                    stop,
                    log10(self.ranks[word] * _count_spelling_variants(token)),
                )
        if value[start].isdigit():
            for pattern, guesses in DATE_PATTERNS:
                if date_match := pattern.match(value, start):
                    yield Segment("date", start, date_match.end(), log10(guesses))
        yield from _find_keyboard_walks(value, start)

    def repeats(self, value: str) -> Iterator[Segment]:
        """Yield repeats ordered by start. Guesses are the base token's times the repeat count."""
        matches = (
            pattern.finditer(value)
            for pattern in (LAZY_REPEAT_PATTERN, GREEDY_REPEAT_PATTERN)
        )
        for match in heapq.merge(*matches, key=re.Match.start):
            base_token = match[1][: (match[1] * 2).index(match[1], 1)]
            cost = self.cheapest(base_token)[0] + log10(len(match[0]) / len(base_token))
            yield Segment("repeat", *match.span(), cost)


def brute_force_cost(character: str) -> float:
    return log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _count_spelling_variants(token: str) -> int:
    """Estimate how many capitalisation and leetspeak variants must be tried to reach ``token``."""
    n_upper = sum(map(str.isupper, token))
    is_common_casing = token.isupper() or (n_upper == 1 and token[0].isupper())
    return 2 ** (
        (1 if is_common_casing else n_upper) + sum(not char.isalpha() for char in token)
    )


def _find_keyboard_walks(value: str, start: int) -> Iterator[Segment]:
    """Yield keyboard walks from ``start``, scored on start key, length and a direction per turn."""
    turns, direction = 0, None
    for pos in range(start + 1, min(len(value), start + MAX_KEYBOARD_WALK_LENGTH)):
        offset = KEY_POSITIONS.get(value[pos], inf) - KEY_POSITIONS.get(
            value[pos - 1], -inf
        )
        if offset not in ADJACENT_KEY_OFFSETS:
            return
        turns = turns + (offset != direction)
        direction = offset
        if (length := pos + 1 - start) >= 3:
            guesses = len(KEY_POSITIONS) * length * len(ADJACENT_KEY_OFFSETS) ** turns
            yield Segment("walk", start, pos + 1, log10(guesses))
