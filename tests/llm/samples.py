"""Synthetic documents for tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from clickloom.sources.tables import create_small_table

# Internal and output column names used by the operators. Input columns may collide with these.
CONFLICTING_COLUMN_NAMES = """ordinal version row start stop content matches cut found block salt identity
    fingerprint node family length ids kept score n_words component_id shard place""".split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate multiline text made of sentences of random words."""
    rng = random.Random(seed)
    separators = [" "] * 16 + [", ", ". ", ". ", ".\n"]
    digits_to_letters = str.maketrans("0123456789", "aeiotnrslé")
    words = (
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(n_words)
    )
    return (
        "".join(word + rng.choice(separators) for word in words).rstrip(" ,.\n") + "."
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "one"),
    (6, "É É\u00a0x 中文 😀 \x00 a\x1cb"),
    (7, generate_text(1, 120)),
    (7, generate_text(1, 120)),
    (8, generate_text(2, 90)),
    (8, generate_text(3, 70)),
    (None, generate_text(4, 80)),
    (None, generate_text(2, 90)),
    (None, None),
    (-(2**63), generate_text(5, 60)),
    (2**63 - 2, generate_text(5, 60)),
    (9, "z" * 70_000),
    (10, generate_text(6, 60_000)),
]


def documents(spark, rows, n_partitions: int = 3):
    """Create a DataFrame of IDs and texts, plus extra columns to expose name collisions."""
    df = create_small_table(spark, rows, "doc_id BIGINT, text STRING").repartition(
        n_partitions
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def collect_multiset(df, *columns) -> Counter:
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
