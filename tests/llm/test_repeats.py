import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm import queries, repeats, suffixes
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, collect_multiset, documents, generate_text


def assert_matches_brute_force(spark, rows, min_length):
    actual_df = repeats.find_repeats(documents(spark, rows), min_length)
    expected = plain.deduplicate_substrings(rows, min_length)
    assert collect_multiset(
        actual_df.selectExpr("doc_id", "kept", "size(spans)")
    ) == Counter((row[0], *expected[row]) for row in rows)


@settings(deadline=None)
@given(st.lists(st.sampled_from(b"\x00a\xff"), min_size=6, max_size=70).map(bytes))
def test_longest_previous_factors(content):
    starts = np.arange(len(content) - 5)
    factors = suffixes.longest_previous_factors(
        np.frombuffer(content, np.uint8), starts, 6
    )
    for start, factor in enumerate(factors):
        matches = (
            os.path.commonprefix([content[start:], content[n:]]) for n in range(start)
        )
        assert factor == min(6, max(map(len, matches), default=0))


def test_edge_case_rows_and_match_boundaries(spark):
    passage = generate_text(20, 200).replace("é", "e")
    rows = EDGE_CASE_ROWS + [
        (20, passage),
        (21, f"<{passage[:99]}>"),
        (22, f"[{passage[:100]}]"),
        (23, passage[:60]),
        (24, passage[60:120]),
        (25, "q" * 100),
        (26, "w" * 101),
        (27, "xy" * 51),
        (28, passage[300:400] + passage[100:200]),
    ]
    assert_matches_brute_force(spark, rows, 100)


@pytest.mark.parametrize("length", [1, 12, 40])
def test_anchors_spanning_multiple_blocks(spark, monkeypatch, as_if_large, length):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(repeats, "SCAN_BYTES", 3000)
    monkeypatch.setattr(suffixes, "TILE", 500)
    rng = random.Random(length)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    rows = [
        (n, f"{generate_noise()}a line that all share{generate_noise()}")
        for n in rng.sample(range(999), 300)
    ]
    assert_matches_brute_force(spark, rows, length)


def test_repeated_passages_query_matches_brute_force(spark, tiny_dir, corpus):
    expected = Counter(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            num_spans,
            sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (deduped, num_spans) in plain.deduplicate_substrings(
            corpus, 100
        ).items()
    )
    assert collect_multiset(queries.repeated_passages(spark, tiny_dir)) == expected


def test_remove_repeats_preserves_columns_and_character_boundaries(spark):
    docs_df = documents(
        spark, [(1, "same text é one"), (2, "> same text è two"), (3, None)]
    )
    cleaned_df = repeats.remove_repeats(docs_df, 8)
    assert cleaned_df.columns == docs_df.columns
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        1: "same text é one",
        2: ">  two",
        3: None,
    }
