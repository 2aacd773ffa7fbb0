import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm import cutting_stock, queries
from clickloom.llm.packing import assemble_sequences, pack_documents
from clickloom.llm.tokens import vocabulary_path
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_ROWS, collect_multiset, documents


@pytest.fixture(scope="module")
def byte_pairs() -> str:
    return vocabulary_path(queries.BYTE_VOCABULARY)


def sequence_sizes(placements, capacity) -> list[int]:
    """Return sequence sizes, asserting ``(sequence, offset, length)`` placements are contiguous."""
    sizes = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == sizes[sequence] and 0 < length <= capacity - offset
        sizes[sequence] += length
    assert list(sizes) == list(range(len(sizes)))
    return list(sizes.values())


def test_lp_relaxation_reaches_known_optimum(monkeypatch):
    monkeypatch.setattr(cutting_stock, "GAP", 1e-6)
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, amounts = cutting_stock.solve_lp_relaxation(sizes, demand, 100)
    assert amounts.sum() == pytest.approx(452.25)
    assert (
        amounts @ patterns == pytest.approx(demand) and (patterns @ sizes <= 100).all()
    )


def test_pricing_problem_finds_optimal_pattern():
    sizes = np.array([3, 4, 7, 9])
    rng = np.random.default_rng(0)
    feasible_patterns = np.array(
        [p for p in product(range(8), repeat=4) if 0 < np.dot(p, sizes) <= 22]
    )
    for prices in rng.normal(0.5, 0.5, (30, 4)):
        best_value = (
            cutting_stock.solve_pricing_problem(sizes, prices, 22) @ prices
        ).max()
        assert best_value == pytest.approx((feasible_patterns @ prices).max())


@settings(deadline=None, max_examples=40)
@given(st.data(), st.sampled_from([1, 10, 777]), st.sampled_from([0, 0.05, 1]))
def test_each_piece_is_placed_exactly_once(data, capacity, max_padding):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 30), max_size=9)
    )
    ranks, placements = defaultdict(list), []
    for plan in cutting_stock.plan_placements(histogram, capacity, max_padding):
        for step in range(plan.count):
            ranks[plan.length].append(plan.first_rank + step)
            sequence, offset = divmod(plan.origin + step * plan.stride, capacity)
            placements.append((sequence, offset, min(plan.length, capacity - offset)))
            if offset + plan.length > capacity:
                placements.append((sequence + 1, 0, offset + plan.length - capacity))
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    sequence_sizes(placements, capacity)


def test_plan_size_is_independent_of_corpus_size():
    assert cutting_stock.plan_placements({1536: 10**11, 256: 2 * 10**11}, 2048, 0) == [
        (1536, 0, 10**11, 0, 2048),
        (256, 0, 10**11, 1536, 2048),
        (256, 10**11, 10**11, 1792, 2048),
    ]


def test_query_packs_each_token_once_with_low_padding(
    spark, tiny_dir, corpus, byte_pairs
):
    tokenizer = Tokenizer.from_file(byte_pairs)
    ids_by_doc = {
        doc_id: plain.encode_text(tokenizer, text, 1) for doc_id, text in corpus
    }
    pieces = sorted(queries.packed_pieces(spark, tiny_dir).collect())
    packed_counts = Counter()
    for doc_id, start, length, checksum, total_tokens, *_ in pieces:
        assert (start, total_tokens) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            plain.token_ids_to_bytes(ids_by_doc[doc_id][start : start + length])
        )
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    sizes = sequence_sizes([(p.sequence_id, p.offset, p.length) for p in pieces], 2048)
    assert np.mean(sizes[:-1]) > 0.99 * 2048
    assert sum(piece.start % 2048 > 0 for piece in pieces) < 0.05 * len(corpus)


def test_edge_case_packing_is_independent_of_partitioning(spark, byte_pairs):
    tokenizer = Tokenizer.from_file(byte_pairs)
    input_dfs = (
        documents(spark, EDGE_CASE_ROWS, n_partitions) for n_partitions in (1, 5)
    )
    pieces_df, repartitioned_pieces_df = (
        pack_documents(docs, byte_pairs, end_id=1, capacity=96) for docs in input_dfs
    )
    assert collect_multiset(pieces_df) == collect_multiset(repartitioned_pieces_df)
    sizes = sequence_sizes(
        collect_multiset(pieces_df, "sequence_id", "offset", "length").elements(), 96
    )
    sequences = sorted(assemble_sequences(pieces_df, pad_id=-1, capacity=96).collect())
    assert [len(row.ids) for row in sequences] == [
        n if n.bit_count() == 1 else 96 for n in sizes
    ]
    assert Counter(
        token for row in sequences for token in row.ids[: row.n_tokens]
    ) == Counter(
        token
        for _, text in EDGE_CASE_ROWS
        for token in plain.encode_text(tokenizer, text, 1)
    )
