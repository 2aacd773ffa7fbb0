import random

import pytest

from clickloom.llm import jaccard, linking, ngrams, queries
from clickloom.llm.corpus import workspace
from clickloom.sources.tables import create_small_table
from tests.llm import plain
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    apply_random_edits,
    generate_text,
)


@pytest.mark.parametrize("size, threshold", [(3, "0.9"), (5, "0.8")])
def test_split_groups_chains_and_edge_cases_match_brute_force(
    spark, monkeypatch, as_if_large, size, threshold
):
    monkeypatch.setattr(jaccard, "GROUP_MEMBERS", 7)
    monkeypatch.setattr(jaccard, "MATRIX_CELLS", 500)
    monkeypatch.setattr(ngrams, "BLOCK_BYTES", 20_000)
    words = [f"w{n}" for n in range(400)]
    rows = EDGE_CASE_ROWS + [
        (100 + n, apply_random_edits(generate_text(30, 200), n, n % 7))
        for n in range(120)
    ]
    rows += [(500 - n, " ".join(words[4 * n : 4 * n + 100])) for n in range(60)]
    rows += [
        (600 + n, f"{generate_text(31, 40)} {generate_text(40 + n, n)}")
        for n in range(20)
    ]
    linked_df = jaccard.link_documents(documents(spark, rows), size, float(threshold))
    assert collect_multiset(linked_df) == plain.jaccard_groups(rows, size, threshold)


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e f g h i j k l"), (2, "A B c d e f g h i j k")]
    rows.append((3, "c d e f g h i j k l"))
    linked_df = jaccard.link_documents(documents(spark, rows), 3, 0.9)
    assert set(collect_multiset(linked_df)) == {
        (1, 10, 1, 1),
        (2, 9, 1, 1),
        (3, 8, 3, 0),
    }


def test_query_matches_brute_force(spark, tiny_dir, corpus):
    assert collect_multiset(
        queries.similar_documents(spark, tiny_dir)
    ) == plain.jaccard_groups(corpus, 3, "0.9")


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    rows = [
        (4, text),
        (3, apply_random_edits(text, 1, 2)),
        (None, text),
        (5, other_text),
        (5, other_text),
        (6, None),
    ]
    docs = documents(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(collect_multiset(deduplicated_df, "doc_id", "text").elements()) == [
        rows[1],
        rows[3],
        rows[5],
    ]


def test_large_candidate_sets_preserve_connected_components(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(jaccard, "GROUP_MEMBERS", 3)
    monkeypatch.setattr(jaccard, "CROWD_GROUPS", 1)
    # These documents share a prefix, but are linked only if they also share three of four suffixes.
    rng = random.Random(1)
    suffixes = [generate_text(50 + n, 30) for n in range(24)]
    rows = [
        (n, " ".join([generate_text(30, 220), *rng.sample(suffixes, 4)]))
        for n in range(120)
    ]
    rows += [
        (200 + n, apply_random_edits(generate_text(31, 200), n, n % 9))
        for n in range(60)
    ]
    rows += [
        (300, generate_text(32, 90)),
        (301, apply_random_edits(generate_text(32, 90), 1, 1)),
        (302, None),
        (303, ""),
    ]
    component_ids = {
        component_id for _, _, component_id, _ in plain.jaccard_groups(rows, 3, "0.8")
    }
    deduplicated_df = jaccard.drop_near_duplicates(documents(spark, rows), 3, 0.8)
    assert 20 < len(component_ids) < 120
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        component_ids
    )


@pytest.fixture
def opened(monkeypatch):
    """Reduce the group size and record the number of group pairs compared in each pass."""
    pair_counts = []

    def tally_links_spy(blocks, pairs, compare):
        pair_counts.append(pairs.count())
        return linking.tally_links(blocks, pairs, compare)

    monkeypatch.setattr(jaccard, "GROUP_MEMBERS", 4)
    monkeypatch.setattr(jaccard, "CROWD_GROUPS", 8)
    monkeypatch.setattr(jaccard, "tally_links", tally_links_spy)
    return pair_counts


def test_deduplicates_large_cluster_with_few_comparisons(spark, opened):
    rows = [(n, f"{generate_text(30, 200)} copy{n}") for n in range(400)]
    deduplicated_df = jaccard.drop_near_duplicates(documents(spark, rows))
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]
    assert sum(opened) < 150, "the 100 groups have 4,950 pairs"


def test_counts_dense_cluster_links_without_all_pairs_comparison(
    spark, opened, as_if_large
):
    rows = [(n, f"{generate_text(30, 200)} copy{n}") for n in range(300)]
    rows += [(300 + n, text) for n, text in rows[:20]]
    rows += [
        (400 + n, apply_random_edits(generate_text(30, 200), n, 1 + n % 6))
        for n in range(18)
    ]
    rows += [(500 + n, f"{generate_text(31, 200)} copy{n}") for n in range(60)]
    rows += [
        (600, generate_text(32, 90)),
        (601, apply_random_edits(generate_text(32, 90), 1, 1)),
        (602, None),
    ]
    linked_df = jaccard.link_documents(documents(spark, rows), 3, 0.9)
    assert collect_multiset(linked_df) == plain.jaccard_groups(rows, 3, "0.9")
    assert sum(opened) < 1000, "the 80 groups of the larger crowd have 3,160 pairs"


def test_connected_components_on_path_and_star_graphs(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(linking, "FOREST_BYTES", 400)
    path = random.Random(0).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((9999, leaf) for leaf in range(1000, 1300))]
    with workspace(spark, "components") as store:
        edges_df = create_small_table(
            spark, edges, "node BIGINT, parent BIGINT"
        ).repartition(8)
        roots = dict(linking.connected_components(edges_df, store).collect())
    star_roots = dict.fromkeys([*range(1001, 1300), 9999], 1000)
    assert roots == dict.fromkeys(range(1, 100), 0) | star_roots
