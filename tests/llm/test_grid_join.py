import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickloom.llm import grid_join, queries
from clickloom.llm.corpus import read_embeddings
from clickloom.sources.tables import create_small_table
from tests.llm import plain
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, collect_multiset

EDGE_CASE_VECTORS = [
    (-1, None, 0),
    (-2, [], 0),
    (-3, [0.0, 0.0, 0.0], 0),
    (-4, [0.0, 0.0, 0.0], 0),
    (-5, [1.0, None, 0.0], 0),
    (-6, [1.0, math.nan, 0.0], 0),
    (-7, [1.0, math.inf, 0.0], 0),
    (-8, [1.0, 0.0, 0.0], None),
    (-9, [1.0, 0.0, 0.0], None),
    (-10, [1.0, 0.0], 0),
    (-11, [9.0, 0.1], 0),
    (-11, [9.0, 0.1], 0),
    (None, [2.0, 0.0], 0),
    (None, [2.0, 0.0, 1.0, 5.0], 0),
]


def vectors(spark, rows):
    df = create_small_table(
        spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
    )
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


@pytest.fixture
def small_blocks(monkeypatch, as_if_large):
    for name, value in {"BLOCK_VECTORS": 20, "LEAF_VECTORS": 4, "FAN_OUT": 4}.items():
        monkeypatch.setattr(grid_join, name, value)


@pytest.fixture
def counts(monkeypatch):
    """Record the number of blocks and the number of block pairs compared."""
    counts = []
    original_tally_links = grid_join.tally_links

    def tally_links_spy(blocks, pairs, compare):
        counts.extend([blocks.count(), pairs.count()])
        return original_tally_links(blocks, pairs, compare)

    monkeypatch.setattr(grid_join, "tally_links", tally_links_spy)
    return counts


def test_prunes_distant_blocks_without_losing_links(spark, small_blocks, counts):
    rng = np.random.default_rng(0)
    points = [
        *rng.normal(size=(400, 3)),
        *rng.normal(5, 0.5, (100, 3)),
        *np.ones((100, 3)),
    ]
    rows = EDGE_CASE_VECTORS + [
        (n, point.tolist(), int(n % 9 == 0)) for n, point in enumerate(points)
    ]
    assert collect_multiset(
        grid_join.link_vectors(vectors(spark, rows))
    ) == plain.cosine_groups(rows, 0.98)
    assert counts[1] < math.comb(counts[0], 2) / 2


def test_counts_dense_cluster_links_without_all_pairs_comparison(
    spark, small_blocks, counts
):
    rng = np.random.default_rng(1)
    core_points = rng.normal(1, 0.01, (900, 6))
    border_points = rng.normal(1, 0.2, (12, 6))
    points = [
        *core_points,
        *core_points[:50],
        *border_points,
        *rng.normal(size=(40, 6)),
    ]
    rows = [(n, point.tolist(), int(n % 10 == 0)) for n, point in enumerate(points)]
    assert collect_multiset(
        grid_join.link_vectors(vectors(spark, rows))
    ) == plain.cosine_groups(rows, 0.98)
    assert counts[1] < math.comb(counts[0], 2) / 3


def test_query_matches_brute_force(spark, tiny_dir):
    rows = [tuple(row) for row in read_embeddings(spark, tiny_dir).collect()]
    assert collect_multiset(
        queries.similar_embeddings(spark, tiny_dir)
    ) == plain.cosine_groups(rows, 0.98)


def test_handles_empty_input(spark):
    assert grid_join.link_vectors(vectors(spark, [])).collect() == []
