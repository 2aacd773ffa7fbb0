"""Compute each row's connected component and link count from pairwise block comparisons.

Identical rows share a ``fingerprint`` and are compared only once, as a single weighted *node*. The
full edge list is never materialised: each task reduces its links to counts and a spanning forest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm import columnar
from clickloom.llm.corpus import MaterialiseFn
from clickloom.operators.concurrency import shuffle_tasks
from clickloom.operators.counts import summarise

FOREST_BYTES = 8 << 20


class WeightedNodes(NamedTuple):
    """Node ids and the number of rows each node represents."""

    nodes: np.ndarray
    weights: np.ndarray


class AdjacencyTile(NamedTuple):
    """A boolean adjacency matrix, ``linked``, between the ``left`` and ``right`` nodes."""

    left: WeightedNodes
    right: WeightedNodes
    linked: np.ndarray


# Compares two blocks, or a block with itself if the second is None. Yields each link exactly once.
CompareFn = Callable[[dict, dict | None], Iterator[AdjacencyTile]]


def deduplicate_nodes(rows: DataFrame, *content: str) -> DataFrame:
    """Return one ``node`` per fingerprint, with its ``weight`` and minimum ``identity``.

    Materialise the result before use, as node ids are non-deterministic.
    """
    nodes = summarise(
        rows.filter("fingerprint IS NOT NULL"),
        ["fingerprint"],
        "count(*) AS weight",
        "min(identity) AS identity",
        *(f"first({name}) AS {name}" for name in content),
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def tally_links(blocks: DataFrame, pairs: DataFrame, compare: CompareFn) -> DataFrame:
    """Count links within blocks and between paired blocks, returning ``node, parent, links``.

    Each row of ``pairs`` holds two distinct ``block`` ids, ``low`` and ``high``. A pair is a
    bounded unit of work and pairs are partitioned evenly, so large clusters of similar rows do not
    cause skew. A ``settled`` block's internal links are already known, so it is only compared with
    the blocks it is paired with.
    """

    def select_join_side(name: str) -> DataFrame:
        return blocks.select(
            F.col("block").alias(name), F.struct("*").alias(f"{name}_block")
        )

    def compare_blocks(batches: columnar.Batches) -> columnar.Batches:
        for row in columnar.iter_single_row_batches(batches):
            low, high = row["low_block"][0].as_py(), row["high_block"][0].as_py()
            yield from (
                _count_links(*tile) for tile in compare(low, high) if tile.linked.any()
            )

    cross_pairs = pairs.join(select_join_side("low"), "low").join(
        select_join_side("high"), "high"
    )
    cross_pairs = cross_pairs.repartition(
        shuffle_tasks(blocks.sparkSession), "low", "high"
    )
    self_pairs = select_join_side("low").filter("NOT low_block.settled")
    comparisons = cross_pairs.unionByName(self_pairs, allowMissingColumns=True)
    return comparisons.select("low_block", "high_block").mapInArrow(
        lambda batches: _contract_edges(compare_blocks(batches)),
        "node BIGINT, parent BIGINT, links BIGINT",
    )


def label_rows(
    rows: DataFrame,
    nodes: DataFrame,
    partial_counts: DataFrame,
    materialise: MaterialiseFn,
) -> DataFrame:
    """Add ``n_links`` and ``head``, the minimum ``identity`` in each row's connected component.

    Rows with the same fingerprint are linked to each other. Rows with a null one have no links.
    """
    link_counts = summarise(partial_counts, ["node"], "sum(links) AS links")
    roots = connected_components(partial_counts.select("node", "parent"), materialise)
    node_components = materialise(
        nodes.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "fingerprint",
            "identity",
            "weight - 1 + coalesce(links, 0) AS n_links",
            "coalesce(parent, node) AS root",
        )
    )
    labels = with_min_per_key(node_components, "root", "identity", "head").drop(
        "root", "identity"
    )
    salted_rows = _add_salt(rows.filter("fingerprint IS NOT NULL"), "identity")
    salted_labels = (
        salted_rows.select("fingerprint", "salt").distinct().join(labels, "fingerprint")
    )
    singletons = rows.filter("fingerprint IS NULL").selectExpr(
        "*", "0L AS n_links", "identity AS head"
    )
    return (
        salted_rows.join(salted_labels, ["fingerprint", "salt"])
        .drop("salt")
        .unionByName(singletons)
    )


def connected_components(edges: DataFrame, materialise: MaterialiseFn) -> DataFrame:
    """Map each non-root ``node`` to the smallest node in its component, as ``parent``.

    ``edges`` has the columns ``node, parent``. Alternates the large-star and small-star steps of
    Kiveris et al. (2014) until only stars remain. Neither step adds edges, and even long paths
    converge in few iterations.
    """
    while True:
        edges = materialise(
            edges.mapInArrow(_contract_edges, edges.schema).filter("node != parent")
        )
        symmetric_edges = edges.union(edges.select("parent", "node"))
        neighbours = summarise(
            symmetric_edges, ["node"], "min(parent) AS parent", "max(parent) AS largest"
        ).filter("parent < node")
        if not neighbours.filter("largest != parent").count():
            return neighbours.select("node", "parent")
        large_star = with_min_per_key(
            symmetric_edges, "node", "parent", "smallest"
        ).filter("parent > node")
        large_star = materialise(
            large_star.selectExpr("parent AS node", "least(node, smallest) AS parent")
        )
        edges = with_min_per_key(large_star, "node", "parent", "smallest").selectExpr(
            "if(parent = smallest, node, parent) AS node", "smallest AS parent"
        )


def with_min_per_key(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add the minimum ``value`` per ``key`` as column ``name``, salting the key to avoid skew."""
    salted = _add_salt(rows, value)
    partial_mins = summarise(salted, [key, "salt"], f"min({value}) AS {name}")
    key_mins = partial_mins.withColumn(
        name, F.expr(f"min({name}) OVER (PARTITION BY {key})")
    )
    return salted.join(key_mins, [key, "salt"]).drop("salt")


def _add_salt(rows: DataFrame, value: str) -> DataFrame:
    n_salts = shuffle_tasks(rows.sparkSession)
    return rows.selectExpr("*", f"pmod(xxhash64({value}), {n_salts}) AS salt")


def _count_links(
    left: WeightedNodes, right: WeightedNodes, adjacency: np.ndarray
) -> pa.RecordBatch:
    nodes = np.concatenate([left.nodes, right.nodes])
    link_counts = np.concatenate([adjacency @ right.weights, left.weights @ adjacency])
    rows, columns = np.nonzero(adjacency)
    parents = nodes[_find_component_roots(len(nodes), rows, columns + len(left.nodes))]
    return pa.record_batch(
        {"node": nodes, "parent": parents, "links": link_counts}
    ).filter(link_counts > 0)


def _contract_edges(batches: columnar.Batches) -> columnar.Batches:
    """Contract each bounded batch of edges to one star per component, summing any ``links``."""
    for edges in columnar.rebatch(batches, "node", FOREST_BYTES):
        endpoints = [columnar.numbers(edges[name]) for name in ("node", "parent")]
        nodes, (child, parent) = np.unique(np.stack(endpoints), return_inverse=True)
        stars = {
            "node": nodes,
            "parent": nodes[_find_component_roots(len(nodes), child, parent)],
        }
        if "links" in edges.column_names:
            stars["links"] = np.bincount(child, edges["links"], len(nodes)).astype(
                np.int64
            )
        yield pa.record_batch(stars)


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
