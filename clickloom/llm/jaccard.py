"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

1. Compute each shingle's document frequency. A document with too many unshared shingles cannot
   reach the threshold with any other. Identical sets are deduplicated into one node.
2. Partition similar documents into groups of bounded size. Each group stores the union of its
   shingles, which is its column of the matrix.
3. Generate candidate group pairs by prefix filtering: two linked documents must share one of their
   rarest shingles, so only those matrix rows are needed. Common shingles are never join keys.
4. A document's overlap with a group's union is an upper bound on its overlap with each member.
   Compute exact overlaps only where that bound reaches the threshold.

A large cluster of near duplicates makes all its group pairs candidates. Deduplication only needs
connected components, so it skips pairs already known to be connected. Link counting skips pairs in
the cluster's *core*, whose members are so close to one pivot set that they form a clique.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clickloom.errors import ConfigurationError
from clickloom.llm import columnar
from clickloom.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    MaterialiseFn,
    to_keyed_rows,
    small_batches,
    workspace,
)
from clickloom.llm.linking import (
    WeightedNodes,
    AdjacencyTile,
    connected_components,
    deduplicate_nodes,
    label_rows,
    tally_links,
)
from clickloom.llm.ngrams import (
    WordBlock,
    join_ngram_counts,
    hash_ngrams,
    build_word_blocks,
)
from clickloom.operators.counts import summarise
from clickloom.operators.joins import size_aware_join
from clickloom.operators.ranking import over, sum_preceding
from clickloom.sources.storage import materialize

GROUP_MEMBERS = 1024
GROUP_BYTES = 4 << 20
MATRIX_CELLS = 4 << 20

# A signature is treated as a hot key if its documents fill more than this many groups. Below that,
# comparing all their pairs is cheaper than a second pass.
CROWD_GROUPS = 64

# Groups with the same ``family`` need not be compared. A component's ``family`` is its root node.
NO_FAMILY = -1
COMPARED_ALREADY = -(2**63)

# Finds links between nodes and returns materialised link counts in the ``tally_links`` schema.
LinkSearchFn = Callable[[DataFrame, Fraction, MaterialiseFn], DataFrame]


def link_documents(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, n_links`` per row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct
    n-grams of ``shingle_words`` words, or a single shingle of all its words if it is shorter. Two
    rows are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its own.

    Null or blank text has no shingles or links. Rows are compared by text only, so repeated rows
    are treated like any other duplicate. A null id is used as the component id only if the
    component has no other id.
    """
    clustered = _cluster_documents(docs, shingle_words, threshold, _find_all_links)
    return clustered.selectExpr(
        "identity.doc_id", "n_shingles", "head.doc_id component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``link_documents`` component, with all columns."""
    clustered = _cluster_documents(docs, shingle_words, threshold, _find_spanning_links)
    canonical = clustered.filter("identity = head").select("head.*")
    distinct = to_keyed_rows(docs).dropDuplicates(list(DOCUMENT_KEY_COLUMNS))
    return distinct.join(
        canonical.select(*DOCUMENT_KEY_COLUMNS).distinct(),
        list(DOCUMENT_KEY_COLUMNS),
        "semi",
    ).select("row.*")


def _cluster_documents(
    docs: DataFrame, size: int, threshold: float, find_links: LinkSearchFn
) -> DataFrame:
    if size < 1 or not 0 < threshold <= 1:
        raise ConfigurationError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    share = Fraction(threshold).limit_denominator(1_000_000)
    with small_batches(docs.sparkSession), workspace(
        docs.sparkSession, "jaccard"
    ) as store:
        shingle_sets = _build_shingle_sets(docs, size, share, store)
        nodes = store(
            deduplicate_nodes(shingle_sets, "n_shingles", "signature", "shared")
        )
        rows = shingle_sets.select("identity", "n_shingles", "fingerprint")
        return materialize(
            label_rows(rows, nodes, find_links(nodes, share, store), store)
        )


def _find_all_links(
    nodes: DataFrame, share: Fraction, store: MaterialiseFn
) -> DataFrame:
    """Count every link exactly once. Counts within a cluster's core are derived from its size."""
    groups = store(_group_nodes(nodes.withColumn("family", F.lit(NO_FAMILY)), share))
    largest_block_expr = "max_by(block, struct(fullness, block)) AS block"
    hot_signatures = summarise(
        groups, ["signature"], "sum(fullness) AS filled", largest_block_expr
    )
    hot_signatures = hot_signatures.filter(f"filled > {CROWD_GROUPS}")
    if hot_signatures.isEmpty():
        return store(_count_group_links(groups, _find_candidate_pairs(groups), share))

    matrix = groups.select("block", "signature", "members", "shingles", "cells")
    pivots = matrix.join(hot_signatures, "block", "semi").mapInArrow(
        _compute_pivots, "signature BIGINT, majority ARRAY<BIGINT>"
    )
    members = store(
        size_aware_join(matrix, pivots, ["signature"]).mapInArrow(
            partial(_mark_cores, share=share),
            "signature BIGINT, node BIGINT, weight BIGINT, in_core BOOLEAN",
        )
    )
    core_members = members.filter("in_core")
    core_totals = summarise(
        core_members, ["signature"], "min(node) AS parent", "sum(weight) AS total"
    )
    core_links = store(
        size_aware_join(core_members, core_totals, ["signature"]).selectExpr(
            "node", "parent", "total - weight links"
        )
    )
    core_nodes = nodes.join(core_links.selectExpr("node", "parent AS family"), "node")
    non_core_nodes = nodes.join(members.filter("NOT in_core"), "node", "semi")
    non_core_nodes = non_core_nodes.withColumn("family", F.lit(NO_FAMILY))
    other_groups = groups.join(members.selectExpr("node AS block"), "block", "anti")
    groups = store(
        _group_nodes(core_nodes, share).union(_group_nodes(non_core_nodes, share))
    ).unionByName(other_groups)
    return core_links.union(
        store(_count_group_links(groups, _find_cross_family_pairs(groups), share))
    )


def _find_spanning_links(
    nodes: DataFrame, share: Fraction, store: MaterialiseFn
) -> DataFrame:
    """Find links that give the same components as ``_find_all_links``, but not the same counts.

    The first pass compares each overflow group of a hot signature only with its predecessor. The
    second regroups those signatures' nodes by the components found so far, and compares every pair
    that could still merge two components.
    """
    groups = store(_group_nodes(nodes.withColumn("family", F.lit(NO_FAMILY)), share))
    window = (["signature"], ["n_shingles", "block"])
    group_flags = groups.selectExpr(
        "block",
        "signature",
        f"lag(block) {over(*window)} AS previous",
        f"{sum_preceding('fullness', *window)} >= {CROWD_GROUPS} AS later",
    ).selectExpr("*", f"max(later) {over(['signature'])} AS crowded")
    overflow_groups = store(group_flags.filter("later"))
    if overflow_groups.isEmpty():
        return store(_count_group_links(groups, _find_candidate_pairs(groups), share))

    pairs = _find_candidate_pairs(groups.join(overflow_groups, "block", "anti"))
    initial_links = store(
        _count_group_links(
            groups, pairs.union(overflow_groups.select("previous", "block")), share
        )
    )
    components = connected_components(initial_links.select("node", "parent"), store)
    component_labels = components.union(
        components.select("parent", "parent").distinct()
    ).toDF("node", "family")
    hot_nodes = size_aware_join(
        nodes, overflow_groups.select("signature").distinct(), ["signature"]
    )
    hot_nodes = hot_nodes.join(component_labels, "node", "left").fillna(
        {"family": NO_FAMILY}
    )
    other_groups = groups.join(group_flags.filter("crowded"), "block", "anti")
    groups = store(_group_nodes(hot_nodes, share)).unionByName(
        other_groups.withColumn("family", F.lit(COMPARED_ALREADY))
    )
    return initial_links.union(
        store(_count_group_links(groups, _find_cross_family_pairs(groups), share))
    )


def _group_nodes(nodes: DataFrame, share: Fraction) -> DataFrame:
    sort_keys = ("signature", "family", "n_shingles", "node")
    return (
        nodes.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_make_groups, share=share),
            "block BIGINT, signature BIGINT, n_shingles BIGINT, family BIGINT, fullness DOUBLE, "
            "members BINARY, shingles BINARY, cells BINARY, rarest ARRAY<BIGINT>",
        )
    )


def _count_group_links(
    groups: DataFrame, pairs: DataFrame, share: Fraction
) -> DataFrame:
    is_resolved = (F.col("family") > NO_FAMILY) | (F.col("family") == COMPARED_ALREADY)
    blocks = groups.select(
        "block", "members", "shingles", "cells", is_resolved.alias("settled")
    )
    link_counts = tally_links(blocks, pairs, partial(_compare_groups, share=share))
    # Rebalance to avoid small files, since each comparison task emits only a few rows.
    return link_counts.hint("rebalance", "node")


def _build_shingle_sets(
    docs: DataFrame, size: int, share: Fraction, store: MaterialiseFn
) -> DataFrame:
    with workspace(docs.sparkSession, "shingles") as temp_store:
        shingle_sets = join_ngram_counts(
            temp_store(build_word_blocks(docs)),
            [lambda block: np.take(*_get_distinct_shingles(block, size)[:2])],
            partial(_extract_shared_shingles, size=size, share=share),
            "identity STRUCT<ordinal BIGINT, version BIGINT, doc_id BIGINT>, n_shingles BIGINT, "
            "fingerprint BINARY, signature BIGINT, shared BINARY",
            temp_store,
        )
        return store(shingle_sets)


def _get_distinct_shingles(
    block: WordBlock, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingles, and each document's set as CSR indices and offsets."""
    stops = np.cumsum(block.lengths)
    counts = np.maximum(block.lengths - size + 1, 0)
    hashes = [hash_ngrams(block, columnar.concat_ranges(stops - counts, counts), size)]
    doc_indices = [columnar.lengths_to_row_indices(counts)]
    for n_words in range(1, size):
        doc_indices.append(np.flatnonzero(block.lengths == n_words))
        hashes.append(hash_ngrams(block, stops[doc_indices[-1]] - 1, n_words))
    shingles, shingle_indices = np.unique(np.concatenate(hashes), return_inverse=True)
    cells = np.sort(np.concatenate(doc_indices) << 32 | shingle_indices)
    cells = cells[columnar.find_run_offsets(cells)[:-1]]
    return (
        shingles,
        cells & 0xFFFFFFFF,
        np.searchsorted(cells, np.arange(len(stops) + 1) << 32),
    )


def _min_required_overlap(sizes: np.ndarray, share: Fraction) -> np.ndarray:
    return np.maximum(-(-sizes * share.numerator // share.denominator), 1)


def _extract_shared_shingles(
    block: WordBlock, tables: Iterator[np.ndarray], size: int, share: Fraction
) -> pa.RecordBatch:
    """Extract the shingles each candidate document shares with any other, rarest first."""
    shingles, shingle_indices, offsets = _get_distinct_shingles(block, size)
    shingles, doc_freqs = (
        shingles.view(np.int64)[shingle_indices],
        next(tables)[shingle_indices],
    )
    sizes = np.diff(offsets)
    is_candidate = columnar.sum_by_row(doc_freqs > 1, offsets) >= _min_required_overlap(
        sizes, share
    )
    fingerprints, signatures, shared = ([None] * len(sizes) for _ in range(3))
    for row in np.flatnonzero(is_candidate):
        doc_shingles, freqs = (
            values[offsets[row] : offsets[row + 1]] for values in (shingles, doc_freqs)
        )
        rarest_first = np.argsort(freqs, kind="stable")
        # Near duplicates share their shingles of near-median frequency: edits are rarer and
        # boilerplate is more common. Use the minimum of those hashes as the grouping key.
        median_freq = freqs[rarest_first[len(doc_shingles) // 2]]
        signatures[row] = doc_shingles[
            (2 * freqs > median_freq) & (freqs < 2 * median_freq)
        ].min()
        fingerprints[row] = xxh3_128_digest(doc_shingles.tobytes())
        shared[row] = doc_shingles[rarest_first[freqs[rarest_first] > 1]].tobytes()
    return pa.record_batch(
        {
            "identity": block.documents.select(
                [*DOCUMENT_KEY_COLUMNS, "doc_id"]
            ).to_struct_array(),
            "n_shingles": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "signature": pa.array(signatures, pa.int64()),
            "shared": pa.array(shared, pa.binary()),
        }
    )


def _make_groups(batches: columnar.Batches, share: Fraction) -> columnar.Batches:
    for batch in columnar.rebatch(batches, "shared", GROUP_BYTES):
        shared, offsets = columnar.unpack_binary(batch["shared"], np.int64)
        nodes = columnar.numbers(batch["node"])
        sizes = columnar.numbers(batch["n_shingles"])
        members = np.column_stack([nodes, batch["weight"], sizes, np.diff(offsets)])
        # A match must share a prefix shingle, as the rest are too few to reach the threshold.
        prefix_lengths = np.diff(offsets) - _min_required_overlap(sizes, share) + 1
        in_prefix = np.zeros(len(shared), bool)
        in_prefix[columnar.concat_ranges(offsets[:-1], prefix_lengths)] = True

        groups = []
        signatures, families = (
            columnar.numbers(batch[name]) for name in ("signature", "family")
        )
        for group in columnar.slice_by_key_runs(signatures, GROUP_MEMBERS):
            block = nodes[group.start]
            family = families[group.start]
            is_connected = family != NO_FAMILY and (families[group] == family).all()
            shingle_slice = slice(offsets[group.start], offsets[group.stop])
            fill_ratio = max(
                len(nodes[group]) / GROUP_MEMBERS,
                shared[shingle_slice].nbytes / GROUP_BYTES,
            )
            union, cells = np.unique(shared[shingle_slice], return_inverse=True)
            groups.append(
                {
                    "block": block,
                    "signature": signatures[group.start],
                    "n_shingles": sizes[group.start],
                    "family": family if is_connected else NO_FAMILY - 1 - block,
                    "fullness": fill_ratio,
                    "members": members[group].tobytes(),
                    "shingles": union.tobytes(),
                    "cells": cells.astype(np.int32).tobytes(),
                    "rarest": np.unique(
                        shared[shingle_slice][in_prefix[shingle_slice]]
                    ),
                }
            )
        yield pa.RecordBatch.from_pylist(groups)


def _unpack_group(group: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialise a group into member arrays, its shingle union and its cells' column indices.

    The member arrays hold node ids, weights, set sizes and cell counts.
    """
    members = np.frombuffer(group["members"], np.int64).reshape(-1, 4).T
    union = np.frombuffer(group["shingles"], np.int64)
    return members, union, np.frombuffer(group["cells"], np.int32)


def _compute_pivots(batches: columnar.Batches) -> columnar.Batches:
    """Compute each group's pivot set: the shingles present in a majority of its members."""
    for row in columnar.iter_single_row_batches(batches):
        (nodes, *_), union, cells = _unpack_group(row.to_pylist()[0])
        majority = union[2 * np.bincount(cells) > len(nodes)]
        yield pa.record_batch({"signature": row["signature"], "majority": [majority]})


def _mark_cores(batches: columnar.Batches, share: Fraction) -> columnar.Batches:
    """Flag members within half the maximum Jaccard distance of the pivot.

    By the triangle inequality, these members are all linked to each other.
    """
    for row in columnar.iter_single_row_batches(batches):
        [group] = row.to_pylist()
        (nodes, weights, sizes, cell_counts), union, cells = _unpack_group(group)
        in_pivot = np.isin(union, np.array(group["majority"], np.int64))
        overlap = columnar.sum_by_row(
            in_pivot[cells], columnar.lengths_to_offsets(cell_counts)
        )
        union_sizes = sizes + len(group["majority"]) - overlap
        yield pa.record_batch(
            {
                "signature": np.full(len(nodes), group["signature"]),
                "node": nodes,
                "weight": weights,
                "in_core": overlap
                >= _min_required_overlap(union_sizes, (1 + share) / 2),
            }
        )


def _find_candidate_pairs(groups: DataFrame) -> DataFrame:
    """Return the pairs of groups that share at least one prefix (``rarest``) shingle."""

    def explode_prefixes(block_alias: str) -> DataFrame:
        return groups.select(
            F.explode("rarest").alias("shingle"), F.col("block").alias(block_alias)
        )

    matches = (
        explode_prefixes("low")
        .join(explode_prefixes("high"), "shingle")
        .filter("low < high")
    )
    return matches.select("low", "high").distinct()


def _find_cross_family_pairs(groups: DataFrame) -> DataFrame:
    """Like ``_find_candidate_pairs``, but never generate pairs with the same ``family``."""
    left = groups.select(F.explode("rarest").alias("shingle"), "family", "block")
    right = left.toDF("shingle", "other", "high")
    matches = left.join(right.drop("high").distinct(), "shingle").filter(
        "other < family"
    )
    return (
        matches.join(right, ["shingle", "other"])
        .selectExpr("block AS low", "high")
        .distinct()
    )


class _CandidateMembers:
    """Sparse member-shingle matrix of the members with enough shingles in ``columns`` to match."""

    def __init__(self, group: dict, columns: np.ndarray, share: Fraction):
        (nodes, weights, sizes, cell_counts), union, cells = _unpack_group(group)
        column_map = np.full(len(union), -1)
        column_map[columns] = np.arange(len(columns))
        member = columnar.lengths_to_row_indices(cell_counts)
        column = column_map[cells]
        max_overlap = np.bincount(member[column >= 0], minlength=len(nodes))
        is_candidate = max_overlap >= _min_required_overlap(sizes, share)
        cell_mask = is_candidate[member] & (column >= 0)
        self.side = WeightedNodes(nodes[is_candidate], weights[is_candidate])
        self.sizes = sizes[is_candidate]
        self.member = (np.cumsum(is_candidate) - 1)[member[cell_mask]]
        self.column = column[cell_mask]

    def matrix(self, first: int, stop: int) -> np.ndarray:
        in_range = (self.column >= first) & (self.column < stop)
        incidence = np.zeros((len(self.sizes), stop - first), np.float32)
        incidence[self.member[in_range], self.column[in_range] - first] = 1
        return incidence


def _compare_groups(
    low: dict, high: dict | None, share: Fraction
) -> Iterator[AdjacencyTile]:
    if high:
        unions = (np.frombuffer(group["shingles"], np.int64) for group in (low, high))
        common, low_indices, high_indices = np.intersect1d(
            *unions, assume_unique=True, return_indices=True
        )
        left = _CandidateMembers(low, low_indices, share)
        right = _CandidateMembers(high, high_indices, share)
    else:
        common = np.flatnonzero(np.bincount(np.frombuffer(low["cells"], np.int32)) > 1)
        left = right = _CandidateMembers(low, common, share)
    overlap = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    if overlap.size:
        tile_starts = range(0, len(common), MATRIX_CELLS // max(overlap.shape))
        for tile in pairwise([*tile_starts, len(common)]):
            overlap += (left.matrix(*tile) @ right.matrix(*tile).T).astype(np.int64)
    union_sizes = left.sizes[:, None] + right.sizes - overlap
    linked = overlap * share.denominator >= union_sizes * share.numerator
    yield AdjacencyTile(left.side, right.side, linked if high else np.triu(linked, 1))
