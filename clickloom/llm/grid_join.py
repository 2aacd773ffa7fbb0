"""Find near-duplicate embeddings with an exact epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least t lie within ``epsilon = sqrt(2 - 2t)`` of each
other, even after projection. Vectors are sorted by their cell in a grid of that width over the
leading principal axes. Intervals of the sorted sequence are joined recursively, pruning pairs whose
bounding boxes are more than epsilon apart. Spark runs the recursion down to blocks of bounded
size, and each task continues it within a pair of blocks. There are no false negatives.

The recursion also stops when the bounding spheres of two intervals are entirely within epsilon.
All their pairs are then linked, so dense clusters are counted without pairwise comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.errors import ConfigurationError
from clickloom.functions.literals import array
from clickloom.llm import columnar
from clickloom.llm.corpus import MaterialiseFn, workspace
from clickloom.llm.linking import (
    WeightedNodes,
    AdjacencyTile,
    deduplicate_nodes,
    label_rows,
    tally_links,
)
from clickloom.operators.counts import summarise
from clickloom.operators.ranking import with_row_number
from clickloom.sources.storage import materialize

# A block is shuffled once per block it is paired with, so larger blocks reduce shuffle volume.
BLOCK_VECTORS = 32_768
BLOCK_BYTES = 16 << 20
LEAF_VECTORS = 384
FAN_OUT = 16
# Principal axes are fitted on this many leading dimensions. Cosine similarity always uses all.
FITTED_COMPONENTS = 1024
# Tolerance on the squared distance limit, so rounding errors in a bound never decide a link.
SLACK = 1e-9

CREDIT_TOTALS = (
    "sum(links) AS links",
    "min(parent) AS parent",
    "max(settled) AS settled",
)


def link_vectors(
    vectors: DataFrame, threshold: float = 0.98, axes: int = 16
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Takes rows of ``vec_id, embedding, label`` and returns ``vec_id, n_links, component_id, kept``
    for each. Two rows are linked if they have the same label and dimension, and their
    double-precision cosine similarity is at least ``threshold``. ``component_id`` is the smallest
    ``vec_id`` in the component, and that row is marked ``kept``. ``axes`` only affects performance.

    Rows with a null label are never linked, nor are vectors that are null, empty, all zero or
    contain a null or non-finite value. Repeated rows are treated like any other duplicate. A null
    id is used as the component id only if the component has no other id.
    """
    if axes < 1 or not -1 <= threshold <= 1:
        raise ConfigurationError(
            "axes must be at least 1, and threshold between -1 and 1"
        )
    is_valid = (
        "label IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    hashes = "struct(xxhash64(0, label, embedding) AS one, xxhash64(1, label, embedding) AS other)"
    rows = vectors.select("vec_id", "embedding", "label").selectExpr(
        "struct(vec_id IS NULL AS unnamed, bigint(vec_id) AS vec_id) AS identity",
        f"if({is_valid}, {hashes}, NULL) AS fingerprint",
        "to_json(struct(label, size(embedding) AS size)) AS family",
        "embedding",
    )
    reach = 2 - 2 * threshold + SLACK
    with workspace(vectors.sparkSession, "grid-join") as store:
        nodes = store(deduplicate_nodes(rows, "family", "embedding"))
        basis = compute_principal_axes(nodes, axes)
        blocks = store(_build_grid_ordered_blocks(nodes, basis, math.sqrt(reach)))
        levels = _build_interval_levels(blocks, basis.shape[1], store)
        candidate_pairs, guaranteed_links, root_edges = _join_intervals(
            levels, basis.shape[1], reach, store
        )
        block_data = blocks.join(guaranteed_links, "block", "left").selectExpr(
            "block", "members", "dtype", "vectors", "settled IS TRUE AS settled"
        )
        compare = partial(
            _compare_blocks, basis=basis, threshold=threshold, reach=reach
        )
        member_links = blocks.select("block", "members").join(guaranteed_links, "block")
        member_links = member_links.mapInArrow(
            _propagate_links_to_members, "node BIGINT, parent BIGINT, links BIGINT"
        )
        link_counts = (
            tally_links(block_data, candidate_pairs, compare)
            .union(member_links)
            .union(root_edges)
        )
        labelled = label_rows(
            store(rows.drop("family", "embedding")), nodes, store(link_counts), store
        )
        return materialize(labelled).selectExpr(
            "identity.vec_id",
            "n_links",
            "head.vec_id AS component_id",
            "identity = head AS kept",
        )


def compute_principal_axes(nodes: DataFrame, n_axes: int) -> np.ndarray:
    """Return the leading PCA axes as orthonormal columns, fitted on all the unit vectors."""
    n_dims = min(
        nodes.selectExpr("coalesce(max(size(embedding)), 1)").head()[0],
        FITTED_COMPONENTS,
    )

    def compute_moments(batches: columnar.Batches) -> np.ndarray:
        moments = np.zeros((n_dims + 1, n_dims + 1))
        for batch in columnar.rebatch(batches, "embedding", BLOCK_BYTES // 16):
            points = np.column_stack(
                [np.ones(len(batch)), _normalise_and_resize(batch["embedding"], n_dims)]
            )
            moments += points.T @ points
        return moments.ravel()

    moments = columnar.sum_partition_vectors(
        nodes.select("embedding"), compute_moments, (n_dims + 1) ** 2
    )
    moments = moments.reshape(n_dims + 1, n_dims + 1)
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    return np.ascontiguousarray(
        np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :n_axes]
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two first is exact, and avoids overflow and underflow when squaring.
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _normalise_and_resize(embeddings: pa.Array, n_dims: int) -> np.ndarray:
    """L2-normalise the embeddings, then truncate or zero-pad them to ``n_dims`` dimensions."""
    lengths = columnar.get_list_lengths(embeddings)
    points = np.zeros((len(embeddings), n_dims))
    for length in np.unique(lengths):
        vectors = (
            embeddings.filter(lengths == length)
            .flatten()
            .to_numpy()
            .reshape(-1, length)
        )
        points[lengths == length, :length] = _l2_normalise(vectors)[:, :n_dims]
    return points


def _project(unit_vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return unit_vectors[:, : len(basis)] @ basis[: unit_vectors.shape[1]]


def _build_grid_ordered_blocks(
    nodes: DataFrame, basis: np.ndarray, epsilon: float
) -> DataFrame:
    """Pack nodes with the same ``family`` (label and dimension) into blocks numbered in grid order.

    Each block has a bounding box on the principal axes (``lows``, ``highs``), a bounding sphere in
    the full space (``centre``, ``radius``), a row count (``weight``) and a minimum node (``root``).
    """

    def compute_grid_cells(embeddings: pa.Array) -> pa.Array:
        coords = np.floor(
            _normalise_and_resize(embeddings, len(basis)) @ basis / epsilon
        ).astype(np.int32)
        return columnar.to_list_array(
            coords.ravel(), basis.shape[1] * np.arange(len(coords) + 1)
        )

    def split_into_blocks(batches: columnar.Batches) -> columnar.Batches:
        for batch in columnar.rebatch(batches, "embedding", BLOCK_BYTES):
            for block_slice in columnar.slice_by_key_runs(
                np.asarray(batch["family"]), BLOCK_VECTORS
            ):
                block = batch[block_slice]
                flat_values = block["embedding"].flatten().to_numpy()
                unit_vectors = _l2_normalise(flat_values.reshape(len(block), -1))
                points = _project(unit_vectors, basis)
                centre = unit_vectors.mean(axis=0)
                members = np.stack([block["node"], block["weight"]])
                yield pa.record_batch(
                    {
                        "family": block["family"][:1],
                        "lows": [points.min(axis=0)],
                        "highs": [points.max(axis=0)],
                        "centre": [centre],
                        "radius": [np.linalg.norm(unit_vectors - centre, axis=1).max()],
                        "root": [members[0].min()],
                        "weight": [members[1].sum()],
                        "members": [members.tobytes()],
                        "dtype": [flat_values.dtype.name],
                        "vectors": [flat_values.tobytes()],
                    }
                )

    cell = columnar.apply_to_column(
        compute_grid_cells, F.col("embedding"), "ARRAY<INT>"
    )
    with_cells = nodes.select(
        "family", cell.alias("cell"), "node", "weight", "embedding"
    )
    sort_keys = ("family", "cell", "node")
    sorted_nodes = (
        with_cells.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("cell")
    )
    blocks = sorted_nodes.mapInArrow(
        split_into_blocks,
        "family STRING, lows ARRAY<DOUBLE>, highs ARRAY<DOUBLE>, centre ARRAY<DOUBLE>, "
        "radius DOUBLE, root BIGINT, weight BIGINT, members BINARY, dtype STRING, vectors BINARY",
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _euclidean_distance_expr(left: str, right: str) -> str:
    squared_diffs = f"zip_with({left}, {right}, (x, y) -> (x - y) * (x - y))"
    return f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"


def _build_interval_levels(
    blocks: DataFrame, axes: int, store: MaterialiseFn
) -> list[DataFrame]:
    """Build a bounding volume hierarchy, with one DataFrame per level, starting from the blocks.

    Each interval is numbered by ``part`` and merges up to ``FAN_OUT`` from the level below.
    """
    bounds = blocks.selectExpr(
        "* EXCEPT (family, members, dtype, vectors)",
        "family AS first",
        "family AS last",
    )
    ranked = with_row_number(
        bounds.withColumn("sequence", F.lit(0)), "sequence", ["block"], "part"
    )
    levels, n_blocks = [ranked], blocks.count()
    while FAN_OUT ** len(levels) < n_blocks:
        parents = summarise(
            levels[-1].withColumn("part", F.expr(f"part DIV {FAN_OUT}")),
            ["part"],
            *(f"min({name}) AS {name}" for name in ("block", "root", "first")),
            "max(last) AS last",
            "sum(weight) AS weight",
            f"{array(f'min(lows[{axis}])' for axis in range(axes))} AS lows",
            f"{array(f'max(highs[{axis}])' for axis in range(axes))} AS highs",
            "min_by(centre, block) AS centre",
            "collect_list(struct(centre, radius)) AS balls",
        )
        radii = f"transform(balls, ball -> ball.radius + {_euclidean_distance_expr('ball.centre', 'centre')})"
        levels.append(
            store(parents.selectExpr("* EXCEPT (balls)", f"array_max({radii}) radius"))
        )
    return levels


def _join_intervals(
    levels: list[DataFrame], axes: int, reach: float, store: MaterialiseFn
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Self-join the interval hierarchy top-down, with ``reach`` as the squared distance limit.

    Returns three DataFrames. The first holds the candidate block pairs (``low < high``) that still
    need comparing. The second summarises fully linked intervals per ``block``: the ``links`` they
    add to each member, the members' ``parent``, and whether the block is fully linked internally
    (``settled``). The third holds the edges between those intervals' roots, as link count rows.
    """
    squared_gaps = (
        f"pow(greatest(0, a.lows[{axis}] - b.highs[{axis}], b.lows[{axis}] - a.highs[{axis}]), 2)"
        for axis in range(axes)
    )
    is_candidate = f"a.part <= b.part AND a.last >= b.first AND {' + '.join(squared_gaps)} <= {reach!r}D"
    max_distance = (
        f"{_euclidean_distance_expr('a.centre', 'b.centre')} + a.radius + b.radius"
    )
    all_linked = (
        f"a.first = b.last AND pow({max_distance}, 2) <= {reach - 2 * SLACK!r}D"
    )

    pairs = levels[0].sparkSession.range(1).selectExpr("id AS a_whole", "id AS b_whole")
    link_counts, root_edges = [], []
    for level, intervals in reversed(list(enumerate(levels))):
        for side in "ab":
            children = intervals.selectExpr(
                f"part DIV {FAN_OUT} AS {side}_whole", f"struct(*) AS {side}"
            )
            pairs = pairs.join(children, f"{side}_whole")
        summary_exprs = (
            f"struct({s}.part, {s}.block, {s}.root, {s}.weight) AS {s}" for s in "ab"
        )
        candidates = store(
            pairs.filter(is_candidate).selectExpr(
                *summary_exprs, f"{all_linked} AS all_linked"
            )
        )
        linked = candidates.filter("all_linked")
        unresolved = candidates.filter("NOT all_linked")
        block_to_part = levels[0].selectExpr(
            "block", f"part DIV {FAN_OUT**level} AS part"
        )
        link_counts.append(block_to_part.join(_aggregate_links_by_part(linked), "part"))
        root_edges.append(
            linked.selectExpr("a.root AS node", "b.root AS parent", "0L AS links")
        )
        pairs = unresolved.selectExpr("a.part AS a_whole", "b.part AS b_whole")
    return (
        unresolved.selectExpr("a.block AS low", "b.block AS high").filter("low < high"),
        store(
            summarise(reduce(DataFrame.union, link_counts), ["block"], *CREDIT_TOTALS)
        ),
        reduce(DataFrame.union, root_edges),
    )


def _aggregate_links_by_part(linked: DataFrame) -> DataFrame:
    symmetric_pairs = linked.select("a", "b").union(
        linked.filter("a.part < b.part").select("b", "a")
    )
    link_counts = symmetric_pairs.selectExpr(
        "a.part", "b.weight AS links", "a.root AS parent", "a.part = b.part AS settled"
    )
    return summarise(link_counts, ["part"], *CREDIT_TOTALS)


def _propagate_links_to_members(batches: columnar.Batches) -> columnar.Batches:
    for row in columnar.iter_single_row_batches(batches):
        [block] = row.to_pylist()
        nodes, weights = np.frombuffer(block["members"], np.int64).reshape(2, -1)
        parents = np.full(len(nodes), block["parent"])
        links = block["links"]
        # The count for a self-linked interval includes each node's own rows, so subtract them.
        links = links - block["settled"] * weights
        yield pa.record_batch({"node": nodes, "parent": parents, "links": links})


def _deserialise_block(
    block: dict, basis: np.ndarray
) -> tuple[WeightedNodes, np.ndarray, np.ndarray]:
    members = WeightedNodes(*np.frombuffer(block["members"], np.int64).reshape(2, -1))
    unit_vectors = _l2_normalise(
        np.frombuffer(block["vectors"], block["dtype"]).reshape(len(members.nodes), -1)
    )
    return members, unit_vectors, _project(unit_vectors, basis)


def _compare_blocks(
    low: dict, high: dict | None, basis: np.ndarray, threshold: float, reach: float
) -> Iterator[AdjacencyTile]:
    left, left_vectors, left_points = _deserialise_block(low, basis)
    right, right_vectors, right_points = _deserialise_block(high or low, basis)
    stack = [(0, len(left_vectors), 0, len(right_vectors))]
    while stack:
        row_start, row_stop, col_start, col_stop = stack.pop()
        a = left_points[row_start:row_stop]
        b = right_points[col_start:col_stop]
        gaps = np.maximum(
            a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)
        ).clip(0)
        if gaps @ gaps > reach or (not high and row_start >= col_stop):
            continue
        if max(len(a), len(b)) <= LEAF_VECTORS:
            linked = (
                left_vectors[row_start:row_stop] @ right_vectors[col_start:col_stop].T
                >= threshold
            )
            yield AdjacencyTile(
                WeightedNodes(*(values[row_start:row_stop] for values in left)),
                WeightedNodes(*(values[col_start:col_stop] for values in right)),
                linked if high else np.triu(linked, row_start - col_start + 1),
            )
        elif len(a) >= len(b):
            mid = (row_start + row_stop) // 2
            stack += [
                (row_start, mid, col_start, col_stop),
                (mid, row_stop, col_start, col_stop),
            ]
        else:
            mid = (col_start + col_stop) // 2
            stack += [
                (row_start, row_stop, col_start, mid),
                (row_start, row_stop, mid, col_stop),
            ]
