"""Exact evaluation metrics for rows with an array of scores, one per model variant.

Exploding and ranking the scores as separate rows costs far more than the metric arithmetic.
Instead, each task sorts a bounded chunk of scores and splits it into ranges (slices), and Spark
shuffles the serialized slices.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from clickloom.evaluation.metrics import SLICE_SUM_TYPES, aggregate_slice_metrics
from clickloom.functions.literals import array, double
from clickloom.functions.measures import CLICK_THRESHOLD, LOSS_CAP
from clickloom.operators import packets
from clickloom.operators.column_pairs import chunks
from clickloom.operators.counts import summarise
from clickloom.operators.ranking import SLICE_COLUMN

# Pickle this module by value so executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of scores per slice of a variant. Each slice is ranked in a single task.
SLICE_ROWS = 500_000
# Rows sampled per slice to choose boundaries. Boundaries affect load balancing, not results.
PROBE_ROWS = 200


def compute_variant_metrics(scored_df: DataFrame, scores_col: str) -> DataFrame:
    """Compute ``quality`` metrics for each ``position`` in the array column ``scores_col``.

    ``scored_df`` must have a ``label`` column and should already be materialized.
    """
    sums_schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in SLICE_SUM_TYPES.items()
    )
    partition_fn = partial(
        _partition_scores, _compute_slice_boundaries(scored_df, scores_col)
    )
    per_slice_df = (
        scored_df.filter("label IN (0, 1)")
        .selectExpr("int(label) AS label", f"{scores_col} AS scores")
        .mapInArrow(
            partition_fn, f"position BIGINT, {SLICE_COLUMN} BIGINT, counts BINARY"
        )
        .groupBy("position", SLICE_COLUMN)
        .applyInArrow(
            _aggregate_slice, f"position BIGINT, {SLICE_COLUMN} BIGINT, {sums_schema}"
        )
        .selectExpr("int(position) AS position", "* EXCEPT (position)")
    )
    return aggregate_slice_metrics(per_slice_df, ["position"])


def _compute_slice_boundaries(
    scored_df: DataFrame, scores_col: str
) -> dict[int, list[float]]:
    num_slices = math.ceil(scored_df.count() / SLICE_ROWS)
    if num_slices < 2:
        return {}
    sample_df = scored_df.sample(min(1.0, PROBE_ROWS / SLICE_ROWS), seed=0)
    exploded_df = sample_df.selectExpr(f"posexplode({scores_col}) AS (position, score)")
    quantile_levels = array(double(i / num_slices) for i in range(1, num_slices))
    return dict(
        summarise(
            exploded_df, ["position"], f"percentile(score, {quantile_levels})"
        ).collect()
    )


def _partition_scores(
    cuts: dict[int, list[float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield serialized distinct scores and counts per slice: positives first, then negatives."""
    for chunk in chunks(batches):
        is_positive = chunk["label"].to_numpy() == 1
        score_matrices = [
            arr.flatten().to_numpy().reshape(len(arr), -1)
            for arr in chunk["scores"].chunks
        ]
        for position in range(score_matrices[0].shape[1]):
            scores, split_arrays = (
                np.concatenate([matrix[:, position] for matrix in score_matrices]),
                [],
            )
            for label_mask in (is_positive, ~is_positive):
                values, counts = np.unique(scores[label_mask], return_counts=True)
                split_indices = np.searchsorted(values, np.sort(cuts.get(position, [])))
                split_arrays += [
                    np.split(values.view(np.int64), split_indices),
                    np.split(counts, split_indices),
                ]
            packed_slices = {
                slice_id: packets.pack(arrays)
                for slice_id, arrays in enumerate(zip(*split_arrays))
                if any(map(len, arrays))
            }
            columns = [
                [position] * len(packed_slices),
                list(packed_slices),
                list(packed_slices.values()),
            ]
            yield pa.record_batch(columns, ["position", SLICE_COLUMN, "counts"])


def _aggregate_slice(rows: pa.Table) -> pa.Table:
    unpacked = (packets.unpack(packet.as_py()) for packet in rows["counts"])
    pos_scores, pos_counts, neg_scores, neg_counts = map(np.concatenate, zip(*unpacked))
    pos_scores, neg_scores = pos_scores.view(np.float64), neg_scores.view(np.float64)
    sort_indices = neg_scores.argsort()
    sorted_neg_scores = neg_scores[sort_indices]
    cum_neg_counts = np.append(0, neg_counts[sort_indices].cumsum())
    neg_below, neg_at_or_below = (
        cum_neg_counts[sorted_neg_scores.searchsorted(pos_scores, side)]
        for side in ("left", "right")
    )
    num_correct = pos_counts @ ~(pos_scores <= CLICK_THRESHOLD) + neg_counts @ (
        neg_scores <= CLICK_THRESHOLD
    )
    sums = {
        "positives": [pos_counts.sum()],
        "negatives": [neg_counts.sum()],
        "score_sum": [pos_counts @ pos_scores + neg_counts @ neg_scores],
        "correct": [num_correct],
        "loss": [
            pos_counts @ _capped_negative_log(pos_scores)
            + neg_counts @ _capped_negative_log(1 - neg_scores)
        ],
        "ordered_pairs": [pos_counts @ ((neg_below + neg_at_or_below) / 2)],
    }
    return pa.table(
        {"position": rows["position"][:1], SLICE_COLUMN: rows[SLICE_COLUMN][:1], **sums}
    )


def _capped_negative_log(probabilities: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.fmin(-np.log(probabilities), LOSS_CAP)
