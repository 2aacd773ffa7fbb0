"""Ranks and running totals within groups of any size.

A window function processes each group in a single task. These operators instead range-partition
the rows into slices of roughly equal size, so a large group spans many partitions. Each partition
is processed independently and then offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.concurrency import shuffle_tasks
from clickloom.operators.counts import summarise
from clickloom.sources.storage import materialize

SLICE_COLUMN = "slice_no"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def over(
    group_cols: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build a SQL ``OVER`` clause."""
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def sum_preceding(
    weight: str, group_cols: Sequence[str], order_by: Sequence[str]
) -> str:
    """Build SQL for the running sum of ``weight``, excluding the current row."""
    return (
        f"coalesce(sum({weight}) {over(group_cols, order_by, PRECEDING_ROWS_FRAME)}, 0)"
    )


def with_rank(
    df: DataFrame, order_by: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``rank_no``. Intended for tables whose size is bounded by the feature count."""
    return df.selectExpr("*", f"row_number() {over(group_cols, order_by)} AS rank_no")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank_no``.

    Spark applies limits of up to 1,000 in each task before the shuffle, so at most ``n`` rows per
    task and group are shuffled.
    """
    return with_rank(df, order_by, group_cols).filter(f"rank_no <= {n}")


def assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` (e.g. "score DESC") and add a non-decreasing ``slice_no``.

    Equal keys go to the same partition, so aggregate them first. Partition boundaries are sampled
    and vary between evaluations, so materialize the result before reading it more than once.
    """
    return df.repartitionByRange(*_sort_keys(order_by)).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def totals_within_slices(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], count_col: str
) -> DataFrame:
    """Add ``slice_no`` and ``<count_col>_before``, the group's exclusive running sum per partition.

    Sums are computed directly on the range partitions; a window would require another shuffle.
    """
    output_col = f"{count_col}_before"

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_key, carry = None, 0
        for batch in batches:
            counts = batch[count_col].to_numpy()
            is_group_start = np.zeros(len(batch), bool)
            for col in group_cols:
                is_group_start[1:] |= (
                    np.diff(batch[col].dictionary_encode("encode").indices) != 0
                )
            first_key, last_key = (
                [batch[col][i].as_py() for col in group_cols] for i in (0, -1)
            )
            prefix_sums = (
                np.cumsum(counts) - counts + (carry if first_key == prev_key else 0)
            )
            prefix_sums -= np.maximum.accumulate(prefix_sums * is_group_start)
            prev_key = last_key
            carry = prefix_sums[-1] + counts[-1]
            yield batch.append_column(output_col, pa.array(prefix_sums))

    sort_keys = [*group_cols, *order_by]
    sorted_df = assign_range_slices(df, sort_keys).sortWithinPartitions(
        *_sort_keys(sort_keys)
    )
    return sorted_df.mapInArrow(
        add_prefix_sums, sorted_df.withColumn(output_col, F.expr("0L")).schema
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add each weight's exclusive running sum (``_before``) and total (``_total``) per group.

    Only groups that span a partition boundary need an offset, so the broadcast table grows with the
    number of partitions rather than the number of groups.
    """
    # Materialize so both reads below see the same partition boundaries.
    partitioned_df = materialize(assign_range_slices(df, [*group_cols, *order_by]))
    slice_keys = [*group_cols, SLICE_COLUMN]
    offsets_df = summarise(
        partitioned_df, slice_keys, *(f"sum({w}) AS {w}" for w in weight_cols)
    ).selectExpr(
        *slice_keys,
        f"count(*) {over(group_cols)} AS slices",
        *(
            f"{sum_preceding(w, group_cols, [SLICE_COLUMN])} AS {w}_shift"
            for w in weight_cols
        ),
        *(f"sum({w}) {over(group_cols)} AS {w}_overall" for w in weight_cols),
    )
    # Repartition by ID, as the window's hash partitioning would put several slices in one task.
    balanced_df = partitioned_df.repartitionById(
        shuffle_tasks(df.sparkSession), SLICE_COLUMN
    )
    joined_df = balanced_df.join(
        F.broadcast(offsets_df.filter("slices > 1")), slice_keys, "left"
    )
    return joined_df.selectExpr(
        *df.columns,
        *(
            f"coalesce({w}_shift, 0) + {sum_preceding(w, slice_keys, order_by)} AS {w}_before"
            for w in weight_cols
        ),
        *(
            f"coalesce({w}_overall, sum({w}) {over(slice_keys)}) AS {w}_total"
            for w in weight_cols
        ),
    )


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 0-based row number within each group, shuffling the input rows only once.

    ``group_col`` identifies a feature or subset rather than a data value, so the broadcast offsets
    table stays small: at most one row per partition plus one per group.
    """
    sort_keys = _sort_keys([group_col, *order_by])
    indexed_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            f"spark_partition_id() AS {SLICE_COLUMN}",
            "monotonically_increasing_id() serial",
        )
    )
    offsets_df = summarise(
        indexed_df,
        [group_col, SLICE_COLUMN],
        "count(*) AS size",
        "min(serial) AS first",
    )
    preceding_count = sum_preceding("size", [group_col], [SLICE_COLUMN])
    offsets_df = offsets_df.selectExpr(
        group_col, SLICE_COLUMN, f"{preceding_count} - first AS shift"
    )
    return indexed_df.join(
        F.broadcast(offsets_df), [group_col, SLICE_COLUMN]
    ).selectExpr(*df.columns, f"serial + shift AS {output_col}")


def _sort_keys(order_by: Sequence[str]) -> list[Column]:
    return [
        (
            F.expr(key.removesuffix(" DESC")).desc()
            if key.endswith(" DESC")
            else F.expr(key)
        )
        for key in order_by
    ]
