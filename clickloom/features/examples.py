"""Weighting and batching labelled rows for training."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickloom.functions.literals import double
from clickloom.operators.counts import label_totals
from clickloom.operators.ranking import with_row_number
from clickloom.operators.sampling import FIT, SEED, random_key

BATCH_SIZE = 256


def balanced_weight_expr(total: int, clicks: int) -> str:
    """Return a SQL expression for balanced class weights.

    Each class present gets the same total weight, and the row weights sum to ``total``.
    """
    class_counts = (clicks, total - clicks)
    num_classes = sum(count > 0 for count in class_counts)
    pos_weight, neg_weight = (
        double(total / (num_classes * count) if count else None)
        for count in class_counts
    )
    return f"if(label = 1, {pos_weight}, {neg_weight})"


def with_balanced_weights(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{balanced_weight_expr(*label_totals(df))} AS weight")


def with_batch_numbers(
    df: DataFrame,
    id_col: str,
    epoch: int,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``batch_no`` within each ``subset``, for a trainer that reads batches in sequence.

    Training rows are reshuffled each epoch. Validation rows are ordered by ID and use twice the
    batch size because they need no gradients.
    """
    is_training = f"subset = '{FIT}'"
    sort_key = f"if({is_training}, {random_key(id_col, seed, epoch)}, {id_col})"
    return with_row_number(df, "subset", [sort_key], "place").selectExpr(
        *df.columns,
        f"place div if({is_training}, {batch_size}, {2 * batch_size}) AS batch_no",
    )
