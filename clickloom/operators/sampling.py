"""Select the first N rows, a random sample, or an exact-size holdout set.

Random selection depends only on the seed and the row ID. It is deterministic across runs, file
layouts and task retries, and does not shuffle any rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from clickloom.errors import ConfigurationError
from clickloom.functions.literals import number
from clickloom.operators.ranking import with_row_number, over
from clickloom.operators.selection import OrderStatistics, select_ranks

SEED = 42
FIT, VALIDATION = "fit", "validation"

# Maximum row limit for which row numbers are assigned in a single task.
SMALL_CAP = 100_000


def random_key(row_id: str, *seeds: int) -> str:
    """Build SQL for a uniform 64-bit key. XXH64 is bijective on a BIGINT, so IDs never collide."""
    return f"xxhash64({''.join(f'{seed}L, ' for seed in seeds)}bigint({row_id}))"


def first_rows(rows: DataFrame, row_id: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest IDs, with a 1-based ``row_no``."""
    [cutoff] = select_ranks(
        rows,
        {row_id: row_id},
        lambda sizes: {row_id: _last_rank(min(limit, sizes[row_id]))},
    ).values()
    limited_df = rows.filter(_cutoff_predicate(row_id, cutoff))
    if limit <= SMALL_CAP:
        return limited_df.selectExpr(
            "*", f"bigint(row_number() {over([], [row_id])}) AS row_no"
        )
    numbered_df = with_row_number(
        limited_df.selectExpr("*", "0 AS whole"), "whole", [row_id], "row_no"
    )
    return numbered_df.selectExpr(*rows.columns, "row_no + 1 AS row_no")


def sample_rows(
    rows: DataFrame, row_id: str, fraction: float, seed: int = SEED
) -> DataFrame:
    """Draw a Bernoulli sample that is independent of any split using the same seed."""
    if not 0 <= fraction <= 1:
        raise ConfigurationError(f"fraction must be between 0 and 1, not {fraction}")
    random_expr = f"shiftrightunsigned({random_key(row_id, seed, -1)}, 11)"
    return rows.filter(f"{random_expr} < {round(fraction * 2**53)}L")


@dataclass(frozen=True)
class Holdout:
    """A random split that holds out exactly ceil(share * n) rows for validation.

    If stratified, the validation rows are allocated proportionally across labels.
    """

    share: float = 0.2
    seed: int = SEED
    stratified: bool = True

    def __post_init__(self) -> None:
        if not 0 < self.share < 1:
            raise ConfigurationError(
                f"the validation share must lie between 0 and 1, not {self.share}"
            )

    def split(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Add a ``subset`` column: 'validation' for holdout rows and 'fit' for the rest."""
        key = random_key(row_id, self.seed)
        strata = ("label = 0", "label = 1") if self.stratified else ("true",)

        def get_cutoff_ranks(sizes: dict[str, int]) -> dict[str, list[int]]:
            quotas = _allocate_to_strata(sizes, Fraction(str(self.share)))
            return {stratum: _last_rank(quota) for stratum, quota in quotas.items()}

        cutoffs = select_ranks(
            rows, {s: f"if({s}, {key}, NULL)" for s in strata}, get_cutoff_ranks
        )
        is_holdout = " OR ".join(
            f"({s} AND {_cutoff_predicate(key, cutoffs[s])})" for s in strata
        )
        return rows.selectExpr(
            "*", f"if({is_holdout}, '{VALIDATION}', '{FIT}') AS subset"
        )


def subset(rows: DataFrame, name: str) -> DataFrame:
    """Filter a split to its 'fit' or 'validation' rows."""
    return rows.filter(f"subset = '{name}'")


def _allocate_to_strata(sizes: dict[str, int], share: Fraction) -> dict[str, int]:
    """Allocate ceil(share * n) rows across strata using the largest remainder method."""
    total = sum(sizes.values())
    if not total:
        return sizes
    sample_size = math.ceil(share * total)
    quotas = {stratum: sample_size * size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: (-(sample_size * sizes[stratum] % total), stratum)
    )
    for stratum in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def _cutoff_predicate(key: str, stats: OrderStatistics) -> str:
    """Build a SQL predicate for keys at or below the cutoff, or false if no rank was requested."""
    return (
        " OR ".join(f"{key} <= {number(cutoff)}" for cutoff in stats.at_rank.values())
        or "false"
    )


def _last_rank(count: int) -> list[int]:
    return [count - 1] if count > 0 else []
