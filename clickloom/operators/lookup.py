"""Look up multiple categorical columns in a single lookup table of any size."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickloom.functions.literals import array, text, without_whole_stage_codegen
from clickloom.operators.counts import summarise
from clickloom.operators.joins import get_broadcast_threshold, row_bytes
from clickloom.sources.storage import materialize, has_local_source

# Fraction of the broadcast budget available for literals inlined in the query plan.
INLINE_FRACTION = 1 / 64

# Frequent keys are detected from a sample. It only decides what to broadcast; no rows are dropped.
PROBE_ROWS = 1_000_000


def found(feature: str) -> str:
    """Return the name of the column that ``LookupTable.attach`` adds for a feature."""
    return f"_found_{feature}"


class LookupTable:
    """A lookup table keyed by feature and category.

    The table is materialized and each feature uses the cheapest strategy that its size allows. The
    smallest features are inlined as literals, avoiding a join. The next smallest are broadcast
    while their combined size fits the budget. For the rest, the most frequent keys are broadcast
    and only the misses go through a shuffle join, which therefore has no hot keys. The wide input
    rows are shuffled at most once, regardless of the number of large features.
    """

    def __init__(self, entries: DataFrame, value: str):
        """``entries`` needs ``feature``, a non-null ``category`` and the column named by ``value``."""
        self.entries = entries if entries.isLocal() else materialize(entries)
        self._values = self.entries.selectExpr(
            "feature", "category", f"{value} AS lookup_value"
        )

    @cached_property
    def sizes(self) -> dict[str, int]:
        """Estimated size of each feature's entries, in bytes."""
        size_expr = f"sum({row_bytes(self._values.schema)})"
        return dict(summarise(self._values, ["feature"], size_expr).collect())

    def attach(self, df: DataFrame, key_exprs: Mapping[str, str]) -> DataFrame:
        """Add a ``found(feature)`` column for each feature's key expression; null if unmatched."""
        budget = get_broadcast_threshold(df.sparkSession)
        # Spark projects local relations before constant folding and would parse literals per row.
        inline_limit = -1 if has_local_source(df) else budget * INLINE_FRACTION
        features_by_size = sorted(key_exprs, key=lambda name: self.sizes.get(name, 0))
        cumulative_sizes = list(
            accumulate(self.sizes.get(name, 0) for name in features_by_size)
        )
        broadcast_limit = budget if cumulative_sizes[-1] <= budget else budget // 2
        inline_keys = {}
        broadcast_keys = {}
        shuffle_keys = {}
        for name, total in zip(features_by_size, cumulative_sizes):
            tier = (
                inline_keys
                if total <= inline_limit
                else broadcast_keys if total <= broadcast_limit else shuffle_keys
            )
            tier[name] = key_exprs[name]
        if shuffle_keys:
            df = self._attach_by_shuffle(df, shuffle_keys, budget - broadcast_limit)
        if broadcast_keys:
            df = _join_broadcast(df, broadcast_keys, self._keyed(broadcast_keys)).drop(
                *map(_join_key_column, broadcast_keys)
            )
        return self._attach_inline(df, inline_keys) if inline_keys else df

    def _attach_inline(self, df: DataFrame, key_exprs: Mapping[str, str]) -> DataFrame:
        """Look up values in map literals, bucketed by hash because Spark scans maps linearly."""
        entries = defaultdict(list)
        arrow_table = (
            self._of(key_exprs).selectExpr("*", "hash(category) AS hashed").toArrow()
        )
        for entry in arrow_table.to_pylist():
            entries[entry["feature"]].append(entry)
        value_type = self._values.schema["lookup_value"].dataType.simpleString()

        def build_lookup_expr(name: str) -> str:
            buckets = [{} for _ in range(len(entries[name]) // 2 + 1)]
            for entry in entries[name]:
                buckets[entry["hashed"] % len(buckets)][entry["category"]] = entry[
                    "lookup_value"
                ]
            literal = f"from_json({text(json.dumps(buckets))}, 'ARRAY<MAP<STRING, {value_type}>>')"
            return f"{literal}[pmod(hash({key_exprs[name]}), {len(buckets)})][{key_exprs[name]}]"

        return df.selectExpr(
            "*",
            *without_whole_stage_codegen(
                {found(name): build_lookup_expr(name) for name in key_exprs}
            ),
        )

    def _attach_by_shuffle(
        self, df: DataFrame, key_exprs: Mapping[str, str], room: int
    ) -> DataFrame:
        # Materialize so the rows are computed once and each keeps a stable, unique ID.
        indexed_df = materialize(
            df.selectExpr("*", "monotonically_increasing_id() AS _serial")
        )
        frequent_df = self._most_frequent(indexed_df, key_exprs, room)
        enriched_df = _join_broadcast(indexed_df, key_exprs, frequent_df)
        unmatched_keys = (
            f"nvl2({_join_key_column(name)}, NULL, {key})"
            for name, key in _prefix_keys(key_exprs).items()
        )
        unmatched_df = enriched_df.selectExpr(
            "_serial", f"posexplode({array(unmatched_keys)}) AS (position, lookup_key)"
        )
        matches_df = summarise(
            unmatched_df.join(self._keyed(key_exprs).hint("merge"), "lookup_key"),
            ["_serial"],
            *(
                f"any_value(if(position = {position}, lookup_value, NULL), true) AS _rare_{name}"
                for position, name in enumerate(key_exprs)
            ),
        )
        # Strings would make the rows much wider, so attach the frequent ones after the shuffle.
        is_string = isinstance(self._values.schema["lookup_value"].dataType, StringType)
        joined_df = (indexed_df if is_string else enriched_df).join(
            matches_df.hint("merge"), "_serial", "left"
        )
        return (
            _join_broadcast(joined_df, key_exprs, frequent_df)
            if is_string
            else joined_df
        ).select(
            *df.columns,
            *(
                F.coalesce(found(name), f"_rare_{name}").alias(found(name))
                for name in key_exprs
            ),
        )

    def _most_frequent(
        self, df: DataFrame, key_exprs: Mapping[str, str], room: int
    ) -> DataFrame:
        """Select the keys with the most hits per byte, matched or not, up to ``room`` bytes."""
        sample_df = df.sample(min(1.0, PROBE_ROWS / max(df.count(), 1)), seed=0)
        keys_df = sample_df.selectExpr(
            f"explode({array(_prefix_keys(key_exprs).values())}) AS lookup_key"
        )
        counts_df = summarise(keys_df.dropna(), ["lookup_key"], "count(*) AS seen")
        lookup_df = self._keyed(key_exprs)
        size_expr = f"({row_bytes(lookup_df.schema)})"
        scored_df = counts_df.join(
            lookup_df.hint("merge"), "lookup_key", "left"
        ).selectExpr(
            *lookup_df.columns,
            f"{size_expr} AS size",
            f"floor(log2(seen / {size_expr})) AS grade",
        )
        scored_df = materialize(scored_df)
        score_sizes = sorted(
            summarise(scored_df, ["grade"], "sum(size)").collect(), reverse=True
        )
        cumulative_sizes = accumulate(size for _, size in score_sizes)
        selected_scores = [
            score
            for (score, _), total in zip(score_sizes, cumulative_sizes)
            if total <= room
        ]
        return scored_df.filter(F.col("grade").isin(selected_scores)).select(
            lookup_df.columns
        )

    def _of(self, features: Iterable[str]) -> DataFrame:
        return self._values.filter(f"feature IN ({', '.join(map(text, features))})")

    def _keyed(self, features: Iterable[str]) -> DataFrame:
        key_expr = "concat(feature, ':', category) AS lookup_key"
        return self._of(features).selectExpr(key_expr, "lookup_value")


def _join_broadcast(
    df: DataFrame, key_exprs: Mapping[str, str], lookup_df: DataFrame
) -> DataFrame:
    """Left join each feature to the same relation, which Spark builds and broadcasts only once."""
    for name, key in _prefix_keys(key_exprs).items():
        renamed_df = F.broadcast(lookup_df).toDF(_join_key_column(name), found(name))
        df = df.join(renamed_df, F.expr(f"{_join_key_column(name)} = {key}"), "left")
    return df


def _join_key_column(feature: str) -> str:
    return f"_key_{feature}"


def _prefix_keys(key_exprs: Mapping[str, str]) -> dict[str, str]:
    return {
        name: f"concat({text(name + ':')}, {key})" for name, key in key_exprs.items()
    }
