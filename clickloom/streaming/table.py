"""A Parquet table sink that merges each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources import outputs, storage

MAX_BATCH_ID = 999_999_999


class Part(NamedTuple):
    """A directory containing the data from batch ``first`` through the batch that wrote it."""

    folder: str
    first: int


@dataclass(frozen=True)
class MergedTable:
    """A table that publishes one part per batch and merges parts using tiered compaction.

    ``merge`` reduces any set of rows to one per key; without it, the table is append-only. Every
    ``fan_in``-th batch compacts the parts written since the previous compaction, every
    ``fan_in ** 2``-th batch compacts those compacted parts, and so on. A row is thus rewritten once
    per tier, and a reader opens fewer than ``fan_in`` parts per tier. Directories are nested by
    batch id, so no single listing covers the whole history. A batch that is replayed after a
    restart supersedes its earlier attempt.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    fan_in: int = 32

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table. ``changes_df`` must have one row per key."""
        compaction_span = 1
        while (batch_id + 1) % (compaction_span * self.fan_in) == 0:
            compaction_span *= self.fan_in
        previous_parts = self._parts_up_to(batch_id - 1) if compaction_span > 1 else []
        parts_to_compact = list(
            takewhile(
                lambda part: part.first > batch_id - compaction_span, previous_parts
            )
        )
        if parts_to_compact:
            changes_df = self._merged(
                self._rows(parts_to_compact).unionByName(changes_df)
            )
        self._publish(
            changes_df,
            batch_id,
            parts_to_compact[-1].first if parts_to_compact else batch_id,
        )

    def replace(self, df: DataFrame, batch_id: int) -> None:
        self._publish(df, batch_id, first=0)

    def read(self) -> DataFrame:
        parts = self._parts_up_to(MAX_BATCH_ID)
        return self._merged(self._rows(parts)) if len(parts) > 1 else self._rows(parts)

    def _publish(self, df: DataFrame, batch_id: int, first: int) -> None:
        batch_dir = "/".join([self.folder, *_batch_path_segments(batch_id)])
        with outputs.publish(self.spark, batch_dir, f"from-{first}") as part_dir:
            df.write.parquet(part_dir)

    def _parts_up_to(self, batch_id: int) -> list[Part]:
        """Return the parts that cover each batch through ``batch_id`` exactly once, newest first."""

        @cache
        def list_subdirs(*path: str) -> list[str]:
            subdirs = storage.find(self.spark, "/".join([self.folder, *path, "[0-9]*"]))
            return [subdir.rpartition("/")[2] for subdir in reversed(subdirs)]

        def find_latest_part(max_path: tuple[str, ...], *path: str) -> str | None:
            if len(path) == len(max_path):
                attempts = outputs.list_published(
                    self.spark, "/".join([self.folder, *path]), "from"
                )
                return attempts[-1] if attempts else None
            candidates = (
                find_latest_part(max_path, *path, name)
                for name in list_subdirs(*path)
                if (*path, name) <= max_path
            )
            return next(filter(None, candidates), None)

        parts = []
        while batch_id >= 0 and (
            part_dir := find_latest_part(_batch_path_segments(batch_id))
        ):
            parts.append(Part(part_dir, int(part_dir.rpartition("/")[2].split("-")[1])))
            batch_id = parts[-1].first - 1
        return parts

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df) if self.merge else df

    def _rows(self, parts: list[Part]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(part.folder for part in parts)
        )


def _batch_path_segments(batch_id: int) -> tuple[str, ...]:
    return tuple(f"{batch_id:011,}".split(","))
