"""Pairwise aggregations over the columns of a DataFrame.

Each row has hundreds of column pairs, and exploding them into separate rows costs far more than
the arithmetic. Instead, each task pre-aggregates its rows with NumPy in bounded chunks, and Spark
shuffles and merges only the partial aggregates.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from clickloom.operators import packets
from clickloom.operators.concurrency import shuffle_tasks
from clickloom.operators.counts import summarise

# Pickle this module by value so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes a task buffers at a time. Larger chunks produce fewer partial aggregates to shuffle.
CHUNK_BYTES = 64 << 20
# Strings parsed per batch, since splitting a string takes several times its size in memory.
PARSED_TEXTS = 4096
# Each column pair's cells are merged in buckets, with one bucket per this many input rows.
BUCKET_ROWS = 1_000_000
# A level with at most this fraction of a bucket's rows need not be spread across buckets.
LIGHT_SHARE = 0.05

NO_LEVEL = -(2**63)

CELL_COUNTS = ("a", "b", "level_a", "level_b", "row_count", "click_count")
TABLE_SUMS = ("n", "r", "k", "cell_sum")
MOMENTS = (
    "n",
    "mean_x",
    "mean_y",
    "xx",
    "yy",
    "xy",
    "min_x",
    "max_x",
    "min_y",
    "max_y",
)


def pair_counts(
    rows: DataFrame,
    level_exprs: Sequence[str],
    label: str = "0",
    min_count: int = 1,
    row_count: int | None = None,
) -> DataFrame:
    """Compute a contingency table for each pair of integer expressions, excluding nulls.

    Returns ``a, b, level_a, level_b, row_count, click_count`` for column indices a < b, keeping
    cells with at least ``min_count`` rows. Pass the input's ``row_count`` to avoid a count action.
    """
    columns = (
        f"coalesce({expr}, {NO_LEVEL}L) AS _{i}" for i, expr in enumerate(level_exprs)
    )
    buckets = (rows.count() if row_count is None else row_count) // BUCKET_ROWS + 1
    schema = ", ".join(f"{name} BIGINT" for name in CELL_COUNTS)
    return (
        rows.selectExpr(f"{label} AS label", *columns)
        .mapInArrow(
            partial(_count_cells, buckets), "a LONG, b LONG, bucket LONG, cells BINARY"
        )
        .repartition(max(buckets, shuffle_tasks(rows.sparkSession)), "a", "b", "bucket")
        .groupBy("a", "b", "bucket")
        .applyInArrow(lambda cells: _merge_counts(min_count, cells), schema)
    )


def pair_chi_squared_sums(
    rows: DataFrame, values: Sequence[str], row_count: int
) -> DataFrame:
    """Compute the inputs to the chi-squared statistic for each ``pair`` of column indices a < b.

    Returns the row count ``n``, the contingency table's dimensions ``r`` and ``k``, and
    ``cell_sum``, the sum of count^2 / (row total * column total). Each value is null or a string
    of comma-separated integers: its level, then for each column the number of that level's rows
    where the column is not null. This gives each cell its marginal totals without a join. A
    negative level marks a value that occurs only once, whose cells are summed before the shuffle.
    """
    sums_schema = ", ".join(f"{name} DOUBLE" for name in TABLE_SUMS)
    columns = (f"{value} AS _{i}" for i, value in enumerate(values))
    partition_cells = partial(_partition_cells, row_count // BUCKET_ROWS + 1)
    merged_df = (
        rows.selectExpr(*columns)
        .mapInArrow(
            partition_cells, f"pair BIGINT, bucket BIGINT, {sums_schema}, cells BINARY"
        )
        .groupBy("pair", "bucket")
        .applyInArrow(_merge_cells, f"pair BIGINT, {sums_schema}")
    )
    integer_sums = (f"bigint(rint(sum({name}))) AS {name}" for name in ("n", "r", "k"))
    return summarise(merged_df, ["pair"], *integer_sums, "sum(cell_sum) AS cell_sum")


def pair_moments(
    rows: DataFrame, numeric_exprs: Sequence[str], pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute second moments for pairs of column indices, using rows where both values are finite.

    For each ``pair`` with such rows, returns the row count ``n``, the centred sums of products
    ``xx``, ``yy`` and ``xy``, and whether both columns ``vary``. Centring each chunk on its own
    means and adding the between-chunk term (Chan et al., 1979) preserves precision on large values.
    """
    schema = ", ".join(f"{name} DOUBLE" for name in ("pair", *MOMENTS))
    columns = (f"double({expr}) AS _{i}" for i, expr in enumerate(numeric_exprs))
    partials_df = rows.selectExpr(*columns).mapInArrow(
        partial(_compute_partial_moments, pairs), schema
    )
    pair_window = "OVER (PARTITION BY pair)"
    mean_deltas = (
        f"mean_{v} - sum(n * mean_{v}) {pair_window} / sum(n) {pair_window} AS d{v}"
        for v in "xy"
    )
    return summarise(
        partials_df.selectExpr("*", *mean_deltas),
        ["pair"],
        "bigint(sum(n)) AS n",
        *(f"sum({u}{v} + n * d{u} * d{v}) AS {u}{v}" for u, v in ("xx", "yy", "xy")),
        "min(min_x) < max(max_x) AND min(min_y) < max(max_y) AS vary",
    ).selectExpr("int(pair) AS pair", "* EXCEPT (pair)")


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of about ``CHUNK_BYTES``."""
    batches = iter(batches)
    for first_batch in batches:
        chunk = [first_batch]
        size_bytes = first_batch.nbytes
        while size_bytes < CHUNK_BYTES and (batch := next(batches, None)) is not None:
            chunk.append(batch)
            size_bytes += batch.nbytes
        yield pa.Table.from_batches(chunk)


def _dictionary_encode_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.DictionaryArray]]:
    """Yield each chunk's dictionary-encoded columns. The list is cleared on the next iteration."""
    encoded = (
        [column.dictionary_encode() for column in batch.columns] for batch in batches
    )
    for first_batch in encoded:
        columns = [[arr] for arr in first_batch]
        size_bytes = sum(arr.nbytes for arr in first_batch)
        while size_bytes < CHUNK_BYTES and (batch := next(encoded, None)) is not None:
            for i, arr in enumerate(batch):
                columns[i].append(arr)
                size_bytes += arr.nbytes
        for i in range(len(columns)):
            columns[i] = pa.chunked_array(columns[i]).combine_chunks()
        # Otherwise Arrow's memory pool retains freed memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        yield columns
        columns.clear()
    pa.default_memory_pool().release_unused()


def _parse_level_stats(strings: pa.Array, num_fields: int) -> np.ndarray:
    """Parse strings of ``num_fields`` comma-separated integers into a column-major matrix."""
    level_stats = np.empty((len(strings), num_fields), np.int64, order="F")
    for start in range(0, len(strings), PARSED_TEXTS):
        batch_slice = slice(start, start + PARSED_TEXTS)
        values = pc.split_pattern(strings[batch_slice], ",").flatten().cast(pa.int64())
        level_stats[batch_slice] = values.to_numpy().reshape(-1, num_fields)
    return level_stats


def _partition_cells(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for columns in _dictionary_encode_chunks(batches):
        yield from _partition_chunk(buckets, columns)


def _partition_chunk(
    buckets: int, columns: list[pa.DictionaryArray]
) -> Iterator[pa.RecordBatch]:
    level_stats = [
        _parse_level_stats(column.dictionary, len(columns) + 1) for column in columns
    ]
    codes = [column.indices.fill_null(-1).to_numpy() for column in columns]
    for pair, (a, b) in enumerate(combinations(range(len(columns)), 2)):
        outer, inner = sorted((a, b), key=lambda i: -len(level_stats[i]))
        keys = codes[outer].astype(np.int64) << 32 | codes[inner]
        keys, counts = np.unique(keys[keys >= 0], return_counts=True)
        cell_codes = {outer: keys >> 32, inner: keys & 0xFFFFFFFF}
        level_a, total_a = (level_stats[a][cell_codes[a], i] for i in (0, 1 + b))
        level_b, total_b = (level_stats[b][cell_codes[b], i] for i in (0, 1 + a))
        is_singleton, fractions = (level_a < 0) | (level_b < 0), counts / total_a
        # Each level's cell fractions sum to 1, so summing them all gives the number of levels.
        sums = [
            term.sum()
            for term in (
                counts,
                fractions,
                counts / total_b,
                (fractions / total_b)[is_singleton],
            )
        ]
        # Keep an infrequent level's cells in one bucket so the level is shuffled only once.
        is_infrequent = np.minimum(total_a, total_b) <= LIGHT_SHARE * BUCKET_ROWS
        hash_by_a = ~is_infrequent | (total_a <= total_b)
        hash_by_b = ~is_infrequent | (total_a > total_b)
        bucket = _hash_bucket(level_a * hash_by_a, level_b * hash_by_b, buckets)[
            ~is_singleton
        ]
        axes = [
            (
                cell_codes[i][~is_singleton],
                level_stats[i][:, 0],
                level_stats[i][:, 1 + j],
            )
            for i, j in ((a, b), (b, a))
        ]
        # Always emit a row for bucket 0, which holds the partial sums.
        cells = {0: None} | _pack_cells(bucket, axes, [counts[~is_singleton]])
        bucket_ids = np.array(list(cells))
        payloads = pa.array(cells.values(), pa.binary())
        yield pa.record_batch(
            [
                np.full(len(bucket_ids), pair),
                bucket_ids,
                *np.outer(sums, bucket_ids == 0),
                payloads,
            ],
            ["pair", "bucket", *TABLE_SUMS, "cells"],
        )


def _hash_bucket(level_a: np.ndarray, level_b: np.ndarray, buckets: int) -> np.ndarray:
    return (level_a * 0x2545F4914F6CDD1D + level_b * 0x5851F42D4C957F2D >> 32) % buckets


def _pack_cells(
    bucket: np.ndarray,
    axes: Sequence[Sequence[np.ndarray]],
    counts: Sequence[np.ndarray],
) -> dict[int, bytes]:
    """Serialize each bucket's cells into a binary payload that stores each level only once.

    Each axis holds the cells' dictionary codes, followed by level attribute arrays indexed by code.
    """
    order = bucket.astype(np.min_scalar_type(bucket.max(initial=0))).argsort(
        kind="stable"
    )
    bucket_starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    payloads = {}
    for indices in np.split(order, bucket_starts)[1:]:
        arrays = []
        for codes, *level_attrs in axes:
            unique_codes, inverse = np.unique(codes[indices], return_inverse=True)
            arrays += [inverse, *(attr[unique_codes] for attr in level_attrs)]
        payloads[bucket[indices[0]]] = packets.pack(
            [*arrays, *(arr[indices] for arr in counts)]
        )
    return payloads


def _unpack_cells(payloads: pa.ChunkedArray, facts: int) -> list[np.ndarray]:
    """Deserialize per-cell arrays: ``facts`` level attributes for each axis, then the counts."""

    def decode_fields(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        for _ in range(2):
            inverse = next(arrays)
            yield from (attr[inverse] for attr in islice(arrays, facts))
        yield from arrays

    decoded = (decode_fields(packets.unpack(payload.as_py())) for payload in payloads)
    return [np.concatenate(parts) for parts in zip(*decoded)]


def _assign_cell_ids(level_a: np.ndarray, level_b: np.ndarray) -> np.ndarray:
    """Assign a dense, 0-based ID to each distinct pair of levels."""

    def factorize(values: np.ndarray) -> np.ndarray:
        return np.unique(values, return_inverse=True)[1]

    return factorize(factorize(level_a) << 32 | factorize(level_b))


def _merge_cells(rows: pa.Table) -> pa.Table:
    sums = {name: rows[name].to_numpy().sum(keepdims=True) for name in TABLE_SUMS}
    if cells := _unpack_cells(rows["cells"].drop_null(), facts=2):
        level_a, total_a, level_b, total_b, counts = cells
        cell_ids = _assign_cell_ids(level_a, level_b)
        sums["cell_sum"] += np.sum(
            counts / total_a * np.bincount(cell_ids, counts)[cell_ids] / total_b
        )
    return pa.table({"pair": rows["pair"][:1], **sums})


def _count_cells(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for label_column, *columns in _dictionary_encode_chunks(batches):
        labels = label_column.dictionary_decode().to_numpy()
        levels = [column.dictionary.to_numpy() for column in columns]
        codes = [column.indices.to_numpy() for column in columns]
        for a, b in combinations(range(len(columns)), 2):
            shape = (len(levels[a]), len(levels[b]), 2)
            keys = (codes[a] * np.int64(shape[1]) + codes[b]) * 2 + labels
            keys, counts = np.unique(keys, return_counts=True)
            code_a, code_b, label = np.unravel_index(keys, shape)
            level_a = levels[a][code_a]
            level_b = levels[b][code_b]
            non_null = (level_a != NO_LEVEL) & (level_b != NO_LEVEL)
            bucket = _hash_bucket(level_a, level_b, buckets)[non_null]
            axes = [(code_a[non_null], levels[a]), (code_b[non_null], levels[b])]
            if cells := _pack_cells(bucket, axes, [label[non_null], counts[non_null]]):
                fields = [
                    [a] * len(cells),
                    [b] * len(cells),
                    list(cells),
                    list(cells.values()),
                ]
                yield pa.record_batch(fields, ["a", "b", "bucket", "cells"])


def _merge_counts(min_count: int, rows: pa.Table) -> pa.Table:
    level_a, level_b, label, counts = _unpack_cells(rows["cells"], facts=1)
    cell_ids = _assign_cell_ids(level_a, level_b)
    merged = np.zeros((4, cell_ids.max() + 1), np.int64)
    merged[0, cell_ids], merged[1, cell_ids] = level_a, level_b
    np.add.at(merged[2], cell_ids, counts)
    np.add.at(merged[3], cell_ids, counts * label)
    filtered = merged[:, merged[2] >= min_count]
    column_indices = (
        np.full(filtered.shape[1], rows[name][0].as_py()) for name in "ab"
    )
    return pa.table([*column_indices, *filtered], CELL_COUNTS)


def _compute_partial_moments(
    pairs: Sequence[tuple[int, int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        columns = [column.to_numpy() for column in chunk.columns]
        finite_masks = [np.isfinite(column) for column in columns]
        partials = []
        for pair, (a, b) in enumerate(pairs):
            valid_idx = np.flatnonzero(finite_masks[a] & finite_masks[b])
            if len(valid_idx):
                partials.append(
                    (pair, *_moments(columns[a][valid_idx], columns[b][valid_idx]))
                )
        if partials:
            yield pa.record_batch(list(np.transpose(partials)), ["pair", *MOMENTS])


def _moments(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    with np.errstate(over="ignore", invalid="ignore"):
        mean_x, mean_y = x.mean(), y.mean()
        dx, dy = x - mean_x, y - mean_y
        return (
            len(x),
            mean_x,
            mean_y,
            dx @ dx,
            dy @ dy,
            dx @ dy,
            x.min(),
            x.max(),
            y.min(),
            y.max(),
        )
