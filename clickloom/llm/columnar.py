"""Utilities for size-bounded Arrow batches and ragged arrays stored as flat NumPy arrays.

A ragged array is a ``(values, offsets)`` pair: row i is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Batches = Iterable[pa.RecordBatch]

# Fixed overhead added to each row's size, so that batches of empty rows are also bounded.
ROW_OVERHEAD_BYTES = 16
VECTOR_CHUNK_SIZE = 1024


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. Oversized rows get their own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def estimate_row_bytes(values: pa.Array) -> np.ndarray:
    """Estimate the in-memory size of each value in bytes."""
    if pa.types.is_struct(values.type):
        return sum(estimate_row_bytes(field) for field in values.flatten())
    if pa.types.is_list(values.type):
        return ROW_OVERHEAD_BYTES + 8 * get_list_lengths(values)
    if pa.types.is_primitive(values.type):
        return np.full(len(values), ROW_OVERHEAD_BYTES)
    return ROW_OVERHEAD_BYTES + numbers(pc.binary_length(values).fill_null(0))


def rebatch(batches: Batches, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with up to ``max_bytes`` of ``column`` data, preserving order."""
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += estimate_row_bytes(batch[column]).sum()
        if pending_bytes > max_bytes:
            table = pa.Table.from_batches(pending)
            sizes = np.concatenate(
                [estimate_row_bytes(part[column]) for part in pending]
            )
            *full_slices, last_slice = slice_by_size(sizes, max_bytes)
            yield from (
                pa.concat_batches(table[row_slice].to_batches())
                for row_slice in full_slices
            )
            pending, pending_bytes = [
                pa.concat_batches(table[last_slice].to_batches())
            ], sizes[last_slice].sum()
    if pending_bytes:
        yield pa.concat_batches(pending)


def iter_single_row_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(row_idx, 1) for batch in batches for row_idx in range(len(batch))
    )


def apply_to_column(
    transform: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    max_bytes: int = 2 << 20,
) -> Column:
    """Apply ``transform`` to ``column`` as an Arrow UDF, in slices of up to ``max_bytes``."""

    def transform_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            yield from (
                transform(array[row_slice])
                for row_slice in slice_by_size(estimate_row_bytes(array), max_bytes)
            )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(transform_slices, return_type).asNondeterministic()(column)


def sum_partition_vectors(
    df: DataFrame, partition_fn: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``partition_fn`` returns for each partition.

    Vectors are aggregated chunk by chunk on the executors, so the driver collects only the sum.
    """
    padded_size = -(-size // VECTOR_CHUNK_SIZE) * VECTOR_CHUNK_SIZE

    def compute_chunks(batches: Batches) -> Batches:
        chunks = np.pad(partition_fn(batches), (0, padded_size - size)).reshape(
            -1, VECTOR_CHUNK_SIZE
        )
        nonzero_idx = np.flatnonzero(chunks.any(axis=1))
        packed = pack_binary(
            chunks[nonzero_idx].astype(float).ravel(),
            VECTOR_CHUNK_SIZE * np.arange(len(nonzero_idx) + 1),
        )
        yield pa.record_batch({"strip": nonzero_idx, "cells": packed})

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(VECTOR_CHUNK_SIZE)
        for batch in batches:
            total += (
                unpack_binary(batch["cells"], float)[0]
                .reshape(-1, VECTOR_CHUNK_SIZE)
                .sum(axis=0)
            )
        yield pa.record_batch({"strip": batch["strip"][:1], "cells": [total.tobytes()]})

    schema = "strip BIGINT, cells BINARY"
    sums = np.zeros(padded_size).reshape(-1, VECTOR_CHUNK_SIZE)
    totals_df = (
        df.mapInArrow(compute_chunks, schema)
        .groupBy("strip")
        .applyInArrow(sum_chunks, schema)
    )
    for chunk_idx, packed in totals_df.collect():
        sums[chunk_idx] = np.frombuffer(packed)
    return sums.ravel()[:size]


def numbers(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().astype(np.int64, copy=False)


def get_list_lengths(lists: pa.Array) -> np.ndarray:
    return numbers(pc.list_value_length(lists).fill_null(0))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row, or count the true values for boolean input."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), offsets))
    return np.diff(lengths_to_offsets(values)[offsets])


def isin_bytes(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    lookup_table = bytes(value in byte_set for value in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with identical keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slice_by_key_runs(keys: np.ndarray, max_rows: int) -> Iterator[slice]:
    """Return slices over runs of equal keys, splitting each run every ``max_rows`` rows."""
    starts = np.flatnonzero(
        concat_ranges(0, np.diff(find_run_offsets(keys))) % max_rows == 0
    ).tolist()
    return map(slice, starts, [*starts[1:], len(keys)])


def pack_binary(
    values: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType | None = None
) -> pa.Array:
    """Pack each row's values into one binary value, which the JVM treats as opaque bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(arrow_type or pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    array: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string array, treating nulls as empty rows."""
    array = array.cast(pa.binary()).fill_null(b"")
    _, byte_offsets, data = array.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(array) + 1, 4 * array.offset
    ).astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row as varints, with seven data bits and one continuation bit per byte.

    More compact than plain ``pack_binary`` when most values are small.
    """
    widths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return pack_binary(data, byte_offsets[offsets])


def decode_varints(array: pa.Array) -> np.ndarray:
    """Decode the output of ``encode_varints`` into one flat integer array."""
    data, _ = unpack_binary(array)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    widths = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, widths.max(initial=0)):
        active_idx = np.flatnonzero(widths > offset_from_end)
        values[active_idx] = (
            values[active_idx] << 7 | data[ends[active_idx] - offset_from_end] & 127
        )
    return values
