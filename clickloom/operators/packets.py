"""Compact binary serialization of integer arrays, used to shuffle partial aggregates."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialize arrays using delta encoding (if sorted), byte-stream splitting and zstd."""
    header, byte_planes = [len(arrays)], []
    for array in arrays:
        values = np.array(array, "<i8")
        if is_sorted := (values[1:] >= values[:-1]).all():
            values[1:] = values[1:] - values[:-1]
        byte_width = (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8
        header += [len(values), byte_width, is_sorted]
        byte_planes.append(
            values.view(np.uint8).reshape(-1, 8)[:, :byte_width].T.tobytes()
        )
    raw_bytes = b"".join([np.array(header, "<i4").tobytes(), *byte_planes])
    return len(raw_bytes).to_bytes(4) + pa.compress(raw_bytes, "zstd", asbytes=True)


def unpack(payload: bytes) -> Iterator[np.ndarray]:
    """Deserialize the output of ``pack`` into arrays of 64-bit integers."""
    raw_bytes = pa.decompress(
        payload[4:], int.from_bytes(payload[:4]), "zstd", asbytes=True
    )
    header = np.frombuffer(
        raw_bytes, "<i4", 3 * int.from_bytes(raw_bytes[:4], "little"), 4
    )
    offset = 4 + header.nbytes
    for length, byte_width, is_sorted in header.reshape(-1, 3).tolist():
        values = np.zeros(length, "<i8")
        for plane in range(byte_width):
            values.view(np.uint8)[plane::8] = np.frombuffer(
                raw_bytes, np.uint8, length, offset
            )
            offset += length
        yield values.cumsum() if is_sorted else values
