"""Split long text into chunks and merge their encodings into the encoding of the full text.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the BPE
encoding of its own text. After a merge, every pair comes from one half or the boundary window.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

TOKEN_ID_DTYPE = np.dtype("<u4")
INITIAL_WINDOW_CHARS = 64
# One matching token is enough for BPE merges. The rest allow for pre-tokenisation patterns.
MIN_MATCHING_TOKENS = 4


class EncodedChunk(NamedTuple):
    text: str
    ids: np.ndarray


def split_into_chunks(text: str, chunk_chars: int) -> Iterator[str]:
    """Recursively bisect the text into chunks.

    Combining marks stay with their base character, since it may compose with any of them.
    """
    if len(text) > chunk_chars:
        for split_pos in range(len(text) // 2, len(text)):
            if not unicodedata.category(text[split_pos]).startswith("M"):
                yield from split_into_chunks(text[:split_pos], chunk_chars)
                yield from split_into_chunks(text[split_pos:], chunk_chars)
                return
    yield text


def merge_encodings(
    chunks: Sequence[EncodedChunk], encode: Callable[[str], list[int]]
) -> EncodedChunk:
    """Merge the encodings of consecutive chunks into the encoding of their concatenated text."""
    if len(chunks) == 1:
        return chunks[0]
    left = merge_encodings(chunks[: len(chunks) // 2], encode)
    right = merge_encodings(chunks[len(chunks) // 2 :], encode)
    window_chars = INITIAL_WINDOW_CHARS
    while (ids := _merge_at_boundary(left, right, window_chars, encode)) is None:
        window_chars *= 2
    return EncodedChunk(left.text + right.text, ids)


def _merge_at_boundary(
    left: EncodedChunk,
    right: EncodedChunk,
    window_chars: int,
    encode: Callable[[str], list[int]],
) -> np.ndarray | None:
    """Return the merged token ids, or None if ``window_chars`` per side is too little context."""
    tail = left.text[-window_chars:]
    head = right.text[:window_chars]
    tail_ids, head_ids, window_ids = (
        np.array(encode(text), TOKEN_ID_DTYPE) for text in (tail, head, tail + head)
    )
    # Count the unchanged tokens at each end of the window. The merge replaces those in between.
    prefix_len = _common_prefix_length(tail_ids, window_ids)
    suffix_len = _common_prefix_length(head_ids[::-1], window_ids[prefix_len:][::-1])
    left_changed = len(tail_ids) - prefix_len
    right_changed = len(head_ids) - suffix_len
    left_matching = _common_prefix_length(tail_ids[::-1], left.ids[::-1]) - left_changed
    right_matching = _common_prefix_length(head_ids, right.ids) - right_changed
    for chunk, n_matching in ((left, left_matching), (right, right_matching)):
        if window_chars < len(chunk.text) and n_matching < MIN_MATCHING_TOKENS:
            return None
    left_ids = left.ids[: len(left.ids) - left_changed]
    right_ids = right.ids[right_changed:]
    return np.concatenate(
        [left_ids, window_ids[prefix_len : len(window_ids) - suffix_len], right_ids]
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())
