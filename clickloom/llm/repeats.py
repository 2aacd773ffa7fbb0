"""Byte-level exact substring deduplication using suffix arrays.

A *window* is the first ``min_bytes`` of a suffix, and its *anchor* is its minimizer hash. Equal
windows have the same anchor, so the suffix array of the corpus can be built in partitions:

1. Count anchors across the corpus. A window whose anchor occurs once cannot be a duplicate.
2. Sort the text around the remaining anchors by anchor and split it into blocks of bounded size.
   Build a suffix array and a longest-previous-factor array per block. A window whose factor is
   ``min_bytes`` long duplicates an earlier one.
3. An anchor at a block boundary may span any number of other blocks. Repeat step 2 for its
   unmatched windows with a longer anchor, using the whole window in the final pass.

Hashes are only used to co-locate windows. Every match is verified by comparing bytes.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.errors import ConfigurationError
from clickloom.llm import columnar
from clickloom.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    doc_id,
    build_document_key,
    to_keyed_rows,
    with_text,
    workspace,
)
from clickloom.llm.suffixes import AnchorHasher, longest_previous_factors
from clickloom.sources.storage import materialize

SCAN_BYTES = 8 << 20
BLOCK_BYTES = 512 << 10
SEGMENT_WINDOWS = 128

# Schemas for a span of consecutive windows in one document, without and with its bytes.
PLACE = "ordinal BIGINT, version BIGINT, start BIGINT, windows BIGINT"
STRETCH = f"{PLACE}, content BINARY"


def find_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, removed ``spans`` (start, stop) and ``kept`` bytes per row.

    A byte of the UTF-8 text is removed if it is covered by a substring of ``min_bytes`` that also
    occurs earlier: under a smaller ``doc_id``, or earlier in the same text. Matches may overlap,
    never cross documents and are evaluated against the original input. Spans are maximal.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Duplicate rows count as one document, and each receives the same result.
    """
    keyed_docs = docs.select(*build_document_key(), doc_id(), _text_as_binary())
    deduplicated = _remove_matches(F.col("content"), as_text=False).alias("cut")
    joined = keyed_docs.join(
        _find_repeated_spans(docs, min_bytes), list(DOCUMENT_KEY_COLUMNS), "left"
    )
    result = joined.select(
        "doc_id", F.length("content").cast("bigint").alias("n_bytes"), deduplicated
    )
    return result.select("doc_id", "n_bytes", "cut.*")


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from the text, preserving all rows and columns.

    A character is removed entirely if any of its bytes is removed. Null text stays null.
    """
    joined = to_keyed_rows(docs).join(
        _find_repeated_spans(docs, min_bytes), list(DOCUMENT_KEY_COLUMNS), "left"
    )
    deduplicated = joined.withColumn(
        "cut", _remove_matches(F.expr("if(matches IS NULL, NULL, row.text)"), True)
    )
    text = F.expr("if(matches IS NULL, row.text, string(cut.kept))")
    result = deduplicated.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")
    return with_text(result, F.col("text"))


def _text_as_binary() -> Column:
    return F.expr("binary(coalesce(string(text), ''))").alias("content")


def _find_repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return ``DOCUMENT_KEY_COLUMNS`` and sorted, possibly overlapping ``matches`` per matched document."""
    if length < 1:
        raise ConfigurationError("min_bytes must be at least 1")
    texts = docs.select(*build_document_key(), _text_as_binary())
    with workspace(docs.sparkSession, "repeats") as checkpoint:
        candidates, pass_results = checkpoint(_find_candidate_spans(texts, length)), []
        for anchor_size in _get_anchor_sizes(length):
            pass_results.append(
                checkpoint(_match_windows(candidates, length, anchor_size))
            )
            candidates = pass_results[-1].filter("content IS NOT NULL")
        matched = reduce(DataFrame.union, pass_results).filter("content IS NULL")
        return materialize(_collect_spans_by_document(matched, length, "matches"))


def _get_anchor_sizes(length: int) -> list[int]:
    return sorted({max(1, length * thirds // 3) for thirds in (1, 2, 3)})


def _collect_spans_by_document(
    window_spans: DataFrame, length: int, name: str
) -> DataFrame:
    span = f"struct(start, start + windows + {length - 1} AS stop)"
    return window_spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.expr(f"sort_array(collect_set({span})) AS {name}")
    )


def _find_candidate_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return the spans of windows whose anchor occurs more than once in the corpus."""

    def compute_anchors(batches: columnar.Batches) -> columnar.Batches:
        hasher = AnchorHasher(length, _get_anchor_sizes(length)[0])
        for batch in columnar.rebatch(batches, "content", SCAN_BYTES):
            runs = hasher.runs(*columnar.unpack_binary(batch["content"]))
            _, first_idx, inverse, counts = np.unique_all(runs.anchor)
            columns = _span_columns(batch, runs.text, runs.start, runs.windows)
            columns["anchor"] = pa.array(
                runs.anchor, mask=first_idx[inverse] != np.arange(len(inverse))
            )
            yield pa.record_batch(
                columns | {"suspect": runs.periodic | (counts[inverse] > 1)}
            )

    def extract_spans(batches: columnar.Batches) -> columnar.Batches:
        for batch in columnar.rebatch(batches, "content", BLOCK_BYTES):
            row_idx, start, stop = _merge(batch["suspects"], overlap=length - 1)
            columns = _span_columns(batch, row_idx, start, stop - start - length + 1)
            yield pa.record_batch(
                columns | {"content": _slice_bytes(batch, row_idx, start, stop - start)}
            )

    # Only the first occurrence in a batch carries its anchor, so frequent anchors cause no skew.
    # Sorting keeps the batches deterministic across task retries.
    partition_key = "coalesce(anchor, xxhash64(ordinal, version, start))"
    candidates = (
        texts.sortWithinPartitions(*DOCUMENT_KEY_COLUMNS)
        .mapInArrow(compute_anchors, f"{PLACE}, anchor BIGINT, suspect BOOLEAN")
        .withColumn("anchor", F.expr(partition_key))
        .withColumn("met", F.expr("count(*) OVER (PARTITION BY anchor) > 1"))
        .filter("suspect OR met")
    )
    candidates = _collect_spans_by_document(candidates, length, "suspects")
    return (
        texts.dropDuplicates(list(DOCUMENT_KEY_COLUMNS))
        .join(candidates, list(DOCUMENT_KEY_COLUMNS))
        .mapInArrow(extract_spans, STRETCH)
    )


def _match_windows(candidates: DataFrame, length: int, size: int) -> DataFrame:
    """Return duplicate windows (null ``content``) and unresolved windows for the next pass."""
    is_final_pass = size == length
    max_windows = 1 if is_final_pass else SEGMENT_WINDOWS

    def split_into_segments(batches: columnar.Batches) -> columnar.Batches:
        hasher = AnchorHasher(length, size)
        for batch in columnar.rebatch(batches, "content", BLOCK_BYTES):
            runs = hasher.runs(*columnar.unpack_binary(batch["content"]))
            n_segments = -(-runs.windows // max_windows)
            run_idx = columnar.lengths_to_row_indices(n_segments)
            run_offset = max_windows * columnar.concat_ranges(0, n_segments)
            windows = np.minimum(runs.windows[run_idx] - run_offset, max_windows)
            row_idx = runs.text[run_idx]
            start = runs.start[run_idx] + run_offset
            columns = _span_columns(
                batch,
                row_idx,
                columnar.numbers(batch["start"])[row_idx] + start,
                windows,
            )
            segments = pa.record_batch(columns | {"anchor": runs.anchor[run_idx]})
            for chunk in columnar.slice_by_size(windows + length, BLOCK_BYTES):
                content = _slice_bytes(
                    batch, row_idx[chunk], start[chunk], windows[chunk] + length - 1
                )
                yield segments[chunk].append_column("content", content)

    def match_partition(batches: columnar.Batches) -> columnar.Batches:
        carryover = []
        for block in columnar.rebatch(batches, "content", BLOCK_BYTES):
            yield from _match_block(
                pa.concat_batches([*carryover, block]), length, is_final_pass
            )
            # Final-pass segments are sorted single windows, so one row is enough to match across blocks.
            carryover = [block[-1:]] if is_final_pass else []

    segments = candidates.mapInArrow(
        split_into_segments, f"{PLACE}, anchor BIGINT, content BINARY"
    )
    if is_final_pass:
        segments = segments.repartition("anchor")
    else:
        segments = segments.repartitionByRange("anchor", *DOCUMENT_KEY_COLUMNS, "start")
    sorted_segments = segments.sortWithinPartitions(
        "anchor", "content", *DOCUMENT_KEY_COLUMNS, "start"
    )
    return sorted_segments.mapInArrow(match_partition, STRETCH)


def _match_block(
    block: pa.RecordBatch, length: int, is_final_pass: bool
) -> columnar.Batches:
    boundary_anchors = (
        [] if is_final_pass else columnar.numbers(block["anchor"])[[0, -1]]
    )
    # Identical segments are adjacent, earliest first. Only the first needs its suffixes sorted.
    equals_previous = pc.equal(block["content"][1:], block["content"][:-1]).to_numpy(
        zero_copy_only=False
    )
    is_duplicate = np.append(False, equals_previous)
    duplicates = block.filter(is_duplicate).select(
        [*DOCUMENT_KEY_COLUMNS, "start", "windows"]
    )
    yield duplicates.append_column("content", pa.nulls(len(duplicates), pa.binary()))

    block = block.filter(~is_duplicate).sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY_COLUMNS, "start")]
    )
    content, offsets = columnar.unpack_binary(block["content"])
    starts = columnar.numbers(block["start"])
    windows = columnar.numbers(block["windows"])
    segment_idx = columnar.lengths_to_row_indices(windows)
    window_offset = columnar.concat_ranges(0, windows)
    matched = (
        longest_previous_factors(content, offsets[segment_idx] + window_offset, length)
        == length
    )

    run_offsets = columnar.find_run_offsets(segment_idx, matched)
    segment_idx = segment_idx[run_offsets[:-1]]
    window_offset = window_offset[run_offsets[:-1]]
    matched = matched[run_offsets[:-1]]
    unresolved = ~matched & np.isin(
        columnar.numbers(block["anchor"])[segment_idx], boundary_anchors
    )
    columns = _span_columns(
        block, segment_idx, starts[segment_idx] + window_offset, np.diff(run_offsets)
    )
    span_content = _slice_bytes(
        block,
        segment_idx,
        window_offset,
        unresolved * (np.diff(run_offsets) + length - 1),
    )
    columns["content"] = pc.if_else(unresolved, span_content, None)
    yield pa.record_batch(columns).filter(matched | unresolved)


def _span_columns(
    batch: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray, windows: np.ndarray
) -> dict:
    return {name: batch[name].take(row_idx) for name in DOCUMENT_KEY_COLUMNS} | {
        "start": start,
        "windows": windows,
    }


def _slice_bytes(
    batch: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray, size: np.ndarray
) -> pa.Array:
    content, offsets = columnar.unpack_binary(batch["content"])
    selected_bytes = content[columnar.concat_ranges(offsets[row_idx] + start, size)]
    return columnar.pack_binary(selected_bytes, columnar.lengths_to_offsets(size))


def _merge(
    spans: pa.Array, overlap: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's sorted spans that share at least ``overlap`` bytes into (row, start, stop)."""
    row_idx = columnar.lengths_to_row_indices(columnar.get_list_lengths(spans))
    start, stop = (
        columnar.numbers(bound) + (row_idx << 32) for bound in spans.flatten().flatten()
    )
    max_stop = np.maximum.accumulate(stop)
    is_new_span = np.ones(len(row_idx), bool)
    is_new_span[1:] = start[1:] + overlap > max_stop[:-1]
    return (
        row_idx[is_new_span],
        start[is_new_span] & 0xFFFFFFFF,
        max_stop[np.roll(is_new_span, -1)] & 0xFFFFFFFF,
    )


def _remove_matches(content: Column, as_text: bool) -> Column:
    return columnar.apply_to_column(
        partial(_remove_spans, as_text=as_text),
        F.struct(content.cast("binary").alias("content"), "matches"),
        "spans ARRAY<STRUCT<start BIGINT, stop BIGINT>>, kept BINARY",
    )


def _remove_spans(rows: pa.StructArray, as_text: bool) -> pa.StructArray:
    texts, matches = rows.flatten()
    row_idx, start, stop = _merge(matches)
    offsets = np.searchsorted(row_idx, np.arange(len(rows) + 1))
    cleaned_texts = texts.to_pylist()
    for i in np.flatnonzero(np.diff(offsets)):
        span_slice, text = slice(offsets[i], offsets[i + 1]), cleaned_texts[i]
        parts = (
            text[low:high]
            for low, high in zip([0, *stop[span_slice]], [*start[span_slice], None])
        )
        if as_text:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        cleaned_texts[i] = b"".join(parts)
    spans = columnar.to_list_array(
        columnar.to_struct_array(start=start, stop=stop), offsets
    )
    return columnar.to_struct_array(
        spans=spans, kept=pa.array(cleaned_texts, pa.binary())
    )
