"""Document perplexity scoring with a stupid-backoff n-gram model (Brants et al., 2007).

The model is fully distributed: each order has its own count table, which is hash-partitioned and
joined to the documents' n-grams. All n-grams are counted, with no pruning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.errors import ConfigurationError
from clickloom.llm import columnar
from clickloom.llm.corpus import workspace
from clickloom.llm.ngrams import (
    WordBlock,
    join_ngram_counts,
    hash_ngrams,
    build_word_blocks,
)
from clickloom.sources.storage import materialize


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Return ``doc_id, n_words, log10_score, perplexity, n_unseen, n_matched`` for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. A word's score is the count of the
    longest known n-gram ending in that word, divided by the count of its context and multiplied by
    ``backoff`` for each context word dropped. Unseen words get a pseudocount of ``backoff``.
    ``n_matched`` lists the number of words scored at each order, starting from 1.

    Counts come from ``corpus`` if given, otherwise from all *other* rows of ``docs``
    (leave-one-out). A row is then excluded from its own counts, but its duplicates are not. Text
    that is null or has no words scores 0 and has a null ``perplexity``. ``doc_id`` is passed
    through and may be null.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ConfigurationError(
            "order must be at least 1, and backoff above 0 and at most 1"
        )
    with workspace(docs.sparkSession, "backoff") as materialise_fn:
        blocks_df = materialise_fn(build_word_blocks(docs, corpus))
        total_words = (
            blocks_df.filter("counted")
            .selectExpr("coalesce(sum(n_words), 0)")
            .head()[0]
        )
        scores_df = join_ngram_counts(
            blocks_df,
            [partial(_hash_block_ngrams, size=size) for size in range(1, order + 1)],
            partial(
                _score_block,
                total=total_words,
                backoff=backoff,
                leave_out=corpus is None,
            ),
            "doc_id BIGINT, n_words BIGINT, log10_score DOUBLE, n_unseen BIGINT, "
            "n_matched ARRAY<BIGINT>",
            materialise_fn,
        )
        return materialize(scores_df).selectExpr(
            "doc_id",
            "n_words",
            "log10_score",
            "pow(10, -try_divide(log10_score, n_words)) AS perplexity",
            "n_unseen",
            "n_matched",
        )


def _get_ngram_end_positions(block: WordBlock, size: int) -> np.ndarray:
    starts = columnar.lengths_to_offsets(block.lengths)[:-1]
    return columnar.concat_ranges(
        starts + size - 1, np.maximum(block.lengths - size + 1, 0)
    )


def _hash_block_ngrams(block: WordBlock, size: int) -> np.ndarray:
    return hash_ngrams(block, _get_ngram_end_positions(block, size), size)


def _score_block(
    block: WordBlock,
    tables: Iterator[np.ndarray],
    total: int,
    backoff: float,
    leave_out: bool,
) -> pa.RecordBatch:
    doc_idx = columnar.lengths_to_row_indices(block.lengths)
    offsets = columnar.lengths_to_offsets(block.lengths)
    context_counts = np.maximum(total - leave_out * block.lengths, 1)[doc_idx]
    scores = np.log10(backoff / context_counts)
    match_order = np.zeros(len(doc_idx), np.int16)
    for size, table in enumerate(tables, 1):
        ends = _get_ngram_end_positions(block, size)
        counts = np.zeros(len(doc_idx), np.int64)
        counts[ends] = _lookup_ngram_counts(
            _hash_block_ngrams(block, size), table, doc_idx[ends] if leave_out else None
        )
        if size > 1:
            scores[ends] += np.log10(backoff)
        seen = counts > 0
        scores[seen], match_order[seen] = (
            np.log10(counts[seen] / context_counts[seen]),
            size,
        )
        context_counts = np.roll(counts, 1)
    order_counts = np.column_stack(
        [columnar.sum_by_row(match_order == n, offsets) for n in range(size + 1)]
    )
    return pa.record_batch(
        {
            "doc_id": block.documents["doc_id"],
            "n_words": block.lengths,
            "log10_score": np.bincount(doc_idx, scores, len(block.lengths)).astype(
                float
            ),
            "n_unseen": order_counts[:, 0],
            "n_matched": columnar.to_list_array(
                order_counts[:, 1:].ravel(), size * np.arange(len(offsets))
            ),
        }
    )


def _lookup_ngram_counts(
    ngrams: np.ndarray, table: np.ndarray, doc_idx: np.ndarray | None
) -> np.ndarray:
    """Return each n-gram's count, excluding same-document occurrences if ``doc_idx`` is given."""
    _, ngram_idx = np.unique(ngrams, return_inverse=True)
    if doc_idx is None:
        return table[ngram_idx]
    _, pair_idx, in_doc_counts = np.unique(
        doc_idx * len(table) + ngram_idx, return_inverse=True, return_counts=True
    )
    return table[ngram_idx] - in_doc_counts[pair_idx]
