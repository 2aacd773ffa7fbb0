"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np


def split_words(text, lower: bool = True) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def windows(words, size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def backoff_scores(
    rows, corpus=None, order: int = 3, backoff: float = 0.4
) -> list[tuple]:
    def count_ngrams(texts):
        counts = Counter({(): sum(len(split_words(text)) for text in texts)})
        for text in texts:
            counts.update(
                ngram
                for n in range(order)
                for ngram in windows(split_words(text), n + 1)
            )
        return counts

    corpus_counts = count_ngrams([text for _, text in corpus or rows])
    results = []
    for doc_id, text in rows:
        doc_counts = count_ngrams([] if corpus else [text])
        words = split_words(text)
        log10_score, order_counts = 0.0, Counter()
        for end in range(len(words)):
            ngram, factor = tuple(words[max(0, end - order + 1) : end + 1]), 1.0
            while ngram and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, factor = ngram[1:], factor * backoff
            count = corpus_counts[ngram] - doc_counts[ngram] if ngram else 1
            log10_score += math.log10(
                factor
                * count
                / max(corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]], 1)
            )
            order_counts[len(ngram)] += 1
        n_matched = [order_counts[n + 1] for n in range(order)]
        results.append((doc_id, len(words), log10_score, order_counts[0], n_matched))
    return results


def deduplicate_substrings(rows, min_bytes: int) -> dict[tuple, tuple[bytes, int]]:
    """Map each distinct row to its retained bytes and the number of removed spans."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        content = (row[1] or "").encode()
        removed_mask = np.zeros(len(content), bool)
        for start in range(len(content) - min_bytes + 1):
            if (window := content[start : start + min_bytes]) in seen:
                removed_mask[start : start + min_bytes] = True
            seen.add(window)
        n_spans = np.count_nonzero(np.diff(removed_mask.astype(int), prepend=0) == 1)
        results[row] = (
            np.frombuffer(content, np.uint8)[~removed_mask].tobytes(),
            n_spans,
        )
    return results


def components(ids, is_linked) -> list[tuple]:
    """Return each row's connected component ID (the minimum ID in the component) and degree."""
    neighbours = [
        [b for b in range(len(ids)) if a != b and is_linked(a, b)]
        for a in range(len(ids))
    ]
    component_ids = {}
    for node in range(len(ids)):
        if node not in component_ids:
            visited, stack = {node}, [node]
            while stack:
                unvisited = set(neighbours[stack.pop()]) - visited
                visited, stack = visited | unvisited, [*stack, *unvisited]
            non_null_ids = [
                ids[member] for member in visited if ids[member] is not None
            ]
            component_ids |= dict.fromkeys(visited, min(non_null_ids, default=None))
    return [(component_ids[node], len(neighbours[node])) for node in range(len(ids))]


def jaccard_groups(rows, size: int, threshold: str) -> Counter:
    doc_words = [split_words(text) for _, text in rows]
    min_similarity = Fraction(threshold)
    shingle_sets = [
        set(windows(words, min(size, len(words)))) if words else set()
        for words in doc_words
    ]

    def is_linked(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and overlap >= min_similarity * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    ids = [doc_id for doc_id, _ in rows]
    return Counter(
        (i, len(shingles), *rest)
        for i, shingles, rest in zip(ids, shingle_sets, components(ids, is_linked))
    )


def cosine_groups(rows, threshold: float) -> Counter:
    def to_array_if_valid(vector, label):
        is_finite = all(x is not None and math.isfinite(x) for x in vector or ())
        return (
            np.array(vector)
            if label is not None and is_finite and any(vector or ())
            else None
        )

    vectors = [to_array_if_valid(vector, label) for _, vector, label in rows]

    def is_linked(a, b):
        x, y = vectors[a], vectors[b]
        if rows[a][2] != rows[b][2] or x is None or y is None or len(x) != len(y):
            return False
        return x @ y / math.sqrt((x @ x) * (y @ y)) >= threshold

    ids = [row[0] for row in rows]
    return Counter(
        (i, degree, root, i == root)
        for i, (root, degree) in zip(ids, components(ids, is_linked))
    )


def compute_base_metrics(text) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(trigrams := windows(words, 3))
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def find_secret_spans(text, whole_match: bool = False) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
    assignments = (
        m
        for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(m[2]) >= 8
    )
    candidates = [("assign", *m.span(0 if whole_match else 2), 8) for m in assignments]
    candidates += [
        ("access", *m.span(), 16) for m in re.finditer("AKIA[A-Z0-9]+", text or "")
    ]
    candidates += [("hex", *m.span(), 32) for m in re.finditer("[0-9a-f]+", text or "")]
    spans = [
        (kind, start, stop)
        for kind, start, stop, min_length in candidates
        if stop - start >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_text(tokenizer, text, *end_ids: int) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, *end_ids]


def token_ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()
