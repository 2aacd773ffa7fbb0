"""Language identification: sparse multinomial logistic regression on character n-grams.

Features are the hashed 1-, 2- and 3-grams within lower-cased words, weighted by TF-IDF. Each shard
of the training data runs FTRL-Proximal with elastic-net penalties (McMahan et al., 2013), and
Spark averages the shard states after every epoch. Temperature scaling on a held-out set then
calibrates the scores as probabilities (Guo et al., 2017).
"""

from __future__ import annotations

import io
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.errors import ConfigurationError
from clickloom.llm import columnar
from clickloom.llm.corpus import doc_id, valid_utf8_text
from clickloom.operators.counts import summarise
from clickloom.sources import storage
from clickloom.sources.tables import create_small_table

UNDETERMINED = "und"
TILE = 1 << 18
# Maximum size of the broadcast training state, which holds two floats per feature and language.
STATE_BYTES = 256 << 20
TEMPERATURES = np.geomspace(0.02, 20, 241)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the language classifier.

    The weights and the temperature are fitted on a sample of at most ``texts_per_language``
    distinct texts per language, rounded up to a multiple of ``shards``. One in every
    ``calibration_every`` sampled texts is held out for temperature scaling. Document frequencies
    are computed over all training rows.
    """

    texts_per_language: int = 2000
    calibration_every: int = 5
    hash_bits: int = 17
    shards: int = 8
    epochs: int = 4
    batch_size: int = 8
    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.01


class SparseVectors(NamedTuple):
    """Sparse rows in CSR format: ``offsets`` delimits each row's ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the transpose of ``weights``, which has one row per language."""
        row_indices = columnar.lengths_to_row_indices(np.diff(self.offsets))
        n_rows = len(self.offsets) - 1
        dot_products = [
            np.bincount(row_indices, lang_weights[self.features] * self.values, n_rows)
            for lang_weights in weights
        ]
        return np.column_stack(dot_products)


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier over TF-IDF features, with one row of ``weights`` per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, most likely language (``lang_pred``) and ``score``.

        Predictions use the full text and no other column. Texts that are null or contain no
        letters get 'und' with score 0, as do all texts if the model has no languages. Ties go to
        the first language. Null ids and duplicate rows are classified like any other row.
        """
        prediction_col = self.prediction(docs.sparkSession).alias("found")
        return docs.select(doc_id(), prediction_col).select("doc_id", "found.*")

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``, computed from ``text``."""
        broadcast_model = spark.sparkContext.broadcast(vars(self))
        return columnar.apply_to_column(
            lambda texts: LanguageModel(**broadcast_model.value)._classify(texts),
            valid_utf8_text(),
            "lang_pred STRING, score DOUBLE",
            TILE,
        )

    def _classify(self, texts: pa.Array) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages and has_letter.any():
            logits = compute_tf_idf(texts.filter(has_letter), self.idf).times(
                self.weights
            )
            probabilities = np.exp(_log_softmax(logits / self.temperature))
            predictions[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letter] = probabilities.max(axis=1)
        return columnar.to_struct_array(
            lang_pred=pa.array(predictions, pa.string()), score=scores
        )


def fit_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on the rows with a non-null ``lang`` and at least one letter in ``text``."""
    spark = docs.sparkSession
    n_features = 1 << training.hash_bits
    labelled = docs.select(
        F.col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )

    max_languages = STATE_BYTES // (8 * n_features)
    lang_counts = summarise(
        labelled, ["lang"], "count(DISTINCT xxhash64(text))"
    ).orderBy("lang")
    if len(lang_counts := dict(lang_counts.take(max_languages + 1))) > max_languages:
        raise ConfigurationError(
            f"more than {max_languages} languages need fewer hash_bits"
        )
    if not lang_counts:
        return LanguageModel((), np.zeros(n_features), np.zeros((0, n_features)))

    idf = _compute_idf(labelled, n_features)
    examples = storage.materialize(
        _build_training_examples(labelled, lang_counts, idf, training)
    )
    state = np.zeros((2, len(lang_counts), n_features), np.float32)
    for _ in range(training.epochs):
        state = _train_epoch(spark, examples.filter("NOT set_aside"), state, training)
    model = LanguageModel(
        tuple(lang_counts), idf, compute_ftrl_weights(state, training)
    )
    return replace(
        model, temperature=_fit_temperature(examples.filter("set_aside"), model.weights)
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    archive = io.BytesIO()
    np.savez_compressed(archive, **vars(model))
    storage.write_bytes(spark, path, archive.getvalue())


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    archive = np.load(io.BytesIO(storage.read_bytes(spark, path)))
    languages = tuple(archive["languages"].tolist())
    return LanguageModel(
        languages, archive["idf"], archive["weights"], float(archive["temperature"])
    )


def count_hashed_ngrams(texts: pa.Array, n_features: int) -> SparseVectors:
    """Count each text's character n-grams, hashed into ``n_features`` buckets."""
    joined = f" {' '.join(texts.to_pylist())} "
    text_offsets = columnar.lengths_to_offsets(
        columnar.numbers(pc.utf8_length(texts)) + 1
    )
    flat_indices = counts = np.empty(0, np.int64)
    for tile_start in range(0, len(joined) - 2, TILE):
        code_points = _normalise_code_points(joined[tile_start : tile_start + TILE + 2])
        letter_positions = np.flatnonzero(code_points[1:-1])
        letters_per_text = np.diff(
            np.searchsorted(letter_positions, text_offsets - tile_start)
        )
        row_starts = np.repeat(np.arange(len(texts)) * n_features, letters_per_text)
        hashes = np.zeros(len(letter_positions), np.uint32)
        ngram_indices = []
        # Hash each letter (unigram), then add the previous character (bigram) and the next (trigram).
        for neighbour in (code_points[1:], code_points, code_points[2:]):
            hashes = (hashes ^ hashes >> 15 ^ neighbour[letter_positions]) * np.uint32(
                0x9E3779B1
            )
            ngram_indices.append(
                row_starts + (hashes >> (33 - n_features.bit_length()))
            )
        tile_indices, tile_counts = np.unique(
            np.concatenate(ngram_indices), return_counts=True
        )
        if len(flat_indices):
            flat_indices, inverse = np.unique(
                np.concatenate([flat_indices, tile_indices]), return_inverse=True
            )
            counts = np.bincount(inverse, np.concatenate([counts, tile_counts]))
        else:
            flat_indices, counts = tile_indices, tile_counts
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * n_features)
    return SparseVectors(
        (flat_indices & (n_features - 1)).astype(np.int32), counts, offsets
    )


def compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseVectors:
    """Return L2-normalised TF-IDF vectors, weighted by ``(1 + ln count) * idf``."""
    features, counts, offsets = count_hashed_ngrams(texts, len(idf))
    values = (1 + np.log(counts)) * idf[features]
    row_indices = columnar.lengths_to_row_indices(np.diff(offsets))
    values /= np.sqrt(np.bincount(row_indices, values**2))[row_indices]
    return SparseVectors(features, values.astype(np.float32), offsets)


def compute_ftrl_weights(state: np.ndarray, training: TrainingConfig) -> np.ndarray:
    """Compute the closed-form FTRL-Proximal weights. The L1 penalty makes many exactly zero."""
    linear_term, squared_grad_sum = state
    soft_thresholded = np.sign(linear_term) * np.maximum(
        np.abs(linear_term) - training.l1, 0
    )
    return -soft_thresholded / (
        (training.beta + np.sqrt(squared_grad_sum)) / training.alpha + training.l2
    )


def ftrl_step(
    state: np.ndarray,
    batch: SparseVectors,
    labels: np.ndarray,
    training: TrainingConfig,
) -> None:
    """Update ``state`` in place for the features that occur in one mini-batch."""
    active_features, inverse = np.unique(batch.features, return_inverse=True)
    linear_term, squared_grad_sum = active_state = state[:, :, active_features]
    weights = compute_ftrl_weights(active_state, training)
    errors = np.exp(_log_softmax(batch._replace(features=inverse).times(weights)))
    errors[np.arange(len(labels)), labels] -= 1
    row_indices = columnar.lengths_to_row_indices(np.diff(batch.offsets))
    gradient = np.stack(
        [np.bincount(inverse, error[row_indices] * batch.values) for error in errors.T]
    )
    new_squared_grad_sum = squared_grad_sum + gradient**2
    linear_term += (
        gradient
        - (np.sqrt(new_squared_grad_sum) - np.sqrt(squared_grad_sum))
        / training.alpha
        * weights
    )
    state[:, :, active_features] = linear_term, new_squared_grad_sum


def _normalise_code_points(text: str) -> np.ndarray:
    """Return lower-cased code points, with 0 for anything but letters and combining marks."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup = np.bincount(code_points).astype(np.uint32)
    for code_point in np.flatnonzero(lookup):
        is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
        lookup[code_point] = ord(chr(code_point).lower()[0]) if is_word_char else 0
    return lookup[code_points]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _compute_idf(labelled: DataFrame, n_features: int) -> np.ndarray:
    def count_document_frequencies(batches: columnar.Batches) -> np.ndarray:
        doc_counts = np.zeros(n_features + 1, np.int64)
        for batch in columnar.rebatch(batches, "text", TILE):
            doc_counts[:n_features] += np.bincount(
                count_hashed_ngrams(batch["text"], n_features)[0], minlength=n_features
            )
            doc_counts[n_features] += len(batch)
        return doc_counts

    doc_counts = columnar.sum_partition_vectors(
        labelled.select("text"), count_document_frequencies, n_features + 1
    )
    return 1 + np.log((1 + doc_counts[n_features]) / (1 + doc_counts[:n_features]))


def _build_training_examples(
    labelled: DataFrame,
    lang_counts: dict[str, int],
    idf: np.ndarray,
    training: TrainingConfig,
) -> DataFrame:
    """Sample and vectorise the texts, with one deterministically ordered partition per shard."""
    n_shards = training.shards
    shard_quota = -(-training.texts_per_language // n_shards)

    def vectorise(batches: columnar.Batches) -> columnar.Batches:
        label_counts = np.zeros(len(lang_counts), np.int64)
        for batch in columnar.rebatch(batches, "text", TILE):
            ranks = np.empty(len(batch), np.int64)
            for i, label in enumerate(batch["label"].to_pylist()):
                ranks[i] = label_counts[label] = label_counts[label] + 1
            features, values, offsets = compute_tf_idf(batch["text"], idf)
            examples = {
                "label": batch["label"],
                "set_aside": ranks % training.calibration_every == 0,
                "features": columnar.pack_binary(features, offsets),
                "values": columnar.pack_binary(values, offsets),
            }
            yield pa.record_batch(examples).filter(ranks <= shard_quota)

    sample_fractions = [
        (lang, label, training.texts_per_language / n_texts)
        for label, (lang, n_texts) in enumerate(lang_counts.items())
    ]
    sample_fractions = create_small_table(
        labelled.sparkSession, sample_fractions, "lang STRING, label INT, share DOUBLE"
    )
    return (
        labelled.join(F.broadcast(sample_fractions), "lang")
        .filter(f"pmod(xxhash64(1, text), {1 << 52}) < share * {1 << 52}")
        .select("label", "text")
        .distinct()
        .repartitionById(n_shards, F.expr(f"int(pmod(xxhash64(2, text), {n_shards}))"))
        .sortWithinPartitions(F.xxhash64("text"), "label")
        .mapInArrow(
            vectorise, "label INT, set_aside BOOLEAN, features BINARY, values BINARY"
        )
    )


def _iter_mini_batches(
    batches: columnar.Batches, size: int
) -> Iterator[tuple[SparseVectors, np.ndarray]]:
    for mini_batch in (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    ):
        features, offsets = columnar.unpack_binary(mini_batch["features"], np.int32)
        values, _ = columnar.unpack_binary(mini_batch["values"], np.float32)
        yield SparseVectors(features, values, offsets), mini_batch["label"].to_numpy()


def _train_epoch(
    spark: SparkSession,
    examples: DataFrame,
    state: np.ndarray,
    training: TrainingConfig,
) -> np.ndarray:
    """Train each shard from ``state`` and average the resulting states, weighted by shard size."""
    broadcast_state = spark.sparkContext.broadcast(state)

    def train_shard(batches: columnar.Batches) -> np.ndarray:
        local_state = broadcast_state.value.copy()
        n_examples = 0
        for vectors, labels in _iter_mini_batches(batches, training.batch_size):
            ftrl_step(local_state, vectors, labels, training)
            n_examples += len(labels)
        return np.append(
            (local_state - broadcast_state.value) * n_examples, np.float32(n_examples)
        )

    sums = columnar.sum_partition_vectors(examples, train_shard, state.size + 1)
    broadcast_state.destroy()
    return state + (sums[:-1] / max(sums[-1], 1)).reshape(state.shape).astype(
        np.float32
    )


def _fit_temperature(examples: DataFrame, weights: np.ndarray) -> float:
    """Return the temperature that minimises log loss on the examples, or 1 if there are none.

    As in Platt scaling, labels are smoothed: with n examples, 1 / (n + 2) of the probability mass
    is spread over all languages, so that a perfectly classified sample does not cause
    overconfidence.
    """
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)

    def sum_losses(batches: columnar.Batches) -> np.ndarray:
        sums = np.zeros((2, len(TEMPERATURES)))
        n_examples = 0
        for vectors, labels in _iter_mini_batches(batches, 64):
            log_probs = _log_softmax(
                vectors.times(broadcast_weights.value) / TEMPERATURES[:, None, None]
            )
            sums -= log_probs[:, np.arange(len(labels)), labels].sum(
                axis=1
            ), log_probs.mean(2).sum(axis=1)
            n_examples += len(labels)
        return np.append(sums, n_examples)

    sums = columnar.sum_partition_vectors(
        examples, sum_losses, 2 * len(TEMPERATURES) + 1
    )
    broadcast_weights.destroy()
    (label_loss, uniform_loss), n_examples = sums[:-1].reshape(2, -1), sums[-1]
    return (
        float(TEMPERATURES[np.argmin((n_examples + 1) * label_loss + uniform_loss)])
        if n_examples
        else 1.0
    )
