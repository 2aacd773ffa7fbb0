"""Queries that run the corpus operators on a data directory, hashing large output columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.backoff import score_documents
from clickloom.llm.bpe import encode_documents
from clickloom.llm.corpus import read_documents, read_embeddings
from clickloom.llm.credentials import SECRET_PATTERNS, SECRET_KINDS, scan_secrets
from clickloom.llm.grid_join import link_vectors
from clickloom.llm.jaccard import link_documents
from clickloom.llm.language import fit_language_model
from clickloom.llm.packing import pack_documents
from clickloom.llm.quality import assess_quality
from clickloom.llm.repeats import find_repeats
from clickloom.llm.token_files import write_tokens
from clickloom.llm.tokens import ids_as_binary, vocabulary_path
from clickloom.sources.storage import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 1


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram backoff model."""
    scores = score_documents(read_documents(spark, data_dir), order=3)
    return scores.selectExpr(
        "* EXCEPT (n_matched)",
        "n_matched[0] AS n_unigram",
        "n_matched[1] AS n_bigram",
        "n_matched[2] AS n_trigram",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for deduplicating substrings of at least 100 bytes."""
    return find_repeats(read_documents(spark, data_dir), min_bytes=100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return link_documents(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document quality metrics and flag whether enough text remains after line cleaning."""
    return assess_quality(read_documents(spark, data_dir)).drop("cleaned_text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all of them."""
    held_out = F.expr("crc32(binary(string(doc_id))) % 3 = 1")
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.filter("NOT held_out"))
    predictions = docs.withColumn("found", model.prediction(spark))
    return predictions.selectExpr(
        "doc_id", "coalesce(held_out, false) AS held_out", "found.*"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document. Assignment spans include the variable name."""
    kind_rank = f"array_position(array{SECRET_KINDS}, f.kind)"

    def format_spans(findings: str) -> str:
        spans = f"transform({findings}, f -> struct(f.match_start, {kind_rank} AS rank, f.stop, f.kind))"
        formatter = "s -> concat_ws(':', s.kind, s.match_start, s.stop)"
        return f"array_join(transform(sort_array({spans}), {formatter}), ',')"

    non_credential_spans = format_spans("filter(findings, f -> f.kind != 'credential')")
    return scan_secrets(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) n_{kind}"
            for kind, *_ in SECRET_PATTERNS
        ),
        f"sha2({non_credential_spans}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity >= 0.98, marking one per cluster as kept."""
    return link_vectors(read_embeddings(spark, data_dir), threshold=0.98)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document tokens into sequences of 2,048 tokens."""
    docs = read_documents(spark, data_dir)
    return pack_documents(
        docs, vocabulary_path(BYTE_VOCABULARY), END_ID, 2048
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to Parquet, read them back and return per-document metadata and checksums."""
    docs = read_documents(spark, data_dir)
    output_path = new_scratch_path(spark, "tokens")
    stored_docs = write_tokens(
        docs, output_path, vocabulary_path(WORD_VOCABULARY), END_ID
    ).documents()
    checksum = F.crc32(ids_as_binary("ids")).alias("ids_crc32")
    return stored_docs.select("doc_id", "start", "n_tokens", checksum)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of both results."""
    docs = read_documents(spark, data_dir)
    return encode_documents(
        docs, vocabulary_path(WORD_VOCABULARY), with_decoded=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
