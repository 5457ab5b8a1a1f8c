"""Queries that run each operator on a full corpus directory with its production parameters.

Large outputs are reduced to counts and digests, so that two runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.llm.bpe import encode_and_decode, load_tokenizer
from oncoweave.llm.corpus import read_documents, read_table
from oncoweave.llm.license_scan import scan_licenses
from oncoweave.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from oncoweave.llm.near_duplicates import cluster_near_duplicates
from oncoweave.llm.neighbors import build_index, search_index
from oncoweave.llm.packing import plan_sequences
from oncoweave.llm.secret_scan import KNOWN_SECRET_PATTERNS, RANDOM_KIND, find_secrets
from oncoweave.llm.toxicity import (
    THRESHOLD,
    is_held_out,
    labelled_examples,
    score_toxicity,
)
from oncoweave.workspace import materialize


def bpe_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokens = encode_and_decode(read_documents(spark, corpus_dir), load_tokenizer())
    return tokens.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return cluster_near_duplicates(read_documents(spark, corpus_dir))


def training_examples(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the toxicity classifier's training set, excluding held-out documents."""
    labels = read_table(spark, corpus_dir, "labels").filter(
        ~is_held_out(F.col("doc_id"))
    )
    return labelled_examples(read_documents(spark, corpus_dir), labels)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with supporting evidence as JSON."""
    scores = score_toxicity(
        read_documents(spark, corpus_dir), training_examples(spark, corpus_dir)
    )
    return scores.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.to_json(F.struct("terms", "neighbors")).alias("evidence"),
    )


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's declared licenses, their category and the matching sentence ids."""
    return scan_licenses(read_documents(spark, corpus_dir)).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "license_category",
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return secrets per document as ``kind:start:end``, with counts and a digest of known kinds.

    Spans of known kinds cover the full regex match, so an assignment starts at its keyword.
    """
    count_cols = (
        F.expr(f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in KNOWN_SECRET_PATTERNS
    )
    known_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)
    return find_secrets(read_documents(spark, corpus_dir), whole_matches=True).select(
        "doc_id",
        *count_cols,
        F.sha2(_format_spans(known_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def packing_plan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document chunk when packed into 2,048-token sequences."""
    return plan_sequences(read_documents(spark, corpus_dir), load_tokenizer())


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the five nearest neighbors of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    index = materialize(build_index(embeddings))
    return search_index(index, embeddings.filter("vec_id % 50 = 0"), k=5)


def line_dedup_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a deduplicated-text digest."""
    docs = read_documents(spark, corpus_dir).select("doc_id", "text")
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def _format_spans(spans: Column) -> Column:
    fields = ("kind", "start", "end")
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted, ",")
