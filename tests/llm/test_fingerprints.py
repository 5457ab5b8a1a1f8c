"""Tests that Order MinHash matches a reference implementation and detects text differences."""

import random
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from oncoweave.llm.fingerprints import (
    OrderMinHash,
    signature_to_hex,
    fingerprint_documents,
    signature_similarity,
)
from tests.llm.corpora import (
    assert_no_python_udfs,
    documents,
    replace_random_words,
    physical_plan,
    random_text,
    with_conflicting_columns,
    random_words,
)


def hash_high_bits(*fields: bytes) -> int:
    """Return Spark's xxhash64 of the fields as a signed integer with the position bits cleared."""
    digest = 42
    for field in fields:
        digest = xxh64_intdigest(field, digest)
    return (digest >> 31 << 31) - (digest >> 63 << 64)


def reference_min_kmers(text: str, hasher: OrderMinHash) -> list[list[int]]:
    """Return each rotation's smallest occurrence-numbered k-mers in text order, via a full sort."""
    tokens = text.encode().split()
    occurrences = Counter()
    kmers = []
    for i in range(len(tokens) - hasher.k + 1):
        kmer = hash_high_bits(*tokens[i : i + hasher.k])
        kmers.append(
            hash_high_bits(
                struct.pack("<q", kmer), struct.pack("<i", occurrences[kmer])
            )
        )
        occurrences[kmer] += 1
    tuples = []
    for origin in range(-(2**63), 2**63, 2**64 // hasher.entries):
        ranked = sorted(range(len(kmers)), key=lambda i: (kmers[i] - origin) % 2**64)
        tuples.append([kmers[i] for i in sorted(ranked[: hasher.tuple_size])])
    return tuples


def compute_similarities(
    spark, text: str, candidates: list[str], hasher=OrderMinHash(entries=256)
) -> list[float]:
    signatures_df = fingerprint_documents(
        documents(spark, enumerate(candidates)), hasher
    )
    similarities_df = signatures_df.select(
        "doc_id",
        signature_similarity(F.col("signature"), hasher.signature(F.lit(text))),
    )
    return [similarity for _, similarity in sorted(similarities_df.collect())]


@pytest.mark.parametrize(
    "method", [OrderMinHash(), OrderMinHash(k=1, tuple_size=3, entries=16)]
)
def test_signature_hashes_min_kmers_in_text_order(spark, method):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(random_words(rng, 6), k=size)) for size in (4, 5, 30, 700)
    ]
    rows = [(text, reference_min_kmers(text, method)) for text in texts]
    df = spark.createDataFrame(rows, "text string, tuples array<array<long>>")
    expected_col = F.transform("tuples", lambda kmers: F.hash(kmers))
    for actual, expected in df.select(
        method.signature(F.col("text")), expected_col
    ).collect():
        assert actual == expected


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(2)
    text = random_text(rng, 2000)
    no_edits, few_edits, many_edits, all_edited = compute_similarities(
        spark, text, [replace_random_words(rng, text, n) for n in (0, 20, 300, 2000)]
    )
    assert (
        no_edits == 1
        and 0.8 < few_edits < 1
        and 0.1 < many_edits < 0.5
        and all_edited == 0
    )


def test_similarity_is_sensitive_to_word_order_and_repetition(spark):
    tokens = [f"w{i}" for i in range(3000)]
    variants = [tokens[::-1], tokens[1500:] + tokens[:1500], tokens * 2]
    hasher = OrderMinHash(k=1, entries=256)
    reversed_, swapped, doubled = compute_similarities(
        spark, " ".join(tokens), [*map(" ".join, variants)], hasher
    )
    assert reversed_ == 0
    assert swapped == pytest.approx(0.5, abs=0.12)
    assert doubled == pytest.approx(0.25, abs=0.12)


def test_cjk_text_is_tokenized_by_character(spark):
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 2000)))
    assert 0.9 < compute_similarities(spark, text, [text[:1000] + text[1010:]])[0] <= 1


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(3), 150_000)
    texts = [
        None,
        "",
        " \n",
        "one",
        "one",
        "two",
        long_text,
        long_text[: len(long_text) // 2],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, "one")])
    )
    signatures_df = fingerprint_documents(docs_df)
    assert signatures_df.columns == docs_df.columns
    actual = dict(
        signatures_df.select("doc_id", signature_to_hex(F.col("signature"))).collect()
    )
    assert (
        actual[0] == actual[1] == actual[2] and actual[3] == actual[4] == actual[None]
    )
    assert len(set(actual.values())) == 5 and set(map(len, actual.values())) == {512}
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_plan_has_no_python_udfs_or_shuffle(spark):
    signatures_df = fingerprint_documents(
        spark.range(3).selectExpr("string(id) AS text")
    )
    assert_no_python_udfs(signatures_df)
    assert "Exchange" not in physical_plan(signatures_df)
