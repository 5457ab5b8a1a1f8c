"""Term extraction and feature selection for the toxicity classifier.

Terms are lowercased words and their prefix stems: ``insulting`` also yields ``ins*`` through
``insulti*``. This matches unseen forms of a word in any language that inflects with suffixes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoweave.llm.batches import (
    to_list_array,
    concat_adjacent_lists,
    map_batches,
    map_column,
)
from oncoweave.llm.corpus import sanitized_text
from oncoweave.workspace import materialize_with_count

STEM_LENGTHS = range(3, 8)
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def term_vectors(
    docs: DataFrame, vocabulary: list[str], keep_cols: list[str]
) -> DataFrame:
    """Return ``keep_cols`` with each text's ``terms`` (``vocabulary`` indices) and ``counts``.

    Each non-empty vector gets an extra term at index ``len(vocabulary)`` holding the total word
    count, so cosine similarity can distinguish a single match in a long text from frequent matches.
    """
    vocab_array = pa.array(vocabulary, pa.string())

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        chunks = pc.ascii_split_whitespace(texts)
        rows, terms, counts, _ = _count_terms(chunks, vocab_array)
        lengths = np.bincount(rows, minlength=len(texts))
        ends = np.cumsum(lengths)[lengths > 0]
        n_words = chunks.value_lengths().filter(lengths > 0)
        columns = np.insert(terms, ends, len(vocab_array)), np.insert(
            counts, ends, n_words
        )
        return [to_list_array(values, lengths + (lengths > 0)) for values in columns]

    return map_column(
        docs,
        sanitized_text(),
        vectorize,
        "terms array<long>, counts array<long>",
        keep_cols,
    )


def select_toxic_terms(examples: DataFrame, min_odds_ratio: float) -> list[str]:
    """Select terms that are significantly and substantially more common in toxic ``examples``.

    A term is *strong* if its G statistic reaches twice the log of the number of terms, which is
    unlikely by chance, and its odds ratio reaches ``min_odds_ratio``. Other kinds of toxic examples
    dilute both measures, so weaker terms are retested on the toxic examples with no strong term.

    All qualifying terms are returned, most significant first. Examples are treated as independent,
    so they must already be deduplicated.
    """
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    if not n_toxic or not n_clean:
        return []

    def g_test(
        in_toxic: Column, toxic_total: int, min_ratio: float = min_odds_ratio
    ) -> Column:
        a, b = in_toxic, F.col("in_clean")
        c, d = toxic_total - a, n_clean - b
        g = 2 * (
            _log_likelihood(a, b)
            + _log_likelihood(c, d)
            - _log_likelihood(a + c, b + d)
        )
        return F.when((a + 0.5) * (d + 0.5) >= min_ratio * (b + 0.5) * (c + 0.5), g)

    def collect_ranked(terms: DataFrame) -> list[str]:
        return [row.term for row in terms.orderBy(F.desc("g"), "term").collect()]

    counts, n_terms = materialize_with_count(_count_terms_by_label(examples))
    min_g = 2 * math.log(n_toxic + n_clean)
    is_strong = g_test(F.col("in_toxic"), n_toxic) >= 2 * math.log(1 + n_terms)
    scored = counts.withColumn("g", g_test(F.col("in_toxic"), n_toxic, 1)).filter(
        f"g >= {min_g}"
    )
    strong_vectors = term_vectors(
        examples.filter("toxic"),
        collect_ranked(scored.filter(is_strong)),
        ["text", "toxic"],
    )
    unmatched, n_unmatched = materialize_with_count(
        strong_vectors.filter("size(terms) = 0")
    )
    candidates = scored.join(
        _count_terms_by_label(unmatched).selectExpr("term", "in_toxic AS in_rest"),
        "term",
        "left",
    )
    return collect_ranked(
        candidates.filter(is_strong | (g_test(F.col("in_rest"), n_unmatched) >= min_g))
    )


def _count_terms_by_label(examples: DataFrame) -> DataFrame:
    """Compute each term's document frequency in toxic and in clean examples."""

    def count_batch(texts: pa.Array, labels: pa.Array) -> list[pa.Array]:
        rows, terms, _, vocabulary = _count_terms(pc.ascii_split_whitespace(texts))
        is_toxic = labels.to_numpy(zero_copy_only=False)[rows]
        ids_by_label = (terms[is_toxic], terms[~is_toxic])
        return [
            vocabulary,
            *(np.bincount(ids, minlength=len(vocabulary)) for ids in ids_by_label),
        ]

    partial_counts = map_batches(
        examples.select("text", "toxic"), count_batch, "term string, a long, b long"
    )
    return partial_counts.groupBy("term").agg(
        F.sum("a").alias("in_toxic"), F.sum("b").alias("in_clean")
    )


def _log_likelihood(hits: Column, misses: Column) -> Column:
    parts = (
        F.when(n > 0, n * F.log(n / (hits + misses))).otherwise(0)
        for n in (hits, misses)
    )
    return sum(parts)


def _count_terms(
    chunks: pa.ListArray, vocabulary: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Count terms in whitespace-split texts, returning (rows, term ids, counts, vocabulary).

    If ``vocabulary`` is omitted, all terms are counted. Each distinct chunk is analyzed only once.
    """
    encoded = chunks.flatten().dictionary_encode()
    chunk_words = pc.split_pattern_regex(
        pc.utf8_lower(encoded.dictionary), WORD_SEPARATOR_PATTERN
    )
    words = chunk_words.flatten()
    word_chunk_ids = chunk_words.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(words).to_numpy()

    terms = [words.filter(lengths > 0)]
    chunk_ids = [word_chunk_ids[lengths > 0]]
    for stem_len in STEM_LENGTHS:
        terms.append(
            pc.utf8_replace_slice(
                words.filter(lengths > stem_len), stem_len, 1 << 31, "*"
            )
        )
        chunk_ids.append(word_chunk_ids[lengths > stem_len])
    terms = pa.concat_arrays(terms)
    chunk_ids = np.concatenate(chunk_ids)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    term_ids, chunk_ids = term_ids[term_ids >= 0], chunk_ids[term_ids >= 0]

    sizes = np.bincount(chunk_ids, minlength=len(chunk_words))
    per_chunk = to_list_array(term_ids[np.argsort(chunk_ids, kind="stable")], sizes)
    per_text = concat_adjacent_lists(
        per_chunk.take(encoded.indices), chunks.value_lengths().to_numpy()
    )
    pairs = (
        per_text.value_parent_indices().to_numpy() << 32 | per_text.flatten().to_numpy()
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return *np.divmod(pairs, 1 << 32), counts, vocabulary
