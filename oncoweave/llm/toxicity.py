"""Toxicity scoring by weighted k-nearest-neighbor voting over labelled examples.

A few words can make a long text toxic, so neighbors over the full vocabulary would match on topic.
The TF-IDF vectors are therefore restricted to terms that predict the label. The neighbor search is
exact, and the nearest neighbors are returned as evidence.

The model is broadcast. Its vectors and vocabulary come from at most ``max_examples`` deduplicated
examples. Document frequencies are computed over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoweave.llm.batches import map_batches, lengths_to_offsets
from oncoweave.llm.block_max_index import BlockMaxIndex
from oncoweave.llm.corpus import shuffle_cleanup, sanitized_text
from oncoweave.llm.near_duplicates import cluster_near_duplicates
from oncoweave.llm.terms import select_toxic_terms, term_vectors
from oncoweave.workspace import materialize, materialize_with_count

THRESHOLD = 0.3
# Each neighbor's vote has weight (cosine / (cosine distance + NEAR)) ** 2. A clean vote of weight
# DOUBT is always added as a prior, so that distant neighbors alone cannot decide the result.
NEAR, DOUBT = 0.1, 1.0
# IDF of the synthetic word-count term, set to that of a common word.
ANY_WORD_IDF = 2.0
EVIDENCE_ROWS = 3
EVIDENCE_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "toxic": pa.bool_(), "cosine": pa.float64()})
)
SCORES_SCHEMA = (
    "doc_id long, text_hash long, score double, terms array<string>, "
    "neighbors array<struct<doc_id: long, toxic: boolean, cosine: double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Classifier settings: neighbor count, training set size limit and term selection threshold."""

    neighbors: int = 15
    max_examples: int = 30_000
    min_odds_ratio: float = 10.0


class ExampleIndex:
    """A nearest-neighbor index over the TF-IDF vectors of labelled examples."""

    def __init__(self, examples: pa.Table, idf: np.ndarray, k: int):
        self._idf, self._k = idf, k
        columns = (examples[name].combine_chunks() for name in ("terms", "counts"))
        vectors = list(self.weigh(*columns))
        # Sort by highest-weighted term so similar examples share blocks, tightening block bounds.
        sort_keys = [
            (terms[weights[:-1].argmax()], weights[-1]) for terms, weights in vectors
        ]
        order = sorted(range(len(vectors)), key=sort_keys.__getitem__)
        self._doc_ids = examples["doc_id"].to_numpy()[order]
        self._toxic = examples["toxic"].to_numpy()[order]
        self._row_of = {
            doc_id: row for row, doc_id in enumerate(self._doc_ids.tolist())
        }
        self._index = BlockMaxIndex(
            np.repeat(np.arange(len(order)), [len(vectors[row][0]) for row in order]),
            np.concatenate(
                [np.empty(0, np.int64), *(vectors[row][0] for row in order)]
            ),
            np.concatenate([np.empty(0), *(vectors[row][1] for row in order)]),
            len(idf),
        )

    def weigh(
        self, terms: pa.Array, counts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each row's term ids and L2-normalized TF-IDF weights, (1 + ln count) * idf."""
        ids = terms.flatten().to_numpy()
        offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
        rows = np.repeat(np.arange(len(terms)), np.diff(offsets))
        weights = (1 + np.log(counts.flatten().to_numpy())) * self._idf[ids]
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
        return (
            (ids[start:end], weights[start:end])
            for start, end in zip(offsets, offsets[1:])
        )

    def vote(
        self, terms: np.ndarray, weights: np.ndarray, exclude_id: int | None = None
    ) -> tuple[float, list[tuple]]:
        """Return the weighted fraction of toxic votes and the nearest neighbors as evidence."""
        if not terms.size:
            return 0.0, []
        rows, cosines = self._index.nearest(
            terms, weights, self._k, self._row_of.get(exclude_id, -1)
        )
        vote_weights = (cosines / (1 - cosines + NEAR)) ** 2
        score = vote_weights @ self._toxic[rows] / (vote_weights.sum() + DOUBT)
        top_rows = rows[:EVIDENCE_ROWS]
        return score, list(
            zip(self._doc_ids[top_rows], self._toxic[top_rows].tolist(), cosines)
        )


def is_held_out(doc_id: Column) -> Column:
    """Return whether ``doc_id`` is in the deterministic 25% holdout set used for evaluation."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def labelled_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Deterministically sample up to ``max_examples`` rows of ``doc_id``, ``text`` and ``toxic``.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Each id counts
    once and is toxic if any of its labels is 1. Exact and near duplicates are not independent
    evidence, so they are deduplicated before sampling, keeping the smallest id per label.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(toxic) = 1 AS toxic"))
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    joined = texts.join(doc_labels, "doc_id")
    with shuffle_cleanup(docs.sparkSession):
        labelled = materialize(
            joined.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )
    sample = _deduplicate_examples(labelled).orderBy(F.xxhash64("doc_id"), "doc_id")
    return labelled.join(
        F.broadcast(sample.limit(settings.max_examples)), "doc_id", "left_semi"
    )


def score_toxicity(
    docs: DataFrame,
    examples: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``score``, matched ``terms`` and ``neighbors`` per row.

    ``examples`` come from :func:`labelled_examples`. The score estimates the probability of a toxic
    label from the full text alone; all examples tied with the k-th neighbor vote. Texts with no
    vocabulary terms, including null or empty ones, get the baseline probability for such examples.
    Without toxic examples, all scores are 0. Duplicate rows and null ids are scored as usual.
    """
    examples = materialize(examples)
    vocabulary = select_toxic_terms(examples, settings.min_odds_ratio)
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", _text_hash().alias("text_hash")
    )
    vectors, n_docs = materialize_with_count(
        term_vectors(texts, vocabulary, ["doc_id", "text_hash"])
    )
    examples = materialize(term_vectors(examples, vocabulary, ["doc_id", "toxic"]))

    example_table = examples.filter("size(terms) > 0").toArrow().sort_by("doc_id")
    idf = _compute_idf(vectors, n_docs, len(vocabulary))
    index_bc = docs.sparkSession.sparkContext.broadcast(
        ExampleIndex(example_table, idf, settings.neighbors)
    )

    def leave_one_out(
        doc_ids: pa.Array, labels: pa.Array, *vector: pa.Array
    ) -> list[pa.Array]:
        rows = zip(index_bc.value.weigh(*vector), doc_ids.to_pylist())
        return [
            pa.array([index_bc.value.vote(*row, doc_id)[0] for row, doc_id in rows]),
            labels,
        ]

    calibration = map_batches(
        examples, leave_one_out, "vote double, toxic boolean"
    ).toArrow()
    slope, intercept = fit_sigmoid(
        calibration["vote"].to_numpy(), calibration["toxic"].to_numpy()
    )

    def score_batch(
        doc_ids: pa.Array, text_hashes: pa.Array, *vector: pa.Array
    ) -> list[pa.Array]:
        votes, neighbors = zip(
            *(index_bc.value.vote(*row) for row in index_bc.value.weigh(*vector))
        )
        top_term_ids = (row[:-1][:EVIDENCE_ROWS] for row in vector[0].to_pylist())
        terms = [[vocabulary[term_id] for term_id in row] for row in top_term_ids]
        scores = _sigmoid(slope * np.array(votes) + intercept)
        evidence = pa.array(terms, pa.list_(pa.string())), pa.array(
            neighbors, EVIDENCE_TYPE
        )
        return [doc_ids, text_hashes, pa.array(scores), *evidence]

    return map_batches(vectors, score_batch, SCORES_SCHEMA)


def drop_toxic(
    docs: DataFrame,
    examples: DataFrame,
    threshold: float = THRESHOLD,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, keeping all columns."""
    scores = score_toxicity(docs, examples, settings)
    rejected = materialize(
        scores.filter(F.col("score") >= threshold).select("doc_id", "text_hash")
    )
    join_condition = docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (
        _text_hash() == rejected["text_hash"]
    )
    return docs.join(rejected, join_condition, "left_anti")


def fit_sigmoid(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept for ``votes``, using smoothed targets."""
    if not labels.any():
        return 0.0, -np.inf
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _sigmoid(features @ coefficients)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probabilities))
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    """Return the smallest ``doc_id`` per label in each near-duplicate cluster.

    Labels are deduplicated separately, since one added insult turns a clean text into a toxic near
    duplicate. All texts without words are treated as duplicates of each other.
    """
    clusters = cluster_near_duplicates(labelled).join(
        labelled.select("doc_id", "toxic"), "doc_id"
    )
    groups = clusters.groupBy(F.expr("IF(n_shingles > 0, component_id, NULL)"), "toxic")
    return groups.agg(F.min("doc_id").alias("doc_id")).select("doc_id")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def _text_hash() -> Column:
    return F.xxhash64(sanitized_text())


def _compute_idf(vectors: DataFrame, n_docs: int, n_terms: int) -> np.ndarray:
    doc_frequencies = np.zeros(n_terms + 1)
    for term_id, count in (
        vectors.select(F.explode("terms")).groupBy("col").count().collect()
    ):
        doc_frequencies[term_id] = count
    return np.append(
        np.log((1 + n_docs) / (1 + doc_frequencies[:-1])) + 1, ANY_WORD_IDF
    )
