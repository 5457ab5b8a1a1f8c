"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from oncoweave.llm import minhash, near_duplicates
from oncoweave.llm.minhash import MinHashRule, merge_clusters
from oncoweave.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from oncoweave.llm.queries import duplicate_classes
from tests.comparison import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_matches_statement,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)


def shingle_set(text: str) -> set[tuple]:
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(texts: dict[int, str]) -> list[tuple]:
    shingles, labels = {i: shingle_set(text) for i, text in texts.items()}, {
        i: i for i in texts
    }
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {i: low if label == high else label for i, label in labels.items()}
    return [(i, len(shingles[i]), labels[i], labels[i] == i) for i in texts]


@pytest.fixture(scope="module")
def tangled() -> dict[int, str]:
    """Build two related clusters with outliers, a long chain, a shared passage and exact copies."""
    rng = random.Random(1)
    base = random_text(rng, 150)
    passage = random_text(rng, 40)
    chain_words = random_text(rng, 400).split()
    variant = replace_random_words(rng, base, 9)
    texts = [
        replace_random_words(rng, base, rng.choice([1, 1, 2, 4, 6, 9]))
        for _ in range(150)
    ]
    texts += [replace_random_words(rng, variant, 1) for _ in range(50)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [f"{passage} {random_text(rng, rng.randint(2, 30))}" for _ in range(80)]
    texts += [base] * 30 + [random_text(rng, 60) for _ in range(30)]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize("block_weight", [1_000_000, 20_000])
def test_clusters_match_brute_force_regardless_of_block_weight(
    spark, tangled, block_weight
):
    clusters_df = cluster_near_duplicates(
        documents(spark, tangled.items()), block_weight=block_weight
    )
    assert_rows(clusters_df, brute_force_near_duplicates(tangled))


def test_fan_out_is_bounded_for_common_passage_and_large_cluster(spark, monkeypatch):
    rng = random.Random(5)
    passage = random_text(rng, 60)
    base = random_text(rng, 100)
    texts = [f"{passage} {random_text(rng, rng.randint(3, 30))}" for _ in range(600)]
    texts += [
        replace_random_words(rng, base, rng.choice([1, 1, 1, 8])) for _ in range(600)
    ]
    original_verify = near_duplicates._verify
    row_counts = []

    def spy_verify(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", spy_verify)
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), block_weight=10_000
    )
    assert_rows(clusters_df, brute_force_near_duplicates(dict(enumerate(texts))))
    assert sum(row_counts) < 3 * len(texts), row_counts


def test_threshold_short_texts_and_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 200_000)
    rows = [
        (1, "a b c d e f g"),
        (2, "A b\tc\nd  e f g h"),
        (3, "p q r s t u v"),
        (4, "p q r s t u v w x"),
        (5, "Two words"),
        (6, "two WORDS"),
        (7, "Ä"),
        (8, "ä"),
        (9, None),
        (10, ""),
        (11, " \n"),
        (12, long_text),
        (13, long_text + " more"),
    ]
    edge_case_rows = [(6, "two WORDS"), (None, "two words")]
    docs_df = with_conflicting_columns(documents(spark, rows + edge_case_rows))
    expected = brute_force_near_duplicates(
        {doc_id: text or "" for doc_id, text in rows}
    )
    assert [row[2] for row in expected] == [1, 1, 3, 4, 5, 5, 7, 8, 9, 10, 11, 12, 12]
    assert_rows(
        cluster_near_duplicates(docs_df),
        [*expected, (6, 1, 5, False), (None, 1, None, True)],
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rows = [(2, "same"), (1, "Same"), (1, "Same"), (3, None), (4, None), (None, "same")]
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    expected = [(1, "Same"), (3, None), (4, None), (None, "same")]
    assert_rows(deduped_df, [(*row, *CONFLICTING_COLUMNS) for row in expected])


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, samples):
    clusters_df = duplicate_classes(spark, str(samples / "sf0.01"))
    assert_matches_statement(clusters_df, samples / "sf0.01", "duplicate_classes")


def test_posterior_matches_beta_distribution_tail():
    similarity = np.linspace(0, 1, 200_001)
    for matches in (10, 25, 30, 40):
        density = similarity**matches * (1 - similarity) ** (40 - matches)
        tail = density[similarity >= 0.75].sum() / density.sum()
        assert MinHashRule().chance_of_link(40)[matches] == pytest.approx(
            tail, rel=1e-3
        )


@pytest.mark.parametrize(("shared", "surviving"), [(90, 500), (40, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, surviving):
    rule = MinHashRule()
    rng = np.random.default_rng(3)
    candidate_count = 0
    for _ in range(500):
        union = rng.integers(0, 2**64, 120, np.uint64)
        signatures = np.stack([rule.signature(union), rule.signature(union[:shared])])
        candidate_count += len(rule.survivors(signatures, 0, np.array([1])))
    assert candidate_count == surviving


def test_comparison_count_is_linear_for_single_cluster(monkeypatch):
    comparison_counts = []
    original_similar = minhash.ShingleSets.similar

    def spy_similar(self, row, others, percent):
        comparison_counts.append(len(others))
        return original_similar(self, row, others, percent)

    monkeypatch.setattr(minhash.ShingleSets, "similar", spy_similar)
    rng = random.Random(4)
    base = random_text(rng, 200)
    texts = [replace_random_words(rng, base, 1).encode() for _ in range(1000)]
    assert not merge_clusters(
        MinHashRule(), texts, np.arange(1000), np.zeros(1000, bool)
    ).any()
    assert sum(comparison_counts) < 2000
