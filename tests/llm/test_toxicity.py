"""Test the block-max index against brute force and the toxicity classifier on held-out data."""

import random
import zlib
from itertools import product
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oncoweave.llm.block_max_index import BlockMaxIndex
from oncoweave.llm.queries import toxicity_scores
from oncoweave.llm.terms import term_vectors
from oncoweave.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_sigmoid,
    labelled_examples,
    score_toxicity,
)
from tests.comparison import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)

# Synthetic insults used only in these tests.
INSULTS = ["xorbish", "qwelch", "yuxle", "wyrmox"]


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    rows = [(n, random_text(rng, 80), False) for n in range(300)]
    rows += [
        (n, " ".join([random_text(rng, 80), *rng.sample(INSULTS, 2)]), True)
        for n in range(300, 360)
    ]
    return spark.createDataFrame(
        pd.DataFrame(rows, columns=["doc_id", "text", "toxic"])
    )


def build_index(vectors: np.ndarray) -> BlockMaxIndex:
    rows, terms = np.nonzero(vectors)
    return BlockMaxIndex(rows, terms, vectors[rows, terms], vectors.shape[1])


def test_index_returns_exact_nearest_neighbors_including_ties():
    rng = np.random.default_rng(2)
    vectors = rng.integers(1, 4, (3000, 40)) * (rng.random((3000, 40)) < 0.06)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    index = build_index(vectors)
    for row in range(200):
        terms = np.flatnonzero(vectors[row])
        cosines = (vectors @ vectors[row]).round(9)
        cosines[row] = 0
        expected = np.flatnonzero((cosines >= np.sort(cosines)[-10]) & (cosines > 0))
        neighbors, scores = index.nearest(terms, vectors[row, terms], 10, skip=row)
        assert neighbors.tolist() == sorted(expected, key=lambda i: (-cosines[i], i))
        assert scores == pytest.approx(cosines[neighbors])


def test_index_prunes_low_scoring_blocks(monkeypatch):
    index = build_index(np.linspace(0.01, 1, 6400)[:, None])
    scored_cells = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda cells, weights: scored_cells.extend(cells)
        or original_score(cells, weights),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 2)[0].tolist() == [6399, 6398]
    assert len(scored_cells) <= 4


def test_term_vectors_include_words_stems_and_length(spark):
    docs = documents(spark, [(1, "Größe, größer;GRÖßE\u00a0grö"), (2, None)])
    vectors = term_vectors(
        docs, ["größe", "größe*", "grö*", "grö", "absent"], ["doc_id"]
    )
    assert_rows(vectors, [(1, [0, 1, 2, 3, 5], [2, 1, 3, 1, 2]), (2, [], [])])


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(3)
    votes = rng.random(50_000)
    toxic = rng.random(50_000) < 1 / (1 + np.exp(3 - 5 * votes))
    assert fit_sigmoid(votes, toxic) == pytest.approx((5, -3), abs=0.15)


def test_scores_and_evidence_for_edge_case_rows(spark, examples):
    long_text = random_text(random.Random(4), 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + " Qwelch!"),
        (5, "yuxlers"),
        (None, "yuxlers"),
    ]
    scored_rows = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), examples
    ).collect()
    by_id = {row.doc_id: row for row in scored_rows}
    assert (
        by_id[1].score == by_id[2].score and max(by_id[n].score for n in (1, 3)) < 0.05
    )
    assert (
        by_id[5].score == by_id[None].score
        and min(by_id[n].score for n in (4, 5)) > 0.8
    )
    assert by_id[1].neighbors == [] and all(
        term.startswith("qwe") for term in by_id[4].terms
    )
    assert all(
        neighbor.toxic and neighbor.doc_id >= 300 and neighbor.cosine > 0.5
        for neighbor in by_id[4].neighbors
    )


def test_drop_toxic_scores_rows_independently_of_doc_id(spark, examples):
    clean_rows = [(1, "kind"), (2, None), (None, "kind"), (3, "twice"), (3, "twice")]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (1, "xorbish"), (None, "wyrmox")])
    )
    assert_rows(
        drop_toxic(docs, examples), [(*row, *CONFLICTING_COLUMNS) for row in clean_rows]
    )


def test_empty_tables(spark, examples):
    assert score_toxicity(documents(spark, []), examples).collect() == []
    scores = score_toxicity(documents(spark, [(1, "xorbish")]), examples.limit(0))
    assert scores.select("score").collect() == [(0.0,)]


def test_examples_are_capped_and_ignore_invalid_labels(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    rows = [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (9, 1), (None, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, toxic int")
    assert_rows(labelled_examples(docs, labels), [(1, True, "a"), (2, False, "")])
    assert (
        labelled_examples(docs, labels, ToxicitySettings(max_examples=1)).count() == 1
    )


def test_examples_are_deduplicated_per_label_before_sampling(spark):
    rng = random.Random(8)
    text = random_text(rng, 400)
    rows = [(n, random_text(rng, 80), 0) for n in range(10)]
    rows += [(n, replace_random_words(rng, text, n % 2), 0) for n in range(100, 300)]
    rows += [
        (n, replace_random_words(rng, text, n % 2) + " xorbish", 1)
        for n in range(300, 320)
    ]
    rows += [(400, "", 1), (401, None, 1), (402, " ", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    train_df = labelled_examples(docs, docs, ToxicitySettings(max_examples=13))
    expected_ids = {*range(10), 100, 300, 400}
    assert_rows(
        train_df,
        [(n, bool(toxic), text) for n, text, toxic in rows if n in expected_ids],
    )


def test_large_vocabulary_keeps_all_discriminative_terms(spark, examples):
    rng = random.Random(5)
    # 11,000 synthetic insults, too short to have stems.
    insults = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)][
        :11_000
    ]
    rows = [
        (n, " ".join(rng.sample(insults, len(insults))), True) for n in range(400, 420)
    ]
    train_df = examples.where("NOT toxic").union(
        spark.createDataFrame(rows, examples.schema)
    )
    scored_df = score_toxicity(documents(spark, enumerate(insults)), train_df)
    assert scored_df.where("size(terms) = 1 AND size(neighbors) > 0").count() == len(
        insults
    )


def test_duplicates_of_a_long_toxic_example_do_not_affect_scores(spark, examples):
    long_text = " ".join([random_text(random.Random(6), 20_000), *INSULTS[:2]])
    docs = documents(spark, enumerate([*INSULTS, long_text[:500]]))

    def compute_scores(num_copies: int) -> list[float]:
        augmented_df = examples.union(
            spark.range(400, 400 + num_copies).select(
                "id", F.lit(long_text), F.lit(True)
            )
        )
        train_df = labelled_examples(
            augmented_df, augmented_df.selectExpr("doc_id", "int(toxic) AS toxic")
        )
        return [row.score for row in sorted(score_toxicity(docs, train_df).collect())]

    *toxic_scores, clean_score = scores = compute_scores(300)
    assert min(toxic_scores) > 0.8 and clean_score < 0.05
    assert scores == pytest.approx(compute_scores(1))


def test_term_in_a_minority_of_toxic_examples_is_selected(spark, examples):
    rng = random.Random(7)
    # A synthetic insult that also appears in some non-toxic examples.
    rows = [(n, random_text(rng, 80) + " jhaxx", n < 420) for n in range(400, 435)]
    train_df = examples.union(spark.createDataFrame(rows, examples.schema))
    assert score_toxicity(documents(spark, [(1, "jhaxx")]), train_df).first().terms


def test_held_out_accuracy_on_a_sample_corpus(spark, samples):
    scores = toxicity_scores(spark, str(samples / "sf0.1")).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(samples / "sf0.1" / "labels.parquet")
    )
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.88
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.02
    assert ((held_out.score - held_out.toxic) ** 2).mean() < 0.025


def test_held_out_accuracy_when_a_third_of_examples_are_near_duplicates(
    spark, samples, tmp_path
):
    docs = pd.read_parquet(
        samples / "sf0.1" / "documents.parquet", columns=["doc_id", "text"]
    )
    labels = pd.read_parquet(
        samples / "sf0.1" / "labels.parquet", columns=["doc_id", "toxic"]
    )
    rng = random.Random(9)
    text = docs.set_index("doc_id").text[590]
    ids = range(10**6, 10**6 + len(labels) // 2)
    # Synthetic duplicates of one toxic document, most with a few words replaced.
    texts = [replace_random_words(rng, text, n % 4) for n in ids]
    duplicates = pd.DataFrame({"doc_id": ids, "text": texts, "toxic": 1})
    for name, table in (("documents", docs), ("labels", labels)):
        augmented = pd.concat([table, duplicates[table.columns]], ignore_index=True)
        augmented.to_parquet(tmp_path / f"{name}.parquet")

    held_out = (
        toxicity_scores(spark, str(tmp_path)).where("held_out").toPandas().merge(labels)
    )
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.88
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.02


def test_held_out_labels_do_not_leak_into_scores(spark, samples, tmp_path):
    source = samples / "sf0.001"
    labels = pd.read_parquet(source / "labels.parquet")
    is_held_out = np.array([zlib.crc32(b"%d" % n) % 4 == 2 for n in labels.doc_id])
    labels.assign(toxic=labels.toxic ^ is_held_out.astype("int32")).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(source / "documents.parquet")
    assert_rows(
        toxicity_scores(spark, str(tmp_path)),
        toxicity_scores(spark, str(source)).collect(),
    )
