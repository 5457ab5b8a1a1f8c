"""Tests for model performance on held-out data and for clustering invariants."""

import json

import numpy as np
import pandas as pd
import pytest

from oncoweave.plans.models.calls import predict_call_reported
from oncoweave.plans.models.clusters import cluster_genomic_profiles
from oncoweave.plans.models.subtypes import (
    CLASSES,
    predict_subtype_from_genomics,
    score_biopsies,
)
from oncoweave.plans.models.training import load_model
from oncoweave.plans.views.alterations import get_biopsy_alterations
from oncoweave.sources.study import Study
from oncoweave.sql import load_statement
from tests.comparison import assert_rows, query
from tests.studies import variant


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_subtype_model_beats_majority_baseline_and_can_be_reloaded(spark, samples, out):
    data_dir = str(samples / "sf0.1")
    predictions_df = predict_subtype_from_genomics(spark, data_dir, out)
    test_pdf = to_pandas(predictions_df.where("split = 'test'"))
    accuracy = (test_pdf.known_subtype == test_pdf.predicted_subtype).mean()
    assert len(test_pdf) >= 1_000 and (test_pdf.participant % 5 == 0).all()
    assert accuracy >= test_pdf.known_subtype.value_counts(normalize=True).max() + 0.10
    assert json.loads((out / "metrics.json").read_text())["accuracy"] == pytest.approx(
        accuracy
    )

    rescored_df = score_biopsies(
        load_model(str(out)), get_biopsy_alterations(Study(spark, data_dir))
    )
    assert_rows(
        rescored_df.drop("alterations"),
        predictions_df.drop("split", "known_subtype").collect(),
    )


def test_predicts_subtype_for_every_biopsy_with_reported_calls(spark, awkward_study):
    predictions_df = predict_subtype_from_genomics(spark, awkward_study)
    expected_sql = f"""
        SELECT DISTINCT participant, biopsy_date,
            CASE WHEN subtype IS NULL THEN 'unlabeled' WHEN participant % 5 = 0 THEN 'test'
                 ELSE 'train' END, subtype
        FROM ({load_statement("observation_rows")})
        LEFT JOIN ({load_statement("typed_biopsies")}) USING (participant, biopsy_date)
        WHERE has_biopsy AND reported"""
    assert_rows(
        predictions_df.drop("predicted_subtype"), query(awkward_study, expected_sql)
    )
    assert set(to_pandas(predictions_df).predicted_subtype) <= set(CLASSES)


def test_call_model_meets_auc_threshold(spark, samples, out):
    test_pdf = to_pandas(
        predict_call_reported(spark, str(samples / "sf0.01"), out).where(
            "split = 'test'"
        )
    )
    reported = test_pdf.reported.astype(bool)
    auc = (test_pdf.score.rank()[reported].mean() - (reported.sum() + 1) / 2) / (
        ~reported
    ).sum()
    assert len(test_pdf) >= 2_000 and auc >= 0.77
    metrics = json.loads((out / "metrics.json").read_text())
    assert metrics == {
        "test_rows": len(test_pdf),
        "area_under_roc": pytest.approx(auc, abs=1e-3),
    }


def test_scores_every_call_with_valid_participant(spark, awkward_study):
    scores_df = predict_call_reported(spark, awkward_study)
    expected_sql = f"SELECT row_ord FROM ({load_statement('variant_rows')}) WHERE participant IS NOT NULL"
    scored_calls_df = scores_df.where("score BETWEEN 0 AND 1").select("row_ord")
    assert_rows(scored_calls_df, query(awkward_study, expected_sql))


def test_held_out_labels_do_not_leak_into_scores(spark, study):
    held_out = [variant("5", "TP53", 1), variant("10", "KRAS", 2, reported=False)] * 30
    study.add("sequence_variants", *held_out)
    assert (
        to_pandas(predict_call_reported(spark, study.path)).score.tolist() == [0.5] * 60
    )


def test_clustering_converges_and_reduces_within_cluster_variance(spark, samples, out):
    data_dir = str(samples / "sf0.01")
    assignments = to_pandas(cluster_genomic_profiles(spark, data_dir, out))
    assignments = assignments.set_index("participant").sort_index()
    alterations = pd.DataFrame(
        query(data_dir, load_statement("participant_alterations"))
    )
    profiles = pd.crosstab(alterations[0], alterations[1])
    assert assignments.alteration_count.to_dict() == profiles.sum(axis=1).to_dict()
    assert set(assignments.cluster_no) == set(range(5))

    centers = profiles.groupby(assignments.cluster_no).mean()
    sq_distances = ((profiles.to_numpy()[:, None] - centers.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(assignments)), assignments.cluster_no
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.98 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )

    for row in spark.read.parquet(str(out / "cluster_centers.parquet")).collect():
        assert row.share == pytest.approx(centers.at[row.cluster_no, row.alteration])
        assert row.cluster_size == (assignments.cluster_no == row.cluster_no).sum()


def test_fewer_profiles_than_clusters(spark, study):
    study.add("sequence_variants", *(variant(pid, "TP53", 1) for pid in "12"))
    assert_rows(cluster_genomic_profiles(spark, study.path), [(1, 1, 0), (2, 1, 0)])
