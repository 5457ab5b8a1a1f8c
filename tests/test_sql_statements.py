"""Every job with a deterministic, exact result matches its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from oncoweave.jobs import find_jobs
from oncoweave.operators import lookups, sequences
from tests.awkward_rows import write_edge_case_study
from tests.comparison import assert_matches_sql

JOBS = find_jobs()
TESTED_BY_OTHER_MEANS = {
    "approx_allele_fraction_quantiles",
    "approx_column_profile",
    "approx_frequent_variants",
    "approx_gene_carriers",
    "cluster_genomic_profiles",
    "predict_call_reported",
    "predict_subtype_from_genomics",
    "tracked_clone_trees",
    "tumor_clone_reconstruction",
}
# SQL statements have a fixed schema, so for these jobs they assume the sample studies' catalog.
CATALOG_DRIVEN_JOBS = {"export_table", "scan_labeled"}


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_study):
    """Compare each selected job with its SQL statement and return the futures by job name.

    Jobs run concurrently because a single small job leaves most cores idle.
    """

    def compare_with_sql(name: str) -> int:
        session = spark.newSession()
        return assert_matches_sql(
            JOBS[name](session, awkward_study), awkward_study, name
        )

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    job_names = [item.callspec.params["name"] for item in selected]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in job_names}


@pytest.mark.parametrize(
    "name",
    [
        "marker_result_history",
        "biopsy_episodes",
        "nearest_marker_date",
        "biopsies_without_report",
    ],
)
def test_splitting_skewed_keys_preserves_results(
    spark, awkward_study, monkeypatch, name
):
    monkeypatch.setattr(sequences, "CROWD_LIMIT", 3)
    assert_matches_sql(JOBS[name](spark, awkward_study), awkward_study, name)


@pytest.mark.parametrize("name", ["participant_summary", "stream_new_variant_alerts"])
def test_joining_large_lookups_preserves_results(
    spark, awkward_study, monkeypatch, name
):
    monkeypatch.setattr(lookups, "INLINE_LIMIT", 10)
    assert_matches_sql(JOBS[name](spark, awkward_study), awkward_study, name)


def test_catalog_driven_jobs_match_sql(spark, samples, tmp_path):
    study = write_edge_case_study(samples / "sf0.001", tmp_path, redescribed=False)
    for name in CATALOG_DRIVEN_JOBS:
        assert assert_matches_sql(JOBS[name](spark, study), study, name) > 0
