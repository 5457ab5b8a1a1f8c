"""Test recovery of simulated clone trees from noisy read counts over varying numbers of biopsies."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from oncoweave.operators import clones as clone_steps
from oncoweave.plans.genomics.clones import (
    tracked_clone_trees,
    tumor_clone_reconstruction,
)
from tests.comparison import assert_rows
from tests.studies import copy_number, variant

PARENTS = {"TP53": None, "KRAS": "TP53", "MYC": "KRAS", "BRCA1": "TP53"}
# Cancer cell fraction of each clone in the four states that the biopsies cycle through.
STATES = [
    {"TP53": 1, "KRAS": 0.70, "MYC": 0.30, "BRCA1": 0.29},
    {"TP53": 1, "KRAS": 0.31, "MYC": 0.10, "BRCA1": 0.69},
    {"TP53": 1, "KRAS": 0.95, "MYC": 0.70, "BRCA1": 0.05},
    {"TP53": 1, "KRAS": 0.69, "MYC": 0.31, "BRCA1": 0.30},
]


def day(biopsy_index: int) -> str:
    return str(date(2015, 1, 1) + timedelta(30 * biopsy_index))


def get_parents_by_clone(rows) -> dict:
    """Return each simulated clone's parent, asserting that no clone was split or merged."""
    name_by_clone = {(participant, clone): name for participant, name, clone, _ in rows}
    assert (
        len({row[:3] for row in rows})
        == len(name_by_clone)
        == len({row[:2] for row in rows})
    )
    return {
        (participant, name): name_by_clone.get((participant, parent))
        for participant, name, _, parent in rows
    }


def test_recovers_simulated_clone_tree(spark, study):
    rng = random.Random(5)
    purities = {"2020-01-01": 0.9, "2021-01-01": 0.5, "2022-01-01": 0.7}
    # Cancer cell fraction of each gene's variants at each biopsy.
    trajectories = {
        "TP53": (1, 1, 1),
        "ERBB2": (1, 1, 1),
        "KRAS": (0.1, 0.5, 0.9),
        "MYC": (0, 0.1, 0.5),
        "BRCA1": (0.5, 0, 0),
    }
    missed_calls = {
        ("TP53", 0, "2020-01-01"),
        ("TP53", 1, "2022-01-01"),
        ("KRAS", 0, "2021-01-01"),
    }
    calls, copy_number_calls = [], []
    for gene, trajectory in trajectories.items():
        copies = 6 if gene == "ERBB2" else 2
        for (biopsy_date, purity), cell_fraction in zip(purities.items(), trajectory):
            allele_fraction = (
                cell_fraction * purity / (copies * purity + 2 * (1 - purity))
            )
            copy_number_calls.append(
                copy_number("1", gene, None, biopsy_date, copy_number=copies)
            )
            calls += [
                variant("1", gene, position, date=biopsy_date, result_type="Somatic")
                | {"allele_fraction": allele_fraction * rng.uniform(0.92, 1.08)}
                for position in range(4)
                if cell_fraction and (gene, position, biopsy_date) not in missed_calls
            ]
    germline_call = variant(
        "1", "BRCA2", 1, result_type="Germline", allele_fraction=0.5
    )
    study.add("sequence_variants", *calls, germline_call).add(
        "copy_number_calls", *copy_number_calls
    )
    result_df = tumor_clone_reconstruction(spark, study.path)
    tree = [
        ("TP53", 1, None),
        ("ERBB2", 1, None),
        ("KRAS", 2, 1),
        ("MYC", 3, 2),
        ("BRCA1", 4, 1),
    ]
    assert_rows(result_df.select("gene", "clone_no", "parent_clone_no"), tree * 4)


def test_recovers_trees_for_4_8_and_50_biopsies_and_disjoint_clones(spark, study):
    rng = np.random.default_rng(1)
    calls = [
        variant(
            str(num_biopsies),
            gene,
            position,
            date=day(n),
            result_type="Somatic",
            read_depth=1000,
        )
        | {"allele_fraction": rng.binomial(1000, cell_fraction * purity / 2) / 1000}
        for num_biopsies in (4, 8, 50)
        for n, purity in enumerate(rng.uniform(0.5, 0.9, num_biopsies))
        for gene, cell_fraction in STATES[n % 4].items()
        for position in range(12)
        if num_biopsies == 4 or rng.random() > 0.04
    ]
    disjoint_calls = [
        variant("1", gene, 1, date=day(n), result_type="Somatic", allele_fraction=0.4)
        for n, gene in enumerate(PARENTS)
    ]
    result_df = tumor_clone_reconstruction(
        spark, study.add("sequence_variants", *calls, *disjoint_calls).path
    )
    tree = get_parents_by_clone(
        result_df.select("participant", "gene", "clone_no", "parent_clone_no").collect()
    )
    expected = {
        (participant, gene): parent
        for participant in (4, 8, 50)
        for gene, parent in PARENTS.items()
    }
    assert tree == expected | {(1, gene): None for gene in PARENTS}


def test_variant_absence_splits_clones_unless_explained_by_missed_calls(spark, study):
    """All calls have the same allele fraction, so variants differ only in presence per biopsy."""
    rng = random.Random(3)

    def make_calls(participant, gene, biopsies, count=1, missed=0.0):
        return [
            variant(
                participant,
                gene,
                position,
                date=day(n),
                result_type="Somatic",
                allele_fraction=0.4,
            )
            for position in range(count)
            for n in biopsies
            if rng.random() >= missed
        ]

    for participant in "34":
        private_calls = [
            *make_calls(participant, "KRAS", [0]),
            *make_calls(participant, "MYC", [1]),
        ]
        study.add(
            "sequence_variants",
            *make_calls(participant, "TP53", range(int(participant))),
            *private_calls,
        )
    study.add(
        "sequence_variants",
        *make_calls("5", "TP53", range(4), 8),
        *make_calls("5", "KRAS", [1, 2, 3], 8),
    )
    study.add("sequence_variants", *make_calls("6", "TP53", range(6), 100, missed=0.04))
    result_df = tumor_clone_reconstruction(spark, study.path)
    tree = get_parents_by_clone(
        result_df.select("participant", "gene", "clone_no", "parent_clone_no").collect()
    )
    branches = [(3, "KRAS"), (3, "MYC"), (4, "KRAS"), (4, "MYC"), (5, "KRAS")]
    assert tree == {
        (participant, "TP53"): None for participant in range(3, 7)
    } | dict.fromkeys(branches, "TP53")


def test_tracked_counts_resolve_seventy_clones(spark, study):
    """Each subclone of the trunk appears in two biopsies. Some counts are missing or superseded."""
    rng = np.random.default_rng(2)
    trajectories = {"trunk": [0.8] * 140}
    trajectories |= {
        f"branch{b}": [0.6 * (n // 2 == b) for n in range(140)] for b in range(69)
    }
    keys = [f"{name} {i}" for name in trajectories for i in range(2)]
    counts = [
        {
            "participant_id": "1",
            "collection_date": day(n),
            "variant_key": key,
            "read_depth": 1000,
        }
        | {
            "local_copies": copies,
            "alt_reads": rng.binomial(1000, cell_fraction / copies),
        }
        for key, copies in zip(keys, [2.0, 5.0] * 70)
        for n, cell_fraction in enumerate(trajectories[key.split()[0]])
        if cell_fraction or rng.random() > 0.05
    ]
    superseded_counts = [count | {"alt_reads": 900} for count in counts[::50]]
    invalid_counts = [count | {"alt_reads": 1001} for count in counts[:5]]
    study.add("variant_read_counts", *superseded_counts, *counts, *invalid_counts)
    study.add(
        "variant_catalog",
        *({"variant_key": k, "has_label": True, "display_name": k} for k in keys),
    )
    result_df = tracked_clone_trees(spark, study.path).selectExpr(
        "participant", "split(variant_name, ' ')[0]", "clone_no", "parent_clone_no"
    )
    assert get_parents_by_clone(result_df.collect()) == {
        (1, name): "trunk" for name in trajectories
    } | {(1, "trunk"): None}


@pytest.mark.parametrize("job", [tumor_clone_reconstruction, tracked_clone_trees])
def test_clones_form_valid_trees_on_edge_case_rows(spark, awkward_study, out, job):
    variants = job(spark, awkward_study, out).toPandas()
    assert not variants.duplicated(list(variants.columns[:-4])).any()
    assert variants.cell_fraction.between(0, 1).all()
    trajectories = spark.read.parquet(str(out / "clones.parquet"))
    rows = (
        trajectories.groupBy(*trajectories.drop("biopsy_date", "prevalence"))
        .sum("prevalence")
        .collect()
    )
    clones = {(row.participant, row.clone_no): row for row in rows}
    sizes = variants.groupby(["participant", "clone_no"]).size().to_dict()
    assert sizes == {key: clone.clone_size for key, clone in clones.items()}
    for clone in rows:
        if clone.parent_clone_no is not None:
            parent = clones[clone.participant, clone.parent_clone_no]
            assert parent.clone_no < clone.clone_no and parent[-1] >= clone[-1] - 1e-5


@pytest.mark.parametrize("job", [tumor_clone_reconstruction, tracked_clone_trees])
def test_batch_and_join_strategies_produce_identical_clones(
    spark, awkward_study, out, monkeypatch, job
):
    monkeypatch.setattr(clone_steps, "BATCH_READINGS", 300)
    monkeypatch.setattr(clone_steps.clone_batches, "SLICE_PAIRS", 500)

    def run_job(skew_threshold):
        monkeypatch.setattr(clone_steps, "CROWD_LIMIT", skew_threshold)
        output_dir = out / str(skew_threshold)
        return job(spark, awkward_study, output_dir), spark.read.parquet(
            str(output_dir / "clones.parquet")
        )

    batch_results = [df.collect() for df in run_job(10**9)]
    assert all(batch_results)
    for skew_threshold in (0, 30):
        for df, expected in zip(run_job(skew_threshold), batch_results):
            assert_rows(df, expected)


def test_pairs_within_one_biopsy_are_not_shuffled(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    counts_df = spark.range(200).selectExpr(
        "1 AS participant",
        "1 AS biopsy_date",
        "id",
        "id AS alt_reads",
        "500D AS exposure",
    )
    trajectories = clone_steps._build_trajectories(counts_df)
    pairs = clone_steps._compare_trajectories(trajectories, trajectories, 0.1).select(
        "id", "other", "misfit"
    )

    def count_shuffle_records(plan) -> int:
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    assert len(pairs.collect()) == 200 * 200
    assert count_shuffle_records(pairs._jdf.queryExecution().executedPlan()) <= 2 * 200


def test_read_counts_for_small_groups_are_written_only_once(spark, study, monkeypatch):
    keys = [f"variant {i}" for i in range(30)]
    counts = [
        {
            "participant_id": participant,
            "collection_date": day(n),
            "variant_key": key,
            "read_depth": 1000,
        }
        | {"local_copies": 2.0, "alt_reads": 400 if i % 2 else 100}
        for participant in "123"
        for i, key in enumerate(keys)
        for n in range(10)
    ]
    study.add("variant_read_counts", *counts).add(
        "variant_catalog",
        *({"variant_key": k, "has_label": True, "display_name": k} for k in keys),
    )
    original_write = DataFrameWriter.parquet
    rows_per_write = []

    def spy_on_write(writer, path):
        original_write(writer, path)
        rows_per_write.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_write)
    result_df = tracked_clone_trees(spark, study.path)
    tree = result_df.select(
        "clone_no", "parent_clone_no", "clone_size", "cell_fraction"
    )
    assert_rows(tree, [(1, None, 15, 0.8), (2, 1, 15, 0.2)] * 45)
    assert len(counts) <= sum(rows_per_write) < 1.5 * len(counts)


def test_counts_are_shuffled_once_when_the_catalog_is_too_large_to_broadcast(
    spark, study, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys = [f"variant {i}" for i in range(20)]
    counts = [
        {
            "participant_id": participant,
            "collection_date": day(n),
            "variant_key": key,
            "read_depth": 1000,
        }
        | {"local_copies": 2.0, "alt_reads": 400 if i % 2 else 100}
        for participant in "123"
        for i, key in enumerate(keys)
        for n in range(20)
    ]
    study.add("variant_read_counts", *counts).add(
        "variant_catalog",
        *({"variant_key": k, "has_label": True, "display_name": k} for k in keys),
    )
    sc = spark.sparkContext
    sc.addJobTag("tracked counts")
    try:
        result_df = tracked_clone_trees(spark, study.path)
        assert_rows(
            result_df.select("clone_no", "parent_clone_no"), [(1, None), (2, 1)] * 30
        )
    finally:
        sc.removeJobTag("tracked counts")

    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag("tracked counts")
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    shuffle_records = sum(
        jvm_sc.statusStore().lastStageAttempt(s).shuffleWriteRecords()
        for s in stage_ids
    )
    assert len(counts) <= shuffle_records < 1.5 * len(counts)


@pytest.mark.parametrize("crowd_limit", [100, 5])
def test_keeps_latest_count_per_variant_name_in_small_and_skewed_groups(
    spark, study, monkeypatch, crowd_limit
):
    monkeypatch.setattr(clone_steps, "CROWD_LIMIT", crowd_limit)
    monkeypatch.setattr(clone_steps, "BATCH_READINGS", 2)
    labels = [
        ("a", "old"),
        ("a", "A"),
        ("alias", "A"),
        ("b", "B"),
        ("blank", "C"),
        ("blank", None),
    ]
    participant_1_counts = [
        ("a", 100),
        ("alias", 400),
        ("b", 100),
        ("b", 1001),
        ("blank", 9),
        ("?", 9),
        (None, 9),
    ]
    counts = [
        *(("1", *count) for count in participant_1_counts),
        ("2", "a", 200),
        ("3", "a", 300),
        ("4", "b", 50),
    ]
    study.add(
        "variant_catalog",
        *(
            {"variant_key": key, "has_label": True, "display_name": name}
            for key, name in labels
        ),
    ).add(
        "variant_read_counts",
        *(
            {
                "participant_id": participant,
                "collection_date": day(0),
                "variant_key": key,
            }
            | {"alt_reads": reads, "read_depth": 1000, "local_copies": 2.0}
            for participant, key, reads in counts
        ),
    )
    result_df = tracked_clone_trees(spark, study.path)
    assert_rows(
        result_df.select("participant", "variant_name", "cell_fraction"),
        [(1, "A", 0.8), (2, "A", 0.4), (3, "A", 0.6), (4, "B", 0.1)],
    )
