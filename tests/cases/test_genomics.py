"""Tests for jobs that aggregate and compare variant calls."""

from tests.comparison import assert_rows
from tests.studies import DEFAULT_TIMESTAMP, copy_number, receptor_rows, variant


def somatic_variant(participant, gene, position=1, **overrides):
    return variant(str(participant), gene, position, result_type="Somatic", **overrides)


def test_current_calls_gene_cells_and_mutation_burden(run, study):
    study.add(
        "sequence_variants",
        somatic_variant(1, "TP53", protein_variant_type="Missense"),
        variant("1", "TP53", 1, result_type="Germline", reported=False),
        somatic_variant(1, "TP53", 2, kind="Deletion"),
        somatic_variant(2, "MYC"),
        variant("02", "MYC", 1, result_type="Germline"),
        somatic_variant(3, "MYC", reported=False),
    )
    calls_df = run("current_variant_calls").select(
        "participant", "position_start", "result_type"
    )
    assert_rows(calls_df, [(1, 1, "Somatic"), (1, 2, "Somatic"), (2, 1, "Germline")])
    assert_rows(
        run("gene_variant_cells").drop("participant", "biopsy_date"),
        [
            ("TP53", "Deletion", "Missense", "Somatic", 2, True),
            ("MYC", "SNV", None, "Germline", 1, False),
        ],
    )
    assert_rows(
        run("mutation_burden").drop("biopsy_date"),
        [(1, 2, 1, 1.0), (2, 0, 0, 2 / 3), (3, 0, 0, 2 / 3)],
    )


def test_prevalence_counts_only_sequenced_biopsies_with_a_subtype(run, study):
    study.add(
        "receptor_results",
        *(row for participant in "123" for row in receptor_rows(participant, "---")),
        *receptor_rows("4", "+.."),
    )
    study.add(
        "sequence_variants",
        somatic_variant(1, "MYC"),
        somatic_variant(1, "MYC", 2),
        somatic_variant(2, "MYC", reported=False),
        somatic_variant(4, "MYC"),
    )
    assert_rows(
        run("gene_prevalence_by_subtype"), [("Triple Negative", "MYC", 1, 2, 0.5)]
    )


def test_hotspots_are_top_five_by_carrier_count(run, study):
    shared_calls = (
        somatic_variant(participant, "TP53", position)
        for participant in (1, 2)
        for position in range(1, 8)
    )
    study.add(
        "sequence_variants",
        *shared_calls,
        somatic_variant(3, "TP53", 7, date=None),
        *[somatic_variant(4, "TP53", 9)] * 3,
    )
    assert_rows(
        run("variant_hotspots").select(
            "hotspot_no", "position_start", "carriers", "share"
        ),
        [
            (1, 7, 3, 0.75),
            *((position + 1, position, 2, 0.5) for position in range(1, 5)),
        ],
    )


def test_cooccurrence_requires_three_shared_carriers(run, study):
    carriers = {"TP53": (1, 1, 2, 3, 4), "KRAS": (1, 2, 3), "MYC": (1, 2, 5)}
    calls = (
        somatic_variant(participant, gene)
        for gene, participants in carriers.items()
        for participant in participants
    )
    study.add(
        "sequence_variants", *calls, variant("6", "KRAS", 1, result_type="Germline")
    )
    assert_rows(run("gene_cooccurrence"), [("KRAS", "TP53", 3, 0, 1, 1, 7.0)])


def test_frequent_itemsets_include_subsets(run, study):
    study.add(
        "sequence_variants",
        *(somatic_variant(n, "TP53") for n in range(20)),
        *(somatic_variant(n, "KRAS") for n in range(9)),
    )
    results = [("MYC", "Gain"), ("EGFR", "Loss"), ("ERBB2", "Neutral")]
    study.add(
        "copy_number_calls",
        *(copy_number(str(n), *call) for n in range(10) for call in results),
    )
    itemsets = [
        "EGFR Loss;MYC Gain",
        "EGFR Loss;TP53 variant",
        "MYC Gain;TP53 variant",
        "EGFR Loss;MYC Gain;TP53 variant",
    ]
    assert_rows(
        run("frequent_alteration_sets"),
        [(itemset, itemset.count(";") + 1, 10, 0.5) for itemset in itemsets],
    )


def test_sample_swaps_require_four_germline_variants_and_min_jaccard_similarity(
    run, study
):
    germline_positions = {
        "1": (1, 2, 3, 4),
        "2": (1, 2, 3, 5),
        "3": (1, 2, 3),
        "4": (1, 2, 6, 7),
    }
    calls = (
        variant(participant, "TP53", position, result_type="Germline", reported=False)
        for participant, positions in germline_positions.items()
        for position in positions
    )
    study.add(
        "sequence_variants",
        *calls,
        *(somatic_variant(5, "TP53", position) for position in (1, 2, 3, 4)),
    )
    assert_rows(
        run("sample_swap_candidates"),
        [(1, DEFAULT_TIMESTAMP, 2, DEFAULT_TIMESTAMP, 3, 0.6)],
    )
