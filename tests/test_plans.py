"""Tests for physical plan properties that matter at scale but are not visible in small results."""

import re

import pytest
from pyspark.sql import functions as F
from oncoweave.operators.joins import join_on
from oncoweave.plans.exports.scans import scan_filtered_table, scan_labeled
from oncoweave.plans.linkage.links import filter_libraries
from oncoweave.plans.markers.classification import (
    classify_biopsy_subtypes,
    stratified_review_sample,
)
from oncoweave.plans.summary.builder import SummaryBuilder
from oncoweave.sources.study import Study
from oncoweave.sources.tables import SEQUENCING_LIBRARIES


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    configure({"spark.sql.debug.maxToStringFields": "99"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(samples):
    return str(samples / "sf0.001")


def test_summary_plan_has_two_shuffles_and_no_joins(spark, data, plan_of):
    study = Study(spark, data)
    plan = plan_of(SummaryBuilder(study.lookups).build(study.read))
    assert plan.count("Exchange") == 2
    assert "Join" not in plan and "Python" not in plan and "from_json" not in plan
    assert len(re.findall(r"PushedFilters: \[[^\n]*In\((?:marker|gene)_id", plan)) == 3
    assert plan.count("EqualTo(reported,true)") == 2
    assert "notes" not in plan and "allele_fraction" not in plan


def test_keys_are_parsed_once_and_partially_aggregated_before_shuffle(
    spark, data, plan_of
):
    plan = plan_of(classify_biopsy_subtypes(spark, data))
    assert plan.count("RLIKE(result_date") == 1
    assert plan.count("Exchange") == 1 and "partial_max" in plan


def test_decoding_and_label_filters_do_not_shuffle(spark, data, plan_of):
    assert "Exchange" not in plan_of(scan_labeled(spark, data, "sequence_variants"))
    plan = plan_of(scan_filtered_table(spark, data))
    assert "Exchange" not in plan and "GreaterThanOrEqual(copy_number,4.0)" in plan


def test_library_type_filter_is_pushed_down(spark, data, plan_of):
    study = Study(spark, data)
    plan = plan_of(
        filter_libraries(study.read(SEQUENCING_LIBRARIES), study.lookups, "Exome")
    )
    assert re.search(r"PushedFilters: \[[^\n]*(In|EqualTo)\(library_type_id", plan)


def test_stratified_sample_applies_group_limit_before_shuffle(spark, data, plan_of):
    plan = plan_of(stratified_review_sample(spark, data))
    assert re.search(r"WindowGroupLimit.*50, Partial", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_optimization_applies_between_aggregations(
    spark, configure, plan_of, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "nullif(IF(id % 9 = 0, id, 1), 0) AS key", "id"
    )
    counts_df = spark.range(1_000).groupBy(F.expr("nullif(id, 0) AS key")).count()
    aggregated_df = (
        join_on(skewed_df, counts_df, ["key"], how)
        .groupBy("key")
        .agg(F.max(F.struct("*")))
    )
    aggregated_df.collect()
    assert "skew=true" in plan_of(aggregated_df)
