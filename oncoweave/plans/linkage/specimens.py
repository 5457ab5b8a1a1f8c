"""Specimen id backfill, lineage tracing and conflict detection."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave import files
from oncoweave.functions.keys import parse_date
from oncoweave.functions.text import is_blank
from oncoweave.operators.columns import all_not_null, stack_tables
from oncoweave.operators.dedupe import keep_last
from oncoweave.operators.graphs import connected_components, trace_roots
from oncoweave.operators.joins import join_on
from oncoweave.plans.views.observations import (
    BIOPSY_KEY,
    filter_valid_biopsy,
    filter_valid_participant,
    with_typed_keys,
)
from oncoweave.sinks.tables import publish_table
from oncoweave.sources.study import Study
from oncoweave.sources.tables import (
    OBSERVATION_TABLES,
    SEQUENCING_LIBRARIES,
    SPECIMENS,
    TISSUE_SITE,
)
from oncoweave.specs import TableSpec
from oncoweave.workspace import run_concurrently, materialize, resolve_output_folder


def get_latest_specimens(study: Study) -> DataFrame:
    """Return the latest record for each specimen id."""
    return keep_last(
        study.read(SPECIMENS).filter("specimen_id IS NOT NULL"), ["specimen_id"]
    )


def backfill_specimen_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill blank specimen ids where the biopsy has exactly one primary specimen.

    Writes the three observation tables in full to ``backfilled`` in the output folder. Returns
    each row whose id was blank, with its number of ``candidates`` and the backfilled id, if any.
    """
    study = Study(spark, data_dir)
    folder = files.join(
        resolve_output_folder(spark, output_dir, "backfill_specimen_ids"), "backfilled"
    )
    primary_specimens = study.read(SPECIMENS).filter("parent_specimen_id IS NULL")
    candidates = materialize(
        filter_valid_biopsy(
            primary_specimens.filter(~is_blank("specimen_id")), SPECIMENS
        )
        .select(*BIOPSY_KEY, "specimen_id")
        .distinct()
        .groupBy(*BIOPSY_KEY)
        .agg(F.count("*").alias("found"), F.min("specimen_id").alias("found_id"))
    )
    jobs = [
        partial(_backfill, study, table, candidates, folder)
        for table in OBSERVATION_TABLES
    ]
    return stack_tables(run_concurrently(spark, jobs))


def ambiguous_biopsy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List biopsy keys with multiple primary specimens, which the reports treat as one biopsy."""
    study = Study(spark, data_dir)
    primary_specimens = filter_valid_biopsy(
        get_latest_specimens(study).filter("parent_specimen_id IS NULL"), SPECIMENS
    )
    return (
        study.lookups.decode(primary_specimens, "tissue_site_id", TISSUE_SITE, "site")
        .groupBy(*BIOPSY_KEY)
        .agg(
            F.count("*").alias("specimen_count"),
            F.sort_array(F.collect_set("site")).alias("sites"),
            F.min("specimen_id").alias("lowest_id"),
            F.max("specimen_id").alias("highest_id"),
        )
        .filter("specimen_count > 1")
    )


def specimen_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each specimen to its root ancestor and include the root's collection date.

    The ``outcome`` is ``rooted`` if the parent chain ends at a primary specimen, ``dangling`` if
    it ends at an unknown parent, and ``cyclic`` if it contains a cycle.
    """
    specimens = get_latest_specimens(Study(spark, data_dir)).select(
        F.col("specimen_id").alias("node"),
        F.col("parent_specimen_id").alias("parent"),
        F.struct(
            F.col("parent_specimen_id").isNull().alias("is_primary"),
            parse_date("collection_date").alias("date"),
        ).alias("facts"),
    )
    return trace_roots(specimens).selectExpr(
        "node AS specimen_id",
        """CASE WHEN root IS NULL THEN 'cyclic' WHEN root_facts.is_primary THEN 'rooted'
                ELSE 'dangling' END AS outcome""",
        "root AS root_id",
        "int(depth) AS depth",
        "root_facts.date AS root_date",
    )


def participant_mixup_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group participants into connected components linked by shared specimen ids.

    ``group_id`` is the group's lowest participant id. Participants with no shared id are excluded.
    """
    study = Study(spark, data_dir)
    records = stack_tables(
        study.read(table).select("specimen_id", "participant_id")
        for table in (SPECIMENS, SEQUENCING_LIBRARIES)
    )
    valid_records = filter_valid_participant(records.filter(~is_blank("specimen_id")))
    # Edges to each specimen's lowest participant id give the same components as pairwise edges.
    shared_ids = (
        valid_records.groupBy("specimen_id")
        .agg(F.min("participant").alias("first"), F.max("participant").alias("last"))
        .filter("first < last")
    )
    edges = join_on(valid_records, shared_ids, ["specimen_id"]).select(
        "participant", "first"
    )
    members = connected_components(edges).toDF("participant", "group_id")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_on(members, group_sizes, ["group_id"])


def _backfill(
    study: Study, table: TableSpec, candidates: DataFrame, folder: str
) -> DataFrame:
    """Backfill and write one table, leaving ``candidates`` null for rows that already had an id."""
    df = study.read(table)
    blank_id_rows = with_typed_keys(df.filter(is_blank("specimen_id")), table)
    backfilled = join_on(blank_id_rows, candidates, BIOPSY_KEY, "left").withColumns(
        {
            "specimen_id": F.expr("IF(found = 1, found_id, specimen_id)"),
            "candidates": F.expr("coalesce(found, 0)"),
        }
    )
    all_rows = stack_tables(
        [
            df.filter(~is_blank("specimen_id")),
            backfilled.select(*df.columns, "candidates"),
        ]
    )
    return (
        publish_table(all_rows, folder, table.name)
        .filter(all_not_null(["candidates"]))
        .select(
            F.lit(table.name).alias("source_table"),
            "row_ord",
            "candidates",
            F.expr("IF(candidates = 1, specimen_id, NULL) AS specimen_id"),
        )
    )
