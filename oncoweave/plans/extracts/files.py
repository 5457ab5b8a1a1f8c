"""Extracts that each write one kind of delimited output, then read it back and return it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave import files
from oncoweave.plans.views.observations import BIOPSY_KEY, get_cohort_memberships
from oncoweave.plans.views.statuses import get_classified_biopsies
from oncoweave.sinks import delimited
from oncoweave.sources.study import Study
from oncoweave.workspace import resolve_output_folder


def write_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "document_store",
) -> DataFrame:
    """Export a raw table as CSV without hiding, decoding or renaming columns."""
    return _read_dump(
        Study(spark, data_dir),
        table,
        resolve_output_folder(spark, output_dir, "dump"),
        "csv",
    )


def write_tsv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "specimens",
) -> DataFrame:
    """Export a raw table as TSV without hiding, decoding or renaming columns."""
    return _read_dump(
        Study(spark, data_dir),
        table,
        resolve_output_folder(spark, output_dir, "dump"),
        "tsv",
    )


def write_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all statuses and subtypes to ``subtypes``, sorted by participant and date."""
    biopsies = get_classified_biopsies(Study(spark, data_dir))
    path = files.join(
        resolve_output_folder(spark, output_dir, "write_report"), "subtypes"
    )
    delimited.write_report(biopsies, path, BIOPSY_KEY, replace=True)
    return delimited.read_delimited(spark, path, biopsies.schema)


def write_entity_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: str = "pilot",
) -> DataFrame:
    """Write each cohort member's statuses and subtypes to ``timelines/participant=<number>``."""
    study = Study(spark, data_dir)
    members = get_cohort_memberships(study).filter(F.col("cohort") == cohort)
    biopsies = get_classified_biopsies(study, members)
    path = files.join(
        resolve_output_folder(spark, output_dir, "write_entity_reports"), "timelines"
    )
    delimited.write_partitioned_reports(
        biopsies, path, "participant", ["biopsy_date"], replace=True
    )
    return delimited.read_delimited(spark, path, biopsies.schema).select(
        *biopsies.columns
    )


def _read_dump(study: Study, table: str, folder: str, file_format: str) -> DataFrame:
    spec = study.find(table)
    path = files.join(folder, spec.name)
    delimited.write_delimited(study.read(spec), path, file_format, replace=True)
    return delimited.read_delimited(study.spark, path, spec.schema, file_format)
