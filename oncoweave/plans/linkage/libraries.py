"""Receptor annotation, pairing and specimen ownership checks for sequencing libraries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.functions.keys import parse_date, participant_number
from oncoweave.functions.subtypes import Receptors
from oncoweave.operators.dedupe import keep_last
from oncoweave.operators.joins import join_on
from oncoweave.plans.linkage.specimens import get_latest_specimens
from oncoweave.plans.views.observations import BIOPSY_KEY, filter_valid_participant
from oncoweave.plans.views.statuses import RECEPTOR_COLUMNS, get_wide_statuses
from oncoweave.sources.study import Study
from oncoweave.sources.tables import LIBRARY_TYPE, SEQUENCING_LIBRARIES, SPECIMENS


def get_latest_libraries(study: Study) -> DataFrame:
    """Return the latest record for each library."""
    records = study.read(SEQUENCING_LIBRARIES).filter("library_id IS NOT NULL")
    return keep_last(records, ["library_id"])


def library_receptor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each library with its biopsy's ER, PR and HER2 statuses and receptor group.

    The join key is the library's participant and its specimen's date. Unmatched values are null.
    """
    study = Study(spark, data_dir)
    libraries = get_latest_libraries(study).select(
        "library_id",
        "specimen_id",
        participant_number("participant_id").alias("participant"),
    )
    specimen_dates = get_latest_specimens(study).select(
        "specimen_id", parse_date("collection_date").alias("biopsy_date")
    )
    libraries_with_dates = join_on(libraries, specimen_dates, ["specimen_id"], "left")
    receptor_group = Receptors().receptor_group().alias("receptor_group")
    return join_on(
        libraries_with_dates, get_wide_statuses(study), BIOPSY_KEY, "left"
    ).select("library_id", *BIOPSY_KEY, *RECEPTOR_COLUMNS, receptor_group)


def paired_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each sample's best exome and transcriptome library, and flag samples with both.

    Libraries are ranked by descending read count, nulls last, with ties broken by smallest ID.
    """
    study = Study(spark, data_dir)
    libraries = study.lookups.decode(
        get_latest_libraries(study), "library_type_id", LIBRARY_TYPE, "type"
    )
    candidates = libraries.filter(
        "sample_code <> '' AND type IN ('Exome', 'Transcriptome')"
    )

    def select_best_library(library_type: str) -> Column:
        sort_key = F.expr(
            "struct(read_count IS NULL, ~read_count, library_id, read_count)"
        )
        return F.min(F.when(F.col("type") == library_type, sort_key))

    return (
        filter_valid_participant(candidates)
        .groupBy("participant", "sample_code")
        .agg(
            select_best_library("Exome").alias("exome"),
            select_best_library("Transcriptome").alias("transcriptome"),
        )
        .selectExpr(
            "participant",
            "sample_code",
            "exome.library_id AS exome_library",
            "exome.read_count AS exome_reads",
            "transcriptome.library_id AS transcriptome_library",
            "transcriptome.read_count AS transcriptome_reads",
            "exome IS NOT NULL AND transcriptome IS NOT NULL AS paired",
        )
    )


def specimen_owner_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find library records whose specimen is registered to another participant.

    Returns one row per record and mismatched owner. ``also_owned`` indicates whether the specimen
    ID is also registered to the library's own participant.
    """
    study = Study(spark, data_dir)
    libraries, specimens = (
        filter_valid_participant(study.read(table).filter("specimen_id IS NOT NULL"))
        for table in (SEQUENCING_LIBRARIES, SPECIMENS)
    )
    records = libraries.selectExpr(
        "row_ord", "library_id", "specimen_id", "participant AS library_participant"
    )
    owners = specimens.selectExpr(
        "specimen_id", "participant AS specimen_owner"
    ).distinct()
    mismatches = join_on(records, owners, ["specimen_id"]).filter(
        "specimen_owner <> library_participant"
    )
    owner_flags = owners.selectExpr(
        "specimen_id", "specimen_owner AS library_participant", "true AS own"
    )
    return join_on(
        mismatches, owner_flags, ["specimen_id", "library_participant"], "left"
    ).selectExpr(*mismatches.columns, "own IS NOT NULL AS also_owned")
