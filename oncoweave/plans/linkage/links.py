"""Link sequencing libraries to their receptor results.

Each library joins to its specimen to get a collection date. Results for the library's participant
on that date describe the sequenced tissue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave import files
from oncoweave.functions.keys import parse_date
from oncoweave.functions.text import ascii_upper
from oncoweave.operators.columns import with_columns_no_pushdown
from oncoweave.operators.filters import filter_equals
from oncoweave.operators.joins import join_on
from oncoweave.operators.linking import Linkage
from oncoweave.operators.lookups import Lookups
from oncoweave.plans.views.observations import filter_valid_participant
from oncoweave.plans.views.statuses import get_long_statuses
from oncoweave.sinks.delimited import write_delimited
from oncoweave.sources.study import Study
from oncoweave.sources.tables import (
    LIBRARY_TYPE,
    LOOKUP_ENTRIES,
    MARKER,
    RECEPTOR_RESULTS,
    SEQUENCING_LIBRARIES,
    SPECIMENS,
)
from oncoweave.workspace import resolve_output_folder

RAW_KEYS = ("participant_id", "specimen_id", "collection_date")
LIBRARY_COLUMNS = ("participant_id", "specimen_id", "library_id")
SPECIMEN_COLUMNS = ("specimen_id", "collection_date")
RESULT_COLUMNS = ("participant_id", "collection_date", "marker", "status")
LINK_CAPTIONS = {
    "participant_id": "Participant ID",
    "collection_date": "Collection Date",
    "library_id": "Library ID",
    "specimen_id": "Specimen ID",
    "marker": "Marker",
    "status": "Status",
}
CLEANED_LINK_CAPTIONS = {
    "library_id": "Library ID",
    "specimen_key": "Specimen Key",
    "participant": "Participant ID",
    "biopsy_date": "Date",
    "marker": "Marker",
    "status": "Status",
}


def filter_libraries(
    libraries: DataFrame,
    lookups: Lookups,
    library_type: str | None,
    sample: str | None = None,
) -> DataFrame:
    """Return library ID columns filtered by type and sample, ignoring ``None`` or empty filters."""
    if library_type:
        libraries = lookups.where_decoded(
            libraries, "library_type_id", LIBRARY_TYPE, [library_type]
        )
    return filter_equals(libraries, "sample_code", sample).select(*LIBRARY_COLUMNS)


def prepare_results_for_linkage(results: DataFrame, lookups: Lookups) -> DataFrame:
    """Decode markers in raw results and rename the date column to match the specimens table."""
    decoded = lookups.decode(results, "marker_id", MARKER, "marker")
    return decoded.withColumnRenamed("result_date", "collection_date").select(
        *RESULT_COLUMNS
    )


def link_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    library_type: str | None = "Exome",
    sample: str | None = None,
    match_missing: bool = True,
) -> DataFrame:
    """Link libraries of one type to their distinct receptor results, and write them to ``links``.

    IDs and dates are compared as raw strings, and statuses are not recoded. ``match_missing``
    enables null-safe joins, so a library with a null specimen ID gets the dates of all specimens
    with a null ID. ``link_samples_cleaned`` is the stricter alternative.
    """
    study = Study(spark, data_dir)
    study.check_columns(
        [SEQUENCING_LIBRARIES, SPECIMENS, RECEPTOR_RESULTS, LOOKUP_ENTRIES]
    )
    libraries = study.read(SEQUENCING_LIBRARIES)
    linkage = Linkage(*RAW_KEYS, null_safe=match_missing)
    link_fn = linkage.link_few if sample else linkage.link
    links = link_fn(
        filter_libraries(libraries, study.lookups, library_type, sample),
        study.read(SPECIMENS),
        prepare_results_for_linkage(study.read(RECEPTOR_RESULTS), study.lookups),
    )
    return _write_links(
        links, LINK_CAPTIONS, resolve_output_folder(spark, output_dir, "link_samples")
    )


def link_one_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample: str = "CTRL-A",
    library_type: str | None = "Transcriptome",
) -> DataFrame:
    """Link one sample's libraries to their receptor results. Defaults to a control sample."""
    return link_samples(spark, data_dir, output_dir, library_type, sample)


def link_samples_cleaned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link libraries of all types to the latest statuses on normalized keys, and write ``links``.

    Matching ignores padding, specimen ID case, and number and date formatting. Missing specimen
    IDs never match.
    """
    study = Study(spark, data_dir)
    specimen_key = F.nullif(ascii_upper(F.trim("specimen_id")), F.lit(""))
    libraries = filter_valid_participant(
        study.read(SEQUENCING_LIBRARIES).filter("library_id IS NOT NULL")
    )
    libraries = with_columns_no_pushdown(libraries, specimen_key=specimen_key)
    specimens = with_columns_no_pushdown(
        study.read(SPECIMENS),
        specimen_key=specimen_key,
        biopsy_date=parse_date("collection_date"),
    )
    links = Linkage("participant", "specimen_key", "biopsy_date").link(
        libraries.select("library_id", "specimen_key", "participant"),
        specimens,
        get_long_statuses(study),
    )
    folder = resolve_output_folder(spark, output_dir, "link_samples_cleaned")
    return _write_links(links, CLEANED_LINK_CAPTIONS, folder)


def link_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether ``link_samples`` matches each library record to results, and if not, why.

    The ``outcome`` is ``no_specimen``, ``no_result``, ``linked``, or ``linked_without_id`` when
    the match is on a null specimen ID. ``specimen_rows`` is the number of matching specimen rows.
    """
    study = Study(spark, data_dir)
    libraries = study.read(SEQUENCING_LIBRARIES).select("row_ord", *LIBRARY_COLUMNS)
    specimens = study.read(SPECIMENS)
    result_dates = study.read(RECEPTOR_RESULTS).selectExpr(
        "participant_id", "result_date AS collection_date"
    )
    join_keys = ["participant_id", "specimen_id"]
    links = Linkage(*RAW_KEYS, null_safe=True).results_for(
        libraries.select(*join_keys).distinct(), specimens, result_dates.distinct()
    )
    linked_keys = links.selectExpr(*join_keys, "true AS linked").distinct()
    specimen_counts = specimens.groupBy("specimen_id").agg(
        F.count("*").alias("specimen_rows")
    )
    libraries_with_counts = join_on(
        libraries, specimen_counts, ["specimen_id"], "left", null_safe=True
    )
    return join_on(
        libraries_with_counts, linked_keys, join_keys, "left", null_safe=True
    ).selectExpr(
        "row_ord",
        "library_id",
        "coalesce(specimen_rows, 0) AS specimen_rows",
        """CASE WHEN specimen_rows IS NULL THEN 'no_specimen'
                WHEN linked IS NULL THEN 'no_result'
                WHEN specimen_id IS NULL THEN 'linked_without_id'
                ELSE 'linked' END AS outcome""",
    )


def _write_links(links: DataFrame, captions: dict[str, str], folder: str) -> DataFrame:
    links = links.select(*captions)
    write_delimited(
        links, files.join(folder, "links"), header=[*captions.values()], replace=True
    )
    return links
