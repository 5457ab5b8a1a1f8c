"""Observation views with typed keys and lookup labels.

A *biopsy* is identified by participant and date. The tables share no better join key, since
specimen ids are often missing. A *variant* is identified by gene, start and end positions, and
reference and variant bases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoweave.functions.keys import (
    classify_key_error,
    id_range_pushdown_filter,
    parse_date,
    participant_number,
)
from oncoweave.operators.columns import (
    all_not_null,
    with_columns_no_pushdown,
    stack_tables,
)
from oncoweave.operators.dedupe import keep_last
from oncoweave.operators.filters import filter_range, filter_reported, slice_cohort
from oncoweave.operators.lookups import Lookups
from oncoweave.sources.study import Study
from oncoweave.sources.tables import (
    COHORT_MEMBERS,
    COPY_NUMBER_CALLS,
    GENE,
    MARKER,
    OBSERVATION_TABLES,
    RECEPTOR_RESULTS,
    SEQUENCE_VARIANTS,
)
from oncoweave.specs import Lookup, TableSpec

BIOPSY_KEY = ("participant", "biopsy_date")
BIOPSY_CAPTIONS = ("Participant ID", "Date")
LOCUS_COLUMNS = ("position_start", "position_end", "reference_base", "variant_base")
VARIANT_KEY = ("gene", *LOCUS_COLUMNS)
ASSAY_COUNT_COLUMNS = ("marker_rows", "copy_number_rows", "variant_rows")

# A list of participant numbers, or a DataFrame with a ``participant`` column.
Members = Sequence[int] | DataFrame

# The markers and genes that the main report shows by default.
MARKER_PANEL = ("ER", "PR", "HER2", "Ki-67", "PD-L1", "AR")
COPY_NUMBER_PANEL = ("ERBB2", "CCND1", "CDKN2A")
VARIANT_PANEL = ("BRCA1", "BRCA2", "PIK3CA", "TP53")


def with_typed_keys(df: DataFrame, table: TableSpec) -> DataFrame:
    """Add ``participant`` and ``biopsy_date``, each null where its raw string is invalid.

    A DataFrame that already has both columns is returned unchanged.
    """
    if _has_typed_keys(df):
        return df
    return with_columns_no_pushdown(
        df,
        participant=participant_number("participant_id"),
        biopsy_date=parse_date(table.date_column),
    )


def with_key_validation(df: DataFrame, table: TableSpec) -> DataFrame:
    """Add the typed keys, with any validation errors in ``id_problem`` and ``date_problem``."""
    return with_typed_keys(df, table).withColumns(
        {
            "id_problem": classify_key_error("participant_id", "participant"),
            "date_problem": classify_key_error(table.date_column, "biopsy_date"),
        }
    )


def get_invalid_key_rows(validated_df: DataFrame, table: TableSpec) -> DataFrame:
    """Return the rows that failed :func:`with_key_validation`, in a schema common to all tables."""
    return validated_df.filter(~all_not_null(BIOPSY_KEY)).select(
        F.lit(table.name).alias("source_table"),
        "row_ord",
        "participant_id",
        F.col(table.date_column).alias("date_text"),
        "id_problem",
        "date_problem",
    )


def filter_valid_biopsy(df: DataFrame, table: TableSpec) -> DataFrame:
    """Keep rows with both a valid ``participant`` and a valid ``biopsy_date``."""
    return with_typed_keys(df, table).filter(all_not_null(BIOPSY_KEY))


def filter_valid_participant(df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``participant``, whether or not they have a date."""
    if not _has_typed_keys(df):
        df = with_columns_no_pushdown(
            df, participant=participant_number("participant_id")
        )
    return df.filter("participant IS NOT NULL")


def filter_by_id_range(df: DataFrame, low: int, high: int) -> DataFrame:
    """Keep rows whose participant number is in ``[low, high)``, using predicate pushdown."""
    if _has_typed_keys(df):
        return filter_range(df, "participant", low, high)
    prefiltered_df = df.filter(id_range_pushdown_filter("participant_id", low, high))
    return filter_range(prefiltered_df, participant_number("participant_id"), low, high)


def filter_by_participants(df: DataFrame, participants: Sequence[int]) -> DataFrame:
    """Keep rows for the given participants, using predicate pushdown."""
    if _has_typed_keys(df):
        return df.filter(F.col("participant").isin(*participants))
    pushdown_filter = id_range_pushdown_filter(
        "participant_id", min(participants, default=0), max(participants, default=0) + 1
    )
    return df.filter(pushdown_filter).filter(
        participant_number("participant_id").isin(*participants)
    )


def filter_by_marker(
    df: DataFrame, lookups: Lookups, panel: Sequence[str] | None = None
) -> DataFrame:
    """Add the ``marker`` label and keep rows that have one, optionally restricted to ``panel``."""
    return _filter_by_label(df, lookups, "marker", MARKER, panel)


def filter_by_gene(
    df: DataFrame, lookups: Lookups, panel: Sequence[str] | None = None
) -> DataFrame:
    """Add the ``gene`` label and keep rows that have one, optionally restricted to ``panel``."""
    return _filter_by_label(df, lookups, "gene", GENE, panel)


def get_marker_results(
    study: Study, panel: Sequence[str] | None = None, members: Members | None = None
) -> DataFrame:
    """Return receptor results with a valid biopsy key and marker, including superseded ones.

    ``members`` restricts the results to the given participants.
    """
    df = study.read(RECEPTOR_RESULTS)
    if isinstance(members, Sequence):
        df = filter_by_participants(df, members)
    results = filter_valid_biopsy(
        filter_by_marker(df, study.lookups, panel), RECEPTOR_RESULTS
    )
    if isinstance(members, DataFrame):
        return slice_cohort(results, "participant", members)
    return results


def get_reported_calls(
    study: Study, table: TableSpec, panel: Sequence[str] | None = None
) -> DataFrame:
    """Return the reported calls in ``table`` that have a known gene, without parsing their keys."""
    return filter_by_gene(filter_reported(study.read(table)), study.lookups, panel)


def get_latest_copy_numbers(
    study: Study, panel: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest reported copy-number call per biopsy and gene."""
    calls = filter_valid_biopsy(
        get_reported_calls(study, COPY_NUMBER_CALLS, panel), COPY_NUMBER_CALLS
    )
    return keep_last(calls, [*BIOPSY_KEY, "gene"])


def get_latest_variants(study: Study, panel: Sequence[str] | None = None) -> DataFrame:
    """Return the latest reported call per biopsy and variant, ignoring later unreported calls."""
    calls = filter_valid_biopsy(
        get_reported_calls(study, SEQUENCE_VARIANTS, panel), SEQUENCE_VARIANTS
    )
    return keep_last(calls, [*BIOPSY_KEY, *VARIANT_KEY])


def get_cohort_memberships(study: Study) -> DataFrame:
    """Return the distinct (``cohort``, ``participant``) pairs."""
    memberships = filter_valid_participant(
        study.read(COHORT_MEMBERS).filter("cohort IS NOT NULL")
    )
    return memberships.select("cohort", "participant").distinct()


def count_assay_rows(study: Study) -> DataFrame:
    """Count the rows per biopsy in each observation table, for biopsies found in any of them."""
    df = stack_tables(
        filter_valid_biopsy(study.read(table), table).select(
            *BIOPSY_KEY, F.lit(True).alias(column)
        )
        for table, column in zip(OBSERVATION_TABLES, ASSAY_COUNT_COLUMNS)
    )
    return df.groupBy(*BIOPSY_KEY).agg(
        *(F.count(column).alias(column) for column in ASSAY_COUNT_COLUMNS)
    )


def _has_typed_keys(df: DataFrame) -> bool:
    return set(BIOPSY_KEY) <= set(df.columns)


def _filter_by_label(
    df: DataFrame,
    lookups: Lookups,
    label_col: str,
    lookup: Lookup,
    panel: Sequence[str] | None,
) -> DataFrame:
    code_col = f"{label_col}_id"
    if panel is None:
        return lookups.label(df, code_col, lookup, label_col).filter(
            all_not_null([label_col])
        )
    return lookups.label(
        lookups.where_label(df, code_col, lookup, panel), code_col, lookup, label_col
    )
