"""Reconstruct each participant's tumor clones from routine calls or deep read counts.

Both jobs use every biopsy and weight each observation by read depth. A clone without a parent is a
founder; multiple founders suggest unrelated tumors or a sample swap. With few biopsies, several
trees fit the data, and the one with the longest lineages is reported. Each child's cell fraction
must fit within its parent's, but the sum over siblings is not checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.functions.measurements import as_fraction
from oncoweave.operators.batching import Batching
from oncoweave.operators.clones import reconstruct_clones
from oncoweave.operators.columns import all_not_null
from oncoweave.operators.dedupe import keep_last
from oncoweave.operators.joins import join_on
from oncoweave.plans.views.observations import (
    BIOPSY_KEY,
    LOCUS_COLUMNS,
    VARIANT_KEY,
    get_latest_copy_numbers,
    filter_valid_biopsy,
    filter_by_gene,
)
from oncoweave.sinks.tables import publish_table
from oncoweave.sources.study import Study
from oncoweave.sources.tables import (
    SEQUENCE_VARIANTS,
    TRACKED_VARIANT,
    VARIANT_READ_COUNTS,
)
from oncoweave.workspace import materialize, resolve_output_folder

MIN_PURITY = 0.2
# Fallback for calls with a missing or non-positive read depth.
DEFAULT_DEPTH = 300


def tumor_clone_reconstruction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dropout: float = 0.1,
) -> DataFrame:
    """Assign each participant's somatic variants to clones and infer each clone's parent.

    Allele fractions are corrected for biopsy purity and gene copy number. An uncalled variant is
    treated as absent, allowing for missed calls with probability ``dropout``. Clones are numbered
    from 1 in descending order of prevalence. ``cell_fraction`` is the variant's mean over the
    biopsies in which it was detected. Clone trajectories are written to ``clones.parquet``.
    """
    calls = _somatic_readings(Study(spark, data_dir))
    readings = materialize(
        calls.select(*BIOPSY_KEY, *VARIANT_KEY, "alt_reads", "exposure")
    )
    clones = reconstruct_clones(
        readings.withColumn("variant", _hash_columns(VARIANT_KEY)), dropout
    )
    folder = resolve_output_folder(spark, output_dir, "tumor_clone_reconstruction")
    return _build_clone_report(*clones, VARIANT_KEY, folder)


def tracked_clone_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign tracked variants to clones using read counts and infer each clone's parent.

    Only the latest count per biopsy and variant name is used, and only if its values are in range.
    Absent variants also have read counts, so a missing count does not imply absence. Fractions are
    relative to all cells in a biopsy, not just tumor cells. Clone trajectories are written to
    ``clones.parquet``.
    """
    study = Study(spark, data_dir)
    counts = filter_valid_biopsy(study.read(VARIANT_READ_COUNTS), VARIANT_READ_COUNTS)
    variant_columns = ("variant_name",)

    def add_variant_names(df: DataFrame) -> DataFrame:
        return study.lookups.label(
            df, "variant_key", TRACKED_VARIANT, "variant_name", hot_codes=False
        )

    def prepare_readings(df: DataFrame, batching: Batching) -> DataFrame:
        labeled_counts = batching.gather_described(df, "variant_key", add_variant_names)
        keys = [*BIOPSY_KEY, *variant_columns, *batching.keys]
        return (
            keep_last(labeled_counts.filter("variant_name IS NOT NULL"), keys)
            .filter("read_depth >= 1 AND alt_reads BETWEEN 0 AND read_depth")
            .filter("local_copies BETWEEN 1 AND 100")
            .select(*keys, "alt_reads", F.expr("read_depth / local_copies AS exposure"))
            .withColumn("variant", _hash_columns(variant_columns))
        )

    required_columns = (
        "row_ord",
        *BIOPSY_KEY,
        "variant_key",
        "alt_reads",
        "read_depth",
        "local_copies",
    )
    clones = reconstruct_clones(
        materialize(counts.select(*required_columns)), prepare=prepare_readings
    )
    folder = resolve_output_folder(spark, output_dir, "tracked_clone_trees")
    return _build_clone_report(*clones, variant_columns, folder)


def _hash_columns(columns: tuple[str, ...]) -> Column:
    return F.xxhash64(F.to_json(F.struct(*columns)))


def _build_clone_report(
    assignments: DataFrame,
    trajectories: DataFrame,
    variant_columns: tuple[str, ...],
    folder: str,
) -> DataFrame:
    publish_table(trajectories, folder, "clones")
    return assignments.select(
        "participant",
        *variant_columns,
        "clone_no",
        "parent_clone_no",
        "clone_size",
        "cell_fraction",
    )


def _somatic_readings(study: Study) -> DataFrame:
    """Return the latest somatic calls with ``alt_reads`` and ``exposure``.

    ``exposure`` is the expected alt read count if every tumor cell carries the variant.
    """
    complete_calls = filter_by_gene(
        study.read(SEQUENCE_VARIANTS), study.lookups
    ).filter(all_not_null(LOCUS_COLUMNS))
    depth = F.expr(f"IF(read_depth > 0, read_depth, {DEFAULT_DEPTH}) AS depth")
    calls = materialize(
        keep_last(
            filter_valid_biopsy(complete_calls, SEQUENCE_VARIANTS),
            [*BIOPSY_KEY, *VARIANT_KEY],
        )
        .filter("result_type = 'Somatic'")
        .select(
            *BIOPSY_KEY,
            *VARIANT_KEY,
            as_fraction("allele_fraction").alias("fraction"),
            depth,
        )
        .filter("fraction > 0")
    )
    # Assume the most abundant variant is heterozygous and present in every tumor cell.
    purity = F.expr(f"least(1, greatest(2 * max(fraction), {MIN_PURITY}D)) AS purity")
    calls = join_on(calls, calls.groupBy(*BIOPSY_KEY).agg(purity), BIOPSY_KEY)
    copy_numbers = get_latest_copy_numbers(study).filter(
        "copy_number BETWEEN 0 AND 1000"
    )
    calls = join_on(
        calls,
        copy_numbers.select(*BIOPSY_KEY, "gene", "copy_number"),
        [*BIOPSY_KEY, "gene"],
        "left",
    )
    # Assume one mutated copy among all copies of the locus in tumor and normal cells.
    mean_copies_sql = (
        "purity * greatest(coalesce(copy_number, 2), 1) + 2 * (1 - purity)"
    )
    return calls.selectExpr(
        "*",
        "fraction * depth AS alt_reads",
        f"depth * purity / ({mean_copies_sql}) AS exposure",
    )
