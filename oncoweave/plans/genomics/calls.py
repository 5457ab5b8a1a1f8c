"""Latest reported calls for all genes in long, per-gene, matrix and per-biopsy formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oncoweave import files
from oncoweave.functions.text import position_in
from oncoweave.operators.columns import any_not_null
from oncoweave.operators.dedupe import last_non_null_value
from oncoweave.operators.pivot import pivot_sparse
from oncoweave.plans.views.observations import (
    BIOPSY_KEY,
    BIOPSY_CAPTIONS,
    VARIANT_KEY,
    get_latest_copy_numbers,
    get_latest_variants,
    filter_valid_biopsy,
)
from oncoweave.sinks.delimited import write_delimited
from oncoweave.sinks.tables import publish_table
from oncoweave.sources.study import Study
from oncoweave.sources.tables import SEQUENCE_VARIANTS, VARIANT_TYPE
from oncoweave.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)

VARIANT_VALUE_COLUMNS = ("variant_type", "protein_variant_type", "result_type")


def decoded_variants(study: Study, panel: Sequence[str] | None = None) -> DataFrame:
    """Return the latest reported variants with ``variant_type`` decoded."""
    calls = get_latest_variants(study, panel)
    return study.lookups.decode(calls, "variant_type_id", VARIANT_TYPE, "variant_type")


def current_variant_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the reported variants for all genes, deduplicated and with corrections applied."""
    calls = decoded_variants(Study(spark, data_dir)).select(
        "row_ord", *BIOPSY_KEY, *VARIANT_KEY, *VARIANT_VALUE_COLUMNS, "allele_fraction"
    )
    table_name = "current_variant_calls"
    return publish_table(
        calls, resolve_output_folder(spark, output_dir, table_name), table_name
    )


def gene_variant_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate variants by biopsy and gene into the main report's three value columns.

    Each column takes its last non-null value. ``mixed`` flags rows whose values come from different
    variants, so the combination does not represent a single observed variant.
    """
    calls = decoded_variants(Study(spark, data_dir))
    source_ords_sql = ", ".join(
        f"max(IF({column} IS NULL, NULL, row_ord))" for column in VARIANT_VALUE_COLUMNS
    )
    return (
        calls.groupBy(*BIOPSY_KEY, "gene")
        .agg(
            *(
                last_non_null_value(column).alias(column)
                for column in VARIANT_VALUE_COLUMNS
            ),
            F.count("*").alias("variant_count"),
            F.expr(f"least({source_ords_sql}) < greatest({source_ords_sql})").alias(
                "mixed"
            ),
        )
        .filter(any_not_null(VARIANT_VALUE_COLUMNS))
    )


def copy_number_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ascending: bool = True,
) -> DataFrame:
    """Write the biopsy-by-gene ``matrix`` of copy-number results as TSV, and return its cells.

    Every gene with a result gets a column, so the width is bounded by the number of genes.
    ``ascending`` sets the order of those columns, and ``column_no`` is each gene's position.
    """
    calls = get_latest_copy_numbers(Study(spark, data_dir)).filter(
        "copy_number_result IS NOT NULL"
    )
    cells, metrics = materialize_with_metrics(
        calls.select(*BIOPSY_KEY, "gene", "copy_number_result"),
        genes=F.collect_set("gene"),
    )
    genes = sorted(metrics["genes"], reverse=not ascending)
    column_no = position_in(genes, "gene").alias("column_no")
    cells = cells.select(*BIOPSY_KEY, "gene", column_no, "copy_number_result")
    matrix = pivot_sparse(
        cells, BIOPSY_KEY, "column_no", "copy_number_result", len(genes)
    )
    path = files.join(
        resolve_output_folder(spark, output_dir, "copy_number_matrix"), "matrix"
    )
    write_delimited(matrix, path, "tsv", [*BIOPSY_CAPTIONS, *genes], replace=True)
    return cells


def mutation_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest somatic variants per sequenced biopsy to identify hypermutated tumors.

    ``percentile`` is the fraction of all sequenced biopsies with an equal or lower count.
    """
    study = Study(spark, data_dir)
    sequenced = filter_valid_biopsy(study.read(SEQUENCE_VARIANTS), SEQUENCE_VARIANTS)
    somatic_calls = get_latest_variants(study).filter("result_type = 'Somatic'")
    burden = (
        somatic_calls.groupBy(*BIOPSY_KEY, "gene")
        .count()
        .unionByName(
            sequenced.selectExpr(*BIOPSY_KEY, "0L AS count"), allowMissingColumns=True
        )
        .groupBy(*BIOPSY_KEY)
        .agg(F.sum("count").alias("somatic_variants"), F.count("gene").alias("genes"))
    )
    burden = materialize(burden)
    # Rank the distinct counts to avoid sorting all biopsies. Since k distinct counts require about
    # k * k / 2 variants, even a trillion variants yield at most about 1.4 million rows to rank.
    running_count = F.sum("count").over(Window.orderBy("somatic_variants"))
    total_count = F.sum("count").over(Window.partitionBy())
    ranks = burden.groupBy("somatic_variants").count()
    ranks = ranks.select(
        "somatic_variants", (running_count / total_count).alias("percentile")
    )
    return burden.join(ranks, "somatic_variants").select(*burden.columns, "percentile")
