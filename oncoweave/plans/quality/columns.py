"""Column-level data quality checks and profiling for the study tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.operators.columns import stack_tables
from oncoweave.operators.sketches import HLL_PRECISION, tree_aggregate
from oncoweave.sources.study import Study
from oncoweave.sources.tables import DOCUMENT_STORE, LAB_TABLES, LOOKUP_ENTRIES
from oncoweave.specs import TableSpec


def unresolved_lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List lookup codes that stay numeric or become null when decoded, with their row counts.

    The ``problem`` is ``null_label`` if the code's entry has a null label, ``no_label`` if the list
    has the code but no label field for it, and ``unknown`` if the list lacks the code.
    """
    study = Study(spark, data_dir)
    used_codes = stack_tables(
        _get_used_codes(study, table) for table in (*LAB_TABLES, DOCUMENT_STORE)
    )
    code_counts = used_codes.groupBy(*used_codes.columns).agg(
        F.count("*").alias("row_count")
    )
    lookup_labels = (
        study.read(LOOKUP_ENTRIES)
        .groupBy("list_name", "code")
        .agg(
            F.expr("any(has_label) AS has_entry"),
            F.expr("max_by(display_name, IF(has_label, row_ord, NULL)) AS label"),
        )
    )
    return (
        code_counts.join(lookup_labels, ["list_name", "code"], "left")
        .filter("label IS NULL")
        .selectExpr(
            "source_table",
            "column_name",
            "code",
            """CASE has_entry WHEN true THEN 'null_label' WHEN false THEN 'no_label' ELSE 'unknown'
               END AS problem""",
            "row_count",
        )
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each lab table column with an exact null count and an approximate distinct count."""
    study = Study(spark, data_dir)
    return stack_tables(_profile_table(study, table) for table in LAB_TABLES)


def _get_used_codes(study: Study, table: TableSpec) -> DataFrame:
    stack_args = [
        f"'{c.name}', '{c.lookup.list_name}', {c.name}"
        for c in table.columns
        if c.is_coded
    ]
    codes = study.read(table).selectExpr(
        f"'{table.name}' AS source_table",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, list_name, code)",
    )
    return codes.filter("code IS NOT NULL")


def _profile_table(study: Study, table: TableSpec) -> DataFrame:
    df = study.read(table).drop("row_ord")
    partial_aggs = ["count(1) AS rows"]
    final_aggs = []
    for name in df.columns:
        # Hash first so one sketch type handles all data types and does not skip empty strings.
        hash_expr = f"IF({name} IS NULL, NULL, xxhash64({name}))"
        partial_aggs.append(f"count_if({name} IS NULL) AS {name}_nulls")
        partial_aggs.append(
            f"hll_sketch_agg({hash_expr}, {HLL_PRECISION}) AS {name}_values"
        )
        final_aggs.append(
            f"""struct(
                '{table.name}' AS source_table,
                '{name}' AS column_name,
                sum(rows) AS row_count,
                sum({name}_nulls) AS null_count,
                hll_sketch_estimate(hll_union_agg({name}_values)) AS distinct_estimate)"""
        )
    summary = tree_aggregate(
        df, partial_aggs, [f"array({', '.join(final_aggs)}) AS lines"]
    )
    return summary.select(F.inline("lines"))
