"""Audit jobs for the main report: cell-level diffs and input row count reconciliation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.functions.names import column
from oncoweave.functions.text import text_array
from oncoweave.operators.columns import stack_tables
from oncoweave.plans.summary.builder import SummaryBuilder
from oncoweave.plans.summary.layout import Assay, Layout
from oncoweave.plans.summary.refresh import entered_before
from oncoweave.plans.summary.settings import SummarySettings
from oncoweave.plans.views.observations import BIOPSY_KEY, with_typed_keys
from oncoweave.sources.study import Study


def summary_changes_since_freeze(
    spark: SparkSession,
    data_dir: str,
    freeze: str = "2022-01-01",
    settings: SummarySettings | None = None,
) -> DataFrame:
    """List every cell of the main report that has changed since the data freeze.

    The frozen report is rebuilt from the rows entered before the ISO date ``freeze``. ``change``
    indicates whether the cell's biopsy was ``added``, ``removed`` or only ``changed``.
    """
    study = Study(spark, data_dir)
    builder = SummaryBuilder.for_study(study, settings)
    is_before_freeze = entered_before(date.fromisoformat(freeze))
    value_columns = builder.layout.value_columns
    cell_values = F.array(*(column(name).cast("string") for name in value_columns))
    frozen_df = builder.build(lambda table: study.read(table).filter(is_before_freeze))
    current_df = builder.build(study.read)
    return (
        frozen_df.select(*BIOPSY_KEY, cell_values.alias("old"))
        .join(
            current_df.select(*BIOPSY_KEY, cell_values.alias("new")),
            list(BIOPSY_KEY),
            "full",
        )
        .filter("NOT old <=> new")
        .select(
            "*", F.posexplode(text_array(value_columns)).alias("place", "column_name")
        )
        .selectExpr(
            *BIOPSY_KEY,
            "column_name",
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END
               AS change""",
            "old[place] AS old_value",
            "new[place] AS new_value",
        )
        .filter("NOT old_value <=> new_value")
    )


def summary_row_accounting(
    spark: SparkSession, data_dir: str, settings: SummarySettings | None = None
) -> DataFrame:
    """Count the input rows of the main report by source table and outcome (``fate``).

    A row's outcome is the first match among ``no_participant``, ``no_date``, ``unreported``,
    ``off_panel`` and ``superseded``, and otherwise ``kept``. Each table's counts sum to its total
    row count, so the participant filters in ``settings`` are ignored.
    """
    study = Study(spark, data_dir)
    layout = Layout(settings or SummarySettings())
    return stack_tables(_count_row_outcomes(study, assay) for assay in layout.assays)


def _count_row_outcomes(study: Study, assay: Assay) -> DataFrame:
    table, panel = assay.table, assay.panel
    df = with_typed_keys(study.read(table), table)
    df = study.lookups.label(df, assay.member.name, assay.member.lookup, "member")
    is_unreported = (
        ~F.col("reported").eqNullSafe(True) if panel.reported_only else F.lit(False)
    )
    drop_reason = (
        F.when(F.col("participant").isNull(), "no_participant")
        .when(F.col("biopsy_date").isNull(), "no_date")
        .when(is_unreported, "unreported")
        .when(~F.col("member").isin(list(panel.members)).eqNullSafe(True), "off_panel")
    )
    # Group dropped rows by reason and others by key. One row per key is kept, the rest superseded.
    dedupe_keys = (*BIOPSY_KEY, "member", *assay.locus)
    group_keys = [F.expr(f"IF(dropped IS NULL, {key}, NULL)") for key in dedupe_keys]
    counts_df = (
        df.withColumn("dropped", drop_reason).groupBy("dropped", *group_keys).count()
    )
    outcomes_expr = "IF(dropped IS NULL, map('kept', 1L, 'superseded', count - 1), map(dropped, count))"
    return (
        counts_df.selectExpr(f"explode({outcomes_expr}) AS (fate, rows)")
        .filter("rows > 0")
        .groupBy(F.lit(table.name).alias("source_table"), "fate")
        .agg(F.sum("rows").alias("row_count"))
    )
