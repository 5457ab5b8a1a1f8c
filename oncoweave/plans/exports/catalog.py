"""Export all lab tables as defined by the study's column catalog."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from oncoweave import files
from oncoweave.functions.names import quoted
from oncoweave.operators.columns import project_columns
from oncoweave.operators.dedupe import keep_last
from oncoweave.sinks.delimited import write_delimited, write_report
from oncoweave.sinks.replacing import new_output
from oncoweave.sources.study import Study
from oncoweave.sources.tables import COLUMN_MODELS, LAB_TABLES, LOOKUP_ENTRIES
from oncoweave.specs import ColumnDescription, TableSpec
from oncoweave.workspace import run_concurrently, resolve_output_folder

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = """source_table string, column_no int, data_index string, caption string,
    row_count bigint, null_count bigint, labeled_count bigint"""
# Completion marker, written last for each table. Holds the input fingerprint and manifest rows.
_RECEIPT_FILE = "_receipt.json"


def export_study_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every lab table as TSV in one restartable run, and return a manifest of the columns.

    The output folder gets a subfolder per table, the ``manifest``, and ``catalog_problems``, which
    lists catalog entries with unknown columns or duplicate captions. A rerun skips each completed
    table whose rows, column descriptions and lookup lists are unchanged, and re-exports the others.
    """
    study = Study(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "export_study_catalog")
    study.check_columns(LAB_TABLES)
    exports = [
        partial(_export_if_stale, study, table, folder)
        for table in _get_stored_table_specs(study)
    ]
    *table_manifests, _ = run_concurrently(
        spark, [*exports, partial(_report_problems, study, folder)]
    )
    manifest_array = F.from_json(
        F.lit(json.dumps(sum(table_manifests, []))),
        f"array<struct<{_MANIFEST_SCHEMA}>>",
    )
    manifest = spark.tvf.inline(manifest_array)
    keys = ["source_table", "column_no"]
    write_report(manifest, files.join(folder, "manifest"), keys, replace=True)
    return manifest


def catalog_problems(study: Study) -> DataFrame:
    """Find catalog entries that match no lab table column or share a caption within a table."""
    stored_columns = [
        f"{spec.name}/{name}"
        for spec in _get_stored_table_specs(study)
        for name in study.read(spec).columns
    ]
    is_known = F.concat_ws("/", "source_table", "data_index").isin(stored_columns)
    models = study.read(COLUMN_MODELS)
    effective = keep_last(
        models.filter(is_known & ~F.col("hidden")), ["source_table", "data_index"]
    )
    caption_count = F.count("*").over(
        Window.partitionBy("source_table", F.lower("caption"))
    )
    collisions = effective.withColumn("uses", caption_count).filter("uses > 1")
    output_cols = ("source_table", "data_index", "caption")
    unknown = models.filter(~is_known).selectExpr(
        *output_cols, "'unknown_column' AS problem"
    )
    return unknown.unionByName(
        collisions.selectExpr(*output_cols, "'caption_collides' AS problem")
    )


def _get_stored_table_specs(study: Study) -> list[TableSpec]:
    """Return the lab table specs, including any columns that were added to their files."""
    return [study.current(table.name, columns=table.columns) for table in LAB_TABLES]


def _report_problems(study: Study, folder: str) -> None:
    observation = Observation()
    problems = catalog_problems(study).observe(
        observation, F.count("*").alias("problems")
    )
    write_delimited(problems, files.join(folder, "catalog_problems"), replace=True)
    if count := observation.get["problems"]:
        log.warning(
            "The column catalog has %d problems; see catalog_problems in %s",
            count,
            folder,
        )


def _export_if_stale(study: Study, table: TableSpec, folder: str) -> list[dict]:
    """Export one table if its output is missing or stale, and return its manifest rows."""
    spark = study.spark
    path = files.join(folder, table.name)
    stored_columns = study.read(table).columns
    columns = tuple(
        column for column in study.describe(table.name) if column.name in stored_columns
    )
    fingerprint = repr((columns, study.change_stamp([table, LOOKUP_ENTRIES])))
    if files.exists(spark, files.join(path, _RECEIPT_FILE)):
        receipt = json.loads(files.read_text(spark, files.join(path, _RECEIPT_FILE)))
        if receipt["inputs"] == fingerprint:
            return receipt["columns"]
    with new_output(spark, path, replace=True) as target:
        manifest_rows = _export_table(study, table, columns, target) if columns else []
        receipt = {"inputs": fingerprint, "columns": manifest_rows}
        files.write_text_atomic(
            spark, files.join(target, _RECEIPT_FILE), json.dumps(receipt)
        )
    return manifest_rows


def _export_table(
    study: Study, table: TableSpec, columns: Sequence[ColumnDescription], path: str
) -> list[dict]:
    """Write one table, collecting its row, null and label counts in the same pass."""
    df = study.read(table)
    count_exprs = ["count(1) AS rows"]
    for column_no, column in enumerate(columns, start=1):
        count_exprs.append(f"count({quoted(column.name)}) AS filled_{column_no}")
        if column.is_coded:
            df = study.lookups.label(
                df, column.name, column.lookup, f"_label_{column_no}"
            )
            count_exprs.append(f"count(_label_{column_no}) AS labeled_{column_no}")
    observation = Observation()
    df = study.lookups.decode_all(df, columns).observe(
        observation, *map(F.expr, count_exprs)
    )
    projected = project_columns(df, [column.name for column in columns])
    write_delimited(projected, path, header=[column.caption for column in columns])
    metrics = observation.get
    return [
        {
            "source_table": table.name,
            "column_no": column_no,
            "data_index": column.name,
            "caption": column.caption,
            "row_count": metrics["rows"],
            "null_count": metrics["rows"] - metrics[f"filled_{column_no}"],
            "labeled_count": metrics.get(f"labeled_{column_no}", 0),
        }
        for column_no, column in enumerate(columns, start=1)
    ]
