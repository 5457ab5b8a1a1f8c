"""Quarantine rows with an invalid participant id or date so they cannot fail a run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave import files
from oncoweave.errors import DataQualityError
from oncoweave.functions.keys import MALFORMED
from oncoweave.operators.columns import all_not_null, stack_tables
from oncoweave.plans.views.observations import (
    BIOPSY_KEY,
    get_invalid_key_rows,
    with_key_validation,
)
from oncoweave.sinks.tables import publish_table
from oncoweave.sources.study import Study
from oncoweave.sources.tables import OBSERVATION_TABLES, SPECIMENS
from oncoweave.specs import TableSpec
from oncoweave.workspace import run_concurrently, resolve_output_folder

CHECKED_TABLES = (*OBSERVATION_TABLES, SPECIMENS)


def quarantine_bad_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Partition the observations and specimens by key validity, and return the invalid keys.

    Each table is written in one pass to ``checked/<table>.parquet``, with every row kept intact in
    either ``part=valid`` or ``part=faulty``. A problem is ``missing`` or ``malformed``. With
    ``strict``, any problem other than a missing date fails the job before anything is written.
    """
    study = Study(spark, data_dir)
    validated = {
        table: with_key_validation(study.read(table), table) for table in CHECKED_TABLES
    }
    if strict:
        invalid_rows = stack_tables(
            get_invalid_key_rows(df, table) for table, df in validated.items()
        )
        is_fatal = F.col("id_problem").isNotNull() | (
            F.col("date_problem") == MALFORMED
        )
        if example := invalid_rows.filter(is_fatal).first():
            raise DataQualityError(
                f"There are faulty keys, for example {example.asDict()}"
            )
    folder = files.join(
        resolve_output_folder(spark, output_dir, "quarantine_bad_keys"), "checked"
    )
    jobs = [
        partial(_partition_by_validity, df, table, folder)
        for table, df in validated.items()
    ]
    return stack_tables(run_concurrently(spark, jobs))


def _partition_by_validity(rows: DataFrame, table: TableSpec, folder: str) -> DataFrame:
    flagged = rows.withColumn(
        "verdict", F.when(all_not_null(BIOPSY_KEY), "valid").otherwise("faulty")
    )
    return get_invalid_key_rows(
        publish_table(flagged, folder, table.name, split_by="verdict"), table
    )
