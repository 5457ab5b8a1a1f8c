"""Parquet tables that a job rebuilds in full on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oncoweave import files
from oncoweave.functions.text import safe_folder_name
from oncoweave.sinks.replacing import new_output


def write_parquet(df: DataFrame, path: str, split_by: str | None = None) -> None:
    """Write ``df`` to a new folder, optionally partitioned by ``split_by`` as ``part=<value>``.

    The original column is kept in the data files, since not every string is a valid folder name.
    """
    if split_by:
        df.withColumn("part", safe_folder_name(split_by)).write.partitionBy(
            "part"
        ).parquet(path)
    else:
        df.write.parquet(path)


def publish_table(
    df: DataFrame, folder: str, name: str, split_by: str | None = None
) -> DataFrame:
    """Write the table ``name`` to a job's output folder, replacing any previous version.

    Returns the table read back from storage, so downstream actions do not recompute ``df``.
    """
    path = files.join(folder, f"{name}.parquet")
    with new_output(df.sparkSession, path, replace=True) as target:
        write_parquet(df, target, split_by)
    return df.sparkSession.read.schema(df.schema).parquet(
        path, recursiveFileLookup=True
    )
