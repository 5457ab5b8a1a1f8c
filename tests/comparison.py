"""Helpers for comparing job output with its reference SQL and reading written reports."""

from __future__ import annotations

import csv
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from oncoweave.sources.tables import DECLARED_TABLES
from oncoweave.sql import load_statement

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each study table."""
    connection = duckdb.connect()
    for name in DECLARED_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(name)
    return connection


def query(data_dir: Path | str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding floats to 12 significant digits."""
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that ``df`` contains exactly the ``expected`` rows, in any order."""
    actual = to_multiset(df.collect())
    expected = to_multiset(expected)
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def assert_matches_sql(df: DataFrame, data_dir: Path | str, name: str) -> int:
    """Assert ``df`` matches the schema and rows of SQL statement ``name``; return the row count."""
    with connect(data_dir) as connection:
        relation = connection.sql(load_statement(name))
        types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in relation.types]
        assert df.dtypes == list(zip(relation.columns, types))
        expected = relation.fetchall()
    assert_rows(df, expected)
    return len(expected)


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over its Parquet scans. Adaptive execution must be off."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return sum(
        s.metrics().apply(metric).value()
        for s in scans
        if "Scan parquet" in s.nodeName()
    )


def read_part_files(
    output_dir: Path, delimiter: str = "\t"
) -> tuple[list[str], list[list[str]]]:
    """Read the header and rows of delimited part files in filename order, without Spark."""
    csv.field_size_limit(2**30)
    headers, rows = set(), []
    for part_path in sorted(output_dir.glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as part_file:
            header, *data_rows = csv.reader(part_file, delimiter=delimiter)
        headers.add(tuple(header))
        rows += data_rows
    (header,) = headers
    return list(header), rows


def as_text(rows) -> list[list[str]]:
    """Format rows of strings, integers and timestamps as they appear in a delimited file."""
    return [["" if value is None else str(value) for value in row] for row in rows]


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value
