"""Batch and streaming readers for the tables of a study."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace
from functools import cached_property, partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oncoweave import files
from oncoweave.formats import FILE_FORMATS
from oncoweave.operators.lookups import OWN_LIST_COLUMNS, Lookups
from oncoweave.sources.tables import COLUMN_MODELS, DECLARED_TABLES, LOOKUP_ENTRIES
from oncoweave.specs import ColumnDescription, Lookup, TableSpec
from oncoweave.workspace import run_concurrently

DEFAULT_NAMESPACE = "study"
# When a table stores these parsed keys, filters on them can be pushed down to the scan.
TYPED_KEYS = {"participant": "bigint", "biopsy_date": "timestamp_ntz"}


class Study:
    """Reader for a directory of study tables.

    Each table is a file or directory named ``<table>.<extension>``, where the extension is
    ``parquet``, ``orc``, ``csv`` or ``tsv``. It is located in its namespace's subdirectory or
    directly under ``data_dir``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir)
        self._stored_schemas: dict[tuple[str, str], StructType] = {}

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups(self.read(LOOKUP_ENTRIES), self._own_list)

    def read(
        self, table: TableSpec, file_paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table with its declared schema, optionally restricted to ``file_paths``.

        Raises ``ValueError`` if a declared column is missing from the files, since Spark would
        silently read it as null.
        """
        path, extension = self._locate(table.name, table.namespace)
        reader = self.spark.read.schema(self._checked_schema(table))
        if file_paths is None:
            return reader.load(path, **FILE_FORMATS[extension])
        if not file_paths:
            return self.read(table).limit(0)
        if files.is_directory(self.spark, path):
            reader = reader.option("basePath", path)
        return reader.load(list(file_paths), **FILE_FORMATS[extension])

    def path(self, table: TableSpec) -> str:
        return self._locate(table.name, table.namespace)[0]

    def has(self, table: TableSpec) -> bool:
        return self._search(table.name, table.namespace) is not None

    def stream(self, table: TableSpec, max_files: int | None = None) -> DataFrame:
        """Read the table as a file stream, with at most ``max_files`` files per micro-batch."""
        path, extension = self._locate(table.name, table.namespace)
        if not files.is_directory(self.spark, path):
            # The file source requires a directory or glob, so turn a single file path into a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        options = {"maxFileAge": "36500d"}
        if max_files:
            options["maxFilesPerTrigger"] = str(max_files)
        reader = self.spark.readStream.schema(self._checked_schema(table))
        return reader.load(path, **FILE_FORMATS[extension], **options)

    def find(self, name: str, namespace: str | None = None) -> TableSpec:
        """Return the table's declared spec, falling back to :meth:`current` if it has none."""
        return _get_table_spec(name, namespace) or self.current(name, namespace)

    def current(
        self,
        name: str,
        namespace: str | None = None,
        columns: Sequence[ColumnDescription] | None = None,
    ) -> TableSpec:
        """Build a table spec from the current file schema and catalog column descriptions.

        Declared columns keep their types. A table missing from the catalog keeps its declared
        descriptions. If given, ``columns`` overrides both the catalog and declared descriptions.
        """
        table = _get_table_spec(name, namespace) or TableSpec(
            name, namespace or _get_namespace(name), ""
        )
        columns = tuple(columns or self._current_descriptions(table))
        stored = self._stored_schema(table)
        if any(column.name not in stored.names for column in columns):
            stored = self._stored_schema(table, of_all_files=True)
        declared = StructType.fromDDL(table.schema) if table.schema else StructType()
        fields = [
            declared[field.name] if field.name in declared.names else field
            for field in stored
        ]
        return replace(
            table, schema=StructType(fields or declared.fields).toDDL(), columns=columns
        )

    def including(self, table: TableSpec, column_names: Sequence[str]) -> TableSpec:
        """Extend ``table`` with its current columns if it is missing any of ``column_names``."""
        if all(
            any(column.answers_to(name) for column in table.columns)
            for name in column_names
        ):
            return table
        current_spec = self.current(table.name, table.namespace)
        return replace(current_spec, columns=table.columns + current_spec.columns)

    def describe(self, name: str) -> tuple[ColumnDescription, ...]:
        """Return the catalog descriptions of a table's visible columns.

        If a column has duplicate entries, the first sets its position and the last its metadata.
        """
        metadata = F.struct("caption", "lookup_list", "lookup_schema", "lookup_key")
        deduplicated_df = (
            self._descriptions(name)
            .filter("NOT hidden")
            .groupBy("data_index")
            .agg(
                F.min("row_ord").alias("place"),
                F.max_by(metadata, "row_ord").alias("content"),
            )
            .select("place", "data_index", "content.*")
        )
        return tuple(
            ColumnDescription(
                column, caption, None if None in lookup else Lookup(*lookup)
            )
            for _, column, caption, *lookup in sorted(deduplicated_df.collect())
        )

    def check_columns(self, tables: Sequence[TableSpec]) -> None:
        """Validate ``tables`` concurrently, failing early if a declared column is missing."""
        run_concurrently(
            self.spark, [partial(self._checked_schema, table) for table in tables]
        )

    def change_stamp(self, tables: Sequence[TableSpec]) -> str:
        """Return a fingerprint that changes whenever the files of any of ``tables`` change."""
        return " ".join(
            files.change_stamp(self.spark, self.path(table)) for table in tables
        )

    def _descriptions(self, name: str) -> DataFrame:
        return self.read(COLUMN_MODELS).filter(F.col("source_table") == name)

    def _current_descriptions(self, table: TableSpec) -> tuple[ColumnDescription, ...]:
        if not self.has(COLUMN_MODELS):
            return table.columns
        visible = self.describe(table.name)
        return (
            visible
            if visible or not self._descriptions(table.name).isEmpty()
            else table.columns
        )

    def _own_list(self, lookup: Lookup) -> DataFrame | None:
        """Read the lookup list's dedicated table if it exists and has the key and label columns."""
        table = TableSpec(
            lookup.list_name, lookup.schema or _get_namespace(lookup.list_name), ""
        )
        if lookup.key is None or not self.has(table):
            return None
        df = self.read(self.find(table.name, table.namespace))
        return df if {lookup.key_column, *OWN_LIST_COLUMNS} <= set(df.columns) else None

    def _checked_schema(self, table: TableSpec) -> StructType:
        schema = StructType.fromDDL(table.schema)
        stored = self._stored_schema(table)
        if stored.names and (
            missing := [name for name in schema.names if name not in stored.names]
        ):
            raise ValueError(
                f"Unknown column(s) {missing}; {table.name} has {stored.names}"
            )
        extra_columns = {
            f.name: f.dataType.simpleString()
            for f in stored
            if f.name not in schema.names
        }
        if TYPED_KEYS.items() <= extra_columns.items():
            return StructType([*schema, *(stored[name] for name in TYPED_KEYS)])
        return schema

    def _stored_schema(
        self, table: TableSpec, of_all_files: bool = False
    ) -> StructType:
        """Return the first file's schema, or the merged schema if ``of_all_files`` is set.

        The schema is empty if the table has no data files yet.
        """
        key = (table.name, table.namespace)
        if of_all_files or key not in self._stored_schemas:
            path, extension = self._locate(*key)
            reader = self.spark.read.option("mergeSchema", of_all_files)
            schema = StructType()
            if files.has_data(self.spark, path):
                schema = reader.load(path, **FILE_FORMATS[extension]).schema
            self._stored_schemas[key] = schema
        return self._stored_schemas[key]

    def _locate(self, name: str, namespace: str) -> tuple[str, str]:
        if location := self._search(name, namespace):
            return location
        raise ValueError(f"Unknown table {namespace}.{name} in {self.data_dir}")

    def _search(self, name: str, namespace: str) -> tuple[str, str] | None:
        """Return the table's path and file extension, or ``None`` if it is not found."""
        search_dirs = [files.join(self.data_dir, namespace)]
        if namespace == _get_namespace(name):
            search_dirs.append(self.data_dir)
        if re.fullmatch(r"[\w-]+", name + namespace):
            for extension, directory in product(FILE_FORMATS, search_dirs):
                path = files.join(directory, f"{name}.{extension}")
                if files.exists(self.spark, path):
                    return path, extension
        return None


def _get_table_spec(name: str, namespace: str | None) -> TableSpec | None:
    return (
        DECLARED_TABLES.get(name) if namespace in (None, _get_namespace(name)) else None
    )


def _get_namespace(name: str) -> str:
    return (
        DECLARED_TABLES[name].namespace
        if name in DECLARED_TABLES
        else DEFAULT_NAMESPACE
    )
