"""Discovery of source files that a store has not yet ingested.

Tracking files finds every new row, regardless of its entry timestamp, without rescanning old data.
A rewritten file counts as new, so callers must deduplicate its rows against those already stored.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import functions as F

from oncoweave.operators.columns import stack_tables
from oncoweave.sinks.store import Store
from oncoweave.workspace import materialize_with_metrics

_PROCESSED_FILES_TABLE = "source_files"
_FILE_KEY = ("path", "length", "modificationTime")


class NewFileBatch:
    """The unprocessed files under the named ``sources``. Only paths are collected to the driver.

    ``digest`` is stable as long as the set of new files is unchanged.
    """

    def __init__(self, store: Store, sources: Mapping[str, str]):
        reader = store.spark.read.format("binaryFile")
        files_df = stack_tables(
            reader.load(path).select(*_FILE_KEY, F.lit(name).alias("source"))
            for name, path in sources.items()
        )
        if store.has_table(_PROCESSED_FILES_TABLE):
            files_df = files_df.join(
                store.read(_PROCESSED_FILES_TABLE), files_df.columns, "left_anti"
            )
        self._store = store
        self._files, metrics = materialize_with_metrics(
            files_df,
            paths=F.collect_set(F.struct("source", "path")),
            digest=F.hex(F.bit_xor(F.xxhash64(*files_df.columns))),
        )
        self.digest: str | None = metrics["digest"]
        self._paths = sorted(metrics["paths"])

    def paths(self, source: str) -> list[str]:
        return [path for name, path in self._paths if name == source]

    def record(self) -> None:
        """Mark these files as processed. Must be called within a load."""
        self._store.append(_PROCESSED_FILES_TABLE, self._files)
