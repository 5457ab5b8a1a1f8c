"""Helpers for running vectorized code on executors over size-limited Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from oncoweave import files
from oncoweave.functions.names import column
from oncoweave.workspace import shared_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch's intermediate arrays use roughly 20 times as much memory as its text.
BATCH_BYTES = 4 << 20
ARCHIVE = "oncoweave-tasks.zip"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and set the Arrow batch size limit if unset."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if any(path.endswith(ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    package = Path(files.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    path = files.join(files.ScratchDirectory(spark, shared_folder(spark)).path, ARCHIVE)
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def map_batches(
    df: DataFrame, func: Callable[..., Sequence[pa.Array]], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each Arrow batch's columns. It must return arrays matching ``schema``."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Share NumPy's allocator to reduce peak memory, and release unused memory before idling.
        pa.set_memory_pool(pa.system_memory_pool())
        for batch in batches:
            yield pa.record_batch(list(func(*batch.columns)), names=names)
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_column(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    output_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns followed by the columns ``func`` derives from ``input_col``.

    ``func`` must return one array per field in ``output_ddl``, with one value per row. An output
    column replaces a ``keep`` column of the same name.
    """
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_cols = [
        column(name) for name in keep if name.lower() not in output_schema.names
    ]
    input_df = df.select(*passthrough_cols, input_col)
    return map_batches(
        input_df.toDF(*(f"_{i}" for i in range(len(passthrough_cols) + 1))),
        lambda *columns: [*columns[:-1], *func(columns[-1])],
        StructType([*input_df.schema.fields[:-1], *output_schema.fields]),
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def concat_adjacent_lists(
    lists: pa.ListArray, counts: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Concatenate consecutive lists in groups whose sizes are given by ``counts``."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(counts)), lists.values
    )
