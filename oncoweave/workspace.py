"""Helpers for materializing intermediate tables and running Spark actions concurrently."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from oncoweave import files

log = logging.getLogger(__name__)
T = TypeVar("T")
_scoped_scratch_folders: ContextVar[list[files.ScratchDirectory]] = ContextVar(
    "short_lived_scratch"
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="oncoweave-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    if output_dir:
        return str(output_dir)
    default_dir = files.join(shared_folder(spark), f"{job}-{uuid.uuid4().hex}")
    log.info("No output folder was given; writing to %s", default_dir)
    return default_dir


def task_count(spark: SparkSession) -> int:
    """Return the partition count to use where Spark must not coalesce small partitions.

    This is the session's shuffle partition count. In local mode it is capped at the number of
    cores, since more partitions would only create more files.
    """
    sc = spark.sparkContext
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if sc.master.startswith("local["):
        return min(shuffle_partitions, sc.defaultParallelism)
    return shuffle_partitions


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete tables materialized within the block on exit. Intended for long-running jobs."""
    scratch_dirs: list[files.ScratchDirectory] = []
    token = _scoped_scratch_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    This truncates lineage, survives executor loss, and gives the planner the table's actual size
    for choosing join strategies. By default, the files are kept until the application ends.
    """
    spark = df.sparkSession
    scratch_dir = files.ScratchDirectory(spark, shared_folder(spark))
    _scoped_scratch_folders.get([]).append(scratch_dir)
    path = files.join(scratch_dir.path, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics collected during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(df, rows=F.expr("count(1)"))
    return materialized_df, metrics["rows"]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
        return [future.result() for future in futures]
