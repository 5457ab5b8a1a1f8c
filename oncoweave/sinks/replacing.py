"""Staged writes that replace existing output and archive the previous version."""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from oncoweave import files


@contextmanager
def new_output(spark: SparkSession, path: str, replace: bool) -> Iterator[str]:
    """Yield an unused path to write to. When the block completes, the output is at ``path``.

    If ``path`` exists, raise ``FileExistsError`` unless ``replace`` is set. When replacing, the old
    output stays in place until the new one is complete, then moves to a sibling ``_replaced``
    folder.
    """
    path = str(path).rstrip("/")
    if not files.exists(spark, path):
        yield path
        return
    if not replace:
        raise FileExistsError(f"{path} already exists")
    parent, name = posixpath.split(path)
    versioned_name = f"{name}-{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    staging_path = posixpath.join(parent, "_drafts", versioned_name)
    yield staging_path
    files.move(spark, path, posixpath.join(parent, "_replaced", versioned_name))
    files.move(spark, staging_path, path)
