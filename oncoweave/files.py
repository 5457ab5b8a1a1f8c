"""Small-file helpers built on the Hadoop FileSystem API, to support any URI Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    return "/".join([str(directory).rstrip("/"), *parts])


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a directory with an entry, that is visible to Spark."""
    fs, hadoop_path = _locate(spark, path)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not entries.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def change_stamp(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of file count, size and modification time for change detection."""
    fs, hadoop_path = _locate(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    mtime = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{summary.getFileCount()}:{summary.getLength()}:{mtime}"


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file. Fails if the file already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a file atomically by renaming a temporary file. ``path`` must not already exist."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not already exist."""
    fs, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    fs.mkdirs(fs.makeQualified(target_path).getParent())
    if not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


class ScratchDirectory:
    """A unique temporary directory in ``parent``, deleted on discard or application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join(parent, f"scratch-{uuid.uuid4().hex}")
        self._system, self._location = _locate(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
