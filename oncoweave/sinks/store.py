"""Incrementally loaded Parquet tables, with each load applied atomically and only once.

A load only adds new data folders, called pieces. It is committed by publishing its manifest, a
small JSON file that lists the pieces of every table. A failure before the commit leaves the tables
unchanged. A store supports one writer at a time.

Tables that later loads query are partitioned by a hash of the lookup columns, so Spark reads only
the buckets that a load needs.
"""

from __future__ import annotations

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave import files
from oncoweave.operators.dedupe import keep_last
from oncoweave.operators.joins import join_on, semi_join
from oncoweave.sinks.tables import write_parquet
from oncoweave.workspace import task_count

# Compaction threshold: this many pieces of one generation are compacted into one piece of the next.
# Both the piece count and write amplification then grow logarithmically with the number of loads.
PIECES_PER_GENERATION = 16


@dataclass
class _Table:
    schema: str
    keys: list[str]
    bucket_by: list[str] = field(default_factory=list)
    buckets: int = field(default=1, compare=False)
    # Maps each piece's folder name to its generation, oldest first.
    pieces: dict[str, int] = field(default_factory=dict, compare=False)

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets)).cast("int")


@dataclass
class _Manifest:
    number: int = 0
    loads: list[str] = field(default_factory=list)
    batches: int = 0
    settings: dict[str, str] = field(default_factory=dict)
    tables: dict[str, _Table] = field(default_factory=dict)


class Store:
    """The tables stored in ``folder``, as of the latest load when the store was opened."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._manifest = self._latest_manifest()

    @property
    def loads(self) -> list[str]:
        """The names of committed loads, in order. Unnamed loads are omitted."""
        return list(self._manifest.loads)

    @property
    def batches(self) -> int:
        """The number of streaming batches committed."""
        return self._manifest.batches

    @property
    def is_new(self) -> bool:
        return not self._manifest.number

    def has_table(self, table: str) -> bool:
        return table in self._manifest.tables

    def require_setting(self, name: str, value: str) -> None:
        """Record a setting, raising ``ValueError`` if earlier loads used a different ``value``."""
        stored_value = self._manifest.settings.setdefault(name, value)
        if stored_value != value:
            raise ValueError(
                f"{self.folder} was built with other {name} settings: {stored_value}"
            )

    @contextmanager
    def load(self, name: str | None = None, is_batch: bool = False) -> Iterator[None]:
        """Commit the block's changes as one atomic load. Reads in the block see pending changes.

        A ``name`` can be used only once. Streaming batches are tracked by count and need no name.
        """
        if name in self._manifest.loads:
            raise ValueError(f"Load {name!r} is already in {self.folder}")
        previous_manifest = self._manifest
        self._manifest = new_manifest = copy.deepcopy(previous_manifest)
        new_manifest.number += 1
        try:
            yield
            new_manifest.loads += [name] if name else []
            new_manifest.batches += is_batch
            payload = json.dumps(asdict(new_manifest))
            files.write_text_atomic(
                self.spark, self._manifest_path(new_manifest.number), payload
            )
        except BaseException:
            self._manifest = previous_manifest
            raise

    def append(
        self,
        table: str,
        df: DataFrame,
        split_by: str | None = None,
        bucket_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append ``df`` to a table and return the written rows."""
        return self._scan(table, [self._add(table, df, [], bucket_by, split_by)])

    def merge(
        self,
        table: str,
        changes: DataFrame,
        keys: Sequence[str],
        deleted: Column | None = None,
        bucket_by: Sequence[str] = (),
    ) -> None:
        """Upsert one row per key, or delete the key where ``deleted`` is true.

        Only the changes are written, so the cost scales with the size of the load, not the table.
        """
        is_deleted = F.lit(False) if deleted is None else deleted.eqNullSafe(True)
        versioned = changes.withColumns(
            {"_load": F.lit(self._manifest.number), "_deleted": is_deleted}
        )
        self._add(table, versioned, keys, bucket_by)

    def read(self, table: str) -> DataFrame:
        """Return the current rows of a table."""
        return self._current(table, lambda pieces: self._scan(table, pieces))

    def related(self, table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the current rows whose ``keys`` occur in ``df``, scanning only matching buckets.

        ``keys`` must include the columns that the table is bucketed by, with the same types.
        """
        metadata, bucket_ids = self._table(table), None
        if metadata.bucket_by:
            bucket_ids = df.agg(F.collect_set(metadata.bucket())).first()[0]
        return self._current(
            table,
            lambda pieces: semi_join(
                self._scan(table, pieces, bucket_ids), df, keys, True
            ),
        )

    def unseen(self, table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose ``keys`` are not yet in the table."""
        if not self.has_table(table):
            return df
        existing_keys = self.related(table, df, keys).select(*keys)
        return join_on(df, existing_keys, keys, "left_anti", null_safe=True)

    def _table(self, table: str) -> _Table:
        if not self.has_table(table):
            raise ValueError(f"Unknown table {table!r} in {self.folder}")
        return self._manifest.tables[table]

    def _current(self, table: str, scan: Callable[[list[str]], DataFrame]) -> DataFrame:
        keys, (base_piece, *delta_pieces) = (
            self._table(table).keys,
            self._table(table).pieces,
        )
        if not keys:
            return scan([base_piece, *delta_pieces])
        current = scan([base_piece])
        if delta_pieces:
            # The base piece holds most of the table; avoid shuffling it when the changes are small.
            changes = scan(delta_pieces)
            unchanged = join_on(
                current, changes.select(*keys), keys, "left_anti", null_safe=True
            )
            current = unchanged.unionByName(keep_last(changes, keys, "_load"))
        return current.filter("NOT _deleted").drop("_load", "_deleted")

    def _add(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        bucket_by: Sequence[str],
        split_by: str | None = None,
        generation: int = 0,
    ) -> str:
        schema = df.schema.toNullable().toDDL()
        incoming_metadata = _Table(
            schema, list(keys), list(bucket_by), task_count(self.spark)
        )
        metadata = self._manifest.tables.setdefault(table, incoming_metadata)
        if metadata != incoming_metadata:
            layout = f"keys {metadata.keys}, buckets by {metadata.bucket_by}"
            raise ValueError(
                f"Table {table!r} is stored as {metadata.schema}, {layout}"
            )
        piece = f"piece={self._manifest.number:08d}-{uuid.uuid4().hex}"
        path = files.join(self.folder, table, piece)
        if bucket_by:
            bucketed_df = df.withColumn("bucket", metadata.bucket()).hint(
                "rebalance", "bucket"
            )
            bucketed_df.write.partitionBy("bucket").parquet(path)
        else:
            write_parquet(df, path, split_by)
        metadata.pieces[piece] = generation

        generation_pieces = [
            name for name, gen in metadata.pieces.items() if gen == generation
        ]
        if len(generation_pieces) >= PIECES_PER_GENERATION:
            compacted_df = self._scan(table, generation_pieces)
            compacted_df = (
                keep_last(compacted_df, keys, "_load") if keys else compacted_df
            )
            metadata.pieces = {
                name: gen for name, gen in metadata.pieces.items() if gen != generation
            }
            self._add(table, compacted_df, keys, bucket_by, split_by, generation + 1)
        return piece

    def _scan(
        self, table: str, pieces: Sequence[str], bucket_ids: Sequence[int] | None = None
    ) -> DataFrame:
        metadata = self._table(table)
        folder = files.join(self.folder, table)
        paths = [files.join(folder, piece) for piece in pieces]
        if not metadata.bucket_by:
            return self.spark.read.schema(metadata.schema).parquet(
                *paths, recursiveFileLookup=True
            )
        reader = self.spark.read.schema(f"{metadata.schema}, piece string, bucket int")
        df = reader.option("basePath", folder).parquet(*paths)
        if bucket_ids is not None:
            df = df.filter(f"bucket IN ({', '.join(map(str, bucket_ids)) or 'NULL'})")
        return df.drop("piece", "bucket")

    def _manifest_path(self, version: int) -> str:
        return files.join(self.folder, "_loads", f"{version:08d}.json")

    def _latest_manifest(self) -> _Manifest:
        """Read the latest manifest. Versions have no gaps, so an exponential search finds it."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not latest_version:
            return _Manifest()
        payload = json.loads(
            files.read_text(self.spark, self._manifest_path(latest_version))
        )
        tables = {
            name: _Table(**table) for name, table in payload.pop("tables").items()
        }
        return _Manifest(**payload, tables=tables)
