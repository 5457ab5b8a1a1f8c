"""Write a stream to a store with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoweave import files
from oncoweave.session import default_settings
from oncoweave.sinks.store import Store
from oncoweave.workspace import short_lived_scratch, task_count

# Results can be corrected years later, so state never expires and must be kept off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Without an ``interval``, the job processes all available files and returns, which suits
    scheduled runs. With one, such as ``"5 minutes"``, it polls until the query is stopped.
    ``max_files`` limits the number of files per table in each micro-batch.
    """

    interval: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = TriggerConfig()


def write_stream_to_store(
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame], object],
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Call ``apply_batch`` on each micro-batch's new or updated rows in one ``store`` transaction.

    The Spark checkpoint is kept in the store's directory. On restart, Spark replays the uncommitted
    batch, which is not reapplied if the store already has it. A checkpoint other than the one that
    populated the store is rejected, since its batch IDs refer to different rows.
    """
    spark = store.spark
    checkpoint_dir = files.join(store.folder, "_checkpoint")
    metadata_path = files.join(checkpoint_dir, "metadata")

    def validate_checkpoint() -> None:
        store.require_setting(
            "checkpoint", json.loads(files.read_text(spark, metadata_path))["id"]
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        validate_checkpoint()
        if batch_id == store.batches - 1:
            # Already applied, but Spark only commits a batch's state if the batch is computed.
            batch.write.format("noop").mode("append").save()
        elif batch_id == store.batches:
            with short_lived_scratch(), store.load(is_batch=True):
                apply_batch(batch)
        else:
            raise ValueError(
                f"{checkpoint_dir} is at batch {batch_id}, but its store at {store.batches}"
            )

    if files.exists(spark, metadata_path):
        validate_checkpoint()
    elif store.batches:
        raise ValueError(
            f"{store.folder} has lost its checkpoint; restore it or start a new store"
        )

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    shuffle_settings = {"spark.sql.shuffle.partitions": str(task_count(spark))}
    # A query captures the session settings at startup and keeps them after this block exits.
    with default_settings(spark, {**_STATE_SETTINGS, **shuffle_settings}):
        query = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if store.is_new:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in stream_df.schema
        ]
        with store.load():
            apply_batch(spark.range(0).select(*null_columns))
