"""Write streams to a warehouse with exactly-once semantics.

Spark's checkpoint determines the input of each micro-batch, and a batch may be replayed after a
crash. The batch ID is committed atomically with its tables, so replays are detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import temporary_settings
from tillhouse.sources.extracts import Extract
from tillhouse.storage.warehouse import Snapshot, Warehouse, WrittenTables

# State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class TableOwnershipError(RuntimeError):
    """Raised when a stream would append to a table loaded by another job, which could duplicate rows."""


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limit for a stream.

    If `every` is set, e.g. '5 minutes', the stream keeps running. Otherwise it processes the available data and stops.
    """

    every: str | None = None
    bytes_per_batch: int = 256 * 2**30


@dataclass(frozen=True)
class BatchOutput:
    """The uncommitted output of a micro-batch: tables to replace and tables to append to."""

    replace: WrittenTables = field(default_factory=dict)
    append: WrittenTables = field(default_factory=dict)


def read_stream(
    spark: SparkSession, extract: Extract, source_dir: str, trigger: TriggerConfig
) -> DataFrame:
    """Read an extract as a file stream using its declared schema. Files are never skipped because of their age."""
    options = {"maxBytesPerTrigger": trigger.bytes_per_batch, "maxFileAge": "36500d"}
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    pattern = f"{source_dir}/{{{extract.name}}}.parquet"
    return spark.readStream.schema(extract.schema).options(**options).parquet(pattern)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would shuffle all copies of a row to one task, whereas an aggregation combines
    them map-side first. A row is new when its earliest and latest batch timestamps are equal.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def check_table_ownership(snapshot: Snapshot, table: str, stream_name: str) -> None:
    """Raise `TableOwnershipError` if the table exists and was created or replaced by anything but this stream."""
    if table in snapshot and snapshot.files(table).origin != _stream_progress_path(
        stream_name
    ):
        raise TableOwnershipError(
            f"{table} was loaded by another job, and the stream would repeat its rows"
        )


def run_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, Snapshot], BatchOutput],
    trigger: TriggerConfig,
) -> Snapshot:
    """Run the stream, calling `write_batch` with each micro-batch and the current snapshot, and commit its output."""
    checkpoint = _stream_progress_path(stream_name)
    if checkpoint in warehouse.current().marks and not warehouse.root.exists(
        checkpoint
    ):
        raise RuntimeError(
            f"the progress in {warehouse.root.path(checkpoint)} is gone; starting over would repeat rows"
        )

    def commit_batch(
        batch_df: DataFrame, snapshot: Snapshot, marks: dict[str, int]
    ) -> Snapshot:
        output = write_batch(batch_df, snapshot)
        appends = {
            table: replace(files, origin=checkpoint)
            for table, files in output.append.items()
        }
        return warehouse.publish(output.replace, appends, marks, based_on=snapshot)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = warehouse.current()
        if batch_id > snapshot.marks.get(checkpoint, -1):
            commit_batch(batch_df, snapshot, {checkpoint: batch_id})
        else:
            # Already committed, but Spark saves a batch's state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", warehouse.root.path(checkpoint)
    )
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    with temporary_settings(warehouse.spark, _ROCKSDB_STATE_STORE_CONFIG):
        query = writer.foreachBatch(process_batch).start()
    query.awaitTermination()

    snapshot = warehouse.current()
    if checkpoint in snapshot.marks:
        return snapshot
    # No files have arrived yet. Commit an empty batch so that the output tables exist for readers.
    return commit_batch(
        warehouse.spark.createDataFrame([], stream.schema), snapshot, {}
    )


def _stream_progress_path(stream_name: str) -> str:
    return f"_streams/{stream_name}"
