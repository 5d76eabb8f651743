"""Write a stream's micro-batches to snapshots with exactly-once semantics."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from broadsheet.sources.locations import Location
from broadsheet.sources.scratch import (
    PARQUET_CODEC,
    SHUFFLE_CLEANUP_SETTING,
    create_scratch_dir,
)
from broadsheet.sources.snapshots import Snapshot, next_snapshot
from broadsheet.sources.tables import literal_table

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
}


def publish_batches(
    stream: DataFrame,
    target: str,
    stream_name: str,
    apply_batch: Callable[[Snapshot, DataFrame], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `apply_batch` with the next snapshot and each batch. A `trigger_interval` ("1 minute") keeps it running.

    The batch ID is published together with the tables. If the job stops after that but before Spark commits the
    batch, the replayed batch is detected and skipped. Batch IDs are only valid for the checkpoint that produced
    them, so the stream fails to start if its checkpoint is missing or has been replaced.
    """
    spark = stream.sparkSession
    last_batch_key = f"last_batch:{stream_name}"
    query_id_key = f"query_id:{stream_name}"
    checkpoint = Location(spark, f"{target}/_streams/{stream_name}")

    def read_query_id() -> str | None:
        return (
            json.loads(checkpoint.read_text("metadata"))["id"]
            if checkpoint.holds("metadata")
            else None
        )

    if Snapshot(spark, target).marks.get(query_id_key) not in (None, read_query_id()):
        raise RuntimeError(
            f"{checkpoint.path} is not the checkpoint that these tables were written with"
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with next_snapshot(spark, target) as snapshot:
            # Evaluate every batch exactly once, even a replayed one, because that is what updates the state store.
            path = f"{create_scratch_dir(spark, 'batch')}/rows"
            batch_df.write.parquet(path, compression=PARQUET_CODEC)
            if spark.conf.get(SHUFFLE_CLEANUP_SETTING).lower() == "true":
                _drop_shuffle_files(batch_df)
            if batch_id > snapshot.marks.get(last_batch_key, -1):
                apply_batch(snapshot, spark.read.schema(batch_df.schema).parquet(path))
                snapshot.marks |= {
                    last_batch_key: batch_id,
                    query_id_key: read_query_id(),
                }

    writer = (
        stream.writeStream.foreachBatch(publish_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint.path)
    )
    with _use_rocksdb_state_store(spark):
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams so that they share micro-batches and a checkpoint. Split a batch with `demultiplex_batch`."""
    struct_streams = (
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        struct_streams,
    )


def demultiplex_batch(batch_df: DataFrame, stream_name: str) -> DataFrame:
    """Return the named stream's rows from a batch of `multiplex_streams` output."""
    return batch_df.filter(F.isnotnull(stream_name)).select(f"{stream_name}.*")


def deduplicate_stream(
    stream: DataFrame, key: str, watermark_delay: str | None = None
) -> DataFrame:
    """Deduplicate a stream by `key`. State is retained indefinitely, or for `watermark_delay` (such as "7 days").

    The watermark uses processing time rather than event time, so late rows are never dropped as expired.
    """
    if watermark_delay is None:
        return stream.dropDuplicates([key])
    watermarked_stream = stream.withColumn(
        "_arrived", F.current_timestamp()
    ).withWatermark("_arrived", watermark_delay)
    return watermarked_stream.dropDuplicatesWithinWatermark([key]).drop("_arrived")


def empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty batch with the stream's schema, to initialize tables so they are readable before data arrives."""
    return literal_table(stream.sparkSession, stream.schema, [])


def _drop_shuffle_files(batch_df: DataFrame) -> None:
    """Delete a batch's shuffle files, which belong to the stream and so outlive the query that reads the batch."""
    rdd = batch_df.rdd
    # Spark only cleans lineage that it has already traversed; toDebugString() forces that traversal.
    rdd.toDebugString()
    rdd.cleanShuffleDependencies()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to RocksDB to keep unbounded state off the heap. A stream copies the config on start."""
    unset_keys = [key for key in _STATE_STORE_CONF if not spark.conf.get(key, None)]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
