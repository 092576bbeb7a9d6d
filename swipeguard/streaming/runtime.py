"""Streaming query setup: checkpoints, triggers and micro-batch handling."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipeguard.session import (
    THROUGHPUT_SETTINGS,
    cached,
    settings,
    state_partitions,
    call_with_settings,
)
from swipeguard.sources import folders

# State grows with the number of cards or events, so it is stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each state store preallocates tens of megabytes of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Use one state store per join and partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# Tracking the state row count costs a key lookup before every write. Disabled unless the session enables it.
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
# Constraint propagation infers no filters for these plans and would add planning time to every batch.
_FAST_PLANNING_SETTINGS = {"spark.sql.constraintPropagation.enabled": "false"}
# With an isolated class loader, every query start would recompile its code and launch new Python workers.
_SHARED_WORKER_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}
_AQE_ENABLED_SETTINGS = {"spark.sql.adaptive.enabled": "true"}
# AQE would materialize the cache in one pass and count its rows in a second.
_AQE_DISABLED_SETTINGS = {"spark.sql.adaptive.enabled": "false"}

BatchHandler = Callable[[DataFrame, str], object]
BatchStep = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Progress:
    """Checkpoint location for a service's offsets and state, on a file system shared by all executors.

    With a trigger ``interval``, such as ``"5 seconds"``, the service runs until stopped. Without
    one it processes the available data and terminates. Either way, the next start resumes from
    ``location``. ``state_partitions`` defaults to the session's value and applies only on first start.
    """

    location: str
    interval: str | None = None
    state_partitions: int | None = None

    def of(self, stage: str) -> Progress:
        return replace(self, location=f"{self.location}/{stage}")

    def writer_id(self, spark: SparkSession) -> str:
        """Return this service's load ID prefix, generated on first use and stored in the checkpoint."""
        path = f"{self.location}/checkpoint/writer"
        if not folders.list_names(spark, path):
            folders.make_folder(spark, f"{path}/{uuid.uuid4().hex}")
        return f"stream-{folders.list_names(spark, path)[0]}"


def start(
    stream_df: DataFrame,
    progress: Progress,
    handler: BatchHandler,
    mode: str = "append",
    preprocess: BatchStep | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler(df, load_id)`` for every non-empty micro-batch.

    The batch is cached after the optional ``preprocess`` step. ``load_id`` identifies the batch and
    is stable across retries, so writes are idempotent: a table that already has the load skips it.
    The batch is committed to the checkpoint only after ``handler`` returns.
    """
    return start_with_row_count(
        stream_df,
        progress,
        lambda df, load_id, _: handler(df, load_id),
        mode,
        preprocess,
    )


def start_with_row_count(
    stream_df: DataFrame,
    progress: Progress,
    handler: Callable[[DataFrame, str, int], object],
    mode: str,
    preprocess: BatchStep | None = None,
) -> StreamingQuery:
    """Start a query like ``start``, but also pass the batch's row count to the handler."""
    spark = stream_df.sparkSession
    writer_id = progress.writer_id(spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"{writer_id}-{batch_id:012d}"
        if preprocess:
            batch_df = preprocess(batch_df)
        # The projection drops a sort order that makes Spark 4.1 fail when caching the batch directly.
        with cached(batch_df.withColumn("load", F.lit(load_id))) as cached_df, settings(
            batch_df.sparkSession, _AQE_DISABLED_SETTINGS
        ):
            if row_count := cached_df.count():
                # Stateful streams disable AQE, but the handler runs ordinary batch queries.
                with settings(batch_df.sparkSession, _AQE_ENABLED_SETTINGS):
                    handler(cached_df, load_id, row_count)

    trigger = (
        {"processingTime": progress.interval}
        if progress.interval
        else {"availableNow": True}
    )
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(
            progress.state_partitions or state_partitions(spark)
        )
    }
    writer = (
        stream_df.writeStream.outputMode(mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    writer = writer.option("checkpointLocation", f"{progress.location}/checkpoint")
    query_settings = (
        STATE_SETTINGS
        | THROUGHPUT_SETTINGS
        | _FAST_PLANNING_SETTINGS
        | _SHARED_WORKER_SETTINGS
        | shuffle_settings
    )
    query_settings[COUNT_STATE_ROWS] = spark.conf.get(COUNT_STATE_ROWS, "false")
    return call_with_settings(spark, query_settings, writer.start)
