"""Persist pending rows across micro-batches until the alerts topic advances.

Spark's built-in timers need a watermark, which drops late rows and follows the fastest partition.
Instead, the few pending rows are stored in a table, along with metadata on each partition's
progress. Resolved rows are removed, and a batch that resolves none only appends.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from swipeguard.sources import folders
from swipeguard.sources.tables import Table

# Sentinel timestamp, in microseconds, that precedes every message.
MIN_TIMESTAMP = -(2**62)


@dataclass(frozen=True)
class PendingState:
    """State after a batch: the ``loads`` that hold the pending rows and the latest timestamps seen."""

    batch: str = ""
    loads: list[str] = field(default_factory=list)
    by_partition: dict[str, int] = field(default_factory=dict)
    clock: int = MIN_TIMESTAMP

    def after(self, batch_df: DataFrame, load_id: str) -> tuple[PendingState, bool]:
        """Return the state after a batch of messages and transactions, and whether the batch had any messages."""
        max_times = batch_df.groupBy("msg_partition").agg({"time": "max"}).collect()
        by_partition = dict(self.by_partition)
        clock = self.clock
        for partition, max_time in max_times:
            if partition is not None:
                by_partition[str(partition)] = max(
                    max_time, by_partition.get(str(partition), MIN_TIMESTAMP)
                )
            elif max_time is not None:
                clock = max(clock, max_time)
        has_messages = any(partition is not None for partition, _ in max_times)
        return PendingState(load_id, self.loads, by_partition, clock), has_messages

    def reached(self, min_partitions: int) -> int:
        """Return the low watermark across partitions, or ``MIN_TIMESTAMP`` until ``min_partitions`` are seen."""
        return (
            min(self.by_partition.values())
            if len(self.by_partition) >= max(min_partitions, 1)
            else MIN_TIMESTAMP
        )


class PendingStore:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._notes = f"{path}/notes"
        self._table = Table(spark, f"{path}/rows", schema)
        self._saved: PendingState | None = None

    def standing(self, before: str | None = None) -> PendingState:
        """Return the latest state, or the latest ``before`` a load that may already have been written."""
        if before and self._saved and self._saved.batch < before:
            return self._saved
        load_ids = [
            name
            for name in folders.list_names(self._spark, self._notes)
            if name[0] not in "._"
        ]
        load_ids = [
            load_id for load_id in load_ids if before is None or load_id < before
        ]
        return (
            PendingState(
                **folders.read_metadata(self._spark, f"{self._notes}/{load_ids[-1]}")
            )
            if load_ids
            else PendingState()
        )

    def rows(self, state: PendingState) -> DataFrame:
        return self._spark.read.schema(self._table.schema).parquet(
            *map(self._table.load_path, state.loads)
        )

    def save(self, state: PendingState, df: DataFrame, replacing: bool) -> None:
        """Persist the state and ``df``, replacing the pending rows if ``replacing`` and appending otherwise."""
        load_ids = [
            *([] if replacing else state.loads),
            self._table.append(df, state.batch),
        ]
        self._saved = replace(state, loads=load_ids)
        folders.write_metadata(
            self._spark, f"{self._notes}/{state.batch}", asdict(self._saved)
        )
