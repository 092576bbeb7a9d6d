"""Kafka-backed and file-backed message topics. Both read and write ``MESSAGE_SCHEMA`` rows."""

from __future__ import annotations

import json
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipeguard.functions.values import translate
from swipeguard.operators.events import encode
from swipeguard.operators.skew import deduplicate
from swipeguard.schemas import (
    EVENT_TYPES,
    LOG_ORDER,
    MESSAGE_POSITION,
    MESSAGE_SCHEMA,
    EventType,
)
from swipeguard.session import get_shuffle_partitions
from swipeguard.sources import folders
from swipeguard.sources.tables import Table

# Starting offset for messages published to file-backed topics, far above archived message offsets.
FIRST_PUBLISHED_OFFSET = 2**48
BYTES_PER_CORE_AND_BATCH = 2**27

# Size of the ID range that ``monotonically_increasing_id`` reserves for each task.
_OFFSETS_PER_TASK = 2**33
_CAUSE_SCHEMA = (
    "cause STRUCT<appended_at: TIMESTAMP, msg_partition: INT, msg_offset: BIGINT>"
)

# Last consumed offset for each (topic, partition).
Positions = Mapping[tuple[str, int], int]


class Topics(Protocol):
    def read(self, *event_types: EventType) -> DataFrame:
        """Batch-read the topics for the given event types, or all topics if none are given."""

    def read_stream(
        self, *event_types: EventType, since: datetime | None = None
    ) -> DataFrame:
        """Stream messages. Partitions with no consumed offset skip messages appended before ``since``."""

    def after(self, consumed_offsets: Positions) -> Topics:
        """Return a copy whose streams resume after the given offsets."""

    def from_end(self, checkpoint_location: str) -> Topics:
        """Return a copy that skips messages predating the first start of the stream at ``checkpoint_location``."""

    def forward(self, messages: DataFrame, event_type: EventType, load_id: str) -> None:
        """Publish a batch to the event type's topic. Each row carries the position of its upstream message."""


@dataclass(frozen=True)
class FileTopics:
    """Topics backed by a single Parquet table, for replays and for running without a broker.

    Like a broker, it assigns each published message a new offset and append time. Each topic supports
    only one writer at a time. If external writers may produce duplicate rows, set ``repeats`` to
    deduplicate on read; streaming reads then keep every message position in state.

    With ``bytes_per_batch``, a stream splits a backlog into multiple micro-batches, oldest files first.
    Published files get modification times in log order, so this preserves message order.
    """

    spark: SparkSession
    path: str
    partitions: int = 3
    repeats: bool = False
    bytes_per_batch: int | None = None
    handled: Positions = field(default_factory=dict, compare=False)
    files_after: int | None = field(default=None, compare=False)

    @property
    def table(self) -> Table:
        return Table(
            self.spark,
            self.path,
            f"{MESSAGE_SCHEMA}, {_CAUSE_SCHEMA}",
            MESSAGE_POSITION,
        )

    def read(self, *event_types: EventType) -> DataFrame:
        """Batch-read messages. For forwarded messages, ``cause`` holds the upstream message's position."""
        return self._of_topics(self.table.read().drop("load"), event_types)

    def read_stream(
        self, *event_types: EventType, since: datetime | None = None
    ) -> DataFrame:
        messages = self.table.read_stream(self.bytes_per_batch)
        if self.files_after is not None:
            messages = messages.filter(
                F.unix_millis("_metadata.file_modification_time") > self.files_after
            )
        return self._of_topics(
            _filter_unconsumed(messages.drop("cause"), self.handled, since), event_types
        )

    def after(self, consumed_offsets: Positions) -> FileTopics:
        return replace(self, handled=consumed_offsets)

    def from_end(self, checkpoint_location: str) -> FileTopics:
        def get_latest_mtime() -> int | None:
            return (
                self.table.read()
                .selectExpr("max(unix_millis(_metadata.file_modification_time))")
                .first()[0]
            )

        return replace(
            self,
            files_after=folders.get_or_create_metadata(
                self.spark, f"{checkpoint_location}/start", get_latest_mtime
            ),
        )

    def produce(
        self,
        events: DataFrame,
        event_type: EventType,
        order_by: Sequence[str],
        load_id: str,
    ) -> None:
        """Publish typed events as JSON in the given order, keyed and partitioned by card."""
        partitioned_df = events.orderBy(*order_by).withColumn(
            "msg_partition", F.pmod(F.hash("card_id"), self.partitions)
        )
        self._publish(encode(partitioned_df, event_type), event_type, load_id)

    def forward(self, messages: DataFrame, event_type: EventType, load_id: str) -> None:
        """Publish to a single partition in upstream log order, preserving that order across stages."""
        sorted_df = messages.select(
            "topic", "msg_key", "msg_value", *LOG_ORDER
        ).orderBy(*LOG_ORDER)
        self._publish(
            sorted_df.withColumns(
                {"cause": F.struct(*LOG_ORDER), "msg_partition": F.lit(0)}
            ),
            event_type,
            load_id,
        )

    def _publish(
        self, sorted_df: DataFrame, event_type: EventType, load_id: str
    ) -> None:
        def write_messages(path: str) -> None:
            first_offset, append_time_ms = self._reserve(
                event_type, get_shuffle_partitions(sorted_df.sparkSession)
            )
            metadata_columns = {
                "msg_offset": F.monotonically_increasing_id() + first_offset,
                "appended_at": F.timestamp_millis(F.lit(append_time_ms)),
            }
            sorted_df.withColumns(metadata_columns).to(
                StructType.fromDDL(self.table.schema)
            ).write.parquet(path)
            folders.set_sequential_modification_times(self.spark, path, append_time_ms)

        folders.write_once(self.spark, write_messages, self.table.load_path(load_id))

    def _reserve(self, event_type: EventType, num_tasks: int) -> tuple[int, int]:
        """Reserve a load's first offset and append time. Both always increase, even if the clock moves backwards."""
        reservations_path = f"{self.path}/_reserved/{event_type.topic}"
        last_reservation = max(
            folders.list_names(self.spark, reservations_path),
            default=f"{FIRST_PUBLISHED_OFFSET}-0",
        )
        offset, append_time_ms = map(int, last_reservation.split("-"))
        append_time_ms = max(append_time_ms, time.time_ns() // 10**6)
        folders.make_folder(
            self.spark,
            f"{reservations_path}/{offset + num_tasks * _OFFSETS_PER_TASK:019d}-{append_time_ms + num_tasks}",
        )
        return offset, append_time_ms

    def _of_topics(
        self, messages: DataFrame, event_types: Sequence[EventType]
    ) -> DataFrame:
        if event_types:
            messages = messages.filter(
                F.col("topic").isin([event_type.topic for event_type in event_types])
            )
        return deduplicate(messages, MESSAGE_POSITION) if self.repeats else messages


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka topics accessed through Spark's Kafka connector, with at-least-once delivery.

    ``names`` maps ``transactions``, ``risk_scores`` and ``alerts`` to the cluster's topic names
    where those differ. ``start`` sets the starting offsets for a stream with no checkpoint. ``options``
    (e.g. security settings) are passed to the connector unchanged. Resuming from ``handled`` offsets
    requires listing every partition, so set a topic's partition count in ``partitions`` if its
    highest-numbered partitions have no consumed offset.

    Kafka only guarantees ordering per producer, so ``keep_order`` sends all of a card's messages from
    one task. Writes to the card's Kafka partition are sequential anyway. When it is disabled,
    messages are sent from their current Spark partitions without a shuffle.
    """

    spark: SparkSession
    servers: str
    names: Mapping[str, str] = field(default_factory=dict)
    start: str = field(default="earliest", compare=False)
    messages_per_batch: int = 10_000_000
    keep_order: bool = True
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: Mapping[str, int] = field(default_factory=dict)
    handled: Positions = field(default_factory=dict, compare=False)

    def read(self, *event_types: EventType) -> DataFrame:
        return self._messages(
            self.spark.read.format("kafka")
            .options(**self._subscription(event_types))
            .load()
        )

    def read_stream(
        self, *event_types: EventType, since: datetime | None = None
    ) -> DataFrame:
        options = self._subscription(event_types) | {
            "maxOffsetsPerTrigger": str(self.messages_per_batch)
        }
        if self.handled:
            options["startingOffsets"] = json.dumps(
                dict(map(self._next_offsets, event_types or EVENT_TYPES))
            )
        elif since is None:
            options["startingOffsets"] = self.start
        else:
            options["startingTimestamp"] = str(int(since.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        messages = self._messages(
            self.spark.readStream.format("kafka").options(**options).load()
        )
        return _filter_unconsumed(messages, self.handled, since)

    def after(self, consumed_offsets: Positions) -> KafkaTopics:
        return replace(self, handled=consumed_offsets)

    def from_end(self, checkpoint_location: str) -> KafkaTopics:
        return replace(self, start="latest")

    def forward(self, messages: DataFrame, event_type: EventType, load_id: str) -> None:
        if self.keep_order:
            messages = messages.repartition("msg_key").sortWithinPartitions(*LOG_ORDER)
        records = messages.select(
            _map_topic_names(self.names), "msg_key", "msg_value"
        ).toDF("topic", "key", "value")
        records.write.format("kafka").options(**self._connection()).mode(
            "append"
        ).save()

    def _next_offsets(self, event_type: EventType) -> tuple[str, dict[int, int]]:
        """Return the cluster's topic name and each partition's starting offset, where -2 means earliest."""
        next_offsets = {
            partition: offset + 1
            for (topic, partition), offset in self.handled.items()
            if topic == event_type.topic
        }
        num_partitions = self.partitions.get(
            event_type.topic, max(next_offsets, default=0) + 1
        )
        return self.names.get(event_type.topic, event_type.topic), {
            p: next_offsets.get(p, -2) for p in range(num_partitions)
        }

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self, event_types: Sequence[EventType]) -> dict[str, str]:
        topics = ",".join(
            self.names.get(event_type.topic, event_type.topic)
            for event_type in event_types or EVENT_TYPES
        )
        min_partitions = str(self.spark.sparkContext.defaultParallelism)
        return {
            "subscribe": topics,
            "minPartitions": min_partitions,
            **self._connection(),
        }

    def _messages(self, records: DataFrame) -> DataFrame:
        return records.withColumn(
            "topic",
            _map_topic_names(
                {kafka_name: name for name, kafka_name in self.names.items()}
            ),
        ).selectExpr(
            "topic",
            "partition AS msg_partition",
            "offset AS msg_offset",
            "timestamp AS appended_at",
            "key AS msg_key",
            "value AS msg_value",
        )


def open_topics(spark: SparkSession, address: str, **kafka_settings) -> Topics:
    """Return Kafka topics for a ``kafka://host:port[,host:port]`` address, or file-backed topics for a path."""
    if address.startswith("kafka://"):
        return KafkaTopics(spark, address.removeprefix("kafka://"), **kafka_settings)
    bytes_per_batch = BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
    return FileTopics(spark, address, repeats=True, bytes_per_batch=bytes_per_batch)


def _filter_unconsumed(
    messages: DataFrame, consumed_offsets: Positions, since: datetime | None
) -> DataFrame:
    offset_filters = [
        F.when(
            (F.col("topic") == topic) & (F.col("msg_partition") == partition),
            F.col("msg_offset") > offset,
        )
        for (topic, partition), offset in consumed_offsets.items()
    ]
    return messages.filter(
        F.coalesce(
            *offset_filters,
            F.lit(True) if since is None else F.col("appended_at") >= since,
        )
    )


def _map_topic_names(names: Mapping[str, str]) -> Column:
    return (
        F.coalesce(translate("topic", names), "topic").alias("topic")
        if names
        else F.col("topic")
    )
