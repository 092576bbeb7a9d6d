"""Output tables written by jobs and services.

They use the same names as the input tables, so a folder populated by the services can be passed to any
report as its ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from swipeguard.schemas import (
    EVENT_TYPES,
    MESSAGE_POSITION,
    MESSAGE_SCHEMA,
    SUBMISSION_SCHEMA,
    TRANSACTION_SCHEMA,
    EventType,
)
from swipeguard.sources import folders
from swipeguard.sources.datasets import StoredEvents, read_stored_table, table_path
from swipeguard.sources.tables import Table, UpsertTable
from swipeguard.sources.topics import FileTopics, open_topics

# Name of the initial load, which holds the rows copied from the input table.
COPIED_LOAD_NAME = "copied"


@dataclass(frozen=True)
class DataFolder:
    spark: SparkSession
    path: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, output: str | None, job_name: str
    ) -> DataFolder:
        """Return the folder at ``output``, defaulting to a new one under the shared checkpoint folder."""
        return cls(
            spark,
            str(output) if output else folders.new_work_folder_path(spark, job_name),
        )

    def table(self, name: str, schema: str, *key_columns: str) -> Table:
        return Table(self.spark, table_path(self.path, name), schema, key_columns)

    def upsert_table(self, name: str, schema: str, *key_columns: str) -> UpsertTable:
        return UpsertTable(self.spark, table_path(self.path, name), schema, key_columns)

    def stored(self, event: EventType) -> Table:
        """Return the event type's table, partitioned by date and sorted by card to match its access patterns."""
        path = table_path(self.path, f"stored_{event.topic}")
        return Table(
            self.spark,
            path,
            event.table_schema,
            (event.key,),
            event.time.column,
            ("card_id",),
        )

    def create_stored(self) -> None:
        for event in EVENT_TYPES:
            self.stored(event).create()

    def copy_stored(self, data_dir: str, event: EventType) -> Table:
        """Seed the event type's table with a copy of the one in ``data_dir``. Idempotent."""
        table = self.stored(event)
        table.append(read_stored_table(self.spark, data_dir, event), COPIED_LOAD_NAME)
        return table

    def read_stored(self) -> StoredEvents:
        return StoredEvents(*(self.stored(event).read() for event in EVENT_TYPES))

    def publish(
        self,
        df: DataFrame,
        event: EventType,
        order_by: Sequence[str],
        load_name: str,
        destination: str | None = None,
    ) -> DataFrame:
        """Write typed events to this folder's topics, forward them to ``destination``, and return the messages.

        Idempotent per load name: a completed write or forward is not repeated.
        """
        self.topics.produce(df, event, order_by, load_name)
        messages = self.topics.table.read(load_name)
        sent_marker = (
            f"{self.path}/_sent/{load_name}/{quote(destination or '', safe='')}"
        )
        if destination and not folders.exists(self.spark, sent_marker):
            open_topics(self.spark, destination).forward(messages, event, load_name)
            folders.make_folder(self.spark, sent_marker)
        return messages

    @property
    def topics(self) -> FileTopics:
        return FileTopics(self.spark, table_path(self.path, "topic_messages"))

    @property
    def known_devices(self) -> Table:
        schema = "card_id STRING, device_id STRING, first_event_id STRING, first_seen TIMESTAMP"
        return self.table("known_devices", schema, "card_id")

    @property
    def rejected_messages(self) -> Table:
        """Quarantine table for messages rejected by a stage. The original key and value are preserved for replay."""
        return self._quarantine("rejected_messages", MESSAGE_SCHEMA, *MESSAGE_POSITION)

    @property
    def rejected_transactions(self) -> Table:
        return self._quarantine("rejected_transactions", TRANSACTION_SCHEMA, "event_id")

    @property
    def rejected_submissions(self) -> Table:
        return self._quarantine(
            "rejected_submissions", SUBMISSION_SCHEMA, "submission_id"
        )

    def _quarantine(self, name: str, schema: str, *key_columns: str) -> Table:
        return replace(
            self.table(
                name, f"stage STRING, {schema}, problems STRING", "stage", *key_columns
            ),
            sparse=True,
        )
