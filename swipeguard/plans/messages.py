"""Jobs that decode, export, dump and validate the raw message archive."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from swipeguard.functions.values import join_with_commas
from swipeguard.operators import message_log
from swipeguard.operators.consumers import ServiceGroups, consumer_lag
from swipeguard.operators.events import decode, rejected_rows
from swipeguard.operators.scoring import deduplicate_events
from swipeguard.schemas import (
    ALERT,
    MESSAGE_POSITION,
    MESSAGE_SCHEMA,
    RISK_SCORE,
    TRANSACTION,
    EventType,
    FieldType,
)
from swipeguard.sources.data_folder import DataFolder
from swipeguard.sources.datasets import (
    derive_load_name,
    read_archive,
    read_input,
    read_transactions,
)
from swipeguard.sources.folders import materialize, write_once
from swipeguard.sources.topics import open_topics


def flat_event_columns(event: EventType) -> list[Column | str]:
    """Return the event's columns, with arrays flattened to comma-separated strings."""
    return [
        join_with_commas(field.column) if field.kind is FieldType.LIST else field.column
        for field in event.fields
    ]


def _decode_topic(
    spark: SparkSession, data_dir: str, output: str | None, event: EventType
) -> DataFrame:
    fields_ddl = ", ".join(f"{field.column} {field.sql_type}" for field in event.fields)
    schema = f"{MESSAGE_SCHEMA}, malformed BOOLEAN, {fields_ddl}, missing_fields STRING, bad_fields STRING"
    table = DataFolder.for_job(spark, output, "decode").table(
        f"decoded_{event.topic}", schema, *MESSAGE_POSITION
    )
    table.insert_absent(
        decode(
            message_log.deduplicate_messages(read_archive(spark, data_dir, event)),
            event.fields,
        )
    )
    return table.read().select(
        "msg_partition",
        "msg_offset",
        "malformed",
        *flat_event_columns(event),
        "missing_fields",
        "bad_fields",
    )


def decode_transaction_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode transaction messages into a typed table, recording missing fields and type mismatches."""
    return _decode_topic(spark, data_dir, output, TRANSACTION)


def decode_risk_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode risk score messages into a typed table, recording missing fields and type mismatches."""
    return _decode_topic(spark, data_dir, output, RISK_SCORE)


def decode_alert_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode alert messages into a typed table, recording missing fields and type mismatches."""
    return _decode_topic(spark, data_dir, output, ALERT)


def rejected_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write messages that scoring, alerting or storage would reject to the dead-letter table, unmodified."""
    table = DataFolder.for_job(spark, output, "rejected-messages").rejected_messages
    table.insert_absent(message_log.rejected_by_stage(read_archive(spark, data_dir)))
    return table.read().selectExpr(
        "stage", *MESSAGE_POSITION, "problems", "length(msg_value) AS value_bytes"
    )


def replay_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Dump all topics as text under ``topic_dump``, once per archive snapshot.

    Sorting a partition's files by name gives offset order. If ``source`` (a Kafka address or a message
    directory) is set, each run dumps the current contents of those live topics instead.
    """
    if source:
        messages = materialize(open_topics(spark, source).read(), "topics")
        load_name = f"job-{uuid.uuid4().hex}"
    else:
        messages = read_archive(spark, data_dir)
        load_name = derive_load_name(spark, data_dir, "topic_messages")
    lines = message_log.format_message_lines(message_log.deduplicate_messages(messages))
    sorted_lines = lines.orderBy(*MESSAGE_POSITION).drop("msg_offset")
    folder = DataFolder.for_job(spark, output, "topic-dump")
    dump_path = f"{folder.path}/topic_dump/load={load_name}"
    write_once(
        spark, sorted_lines.write.partitionBy("topic", "msg_partition").text, dump_path
    )
    return message_log.number_message_lines(messages)


def export_transaction_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Publish the transaction history, keyed by card and in event-time order, and return the published messages.

    Messages are written to the output folder's topics and forwarded to ``destination`` if it is set.
    The export is idempotent: a rerun publishes nothing unless the history has changed.
    """
    folder = DataFolder.for_job(spark, output, "export")
    history = read_transactions(spark, data_dir)
    missing_card_id = deduplicate_events(history.filter("card_id IS NULL")).selectExpr(
        "*", "'card_id' AS problems"
    )
    folder.rejected_transactions.insert_absent(rejected_rows(missing_card_id, "export"))
    events = deduplicate_events(history.filter("card_id IS NOT NULL"))
    events = events.selectExpr("*", "transaction_timestamp IS NULL AS undated")
    load_name = derive_load_name(spark, data_dir, "card_transactions")
    published = folder.publish(
        events,
        TRANSACTION,
        ["undated", "transaction_timestamp", "event_id"],
        load_name,
        destination,
    )

    payload_fields = [
        replace(f, kind=FieldType.TEXT) if f.kind is FieldType.TIME else f
        for f in TRANSACTION.fields_with_any_ids
    ]
    return decode(published, payload_fields).selectExpr(
        "event_id",
        "string(msg_key) AS msg_key",
        "msg_partition",
        "string(msg_value) AS msg_value",
        "transaction_timestamp AS timestamp_text",
        "size(json_object_keys(string(msg_value))) AS key_count",
        "transaction_type",
        "merchant_category",
        "amount",
        "country",
        "device_id",
        "source",
    )


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each topic partition's keys and ordering are suitable for per-card stateful processing."""
    return message_log.partition_health(read_archive(spark, data_dir))


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and types observed in each topic's payloads."""
    return message_log.payload_profile(read_archive(spark, data_dir))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition from its committed offsets."""
    commits = read_input(spark, data_dir, "consumer_commits")
    return consumer_lag(commits, read_archive(spark, data_dir), ServiceGroups().topics)
