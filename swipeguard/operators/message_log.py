"""Message log diagnostics: rejected messages, partition health, schema profiling and raw text output.

The log may contain duplicate rows. When the output is narrower than a message, payloads are parsed
first so that deduplication shuffles only the narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.functions import payloads
from swipeguard.functions.times import micros_between
from swipeguard.operators.alerting import concerns_alerting
from swipeguard.operators.events import decode
from swipeguard.operators.sequences import Sequences, count, max_scan
from swipeguard.operators.skew import deduplicate, salted_join
from swipeguard.schemas import (
    ALERTING_FIELDS,
    EVENT_TYPES,
    MESSAGE_POSITION,
    RISK_SCORE,
    SCORING_FIELDS,
    TRANSACTION,
    Field,
    FieldType,
)
from swipeguard.sources.folders import materialize

_PARTITION = ["topic", "msg_partition"]


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    return deduplicate(messages, MESSAGE_POSITION)


def validate_by_stage(messages: DataFrame) -> DataFrame:
    """Return one row per message and consuming ``stage``, with its ``problems`` and event key (``own_id``)."""
    stages = {
        "scoring": {TRANSACTION.topic: SCORING_FIELDS},
        "alerting": {RISK_SCORE.topic: ALERTING_FIELDS},
        "storage": {event.topic: event.stored for event in EVENT_TYPES},
    }
    fields = [
        *(Field(event.key, FieldType.TEXT) for event in EVENT_TYPES),
        *RISK_SCORE.pick("risk_label"),
    ]
    decoded = decode(messages, fields, checks=stages).withColumn(
        "alertable", concerns_alerting()
    )
    event_key_cases = " ".join(
        f"WHEN '{event.topic}' THEN {event.key}" for event in EVENT_TYPES
    )
    stack_args = [
        f"'{name}', {name}, topic IN ({', '.join(map(repr, topics))})"
        for name, topics in stages.items()
    ]
    by_stage = decoded.selectExpr(
        *messages.columns,
        f"lower(CASE topic {event_key_cases} END) AS own_id",
        "alertable",
        f"stack({len(stages)}, {', '.join(stack_args)}) AS (stage, problems, reads_topic)",
    )
    return by_stage.filter("reads_topic AND (alertable OR stage != 'alerting')").drop(
        "alertable", "reads_topic"
    )


def rejected_by_stage(messages: DataFrame) -> DataFrame:
    """Return the distinct messages rejected by each stage, with the fields that failed validation."""
    return deduplicate(
        validate_by_stage(messages).filter("problems IS NOT NULL"),
        ["stage", *MESSAGE_POSITION],
    )


def partition_health(messages: DataFrame) -> DataFrame:
    """Report volume, key skew, mismatched keys and out-of-order events per topic partition."""
    event_time_cases = " ".join(
        f"WHEN '{event.topic}' THEN {event.time.column}" for event in EVENT_TYPES
    )
    metadata = decode(
        messages, [*TRANSACTION.pick("card_id"), *(event.time for event in EVENT_TYPES)]
    ).selectExpr(
        *MESSAGE_POSITION,
        "msg_key",
        "coalesce(length(msg_value), 0) AS value_bytes",
        "msg_key != CAST(card_id AS BINARY) AS wrong_key",
        f"CASE topic {event_time_cases} END AS event_time",
    )
    sequences = Sequences.of(
        materialize(metadata, "message-facts"), _PARTITION, ["msg_offset"], repeats=True
    )
    lags = sequences.before(newest=max_scan("event_time")).rows.withColumn(
        "lag", micros_between("event_time", "newest")
    )
    by_key = lags.groupBy(*_PARTITION, "msg_key").agg(
        F.expr("count(*) AS messages"),
        F.expr("sum(value_bytes) AS value_bytes"),
        F.expr("count_if(wrong_key) AS wrong_keys"),
        F.expr("count_if(lag > 0) AS out_of_order"),
        F.expr("max(lag) AS lag"),
    )
    return by_key.groupBy(*_PARTITION).agg(
        F.expr("sum(messages) AS messages"),
        F.expr("sum(value_bytes) AS value_bytes"),
        F.expr("sum(IF(msg_key IS NULL, messages, 0)) AS null_keys"),
        F.expr("max(IF(msg_key IS NULL, 0, messages)) AS top_key_messages"),
        F.expr("sum(wrong_keys) AS wrong_keys"),
        F.expr("sum(out_of_order) AS out_of_order"),
        F.expr("greatest(max(lag), 0) AS max_lag_micros"),
    )


def payload_profile(messages: DataFrame) -> DataFrame:
    """Count occurrences of each top-level key and JSON type among each topic's well-formed events."""
    payload_map_sql = payloads.extract_json_object(
        "sealed", "msg_value", "MAP<STRING, VARIANT>"
    )
    describe_field_sql = f"entry -> struct(entry.key AS field_name, {payloads.json_type('entry.value')} AS json_type)"
    payload_schemas = messages.selectExpr(
        "*", f"{payloads.parse_guarded_json('msg_value')} AS sealed"
    ).selectExpr(
        *MESSAGE_POSITION,
        "appended_at",
        f"explode(array(transform(map_entries({payload_map_sql}), {describe_field_sql}))) AS shape",
    )
    # Most events share a few schemas, so aggregate by schema first. An appended null entry yields the topic total.
    by_schema = (
        payload_schemas.filter("shape IS NOT NULL")
        .distinct()
        .groupBy("topic", "shape")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("min(appended_at) AS first_seen"),
            F.expr("max(appended_at) AS last_seen"),
        )
    )
    by_field = (
        by_schema.selectExpr("*", "inline(array_append(shape, NULL))")
        .groupBy("topic", "field_name", "json_type")
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
        )
    )
    by_field = materialize(by_field, "payload-fields")
    topic_totals = by_field.filter("field_name IS NULL").selectExpr(
        "topic", "messages AS events"
    )
    return salted_join(
        by_field.filter("field_name IS NOT NULL"),
        topic_totals,
        ["topic"],
        ["field_name"],
    ).selectExpr(
        "topic",
        "field_name",
        "json_type",
        "messages",
        "messages / events AS topic_share",
        "first_seen",
        "last_seen",
    )


def format_message_lines(messages: DataFrame) -> DataFrame:
    """Format each message as a ``key | value`` line. Keys and values that are not valid UTF-8 are hex-encoded."""

    def format_bytes_sql(column: str) -> str:
        text = f"CAST({column} AS STRING)"
        single_line = rf"replace(replace({text}, '\r', ' '), '\n', ' ')"
        return f"coalesce(IF(is_valid_utf8({text}), {single_line}, lower(hex({column}))), 'null')"

    line = f"concat({format_bytes_sql('msg_key')}, ' | ', {format_bytes_sql('msg_value')}) AS line"
    return messages.selectExpr(*MESSAGE_POSITION, line)


def number_message_lines(messages: DataFrame) -> DataFrame:
    """Return deduplicated message lines, numbered from 1 within each topic partition."""
    lines = Sequences.of(
        format_message_lines(messages), _PARTITION, ["msg_offset"], repeats=True
    )
    return lines.through(line_number=count()).rows.select(
        *MESSAGE_POSITION, "line_number", "line"
    )
