"""Streaming services that deduplicate by event ID, no matter how late a duplicate arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipeguard.functions.times import HOUR, period_start
from swipeguard.operators.events import decode, rejected_rows, union_all
from swipeguard.schemas import (
    RISK_SCORE,
    TRANSACTION,
    Field,
    FieldType,
    FieldRequirement,
)
from swipeguard.session import run_in_parallel
from swipeguard.sources.data_folder import DataFolder
from swipeguard.sources.tables import Table, UpsertTable
from swipeguard.sources.topics import Topics
from swipeguard.streaming.first_seen import (
    union_first_seen_entries,
    select_messages,
    with_is_first,
)
from swipeguard.streaming.runtime import Progress, start

_COUNTED_FIELDS = (
    *RISK_SCORE.pick("risk_event_id", "evaluated_at"),
    Field("risk_label", FieldType.TEXT, FieldRequirement.NOTHING),
    Field("risk_score", FieldType.NUMBER, FieldRequirement.NOTHING),
)


def start_deduplication(
    source: Topics, destination: Topics, quarantine: Table, progress: Progress
) -> StreamingQuery:
    """Forward the first transaction message for each event ID, with its key and value unchanged."""
    if destination == source:
        raise ValueError(
            "the de-duplicated messages need a destination other than their source"
        )
    decoded_df = decode(source.read_stream(TRANSACTION), TRANSACTION.pick("event_id"))

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        run_in_parallel(
            batch_df.sparkSession,
            lambda: destination.forward(
                with_is_first(batch_df, ["event_id"]).filter("is_first"),
                TRANSACTION,
                load_id,
            ),
            lambda: quarantine.append(
                rejected_rows(select_messages(batch_df), "deduplication"), load_id
            ),
        )

    stream = union_first_seen_entries(
        decoded_df.withColumn("event_id", F.lower("event_id")), ["event_id"]
    )
    return start(stream, progress, process_batch, "update")


def hourly_label_counts(folder: DataFolder) -> UpsertTable:
    schema = (
        "hour_start TIMESTAMP, risk_label STRING, event_count BIGINT, mean_score DOUBLE, max_score DOUBLE, "
        "score_count BIGINT, score_total DOUBLE"
    )
    return folder.upsert_table(
        "hourly_label_counts", schema, "hour_start", "risk_label"
    )


def start_hourly_label_counts(
    source: Topics, counts: UpsertTable, progress: Progress
) -> StreamingQuery:
    """Upsert risk event counts and score statistics per hour and label. Late events count in their event-time hour."""
    valid_df = decode(source.read_stream(RISK_SCORE), _COUNTED_FIELDS).filter(
        "problems IS NULL"
    )
    events = valid_df.withColumn("risk_event_id", F.lower("risk_event_id")).drop(
        "msg_key", "msg_value"
    )

    def upsert_counts(batch_df: DataFrame, load_id: str) -> None:
        new_events = with_is_first(batch_df, ["risk_event_id"]).filter("is_first")
        increments = new_events.withColumn(
            "hour_start", period_start("evaluated_at", HOUR)
        ).selectExpr(
            *counts.key,
            "1L AS event_count",
            "risk_score AS max_score",
            "bigint(risk_score IS NOT NULL) AS score_count",
            "risk_score AS score_total",
            "true AS changed",
        )
        totals = (
            union_all([increments, counts.read(before=load_id)])
            .groupBy(*counts.key)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("event_count", "score_count", "score_total")
                ),
                *(F.max(name).alias(name) for name in ("max_score", "changed")),
            )
        )
        updated_totals = totals.filter("changed").withColumn(
            "mean_score", F.try_divide("score_total", "score_count")
        )
        counts.upsert(updated_totals, load_id)

    return start(
        union_first_seen_entries(events, ["risk_event_id"]),
        progress,
        upsert_counts,
        "update",
    )
