"""Streaming monitoring jobs that replay recorded data, like the jobs in ``services``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.models.signal_weights import fraud_probability
from swipeguard.operators.events import decode
from swipeguard.plans.learning import learn_signal_weights
from swipeguard.plans.services import build_archive_feed, build_stored_table_feed
from swipeguard.schemas import (
    ALERT,
    EVENT_TYPES,
    RISK_SCORE,
    TRANSACTION,
    TRANSACTION_SCHEMA,
)
from swipeguard.sources.data_folder import DataFolder
from swipeguard.sources.datasets import StoredEvents, read_transactions
from swipeguard.streaming import card_activity, cooldown, correlation, deduplication
from swipeguard.streaming.replay import Feed, replay
from swipeguard.streaming.scoring import start_scorer


def _history_feed(folder: DataFolder, data_dir: str) -> Feed:
    """Build a feed that replays transactions in file row order, preserving late arrivals and duplicates."""
    input_table = folder.table("arriving_transactions", TRANSACTION_SCHEMA)
    return Feed(
        read_transactions(folder.spark, data_dir),
        input_table,
        F.col("_metadata.row_index"),
    )


def stream_deduplicate_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the transactions topic and return the forwarded messages."""
    folder = DataFolder.for_job(spark, output, "deduplication")
    output_topics = DataFolder(spark, f"{folder.path}/deduplicated").topics
    start_query = partial(
        deduplication.start_deduplication,
        folder.topics,
        output_topics,
        folder.rejected_messages,
    )
    replay(
        [build_archive_feed(folder, data_dir, TRANSACTION)], folder.path, start_query
    )
    return decode(output_topics.read(), TRANSACTION.pick("event_id")).selectExpr(
        "lower(event_id) AS event_id",
        "cause.msg_partition",
        "cause.msg_offset",
        "cause.appended_at",
        "string(msg_value) AS raw_event",
    )


def stream_hourly_label_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain streaming counts of risk score events by hour and label."""
    folder = DataFolder.for_job(spark, output, "hourly-counts")
    counts = deduplication.hourly_label_counts(folder)
    start_query = partial(
        deduplication.start_hourly_label_counts, folder.topics, counts
    )
    replay([build_archive_feed(folder, data_dir, RISK_SCORE)], folder.path, start_query)
    return counts.read().drop("score_count", "score_total")


def stream_card_velocity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream transactions and flag ten-minute sliding windows with three or more on the same card."""
    folder = DataFolder.for_job(spark, output, "busy-windows")
    feed = _history_feed(folder, data_dir)
    windows = card_activity.busy_windows(folder)
    replay(
        [feed],
        folder.path,
        partial(card_activity.start_busy_windows, feed.inbox.read_stream(), windows),
    )
    return windows.read()


def stream_card_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionise the transaction stream by card, merging sessions that a late-arriving event connects."""
    folder = DataFolder.for_job(spark, output, "sessions")
    feed = _history_feed(folder, data_dir)
    sessions = card_activity.card_sessions(folder)
    stream = feed.inbox.read_stream()
    row_count = feed.rows.count()
    replay(
        [feed],
        folder.path,
        partial(
            card_activity.start_card_sessions, stream, sessions, expected_rows=row_count
        ),
    )
    return sessions.read()


def stream_card_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mark each card as blocked, under review or clear as its alerts arrive."""
    folder = DataFolder.for_job(spark, output, "card-status")
    feed = build_stored_table_feed(folder, data_dir, ALERT)
    statuses = card_activity.card_status(folder)
    replay(
        [feed],
        folder.path,
        partial(card_activity.start_card_status, feed.inbox.read_stream(), statuses),
    )
    return statuses.read()


def stream_audit_trail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the transaction, risk score and alert streams into audit records."""
    folder = DataFolder.for_job(spark, output, "audit-records")
    records = correlation.audit_records(folder)
    feeds = [build_stored_table_feed(folder, data_dir, event) for event in EVENT_TYPES]
    streams = StoredEvents(*(feed.inbox.read_stream() for feed in feeds))
    replay(
        feeds, folder.path, partial(correlation.start_audit_records, streams, records)
    )
    return records.read().drop("load")


def stream_alert_cooldown(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Throttle WARNING and CRITICAL alerts to one an hour per card and severity, and return the notifications."""
    folder = DataFolder.for_job(spark, output, "cooldown")
    notifications = cooldown.notifications(folder)
    start_query = partial(cooldown.start_alert_cooldown, folder.topics, notifications)
    replay([build_archive_feed(folder, data_dir, ALERT)], folder.path, start_query)
    return notifications.read().drop("load")


def stream_model_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a fraud probability for each transaction message using the saved signal weights."""
    folder = DataFolder.for_job(spark, output, "model-scoring")
    predictions = folder.table(
        "fraud_probabilities",
        "msg_partition INT, msg_offset BIGINT, transaction_event_id STRING, card_id STRING, fraud_probability DOUBLE",
    )
    probability = fraud_probability(learn_signal_weights(spark, data_dir, folder.path))

    def write_predictions(scored: DataFrame, load_name: str) -> None:
        columns = {
            "transaction_event_id": F.col("event_id"),
            "fraud_probability": probability,
        }
        predictions.append(scored.withColumns(columns), load_name)

    if probability is not None:
        start_query = partial(
            start_scorer, folder.topics, [write_predictions], folder.rejected_messages
        )
        replay(
            [build_archive_feed(folder, data_dir, TRANSACTION)],
            folder.path,
            start_query,
        )
    return predictions.read().drop("load")
