"""Jobs that run the scoring, alerting and storage services over recorded data.

Each job replays its input as a stream in several batches, restarting the service from its
checkpoint between batches, and returns the service's output. The same services run against Kafka
through ``python -m swipeguard serve``.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipeguard.functions.values import join_with_commas, translate
from swipeguard.operators.consumers import ServiceGroups
from swipeguard.operators.events import decode, union_all
from swipeguard.operators.reports import AUDIT_COLUMNS, audit_trail
from swipeguard.plans.messages import flat_event_columns
from swipeguard.schemas import (
    ALERT,
    EVENT_TYPES,
    MESSAGE_POSITION,
    RISK_SCORE,
    TRANSACTION,
    EventType,
)
from swipeguard.session import run_in_parallel
from swipeguard.sources.data_folder import DataFolder
from swipeguard.sources.database import open_database
from swipeguard.sources.datasets import read_archive, read_input, read_stored_table
from swipeguard.sources.folders import materialize
from swipeguard.streaming import alerting, correlation, outages, persistence, scoring
from swipeguard.streaming.deployment import Deployment
from swipeguard.streaming.replay import Feed, replay
from swipeguard.streaming.runtime import Progress


def build_archive_feed(
    folder: DataFolder, data_dir: str, *event_types: EventType
) -> Feed:
    """Build a feed that replays archived messages of the given types (default: all) into the folder's topics."""
    return Feed.of_archive(
        read_archive(folder.spark, data_dir, *event_types), folder.topics
    )


def build_stored_table_feed(
    folder: DataFolder, data_dir: str, event_type: EventType
) -> Feed:
    """Build a feed that replays a stored table's typed columns in insertion order."""
    df = read_stored_table(folder.spark, data_dir, event_type)
    df = df.select(
        *(field.column for field in event_type.stored), event_type.insert_time
    )
    return Feed(
        df,
        folder.table(f"arriving_{event_type.topic}", df.schema.toDDL()),
        F.unix_micros(event_type.insert_time),
    )


def _read_published_events(folder: DataFolder, event_type: EventType) -> DataFrame:
    """Decode a topic's JSON events with their source message's partition and offset, dropping the event time."""
    decoded = decode(folder.topics.read(event_type), event_type.fields_with_any_ids)
    return decoded.select(
        "cause.msg_partition", "cause.msg_offset", *flat_event_columns(event_type)
    ).drop(event_type.time.column)


def risk_scoring_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the transactions topic as a stream and return the published risk events."""
    folder = DataFolder.for_job(spark, output, "scoring")
    service = partial(
        scoring.start_scoring, folder.topics, folder.topics, folder.rejected_messages
    )
    replay([build_archive_feed(folder, data_dir, TRANSACTION)], folder.path, service)
    return _read_published_events(folder, RISK_SCORE)


def warm_start_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = datetime(2026, 6, 26, tzinfo=timezone.utc),
) -> DataFrame:
    """Warm-start a scorer with saved home devices and return its decisions from ``since`` onward."""
    folder = DataFolder.for_job(spark, output, "warm-start")
    decisions = folder.table(
        "scoring_decisions",
        "msg_partition INT, msg_offset BIGINT, event_id STRING, card_id STRING, home_device STRING, "
        "risk_score DOUBLE, risk_label STRING, reasons ARRAY<STRING>",
    )
    service = partial(
        scoring.start_scorer,
        folder.topics,
        [scoring.publish_risk_events(folder.topics), decisions.append],
        folder.rejected_messages,
        known_devices=read_input(spark, data_dir, "known_devices"),
        since=since,
    )
    replay(
        [build_archive_feed(folder, data_dir, TRANSACTION).since(since)],
        folder.path,
        service,
    )
    decisions_df = (
        decisions.read()
        .drop("load")
        .withColumnRenamed("event_id", "transaction_event_id")
    )
    return decisions_df.withColumn("reasons", join_with_commas("reasons"))


def alerting_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the risk scores topic through the alerting service and return the published alerts."""
    folder = DataFolder.for_job(spark, output, "alerting")
    service = partial(
        alerting.start_alerting, folder.topics, folder.topics, folder.rejected_messages
    )
    replay([build_archive_feed(folder, data_dir, RISK_SCORE)], folder.path, service)
    return _read_published_events(folder, ALERT)


def tail_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = datetime(2026, 6, 14, tzinfo=timezone.utc),
) -> DataFrame:
    """Tail the alerts topic from ``since`` onward and return the alerts as typed rows."""
    folder = DataFolder.for_job(spark, output, "tail")
    alerts_table = alerting.followed_alerts(folder)
    service = partial(
        alerting.start_alert_tail,
        folder.topics,
        alerts_table.append,
        folder.rejected_messages,
        since=since,
    )
    replay(
        [build_archive_feed(folder, data_dir, ALERT).since(since)], folder.path, service
    )
    return alerts_table.read().select(
        "msg_partition", "msg_offset", *flat_event_columns(ALERT)
    )


def persistence_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all topics into copies of the stored tables and return each message's processing outcome."""
    folder = DataFolder.for_job(spark, output, "persistence")
    run_in_parallel(
        spark,
        *(
            partial(folder.copy_stored, data_dir, event_type)
            for event_type in EVENT_TYPES
        ),
    )
    replay(
        [build_archive_feed(folder, data_dir)],
        folder.path,
        partial(persistence.start_persistence, folder.topics, folder),
    )
    return persistence.message_outcomes(folder).read().drop("load")


def persist_to_database(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    url: str | None = None,
) -> DataFrame:
    """Stream the three topics into a database and return its rows.

    ``url`` is a JDBC URL. It is optional for local sessions, which default to an in-memory database.
    """
    folder = DataFolder.for_job(spark, output, "database")
    with open_database(spark, url) as database:
        service = partial(
            persistence.start_database_persistence,
            folder.topics,
            database,
            folder.rejected_messages,
        )
        replay(
            [build_archive_feed(folder, data_dir, *EVENT_TYPES)], folder.path, service
        )
        stored_events = union_all(
            database.read(event_type).selectExpr(
                f"'{event_type.topic}' AS table_name",
                f"{event_type.key} AS row_id",
                f"{event_type.transaction_link} AS transaction_event_id",
                "card_id",
                f"{event_type.time.column} AS event_time",
            )
            for event_type in EVENT_TYPES
        )
        return materialize(stored_events, "database-rows")


def detect_and_store_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run scoring, alerting and storage together on the transaction messages and return the audit trail."""
    folder = DataFolder.for_job(spark, output, "detection")
    feed = build_archive_feed(folder, data_dir, TRANSACTION)
    topics = folder.topics
    replay(
        [feed],
        folder.path,
        lambda checkpoint: Deployment(topics, topics, folder, checkpoint).detection()[
            -1
        ],
    )
    return audit_trail(folder.read_stored(), one_to_one=True).select(*AUDIT_COLUMNS)


def await_alerts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Correlate the transaction and alert streams and return each transaction's outcome."""
    folder = DataFolder.for_job(spark, output, "alert-waits")
    outcomes = correlation.transaction_outcomes(folder)
    transaction_feed = build_stored_table_feed(folder, data_dir, TRANSACTION)
    service = partial(
        correlation.start_alert_waits,
        transaction_feed.inbox.read_stream(),
        folder.topics,
        outcomes,
    )
    checkpoint = replay(
        [transaction_feed, build_archive_feed(folder, data_dir, ALERT)],
        folder.path,
        service,
    )
    correlation.time_out_pending_transactions(outcomes, checkpoint)
    return outcomes.read().drop("load")


def alert_outage_watch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the transaction and alert streams and return the alert outages that caused transaction timeouts."""
    folder = DataFolder.for_job(spark, output, "outages")
    transaction_feed = build_stored_table_feed(folder, data_dir, TRANSACTION)
    service = partial(
        outages.start_outage_watch,
        transaction_feed.inbox.read_stream(),
        folder.topics,
        folder,
    )
    replay(
        [transaction_feed, build_archive_feed(folder, data_dir, ALERT)],
        folder.path,
        service,
    )
    return outages.outage_report(folder)


def take_over_consumer_groups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hand_over: datetime = datetime(2026, 6, 28, tzinfo=timezone.utc),
) -> DataFrame:
    """Resume from the three consumer groups' committed offsets and return each consumed message's outcome."""
    folder = DataFolder.for_job(spark, output, "takeover")
    groups = ServiceGroups()
    output_topics = DataFolder(spark, f"{folder.path}/published").topics
    commits = read_input(spark, data_dir, "consumer_commits")
    run_in_parallel(
        spark,
        *(
            partial(folder.copy_stored, data_dir, event_type)
            for event_type in EVENT_TYPES
        ),
    )

    def process_backlog(checkpoint: Progress) -> StreamingQuery:
        queries = Deployment(
            folder.topics,
            output_topics,
            folder,
            checkpoint,
            since=hand_over,
            commits=commits,
        ).takeover()
        run_in_parallel(spark, *(query.awaitTermination for query in queries))
        return queries[-1]

    replay(
        [build_archive_feed(folder, data_dir, *EVENT_TYPES)],
        folder.path,
        process_backlog,
    )

    def read_published_outcomes(
        stage: str, input_type: EventType, output_type: EventType, outcome_column: str
    ) -> DataFrame:
        return decode(
            output_topics.read(output_type), output_type.pick(outcome_column)
        ).selectExpr(
            f"'{stage}' AS stage",
            f"'{input_type.topic}' AS topic",
            "cause.*",
            f"{outcome_column} AS outcome",
        )

    outcomes = [
        read_published_outcomes("scoring", TRANSACTION, RISK_SCORE, "risk_label"),
        read_published_outcomes("alerting", RISK_SCORE, ALERT, "severity"),
        alerting.skipped_risk_messages(folder)
        .read()
        .selectExpr("*", "'alerting' AS stage", "'skipped' AS outcome"),
        folder.rejected_messages.read()
        .filter("stage != 'storage'")
        .selectExpr("*", "'rejected' AS outcome"),
        persistence.message_outcomes(folder)
        .read()
        .selectExpr("*", "'storage' AS stage"),
    ]
    group_id = translate("stage", asdict(groups)).alias("group_id")
    return union_all(outcomes).select(group_id, *MESSAGE_POSITION, "outcome")
