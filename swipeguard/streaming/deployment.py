"""Wires the streaming services to a shared set of topics, tables and checkpoints."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipeguard.operators.consumers import ServiceGroups, latest_commits
from swipeguard.operators.events import accepted, decode
from swipeguard.operators.skew import deduplicate
from swipeguard.policy import DEFAULT_RISK_POLICY, RiskPolicy
from swipeguard.schemas import (
    ALERT,
    EVENT_TYPES,
    SCORING_FIELDS,
    TRANSACTION,
    EventType,
)
from swipeguard.sources.data_folder import DataFolder
from swipeguard.sources.database import Database
from swipeguard.sources.datasets import StoredEvents
from swipeguard.sources.folders import get_or_create_metadata
from swipeguard.sources.tables import Table
from swipeguard.sources.topics import Topics
from swipeguard.streaming import (
    alerting,
    card_activity,
    cooldown,
    correlation,
    deduplication,
    outages,
    persistence,
    scoring,
)
from swipeguard.streaming.runtime import Progress


@dataclass(frozen=True)
class Deployment:
    """Source and sink configuration for the services. Each public method starts the service of the same name."""

    source: Topics
    destination: Topics
    store: DataFolder
    progress: Progress
    policy: RiskPolicy = DEFAULT_RISK_POLICY
    since: datetime | None = None
    known_devices: DataFrame | None = None
    database: Database | None = None
    commits: DataFrame | None = None
    groups: ServiceGroups = ServiceGroups()
    alert_partitions: int = 1

    def scoring(self) -> StreamingQuery:
        """Score transactions and publish risk events."""
        options = (self.policy, self.known_devices, self.since)
        quarantine = self.store.rejected_messages
        return scoring.start_scoring(
            self.source, self.destination, quarantine, self.progress, *options
        )

    def alerting(self, skipped: Table | None = None) -> StreamingQuery:
        """Generate alerts from risk events."""
        quarantine = self.store.rejected_messages
        options = {"since": self.since, "skipped": skipped}
        return alerting.start_alerting(
            self.source, self.destination, quarantine, self.progress, **options
        )

    def persistence(self, *event_types: EventType) -> StreamingQuery:
        """Persist the three topics to the database if one is configured, otherwise to Parquet tables."""
        if self.database is None:
            return persistence.start_persistence(
                self.source, self.store, self.progress, *event_types
            )
        quarantine = self.store.rejected_messages
        return persistence.start_database_persistence(
            self.source, self.database, quarantine, self.progress
        )

    def detection(self) -> list[StreamingQuery]:
        """Run scoring, alerting and persistence as a pipeline connected by the source topics.

        Without a trigger interval, each stage starts after the previous one has processed all its input,
        so every transaction available at the start is scored, alerted on and stored when this returns.
        """
        if self.destination != self.source:
            raise ValueError(
                "the stages read what they publish, so they cannot have a separate destination"
            )
        queries = []
        for stage in (Deployment.scoring, Deployment.alerting, Deployment.persistence):
            queries.append(
                stage(replace(self, progress=self.progress.of(stage.__name__)))
            )
            if self.progress.interval is None:
                queries[-1].awaitTermination()
        return queries

    def takeover(self) -> list[StreamingQuery]:
        """Resume scoring, alerting and persistence from their consumer groups' committed offsets as of ``since``.

        On a partition with no committed offset, persistence starts from the earliest offset and the other
        two from ``since``. Commits are only read on the first start.
        """
        if self.commits is None or self.since is None:
            raise ValueError(
                "a takeover needs the groups' commits and the time of the hand-over"
            )

        def get_committed_offsets() -> list:
            commit_filter = F.col("group_id").isin(list(self.groups.topics)) & (
                F.col("committed_at") < self.since
            )
            return (
                latest_commits(self.commits.filter(commit_filter))
                .dropna()
                .drop("committed_at")
                .collect()
            )

        committed_offsets = get_or_create_metadata(
            self.store.spark,
            f"{self.progress.location}/handed_over",
            get_committed_offsets,
        )

        def resume_from_group(group: str, stage: str) -> Deployment:
            group_offsets = {
                (topic, partition): offset
                for group_id, topic, partition, offset in committed_offsets
                if group_id == group
            }
            return replace(
                self,
                source=self.source.after(group_offsets),
                progress=self.progress.of(stage),
            )

        return [
            resume_from_group(self.groups.scoring, "scoring").scoring(),
            resume_from_group(self.groups.alerting, "alerting").alerting(
                alerting.skipped_risk_messages(self.store)
            ),
            resume_from_group(self.groups.storage, "persistence").persistence(
                *EVENT_TYPES
            ),
        ]

    def tail(self) -> StreamingQuery:
        """Write new alerts, or all alerts from ``since`` onwards, to ``followed_alerts`` and print a preview."""
        alerts_table = alerting.followed_alerts(self.store)

        def write_and_show(alerts: DataFrame, load_id: str) -> None:
            written_df = alerts_table.read(alerts_table.append(alerts, load_id)).drop(
                "load"
            )
            print(f"{written_df.count()} alerts in {alerts_table.load_path(load_id)}")
            written_df.show(truncate=False)

        source = (
            self.source if self.since else self.source.from_end(self.progress.location)
        )
        quarantine = self.store.rejected_messages
        return alerting.start_alert_tail(
            source, write_and_show, quarantine, self.progress, self.since
        )

    def outcomes(self) -> StreamingQuery:
        """Record each transaction's outcome: its matching alert or a timeout."""
        table = correlation.transaction_outcomes(self.store)
        return correlation.start_alert_waits(
            self._waiting_transactions(),
            self.source,
            table,
            self.progress,
            partitions=self.alert_partitions,
        )

    def outages(self) -> StreamingQuery:
        """Log periods of inactivity on the alerts topic, and time out the transactions made during them."""
        return outages.start_outage_watch(
            self._waiting_transactions(),
            self.source,
            self.store,
            self.progress,
            partitions=self.alert_partitions,
        )

    def deduplication(self) -> StreamingQuery:
        """Copy the transactions topic to the destination, dropping duplicates."""
        quarantine = self.store.rejected_messages
        return deduplication.start_deduplication(
            self.source, self.destination, quarantine, self.progress
        )

    def hourly_counts(self) -> StreamingQuery:
        """Maintain hourly counts of risk events by label."""
        table = deduplication.hourly_label_counts(self.store)
        return deduplication.start_hourly_label_counts(
            self.source, table, self.progress
        )

    def cooldown(self) -> StreamingQuery:
        """Write at most one notification an hour per card and severity."""
        return cooldown.start_alert_cooldown(
            self.source, cooldown.notifications(self.store), self.progress
        )

    def busy_windows(self) -> StreamingQuery:
        """Flag cards with three or more transactions in ten minutes."""
        table = card_activity.busy_windows(self.store)
        return card_activity.start_busy_windows(
            self._transactions(), table, self.progress
        )

    def sessions(self) -> StreamingQuery:
        """Sessionize each card's transactions."""
        table = card_activity.card_sessions(self.store)
        return card_activity.start_card_sessions(
            self._transactions(), table, self.progress
        )

    def card_status(self) -> StreamingQuery:
        """Update each card's status as alerts are stored."""
        alerts = self.store.stored(ALERT).read_stream()
        return card_activity.start_card_status(
            alerts, card_activity.card_status(self.store), self.progress
        )

    def audit_records(self) -> StreamingQuery:
        """Write an audit record once a transaction, its score and its alert are stored."""
        streams = StoredEvents(
            *(self.store.stored(event_type).read_stream() for event_type in EVENT_TYPES)
        )
        return correlation.start_audit_records(
            streams, correlation.audit_records(self.store), self.progress
        )

    def _waiting_transactions(self) -> DataFrame:
        timestamped_df = self._transactions().filter(
            "transaction_timestamp IS NOT NULL"
        )
        return deduplicate(
            timestamped_df.select("event_id", "card_id", "transaction_timestamp"),
            ["event_id"],
        )

    def _transactions(self) -> DataFrame:
        events = accepted(
            decode(
                self.source.read_stream(TRANSACTION, since=self.since), SCORING_FIELDS
            )
        )
        return events.withColumn("event_id", F.lower("event_id"))
