"""Consumer group lag, computed from committed offsets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.operators.events import union_all
from swipeguard.operators.sequences import Sequences, least, sum_scan
from swipeguard.operators.skew import Salt
from swipeguard.schemas import EVENT_TYPES, RISK_SCORE, TRANSACTION, EventType

_PARTITION = ["topic", "msg_partition"]


@dataclass(frozen=True)
class ServiceGroups:
    """Consumer group IDs of the three services."""

    scoring: str = "risk-score-processor-group"
    alerting: str = "alert-service-group"
    storage: str = "persistence-service-group"

    @property
    def topics(self) -> dict[str, Sequence[EventType]]:
        return {
            self.scoring: [TRANSACTION],
            self.alerting: [RISK_SCORE],
            self.storage: EVENT_TYPES,
        }


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per group and partition, even if it rewinds or deletes the offset."""
    latest_commit = F.expr(
        "max(struct(committed_at, commit_id, handled_offset)) AS last"
    )
    by_partition = commits.groupBy("group_id", *_PARTITION).agg(latest_commit)
    return by_partition.select(
        "group_id", *_PARTITION, "last.handled_offset", "last.committed_at"
    )


def consumer_lag(
    commits: DataFrame,
    messages: DataFrame,
    subscriptions: Mapping[str, Sequence[EventType]],
) -> DataFrame:
    """Return the committed offset, lag and pending message count per consumer group and topic partition.

    A group's topics come from its commits and from ``subscriptions``. Offsets have gaps, so pending
    messages must be counted: committed offsets are sorted together with the messages, and one reverse
    running count per partition serves all groups. Message keys and values are not read.
    """
    last_offsets = union_all(
        [messages.select(*_PARTITION, "msg_offset"), commits.select(*_PARTITION)]
    )
    last_offsets = last_offsets.groupBy(*_PARTITION).agg(
        F.max("msg_offset").alias("last_offset")
    )
    pairs = [
        F.struct(F.lit(group), F.lit(event.topic))
        for group, events in subscriptions.items()
        for event in events
    ]
    subscribed_topics = commits.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*pairs))
    )
    group_topics = (
        commits.select("group_id", "topic").union(subscribed_topics).distinct()
    )
    group_offsets = (
        Salt.measure(commits, ["topic"], ["group_id"])
        .join(group_topics, last_offsets)
        .join(latest_commits(commits), ["group_id", *_PARTITION], "left")
    )

    # Messages have a null group_id, so they sort before commits at the same offset.
    message_offsets = messages.selectExpr(
        *_PARTITION, "msg_offset", "appended_at", "string(NULL) AS group_id"
    )
    all_offsets = union_all(
        [
            message_offsets,
            group_offsets.withColumn("msg_offset", F.col("handled_offset")),
        ]
    )
    backlog_scans = {
        "pending": sum_scan(F.isnull("group_id").cast("long")),
        "oldest": least("appended_at"),
    }
    sequences = Sequences.of(
        all_offsets,
        _PARTITION,
        ["msg_offset", "group_id"],
        like=message_offsets,
        repeats=True,
    )
    return (
        sequences.scan(after=backlog_scans)
        .rows.filter("group_id IS NOT NULL")
        .selectExpr(
            "group_id",
            *_PARTITION,
            "handled_offset",
            "committed_at",
            "last_offset",
            "last_offset - handled_offset AS offset_lag",
            "IF(handled_offset IS NULL, NULL, pending) AS pending_messages",
            "IF(handled_offset IS NULL, NULL, oldest) AS oldest_pending_at",
        )
    )
