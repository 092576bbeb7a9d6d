"""Schemas and readers for a data folder's input tables, each stored at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.policy import RiskPolicy
from swipeguard.schemas import (
    EVENT_TYPES,
    MESSAGE_SCHEMA,
    SUBMISSION_SCHEMA,
    TRANSACTION_SCHEMA,
    EventType,
)
from swipeguard.sources.folders import fingerprint

INPUT_SCHEMAS = {
    "card_transactions": TRANSACTION_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    **{f"stored_{event.topic}": event.table_schema for event in EVENT_TYPES},
    "form_submissions": SUBMISSION_SCHEMA,
    "card_registry": "card_id STRING, listed_on DATE",
    "device_registry": "device_id STRING, listed_on DATE",
    "known_devices": "card_id STRING, device_id STRING",
    "card_inquiries": "inquiry_id BIGINT, card_id STRING, from_time TIMESTAMP, to_time TIMESTAMP",
    "fraud_verdicts": "event_id STRING, is_fraud BOOLEAN, decided_at TIMESTAMP",
    "consumer_commits": (
        "commit_id BIGINT, group_id STRING, topic STRING, msg_partition INT, committed_at TIMESTAMP, "
        "handled_offset BIGINT"
    ),
    "risk_policies": (
        "policy_id BIGINT, home_country STRING, high_amount_from DOUBLE, atm_amount_from DOUBLE, "
        "high_amount_points INT, foreign_points INT, new_device_points INT, atm_points INT, "
        "medium_from INT, high_from INT"
    ),
}


class StoredEvents(NamedTuple):
    """DataFrames for the three stored event tables."""

    transactions: DataFrame
    risk_scores: DataFrame
    alerts: DataFrame

    def of(self, event: EventType) -> DataFrame:
        return getattr(self, event.topic)

    def register_views(self) -> None:
        """Register the temporary views ``transactions``, ``risk_scores`` and ``alerts``."""
        for name, df in self._asdict().items():
            df.createOrReplaceTempView(name)


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a Parquet file or folder using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def derive_load_name(spark: SparkSession, data_dir: str, *table_names: str) -> str:
    """Derive a load name from a fingerprint of the input tables. It is stable until one of them changes."""
    return f"job-{fingerprint(spark, *(table_path(data_dir, name) for name in table_names))}"


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "card_transactions")


def read_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "fraud_verdicts")


def read_archive(
    spark: SparkSession, data_dir: str, *event_types: EventType
) -> DataFrame:
    """Read archived messages for the given event types, or all topics by default. May contain duplicates."""
    messages = read_input(spark, data_dir, "topic_messages")
    return (
        messages.filter(F.col("topic").isin([event.topic for event in event_types]))
        if event_types
        else messages
    )


def read_stored_table(
    spark: SparkSession, data_dir: str, event: EventType
) -> DataFrame:
    return read_input(spark, data_dir, f"stored_{event.topic}")


def read_stored(spark: SparkSession, data_dir: str) -> StoredEvents:
    return StoredEvents(
        *(read_stored_table(spark, data_dir, event) for event in EVENT_TYPES)
    )


def parse_policies(policies_df: DataFrame) -> Iterator[tuple[int, RiskPolicy]]:
    """Yield ``(policy_id, RiskPolicy)`` for each row of ``risk_policies``.

    Rows are read on the driver because they are configuration and become literals in the query plan.
    """
    for params in (row.asDict() for row in policies_df.toLocalIterator()):
        yield params.pop("policy_id"), RiskPolicy(**params)
