"""Scoring service that consumes transaction messages and produces risk events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipeguard.functions.times import SECOND, micros_between
from swipeguard.operators.events import accepted, decode, encode, rejected_rows
from swipeguard.operators.scoring import risk_events, with_scores
from swipeguard.operators.skew import Salt
from swipeguard.policy import DEFAULT_RISK_POLICY, RiskPolicy
from swipeguard.schemas import RISK_SCORE, SCORING_FIELDS, TRANSACTION
from swipeguard.session import run_in_parallel
from swipeguard.sources.tables import Table
from swipeguard.sources.topics import Topics
from swipeguard.streaming.first_seen import (
    union_first_seen_entries,
    select_first_seen_entries,
    select_messages,
)
from swipeguard.streaming.runtime import BatchHandler, Progress, start_with_row_count

# State key: one entry per card (with a null ``device``) and one per card-device pair.
_KEY = ("card_id", "device")


def start_scorer(
    source: Topics,
    outputs: Sequence[BatchHandler],
    quarantine: Table,
    progress: Progress,
    policy: RiskPolicy = DEFAULT_RISK_POLICY,
    known_devices: DataFrame | None = None,
    since: datetime | None = None,
) -> StreamingQuery:
    """Score every transaction message, including late and duplicate ones, and pass the rows to ``outputs``.

    A card's home device comes from ``known_devices``, falling back to the device of its first valid
    message. ``known_devices`` is read only on first start; after that it is part of the checkpointed
    state. ``device_age`` is measured from the earliest transaction seen so far for the card-device
    pair. Messages that cannot be scored go to ``quarantine``.
    """
    decoded_df = decode(source.read_stream(TRANSACTION, since=since), SCORING_FIELDS)
    decoded_df = decoded_df.withColumn(
        "msg_value", F.expr("IF(problems IS NULL, NULL, msg_value)")
    )
    seed_table = Table(
        decoded_df.sparkSession,
        f"{progress.location}/known_devices",
        "card_id STRING, device_id STRING",
    )
    if known_devices is not None:
        seed_table.append(known_devices, "first-start")

    def score_batch(batch_df: DataFrame, load_id: str, row_count: int) -> None:
        messages_df = (
            select_messages(batch_df)
            .withColumn("device", F.struct("device_id"))
            .drop("first_use")
        )
        entries_df = select_first_seen_entries(batch_df)
        position_cols = ["msg_partition", "msg_offset"]
        card_salt, device_salt = Salt.measure_all(
            accepted(messages_df),
            [(["card_id"], position_cols), (_KEY, position_cols)],
            row_count,
        )
        home_devices_df = entries_df.filter("device IS NULL").selectExpr(
            "card_id", "first.device_id AS home_device"
        )
        enriched_df = card_salt.join(accepted(messages_df), home_devices_df, "left")
        if policy.needs_device_age:
            enriched_df = device_salt.join(
                enriched_df, entries_df.select(*_KEY, "first_use"), "left"
            )
            enriched_df = enriched_df.withColumn(
                "device_age",
                micros_between("first_use", "transaction_timestamp") / SECOND,
            )
        scored_df = with_scores(enriched_df, policy)
        run_in_parallel(
            batch_df.sparkSession,
            lambda: quarantine.append(rejected_rows(messages_df, "scoring"), load_id),
            *(partial(output, scored_df, load_id) for output in outputs),
        )

    def explode_state_keys(messages_df: DataFrame) -> DataFrame:
        return messages_df.withColumn(
            "device", F.expr("explode(array(NULL, struct(device_id)))")
        )

    first_use = F.min("transaction_timestamp").alias("first_use")
    stream_df = union_first_seen_entries(
        decoded_df,
        _KEY,
        ["device_id"],
        seed_table.read_stream(),
        explode_state_keys,
        [first_use],
    )
    return start_with_row_count(stream_df, progress, score_batch, "update")


def publish_risk_events(destination: Topics) -> BatchHandler:
    """Return a batch handler that publishes one risk event per scored message, keyed by card."""
    return lambda scored_df, load_id: destination.forward(
        encode(risk_events(scored_df), RISK_SCORE), RISK_SCORE, load_id
    )


def start_scoring(
    source: Topics,
    destination: Topics,
    quarantine: Table,
    progress: Progress,
    policy: RiskPolicy = DEFAULT_RISK_POLICY,
    known_devices: DataFrame | None = None,
    since: datetime | None = None,
) -> StreamingQuery:
    """Start the scorer and publish its output to the risk topic of ``destination``."""
    return start_scorer(
        source,
        [publish_risk_events(destination)],
        quarantine,
        progress,
        policy,
        known_devices,
        since,
    )
