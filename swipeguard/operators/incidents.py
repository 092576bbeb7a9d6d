"""Analysis of alert incidents and of spending after a card is blocked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.functions.times import MINUTE
from swipeguard.operators.events import union_all
from swipeguard.operators.lookups import with_severity
from swipeguard.operators.sequences import (
    Sequences,
    nearest,
    sum_scan,
    with_session_start,
)
from swipeguard.operators.skew import Salt


def spend_after_block(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return transactions made strictly after their card was blocked, with the latest preceding block.

    Blocks and transactions are unioned into one sequence per card, which avoids a many-to-many join.
    """
    spend_events = transactions.selectExpr(
        "card_id",
        "transaction_timestamp AS time",
        "0 AS blocks",
        "event_id AS id",
        "amount",
    )
    block_events = alerts.filter("action = 'BLOCK_CARD'").selectExpr(
        "card_id", "created_at AS time", "1 AS blocks", "alert_id AS id"
    )
    timeline = Sequences.of(
        union_all([spend_events, block_events]), ["card_id"], ["time", "blocks", "id"]
    ).before(
        earlier_blocks=sum_scan("blocks"),
        block=nearest(F.expr("IF(blocks = 1, struct(id, time), NULL)")),
    )
    return timeline.rows.filter("blocks = 0 AND earlier_blocks > 0").selectExpr(
        "id AS event_id",
        "card_id",
        "time AS transaction_timestamp",
        "amount",
        "earlier_blocks",
        "block.id AS alert_id",
        "block.time AS blocked_at",
    )


def alert_incidents(
    alerts: DataFrame, transactions: DataFrame, max_gap_micros: int = 30 * MINUTE
) -> DataFrame:
    """Sessionize each card's WARNING and CRITICAL alerts into incidents, with the total transaction amount.

    Consecutive alerts in an incident are at most ``max_gap_micros`` apart.
    """
    severe_alerts = with_severity(alerts, "WARNING", "CRITICAL")
    sequences = Sequences.of(severe_alerts, ["card_id"], ["created_at", "alert_id"])
    by_transaction = (
        with_session_start(sequences, "created_at", "created_at", max_gap_micros)
        .groupBy(
            "card_id",
            F.col("session_start").alias("started_at"),
            "transaction_event_id",
        )
        .agg(
            F.expr("max(created_at) AS created_at"),
            F.expr("count(*) AS alerts"),
            F.expr("count_if(severity = 'CRITICAL') AS critical"),
        )
    )
    amounts = transactions.selectExpr("event_id AS transaction_event_id", "amount")
    salt = Salt.measure(
        severe_alerts, ["transaction_event_id"], ["card_id", "created_at"]
    )
    return (
        salt.join(by_transaction, amounts, "left")
        .groupBy("card_id", "started_at")
        .agg(
            F.expr("max(created_at) AS ended_at"),
            F.expr("sum(alerts) AS alert_count"),
            F.expr("sum(critical) AS critical_count"),
            F.expr("count(*) AS transaction_count"),
            F.expr("sum(coalesce(amount, 0)) AS total_amount"),
        )
    )
