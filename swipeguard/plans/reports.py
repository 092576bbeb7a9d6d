"""Reports and lookups over the stored transactions, scores and alerts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from swipeguard.operators import lookups, reports
from swipeguard.operators.alerting import OUTCOME_COLUMNS, correlate_alerts
from swipeguard.schemas import ALERT, RISK_SCORE, TRANSACTION
from swipeguard.sources.datasets import read_input, read_stored, read_stored_table

DEFAULT_START = datetime(2026, 6, 8, 6, tzinfo=timezone.utc)
DEFAULT_END = datetime(2026, 6, 15, tzinfo=timezone.utc)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the three stored tables."""
    return reports.table_counts(read_stored(spark, data_dir))


def recent_critical_alerts(
    spark: SparkSession, data_dir: str, rows: int = 10
) -> DataFrame:
    """Return the latest critical alerts."""
    return reports.recent_alerts(
        read_stored_table(spark, data_dir, ALERT), "CRITICAL", rows
    )


def recent_audit_trail(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the latest transactions that have a score and an alert, joined to both."""
    return reports.recent_audit_trail(read_stored(spark, data_dir), rows)


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its scores and alerts."""
    return reports.audit_trail(read_stored(spark, data_dir))


def restore_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw JSON to recover event fields that are not stored as columns."""
    return reports.restore_events(read_stored(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return a stratified sample of 20 stored scores per day and label for manual review."""
    return reports.stratified_sample(
        read_stored_table(spark, data_dir, RISK_SCORE), seed
    )


def transaction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's cardholder-facing outcome: the first alert in the wait window, or a timeout."""
    transactions, alerts = (
        read_stored_table(spark, data_dir, event_type)
        for event_type in (TRANSACTION, ALERT)
    )
    return correlate_alerts(transactions, alerts).select(*OUTCOME_COLUMNS)


def card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full event timeline of each card referenced by an inquiry."""
    return lookups.card_timelines(
        read_stored(spark, data_dir), read_input(spark, data_dir, "card_inquiries")
    )


def transactions_between(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
) -> DataFrame:
    """Return the stored transactions in the half-open time range ``[start, end)``."""
    transactions = lookups.transactions_between(
        read_stored_table(spark, data_dir, TRANSACTION), start, end
    )
    return transactions.select(*(field.column for field in TRANSACTION.stored))


def scores_for_transactions(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
) -> DataFrame:
    """Return all stored scores for transactions in ``[start, end)``, regardless of evaluation time."""
    scores = read_stored_table(spark, data_dir, RISK_SCORE).select(
        *(field.column for field in RISK_SCORE.stored)
    )
    return lookups.scores_for(scores, transactions_between(spark, data_dir, start, end))


def inquiry_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the matching transactions for all inquiries in one batch, each with its latest score."""
    transactions, scores = (
        read_stored_table(spark, data_dir, event_type)
        for event_type in (TRANSACTION, RISK_SCORE)
    )
    return lookups.answer_inquiries(
        read_input(spark, data_dir, "card_inquiries"), transactions, scores
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the transactions flagged for review by priority."""
    return lookups.review_queue(read_stored(spark, data_dir))
