"""Jobs that analyse each card's events in event-time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipeguard.operators import behaviour, incidents
from swipeguard.schemas import ALERT, TRANSACTION
from swipeguard.sources.datasets import read_stored_table, read_transactions


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card velocity features for each transaction over trailing 1-hour and 24-hour windows."""
    return behaviour.card_velocity_features(read_transactions(spark, data_dir))


def rapid_country_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions made within an hour of the card's previous transaction but in a different country."""
    return behaviour.country_changes(read_transactions(spark, data_dir))


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges: purchases repeated within a minute under a new event ID."""
    return behaviour.repeated_charges(read_transactions(spark, data_dir))


def card_testing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of low-value charges that may indicate card testing."""
    return behaviour.find_card_testing_runs(read_transactions(spark, data_dir))


def amount_vs_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each amount with the mean and maximum of the card's prior amounts."""
    return behaviour.compare_amounts_to_history(read_transactions(spark, data_dir))


def spend_after_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored transactions made after a ``BLOCK_CARD`` alert for the same card."""
    transactions, alerts = (
        read_stored_table(spark, data_dir, event) for event in (TRANSACTION, ALERT)
    )
    return incidents.spend_after_block(transactions, alerts)


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each card's WARNING and CRITICAL alerts into incidents."""
    transactions, alerts = (
        read_stored_table(spark, data_dir, event) for event in (TRANSACTION, ALERT)
    )
    return incidents.alert_incidents(alerts, transactions)
