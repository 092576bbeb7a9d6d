"""Aggregate reports and statistics on transaction volume and risk."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.operators import sketches, summaries
from swipeguard.operators.lookups import transactions_between
from swipeguard.operators.scoring import (
    deduplicate_events,
    filter_scorable,
    score_subset,
    score_transactions,
)
from swipeguard.policy import DEFAULT_RISK_POLICY, RiskPolicy
from swipeguard.sources.data_folder import DataFolder
from swipeguard.sources.datasets import read_stored, read_transactions


def daily_risk_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date | None = None,
    policy: RiskPolicy = DEFAULT_RISK_POLICY,
) -> DataFrame:
    """Upsert transaction counts, card counts and amounts by date and risk label, and return the full table.

    If ``day`` is set, only that date's rows are replaced. Home devices are still derived from the full history.
    """
    schema = (
        "event_date DATE, risk_label STRING, transaction_count BIGINT, card_count BIGINT, "
        "total_amount DOUBLE, mean_score DOUBLE, day_share DOUBLE"
    )
    folder = DataFolder.for_job(spark, output, "daily-summary")
    table = folder.upsert_table(
        "daily_risk_summary", schema, "event_date", "risk_label"
    )
    history = read_transactions(spark, data_dir)
    stale_df = table.read()
    if day is None:
        scored = score_transactions(history, policy)
    else:
        start = datetime.combine(day, time(), timezone.utc)
        day_df = deduplicate_events(
            filter_scorable(
                transactions_between(history, start, start + timedelta(days=1))
            )
        )
        scored = score_subset(day_df, history, policy)
        stale_df = stale_df.filter(F.col("event_date") == day)
    table.upsert(summaries.daily_summary(scored), replacing=stale_df)
    return table.read()


def risk_by_segment(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Aggregate risk metrics over a cube of transaction type, merchant category and country."""
    return summaries.segment_summary(
        score_transactions(read_transactions(spark, data_dir), policy)
    )


def card_risk_profiles(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Return one row per card with its spending, country, device and risk metrics."""
    return summaries.card_profiles(read_transactions(spark, data_dir), policy)


def top_risk_cards_daily(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Return the top ten cards per day, ranked by total risk points."""
    return summaries.riskiest_cards_by_day(
        score_transactions(read_transactions(spark, data_dir), policy)
    )


def weekly_score_drift(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Measure the drift of each week's score distribution against all previous weeks."""
    return summaries.weekly_drift(
        score_transactions(read_transactions(spark, data_dir), policy)
    )


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active cards and devices per day and over a trailing 30-day window."""
    return sketches.active_cards(read_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per transaction type, to help tune the amount thresholds."""
    return sketches.amount_quantiles(read_transactions(spark, data_dir))


def approx_stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily scoring and alerting latency, and count events that exceed the alert timeout."""
    return sketches.stage_latency(read_stored(spark, data_dir))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards and devices that each account for at least 0.5% of transactions."""
    return sketches.heavy_hitters(read_transactions(spark, data_dir))
