"""Risk scoring rules, shared by batch jobs and streaming services.

String comparisons are exact and null-safe: a null country is foreign, and a null device matches
only another null device.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipeguard.policy import MAX_POINTS, RiskPolicy

# Built-in signals, in the order they appear in reasons, and their boolean column names.
SIGNAL_NAMES = ("HIGH_AMOUNT", "FOREIGN_COUNTRY", "NEW_DEVICE", "ATM_ANOMALY")
SIGNAL_COLUMNS = tuple(name.lower() for name in SIGNAL_NAMES)


def high_amount(policy: RiskPolicy) -> Column:
    return F.col("amount") >= policy.high_amount_from


def foreign_country(policy: RiskPolicy) -> Column:
    return ~F.col("country").eqNullSafe(policy.home_country)


def new_device() -> Column:
    return F.expr("device_id IS DISTINCT FROM home_device")


def atm_anomaly(policy: RiskPolicy) -> Column:
    return F.expr("transaction_type <=> 'atm_withdrawal'") & (
        F.col("amount") >= policy.atm_amount_from
    )


def signal_conditions(policy: RiskPolicy) -> dict[str, Column]:
    """Map each signal name in the policy to its condition on transactions that include ``home_device``."""
    built_in = (
        high_amount(policy),
        foreign_country(policy),
        new_device(),
        atm_anomaly(policy),
    )
    extra = {
        signal.name: F.expr(signal.condition).eqNullSafe(True)
        for signal in policy.extra_signals
    }
    return dict(zip(SIGNAL_NAMES, built_in)) | extra


def risk_points(signal_flags: Mapping[str, Column], policy: RiskPolicy) -> Column:
    """Sum the points of the triggered signals, capped at ``MAX_POINTS``."""
    built_in = (
        policy.high_amount_points,
        policy.foreign_points,
        policy.new_device_points,
        policy.atm_points,
    )
    points = dict(zip(SIGNAL_NAMES, built_in)) | {
        s.name: s.points for s in policy.extra_signals
    }
    return F.least(
        sum(flag.cast("int") * points[name] for name, flag in signal_flags.items()),
        F.lit(MAX_POINTS),
    )


def risk_score(points: Column) -> Column:
    return points / float(MAX_POINTS)


def risk_label(points: Column, policy: RiskPolicy) -> Column:
    return (
        F.when(points >= policy.high_from, "HIGH")
        .when(points >= policy.medium_from, "MEDIUM")
        .otherwise("LOW")
    )
