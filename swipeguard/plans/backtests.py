"""Backtest the rules against injected fraud patterns, verdicts and alternative policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipeguard.operators import evaluation, scenarios
from swipeguard.operators.scoring import (
    deduplicate_events,
    score_transactions,
    with_home_device,
)
from swipeguard.policy import DEFAULT_RISK_POLICY, RiskPolicy
from swipeguard.schemas import FORM_COLUMNS
from swipeguard.sources.datasets import (
    parse_policies,
    read_input,
    read_transactions,
    read_verdicts,
)
from swipeguard.sources.folders import ScratchSpace

_SHOWN = ("event_id", "transaction_timestamp", *FORM_COLUMNS)
_WAS_PICKED = "size(patterns) > 0 AS injected"


def inject_high_value(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Rewrite a random 10% of the history as high-value purchases."""
    transactions = deduplicate_events(read_transactions(spark, data_dir))
    return scenarios.inject_high_value(transactions, seed).selectExpr(
        *_SHOWN, _WAS_PICKED
    )


def inject_foreign(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Rewrite a random 8% of the history as foreign transactions."""
    transactions = deduplicate_events(read_transactions(spark, data_dir))
    return scenarios.inject_foreign(transactions, seed).selectExpr(*_SHOWN, _WAS_PICKED)


def inject_new_device(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Reassign a random 6% of the history to a registered device other than the card's home device."""
    history = read_transactions(spark, data_dir)
    devices = read_input(spark, data_dir, "device_registry")
    injected = scenarios.inject_new_device(
        deduplicate_events(history), history, devices, seed
    )
    return with_home_device(injected, history).selectExpr(
        *_SHOWN, "home_device", _WAS_PICKED
    )


def inject_atm_anomaly(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Rewrite a random 4% of the history as large ATM withdrawals, half of them in a foreign country."""
    transactions = deduplicate_events(read_transactions(spark, data_dir))
    return scenarios.inject_atm_anomaly(transactions, seed).selectExpr(
        *_SHOWN, _WAS_PICKED
    )


def _inject_all_patterns(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    history = read_transactions(spark, data_dir)
    devices = read_input(spark, data_dir, "device_registry")
    return scenarios.inject_scenarios(
        deduplicate_events(history), history, devices, seed
    ).select(*_SHOWN, "patterns")


def inject_scenarios(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Inject all four fraud patterns into the history and list the ones applied to each row."""
    return _inject_all_patterns(spark, data_dir, seed).selectExpr(
        *_SHOWN, "array_join(patterns, ',') AS injected"
    )


def scenario_detection_rates(
    spark: SparkSession,
    data_dir: str,
    seed: int = 1,
    policy: RiskPolicy = DEFAULT_RISK_POLICY,
) -> DataFrame:
    """Score the history with fraud patterns injected, and count the risk labels for each pattern."""
    with ScratchSpace(spark, "scenarios") as scratch:
        injected = scratch.table(_inject_all_patterns(spark, data_dir, seed))
        return scratch.result(
            scenarios.detection_rates(score_transactions(injected, policy))
        )


def policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the candidate policies by workload generated and fraud detected."""
    policies = dict(parse_policies(read_input(spark, data_dir, "risk_policies")))
    return evaluation.compare_policies(
        read_transactions(spark, data_dir), read_verdicts(spark, data_dir), policies
    )


def rescore_changes(
    spark: SparkSession, data_dir: str, policy_id: int | None = None
) -> DataFrame:
    """List the transactions that a candidate policy (by default, the lowest ID) would label differently."""
    policies = read_input(spark, data_dir, "risk_policies")
    selected = (
        policies.orderBy("policy_id")
        if policy_id is None
        else policies.filter(policies.policy_id == policy_id)
    )
    parsed = [policy for _, policy in parse_policies(selected.limit(1))]
    if policy_id is not None and not parsed:
        raise ValueError(f"there is no policy {policy_id}")
    return evaluation.label_changes(
        read_transactions(spark, data_dir), parsed[0] if parsed else DEFAULT_RISK_POLICY
    )


def score_precision_recall(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Compute precision and recall against the verdicts at each score threshold."""
    labelled = evaluation.scores_with_verdicts(
        read_transactions(spark, data_dir), read_verdicts(spark, data_dir), policy
    )
    return evaluation.precision_recall(labelled)


def signal_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and fraudulent transactions for each of the 16 signal combinations."""
    return evaluation.signal_combinations(
        read_transactions(spark, data_dir), read_verdicts(spark, data_dir)
    )
