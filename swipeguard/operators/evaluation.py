"""Rule evaluation against fraud verdicts, and policy comparison."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipeguard.functions import signals
from swipeguard.functions.values import join_with_commas
from swipeguard.operators.events import union_all
from swipeguard.operators.scoring import (
    deduplicate_events,
    history_with_home_device,
    filter_scorable,
    score_subset,
    with_points,
)
from swipeguard.operators.sequences import Sequences, sum_scan
from swipeguard.operators.skew import Salt, deduplicate_hot_keys
from swipeguard.policy import DEFAULT_RISK_POLICY, MAX_POINTS, RiskPolicy

# Policies are compiled into the query plan in batches of this size. Each batch scans the history once.
POLICIES_PER_PASS = 32


def closed_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return ``event_id`` and ``is_fraud`` for closed cases."""
    return verdicts.filter("is_fraud IS NOT NULL").select("event_id", "is_fraud")


def _left_join_verdicts(
    events: DataFrame, verdicts: DataFrame, *columns: Column
) -> DataFrame:
    """Project events to ``event_id`` and ``columns``, then left join ``is_fraud`` from closed cases."""
    return events.select("event_id", *columns).join(
        closed_verdicts(verdicts), "event_id", "left"
    )


def events_with_verdicts(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return distinct events with a verdict. Full deduplication runs after the join, when few rows remain."""
    hot_keys = Salt.measure(transactions, ["event_id"], ["event_id"]).much_copied
    return deduplicate_events(
        deduplicate_hot_keys(transactions, ["event_id"], hot_keys).join(
            closed_verdicts(verdicts), "event_id"
        )
    )


def scores_with_verdicts(
    transactions: DataFrame,
    verdicts: DataFrame,
    policy: RiskPolicy = DEFAULT_RISK_POLICY,
) -> DataFrame:
    """Score the transactions that have a verdict, using home devices from the full history."""
    return score_subset(
        filter_scorable(events_with_verdicts(transactions, verdicts)),
        transactions,
        policy,
    )


def compare_policies(
    transactions: DataFrame, verdicts: DataFrame, policies: Mapping[int, RiskPolicy]
) -> DataFrame:
    """Return label counts, total points, flagged frauds and blocked legitimate transactions per policy."""
    metrics = {
        "low": "label = 'LOW'",
        "medium": "label = 'MEDIUM'",
        "high": "label = 'HIGH'",
        "total_points": "points",
        "fraud_flagged": "label != 'LOW' AND is_fraud",
        "honest_blocked": "label = 'HIGH' AND NOT is_fraud",
    }
    aggregations = [
        F.expr(f"coalesce(sum(int({sql}) * count), 0) AS {name}")
        for name, sql in metrics.items()
    ]
    policy_ids = F.explode(F.lit(list(policies)).cast("array<bigint>")).alias(
        "policy_id"
    )
    all_policies = transactions.sparkSession.range(1, numPartitions=1).select(
        policy_ids
    )
    if not policies:
        return all_policies.selectExpr("*", *(f"0L AS {name}" for name in metrics))

    events = history_with_home_device(transactions)
    entries = list(policies.items())
    batches = (
        dict(entries[start : start + POLICIES_PER_PASS])
        for start in range(0, len(entries), POLICIES_PER_PASS)
    )
    batch_counts = (_counts_by_policy(events, verdicts, batch) for batch in batches)
    return (
        union_all([*batch_counts, all_policies]).groupBy("policy_id").agg(*aggregations)
    )


def _counts_by_policy(
    events: DataFrame, verdicts: DataFrame, policies: Mapping[int, RiskPolicy]
) -> DataFrame:
    points = F.array(
        *(
            signals.risk_points(signals.signal_conditions(policy), policy)
            for policy in policies.values()
        )
    )
    counts = (
        _left_join_verdicts(events, verdicts, points.alias("all_points"))
        .groupBy("all_points", "is_fraud")
        .count()
    )
    results = []
    for index, (policy_id, policy) in enumerate(policies.items()):
        policy_points = F.get("all_points", index)
        label = signals.risk_label(policy_points, policy)
        results.append(
            F.struct(
                F.expr(f"{policy_id}L AS policy_id"),
                policy_points.alias("points"),
                label.alias("label"),
            )
        )
    return counts.select(F.inline(F.array(*results)), "is_fraud", "count")


def label_changes(
    transactions: DataFrame,
    new_policy: RiskPolicy,
    old_policy: RiskPolicy = DEFAULT_RISK_POLICY,
) -> DataFrame:
    """Return the transactions whose risk label differs between two policies."""
    columns = []
    for prefix, policy in (("old", old_policy), ("new", new_policy)):
        points = signals.risk_points(signals.signal_conditions(policy), policy)
        columns.append(signals.risk_score(points).alias(f"{prefix}_score"))
        columns.append(signals.risk_label(points, policy).alias(f"{prefix}_label"))
    history = history_with_home_device(transactions)
    return history.select("event_id", "card_id", *columns).filter(
        "old_label != new_label"
    )


def count_verdicts_by(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows with a verdict (``judged``) and confirmed ``frauds`` per group."""
    return df.groupBy(*columns).agg(
        F.expr("count(is_fraud) AS judged"), F.expr("count_if(is_fraud) AS frauds")
    )


def precision_recall(labelled_scores: DataFrame, step: int = 10) -> DataFrame:
    """Compute the confusion matrix, precision and recall at thresholds spaced ``step`` points apart."""
    zero_counts = labelled_scores.sparkSession.sql(
        "SELECT 0 AS risk_points, 0L AS judged, 0L AS frauds"
    )
    counts = union_all([count_verdicts_by(labelled_scores, "risk_points"), zero_counts])
    cutoffs = counts.selectExpr(
        "*", f"explode(sequence(0, {MAX_POINTS}, {step})) AS cutoff_points"
    )
    confusion_matrix = cutoffs.groupBy("cutoff_points").agg(
        F.expr("sum(IF(risk_points >= cutoff_points, frauds, 0)) AS true_positives"),
        F.expr(
            "sum(IF(risk_points >= cutoff_points, judged - frauds, 0)) AS false_positives"
        ),
        F.expr("sum(IF(risk_points < cutoff_points, frauds, 0)) AS false_negatives"),
        F.expr(
            "sum(IF(risk_points < cutoff_points, judged - frauds, 0)) AS true_negatives"
        ),
    )
    return confusion_matrix.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS fraud_precision",
        "try_divide(true_positives, true_positives + false_negatives) AS fraud_recall",
    )


def signal_combinations(transactions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the count and fraud rate of every combination of the four signals, including unobserved ones."""
    flags = signals.SIGNAL_COLUMNS
    conditions = signals.signal_conditions(DEFAULT_RISK_POLICY).values()
    flag_columns = (condition.alias(flag) for condition, flag in zip(conditions, flags))
    event_signals = _left_join_verdicts(
        history_with_home_device(transactions), verdicts, *flag_columns
    )
    all_combinations = transactions.sparkSession.range(
        2 ** len(flags), numPartitions=1
    ).selectExpr(
        *(f"bit_get(id, {bit}) = 1 AS {flag}" for bit, flag in enumerate(flags))
    )
    counts = (
        union_all([event_signals, all_combinations])
        .groupBy(*flags)
        .agg(
            F.expr("count(event_id) AS transaction_count"),
            F.expr("count(is_fraud) AS judged"),
            F.expr("count_if(is_fraud) AS frauds"),
        )
    )
    fraud_rate = F.try_divide("frauds", "judged").alias("fraud_rate")
    return with_points(counts).select(
        join_with_commas("reasons"),
        "risk_score",
        "risk_label",
        "transaction_count",
        "judged",
        "frauds",
        fraud_rate,
    )


def roc_auc(labelled_scores: DataFrame, *score_columns: str) -> DataFrame:
    """Compute the exact ROC AUC of each score column. ``labelled_scores`` is read several times."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in score_columns)
    unpivoted = labelled_scores.selectExpr(
        "is_fraud", f"stack({len(score_columns)}, {stack_args}) AS (score_name, score)"
    )
    sequences = Sequences.of(
        count_verdicts_by(unpivoted, "score_name", "score"), ["score_name"], ["score"]
    )
    score_counts = sequences.before(
        honest_below=sum_scan(F.expr("judged - frauds"))
    ).rows
    score_counts = score_counts.selectExpr(
        "*", "honest_below + (judged - frauds) / 2 AS outranked"
    )
    return score_counts.groupBy("score_name").agg(
        F.expr("sum(judged) AS judged"),
        F.expr("sum(frauds) AS frauds"),
        F.expr(
            "try_divide(sum(frauds * outranked), double(sum(frauds)) * sum(judged - frauds)) AS area_under_roc"
        ),
    )
