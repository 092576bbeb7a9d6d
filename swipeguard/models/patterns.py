"""Signal discovery from verdicts: frequent fraud patterns, and rule induction for missed fraud."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from swipeguard.functions.draws import RandomDraws
from swipeguard.functions.times import DAY, HOUR
from swipeguard.operators.behaviour import with_event_time_micros
from swipeguard.operators.evaluation import events_with_verdicts, count_verdicts_by
from swipeguard.policy import (
    CATEGORIES,
    CATEGORIES_BY_TYPE,
    DEFAULT_RISK_POLICY,
    RiskPolicy,
    Signal,
)
from swipeguard.schemas import FORM_COLUMNS
from swipeguard.sources.folders import materialize

RULE_SCHEMA = (
    "rule_rank INT, signal_name STRING, description STRING, condition STRING, points INT, "
    "judged BIGINT, frauds BIGINT, holdout_judged BIGINT, holdout_frauds BIGINT"
)
_VERDICT_AGGREGATES = ("sum(judged) AS judged", "sum(frauds) AS frauds")
_UTC_HOUR = "pmod(unix_seconds(transaction_timestamp), 86400) DIV 3600"
_NEW_DEVICE = "device_id IS DISTINCT FROM home_device"
_AMOUNT_THRESHOLDS = (2, 5, 20, 50, 100, 200, 400)

# Candidate predicates, mapping description to SQL. A rule uses at most one from each group.
_PREDICATE_GROUPS = (
    {
        f"amount {operator} {threshold}": f"amount {operator} {threshold}"
        for threshold in _AMOUNT_THRESHOLDS
        for operator in ("<", ">=")
    },
    {f"type is {name}": f"transaction_type = '{name}'" for name in CATEGORIES_BY_TYPE}
    | {f"category is {name}": f"merchant_category = '{name}'" for name in CATEGORIES},
    {
        f"from {start}:00 to {start + hours}:00 UTC": f"{_UTC_HOUR} BETWEEN {start} AND {start + hours - 1}"
        for hours in (3, 6, 9)
        for start in range(0, 25 - hours, 3)
    },
    {"on a new device": _NEW_DEVICE}
    | {
        f"{prefix} {hours} h of first using a new device": f"{_NEW_DEVICE} AND device_age {comparison} {hours * 3600}"
        for prefix, comparison in (("within", "<"), ("again within", "BETWEEN 1 AND"))
        for hours in (1, 48)
    },
)


def frequent_fraud_patterns(
    transactions: DataFrame, verdicts: DataFrame, min_support_percent: int = 2
) -> DataFrame:
    """Return every feature itemset found in at least ``min_support_percent`` percent of fraud rows, with its lift.

    A row has at most five features, so a cube over the distinct feature rows counts all itemsets exactly.
    """
    feature_exprs = {
        "amount": "CASE WHEN amount < 5 THEN 'tiny' WHEN amount < 500 THEN 'normal' "
        "WHEN amount < 800 THEN 'large' ELSE 'high' END",
        "category": "merchant_category",
        "country": "country",
        "type": "transaction_type",
        "quarter": f"pmod(time, {DAY}) DIV {6 * HOUR}",
    }
    labelled = with_event_time_micros(
        events_with_verdicts(transactions, verdicts), "is_fraud", *FORM_COLUMNS
    )
    features = labelled.selectExpr(
        "is_fraud",
        *(f"concat('{name}=', {sql}) AS {name}" for name, sql in feature_exprs.items()),
    )
    itemset_size_sql = " + ".join(f"(1 - grouping({name}))" for name in feature_exprs)
    cube = (
        count_verdicts_by(features, *feature_exprs)
        .cube(*feature_exprs)
        .agg(
            *map(F.expr, _VERDICT_AGGREGATES),
            F.expr(f"{itemset_size_sql} AS trait_count"),
        )
    )
    itemsets = materialize(
        cube.filter(
            f"size(array_compact(array({', '.join(feature_exprs)}))) = trait_count"
        ),
        "trait-sets",
    )
    total_labelled, total_frauds = itemsets.filter("trait_count = 0").select(
        "judged", "frauds"
    ).first() or (0, 0)
    return itemsets.filter(
        f"trait_count > 0 AND frauds > 0 AND 100 * frauds >= {min_support_percent * total_frauds}"
    ).selectExpr(
        f"concat_ws('&', {', '.join(feature_exprs)}) AS pattern",
        "trait_count",
        "frauds",
        "judged",
        f"try_divide(frauds / judged * {total_labelled}, {total_frauds}) AS lift",
    )


def learn_rules(
    labelled: DataFrame,
    policy: RiskPolicy = DEFAULT_RISK_POLICY,
    max_rules: int = 6,
    max_predicates: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Learn a short list of rules for the fraud that ``policy`` labels LOW, using sequential covering.

    ``labelled`` holds scored transactions with their ``device_age`` and verdict.

    The baseline is the precision of the MEDIUM label, which already sends transactions to review.
    Each rule is the conjunction of up to ``max_predicates`` predicates that covers the most remaining
    frauds in excess of that baseline, minus a margin for noise. A quarter of the cards, sampled using
    ``seed``, is held out for evaluation. A rule's counts exclude rows covered by earlier rules. Its
    points start at the MEDIUM threshold and increase towards HIGH with its precision.
    """
    group_columns = [f"tests_{index}" for index in range(len(_PREDICATE_GROUPS))]
    match_exprs = [
        ", ".join(
            f"IF({sql}, '{description}', '')" for description, sql in predicates.items()
        )
        for predicates in _PREDICATE_GROUPS
    ]
    with_holdout = labelled.withColumn(
        "holdout", RandomDraws(seed, "rules", "card_id").chance("holdout", 0.25)
    )
    predicate_matches = with_holdout.filter("risk_label != 'HIGH'").selectExpr(
        "is_fraud",
        "risk_label = 'LOW' AS missed",
        "holdout",
        *(
            f"array_remove(array({exprs}), '') AS {column}"
            for exprs, column in zip(match_exprs, group_columns)
        ),
    )
    verdict_counts = materialize(
        count_verdicts_by(predicate_matches, "missed", "holdout", *group_columns),
        "rule-cells",
    )
    total_missed, holdout_missed, baseline_precision = verdict_counts.selectExpr(
        "coalesce(sum(IF(missed, frauds, 0)), 0)",
        "coalesce(sum(IF(missed AND holdout, frauds, 0)), 0)",
        "coalesce((sum(IF(missed OR holdout, 0, frauds)) + 1) / (sum(IF(missed OR holdout, 0, judged)) + 2), 0.5D)",
    ).first()

    predicate_sql = {
        description: sql
        for predicates in _PREDICATE_GROUPS
        for description, sql in predicates.items()
    }
    uncovered = verdict_counts.filter("missed")
    rules = []
    while len(rules) < max_rules and (
        best := _best_rule(uncovered, group_columns, max_predicates, baseline_precision)
    ):
        rank = len(rules) + 1
        precision_gain = max(
            0,
            (best.frauds / (best.judged + 1) - baseline_precision)
            / (1 - baseline_precision),
        )
        points = policy.medium_from + 5 * math.floor(
            (policy.high_from - policy.medium_from) * precision_gain / 5
        )
        condition = " AND ".join(
            predicate_sql[description] for description in best.tests
        )
        rule_counts = (
            best.judged,
            best.frauds,
            best.holdout_judged,
            best.holdout_frauds,
        )
        rules.append(
            (
                rank,
                f"LEARNED_{rank}",
                ", ".join(best.tests),
                condition,
                points,
                *rule_counts,
            )
        )
        uncovered = uncovered.filter(
            F.size(F.array_except(F.lit(best.tests), F.concat(*group_columns))) > 0
        )
    return labelled.sparkSession.createDataFrame(rules, RULE_SCHEMA).selectExpr(
        "*",
        "frauds / judged AS fraud_precision",
        "try_divide(holdout_frauds, holdout_judged) AS holdout_precision",
        f"try_divide(frauds + holdout_frauds, {total_missed}) AS missed_fraud_share",
        f"try_divide(holdout_frauds, {holdout_missed}) AS holdout_missed_fraud_share",
    )


def _best_rule(
    verdict_counts: DataFrame,
    group_columns: list[str],
    max_predicates: int,
    baseline_precision: float,
) -> Row | None:
    """Aggregate counts per candidate rule and return the rule with the highest positive gain, or None."""
    exploded = verdict_counts.repartition(
        verdict_counts.sparkSession.sparkContext.defaultParallelism, *group_columns
    )
    for column in group_columns:
        exploded = exploded.withColumn(column, F.explode(F.array_append(column, "")))
    predicates = F.array_remove(F.array(*group_columns), "")
    candidates = (
        exploded.filter(F.size(predicates).between(1, max_predicates))
        .groupBy(*group_columns)
        .agg(
            *(
                F.expr(f"sum(IF(holdout, 0, {name})) AS {name}")
                for name in ("judged", "frauds")
            ),
            *(
                F.expr(f"sum(IF(holdout, {name}, 0)) AS holdout_{name}")
                for name in ("judged", "frauds")
            ),
        )
    )
    margin_sql = f"sqrt(judged * {baseline_precision * (1 - baseline_precision)}D) + size(tests) / 2"
    scored = candidates.withColumn("tests", predicates).selectExpr(
        "*", f"frauds - judged * {baseline_precision}D - ({margin_sql}) AS gain"
    )
    return scored.filter("gain > 0").orderBy(F.desc("gain"), "tests").first()


def rules_to_signals(rules: Iterable[Row]) -> tuple[Signal, ...]:
    """Convert learned rules to the ``extra_signals`` of a ``RiskPolicy``."""
    return tuple(
        Signal(rule.signal_name, rule.points, rule.condition) for rule in rules
    )
