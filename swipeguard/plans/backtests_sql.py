"""Reference SQL for the expected results of the jobs in ``backtests`` that use no random sampling."""

from swipeguard.plans import shared_sql as sql

_SCORED_BY_POLICY = f"""(
    SELECT *, CASE WHEN new_points >= high_from THEN 'HIGH' WHEN new_points >= medium_from THEN 'MEDIUM'
                   ELSE 'LOW' END AS new_label
    FROM (SELECT *, least(100, if(amount >= high_amount_from, high_amount_points, 0)
                             + if(country IS DISTINCT FROM home_country, foreign_points, 0)
                             + if(new_device, new_device_points, 0)
                             + if(transaction_type = 'atm_withdrawal' AND amount >= atm_amount_from, atm_points, 0))
                        AS new_points
          FROM (SELECT *, unnest((SELECT list(p) FROM risk_policies p), max_depth := 2) FROM {sql.SCORED_HISTORY})))"""

POLICY_SWEEP = f"""
    SELECT policy_id, count(*) FILTER (new_label = 'LOW') AS low, count(*) FILTER (new_label = 'MEDIUM') AS medium,
           count(*) FILTER (new_label = 'HIGH') AS high, coalesce(sum(new_points), 0)::BIGINT AS total_points,
           count(*) FILTER (new_label != 'LOW' AND is_fraud) AS fraud_flagged,
           count(*) FILTER (new_label = 'HIGH' AND NOT is_fraud) AS honest_blocked
    FROM risk_policies LEFT JOIN {_SCORED_BY_POLICY} USING (policy_id) LEFT JOIN fraud_verdicts USING (event_id)
    GROUP BY policy_id"""

RESCORE_CHANGES = f"""
    SELECT event_id, card_id, risk_score AS old_score, risk_label AS old_label, new_points / 100 AS new_score, new_label
    FROM {_SCORED_BY_POLICY}
    WHERE policy_id = (SELECT min(policy_id) FROM risk_policies) AND new_label != risk_label"""

SCORE_PRECISION_RECALL = f"""
    SELECT *, true_positives / nullif(true_positives + false_positives, 0) AS fraud_precision,
           true_positives / nullif(true_positives + false_negatives, 0) AS fraud_recall
    FROM (SELECT cutoff::INT AS cutoff_points,
                 count(*) FILTER (points >= cutoff AND is_fraud) AS true_positives,
                 count(*) FILTER (points >= cutoff AND NOT is_fraud) AS false_positives,
                 count(*) FILTER (points < cutoff AND is_fraud) AS false_negatives,
                 count(*) FILTER (points < cutoff AND NOT is_fraud) AS true_negatives
          FROM (SELECT *, unnest(range(0, 101, 10)) AS cutoff
                FROM (SELECT points, is_fraud FROM {sql.HISTORY_WITH_VERDICTS} UNION ALL SELECT NULL, NULL))
          GROUP BY cutoff)"""

_COMBINATIONS = """(
    SELECT n & 1 > 0 AS high_amount, n & 2 > 0 AS foreign_country, n & 4 > 0 AS new_device, n & 8 > 0 AS atm_anomaly
    FROM range(16) numbers(n))"""

SIGNAL_COMBINATIONS = f"""
    SELECT reasons, c.risk_score, c.risk_label, count(event_id) AS transaction_count, count(is_fraud) AS judged,
           count(*) FILTER (is_fraud) AS frauds, avg(is_fraud::INT) AS fraud_rate
    FROM {sql.with_risk_labels(_COMBINATIONS)} c LEFT JOIN {sql.SCORED_HISTORY} s USING (reasons)
    LEFT JOIN fraud_verdicts USING (event_id) GROUP BY ALL"""
