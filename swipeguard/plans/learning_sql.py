"""Reference SQL for the expected results of the jobs in ``learning`` that can be expressed in SQL."""

from swipeguard.plans import shared_sql as sql

# Isotonic regression (max-min formula): max over start <= score of min over end >= score of the mean on [start, end].
CALIBRATE_RISK_SCORE = f"""
    WITH levels AS (
        SELECT points AS risk_points, count(*) AS judged, count(*) FILTER (is_fraud) AS frauds
        FROM {sql.HISTORY_WITH_VERDICTS} GROUP BY points),
    means AS (
        SELECT b.*, a.risk_points AS from_points, sum(b.frauds) OVER w / sum(b.judged) OVER w AS mean
        FROM levels a JOIN levels b ON a.risk_points <= b.risk_points
        WINDOW w AS (PARTITION BY a.risk_points ORDER BY b.risk_points))
    SELECT risk_points, judged, frauds, max(least_mean) AS fraud_probability
    FROM (SELECT *, min(mean) OVER (PARTITION BY from_points ORDER BY risk_points DESC) AS least_mean FROM means)
    GROUP BY ALL"""

FRAUD_PATTERN_MINING = f"""
    WITH described AS (
        SELECT is_fraud, list_filter([
                   'amount=' || CASE WHEN amount < 5 THEN 'tiny' WHEN amount < 500 THEN 'normal'
                                     WHEN amount < 800 THEN 'large' ELSE 'high' END,
                   'category=' || merchant_category, 'country=' || country, 'type=' || transaction_type,
                   'quarter=' || hour(transaction_timestamp AT TIME ZONE 'UTC') // 6
               ], lambda trait: trait IS NOT NULL) AS traits
        FROM {sql.TIMED_HISTORY} JOIN fraud_verdicts USING (event_id) WHERE is_fraud IS NOT NULL),
    subsets AS (
        SELECT is_fraud, list_filter(traits, lambda trait, place: mask & (1 << (place - 1)) > 0) AS subset
        FROM (SELECT *, unnest(range(1, 1 << len(traits))) AS mask FROM described))
    SELECT array_to_string(subset, '&') AS pattern, len(subset)::INT AS trait_count,
           count(*) FILTER (is_fraud) AS frauds, count(*) AS judged,
           avg(is_fraud::INT) / (SELECT avg(is_fraud::INT) FROM described) AS lift
    FROM subsets GROUP BY subset
    HAVING frauds > 0 AND 50 * frauds >= (SELECT count(*) FROM described WHERE is_fraud)"""
