"""Reference SQL for the expected results of the jobs in ``monitoring`` once all input has been processed."""

from swipeguard.plans import shared_sql as sql

STREAM_DEDUPLICATE_TRANSACTIONS = f"""
    SELECT lower({sql.uuid("event_id")}) AS event_id, msg_partition, msg_offset, appended_at, raw_event
    FROM {sql.topic("transactions")} WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {sql.LOG_ORDER}) = 1"""

STREAM_HOURLY_LABEL_COUNTS = f"""
    WITH events AS (
        SELECT lower({sql.uuid("risk_event_id")}) AS id, {sql.time("evaluated_at")} AS evaluated_at,
               {sql.text("risk_label")} AS risk_label, {sql.number("risk_score")} AS risk_score
        FROM {sql.topic("risk_scores")} WHERE id IS NOT NULL AND evaluated_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.LOG_ORDER}) = 1)
    SELECT date_trunc('hour', evaluated_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, risk_label,
           count(*) AS event_count, avg(risk_score) AS mean_score, max(risk_score) AS max_score
    FROM events GROUP BY ALL"""

STREAM_CARD_VELOCITY = f"""
    SELECT card_id, make_timestamp((t // 300000000 - back) * 300000000) AT TIME ZONE 'UTC' AS window_start,
           count(*) AS transaction_count, sum(amount) AS total_amount,
           count(*) FILTER (country IS DISTINCT FROM 'US') AS foreign_count
    FROM (SELECT *, unnest([0, 1]) AS back FROM {sql.TIMED_HISTORY}) GROUP BY ALL HAVING count(*) >= 3"""

STREAM_CARD_SESSIONS = f"""
    WITH gaps AS (SELECT *, t - lag(t) OVER (PARTITION BY card_id ORDER BY t) AS gap FROM {sql.TIMED_HISTORY}),
    numbered AS (SELECT *, sum(if(gap <= 1800000000, 0, 1)) OVER (PARTITION BY card_id ORDER BY t) AS session FROM gaps)
    SELECT card_id, min(transaction_timestamp) AS started_at, max(transaction_timestamp) AS ended_at,
           count(*) AS transaction_count, sum(amount) AS total_amount, count(DISTINCT device_id) AS device_count
    FROM numbered GROUP BY card_id, session"""

STREAM_CARD_STATUS = """
    SELECT card_id, CASE WHEN bool_or(action = 'BLOCK_CARD') THEN 'blocked'
                         WHEN bool_or(action = 'REVIEW_TRANSACTION') THEN 'review' ELSE 'clear' END AS status,
           min(created_at) FILTER (action = 'BLOCK_CARD') AS blocked_at, count(*) AS alert_count,
           last(alert_id ORDER BY created_at, alert_id) AS last_alert_id,
           last(action ORDER BY created_at, alert_id) AS last_action, max(created_at) AS last_alert_at
    FROM stored_alerts GROUP BY card_id"""

STREAM_AUDIT_TRAIL = """
    SELECT alert_id, risk_event_id, event_id, t.card_id, amount, risk_score, risk_label, severity, action
    FROM stored_alerts JOIN stored_risk_scores s USING (risk_event_id)
    JOIN stored_transactions t ON event_id = s.transaction_event_id"""

STREAM_ALERT_COOLDOWN = f"""
    WITH RECURSIVE serious AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY card_id, severity ORDER BY {sql.LOG_ORDER}) AS n
        FROM (SELECT msg_partition, msg_offset, {sql.text("card_id")} AS card_id, {sql.text("severity")} AS severity,
                     appended_at
              FROM {sql.topic("alerts")})
        WHERE card_id IS NOT NULL AND severity IN ('WARNING', 'CRITICAL')),
    notified AS (
        SELECT *, 0::BIGINT AS held_back FROM serious WHERE n = 1
        UNION ALL
        SELECT s.*, s.n - previous.n - 1 FROM notified previous JOIN serious s
          ON s.card_id = previous.card_id AND s.severity = previous.severity
         AND s.appended_at >= previous.appended_at + INTERVAL 60 MINUTES
        QUALIFY row_number() OVER (PARTITION BY s.card_id, s.severity ORDER BY s.n) = 1)
    SELECT * EXCLUDE (n) FROM notified"""
