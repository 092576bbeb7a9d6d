"""Reference SQL queries for the jobs in ``reports``."""

from swipeguard.plans import shared_sql as sql

TABLE_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM stored_{name}"
    for name in sql.PRIMARY_KEYS
)

RECENT_CRITICAL_ALERTS = """
    SELECT alert_id, card_id, severity, action, created_at FROM stored_alerts
    WHERE severity = 'CRITICAL' ORDER BY created_at DESC, alert_id LIMIT 10"""

AUDIT_TRAIL = """
    SELECT event_id, stored_transactions.card_id, amount, country, risk_score, risk_label, severity, action,
           transaction_timestamp, stored_risk_scores.risk_event_id, alert_id
    FROM stored_risk_scores JOIN stored_alerts USING (transaction_event_id)
    JOIN stored_transactions ON event_id = transaction_event_id"""

RECENT_AUDIT_TRAIL = f"""
    SELECT * EXCLUDE (transaction_timestamp, risk_event_id, alert_id) FROM ({AUDIT_TRAIL})
    ORDER BY transaction_timestamp DESC, event_id, risk_event_id, alert_id LIMIT 10"""

RESTORE_EVENTS = f"""
    SELECT 'transactions' AS table_name, event_id AS row_id, card_id,
           {sql.text("transaction_type")} AS transaction_type, {sql.text("merchant_category")} AS merchant_category,
           {sql.text("source")} AS source, NULL AS risk_score, NULL AS reasons
    FROM {sql.with_parsed_event("stored_transactions")}
    UNION ALL
    SELECT 'risk_scores', risk_event_id, card_id, NULL, NULL, NULL, NULL, {sql.joined_list("reasons")}
    FROM {sql.with_parsed_event("stored_risk_scores")}
    UNION ALL
    SELECT 'alerts', alert_id, card_id, NULL, NULL, NULL, {sql.number("risk_score")}, {sql.joined_list("reasons")}
    FROM {sql.with_parsed_event("stored_alerts")}"""

TRANSACTION_OUTCOMES = f"""
    SELECT event_id, t.card_id, if(alert_id IS NULL, 'timed_out', {sql.OUTCOME}) AS outcome, alert_id, severity, action,
           epoch_us(a.created_at) - epoch_us(transaction_timestamp) AS wait_micros
    FROM stored_transactions t LEFT JOIN stored_alerts a
      ON transaction_event_id = event_id AND a.created_at >= transaction_timestamp
     AND a.created_at < transaction_timestamp + INTERVAL 30 SECONDS
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY a.created_at, alert_id) = 1"""

CARD_HISTORY = """
    WITH events(card_id, stage, table_name, row_id, transaction_event_id, event_time, detail) AS (
        SELECT card_id, 1, 'transactions', event_id, event_id, transaction_timestamp, country FROM stored_transactions
        UNION ALL
        SELECT card_id, 2, 'risk_scores', risk_event_id, transaction_event_id, evaluated_at, risk_label
        FROM stored_risk_scores
        UNION ALL
        SELECT card_id, 3, 'alerts', alert_id, transaction_event_id, created_at, action FROM stored_alerts)
    SELECT card_id, row_number() OVER (PARTITION BY card_id ORDER BY event_time, stage, row_id) AS step,
           table_name, row_id, transaction_event_id, event_time, detail
    FROM events SEMI JOIN card_inquiries USING (card_id)"""

TRANSACTIONS_BETWEEN = """
    SELECT event_id, card_id, transaction_timestamp, amount, country, device_id FROM stored_transactions
    WHERE transaction_timestamp >= '2026-06-08 06:00:00+00' AND transaction_timestamp < '2026-06-15 00:00:00+00'"""

SCORES_FOR_TRANSACTIONS = f"""
    SELECT risk_event_id, transaction_event_id, card_id, risk_score, risk_label, evaluated_at FROM stored_risk_scores
    WHERE transaction_event_id IN (SELECT event_id FROM ({TRANSACTIONS_BETWEEN}))"""

INQUIRY_SCORES = """
    WITH latest AS (
        SELECT *, count(*) OVER (PARTITION BY transaction_event_id) AS scores FROM stored_risk_scores
        QUALIFY row_number() OVER (PARTITION BY transaction_event_id
                                   ORDER BY evaluated_at DESC, risk_event_id DESC) = 1)
    SELECT inquiry_id, event_id, transaction_timestamp, amount, coalesce(scores, 0) AS score_count,
           risk_event_id, risk_score, risk_label
    FROM card_inquiries JOIN stored_transactions USING (card_id) LEFT JOIN latest ON transaction_event_id = event_id
    WHERE coalesce(from_time <= transaction_timestamp, true) AND coalesce(transaction_timestamp < to_time, true)"""

REVIEW_QUEUE = """
    WITH warned AS (
        SELECT *, count(*) OVER (PARTITION BY transaction_event_id) AS warnings FROM stored_alerts
        WHERE severity = 'WARNING'
        QUALIFY row_number() OVER (PARTITION BY transaction_event_id ORDER BY created_at, alert_id) = 1)
    SELECT w.transaction_event_id,
           row_number() OVER (ORDER BY risk_score DESC NULLS LAST, amount DESC NULLS LAST, w.created_at, alert_id)
               AS queue_position,
           alert_id, w.card_id, w.created_at, warnings, risk_score, amount
    FROM warned w LEFT JOIN stored_risk_scores USING (risk_event_id)
    LEFT JOIN stored_transactions ON event_id = w.transaction_event_id"""
