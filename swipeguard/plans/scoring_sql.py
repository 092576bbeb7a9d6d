"""Reference SQL queries for the jobs in ``scoring``."""

from swipeguard.plans import shared_sql as sql

SCORE_HISTORY = f"""
    SELECT event_id, card_id, high_amount, foreign_country, new_device, atm_anomaly, risk_score, risk_label, reasons
    FROM {sql.SCORED_HISTORY}"""

SCORE_WITH_KNOWN_DEVICES = f"""
    SELECT event_id, card_id, home_device, remembered, risk_score, risk_label, reasons
    FROM {sql.scored(sql.with_saved_device(sql.with_first_device(sql.HISTORY, sql.HISTORY_ORDER)))}"""

ALERT_HISTORY = f"""
    SELECT {sql.derived_id("alert", "risk_event_id")} AS alert_id, risk_event_id, event_id AS transaction_event_id,
           card_id, risk_score, {sql.SEVERITY} AS severity, {sql.ACTION} AS action, reasons
    FROM (SELECT *, {sql.derived_id("risk", "event_id")} AS risk_event_id FROM {sql.SCORED_HISTORY})"""

HOME_DEVICES = f"""
    SELECT card_id, device_id AS home_device, event_id AS first_event_id, transaction_timestamp AS first_seen
    FROM {sql.HISTORY}
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY {sql.HISTORY_ORDER}) = 1"""

MERGE_KNOWN_DEVICES = f"""
    SELECT card_id, home_device, first_event_id, true AS added
    FROM ({HOME_DEVICES}) ANTI JOIN known_devices USING (card_id)
    UNION ALL
    SELECT card_id, device_id, NULL, false FROM known_devices"""

HISTORY_TO_AUDIT_REPORT = f"""
    SELECT event_id, card_id, amount, country, risk_score::DECIMAL(4,2) AS risk_score, risk_label,
           {sql.SEVERITY} AS severity, {sql.ACTION} AS action
    FROM {sql.storable_history(sql.SCORED_HISTORY)}"""
