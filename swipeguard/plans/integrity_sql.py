"""Reference SQL for the expected results of the jobs in ``integrity``."""

from swipeguard.plans import shared_sql as sql

_ORIGINAL_TRANSACTIONS = f"""(
    SELECT event_id, card_id, transaction_timestamp, country, device_id,
           {sql.text("transaction_type")} AS transaction_type,
           coalesce({sql.number("amount")}, amount::DOUBLE) AS amount
    FROM {sql.with_parsed_event("stored_transactions")})"""
_RESCORED = sql.scored(sql.with_first_device(_ORIGINAL_TRANSACTIONS, sql.HISTORY_ORDER))

BACKFILL_MISSING_SCORES = f"""
    WITH handled(id) AS (
        SELECT transaction_event_id FROM stored_risk_scores UNION SELECT transaction_event_id FROM stored_alerts
        UNION SELECT {sql.text("transaction_event_id")} FROM {sql.MESSAGES} WHERE topic IN ('risk_scores', 'alerts'))
    SELECT event_id AS transaction_event_id, {sql.derived_id("risk", "event_id")} AS risk_event_id, card_id,
           risk_score, risk_label, reasons
    FROM {_RESCORED} ANTI JOIN handled ON lower(id) = lower(event_id)"""

BACKFILL_MISSING_ALERTS = f"""
    WITH handled(id) AS (
        SELECT risk_event_id FROM stored_alerts UNION SELECT {sql.text("risk_event_id")} FROM {sql.topic("alerts")})
    SELECT risk_event_id, {sql.derived_id("alert", "risk_event_id")} AS alert_id, transaction_event_id, card_id,
           risk_score, {sql.SEVERITY} AS severity, {sql.ACTION} AS action, {sql.joined_list("reasons")} AS reasons
    FROM {sql.with_parsed_event("stored_risk_scores")} ANTI JOIN handled ON lower(id) = lower(risk_event_id)
    WHERE {sql.KNOWN_LABEL}"""

STORED_SCORE_AUDIT = f"""
    SELECT risk_event_id, transaction_event_id, s.risk_score AS stored_score, s.risk_label AS stored_label,
           e.risk_score::DECIMAL(4,2) AS expected_score, e.risk_label AS expected_label, reasons AS expected_reasons
    FROM stored_risk_scores s JOIN {_RESCORED} e ON event_id = transaction_event_id
    WHERE stored_score IS DISTINCT FROM expected_score OR stored_label IS DISTINCT FROM expected_label"""

BROKEN_CHAINS = f"""
    WITH transactions AS (
        SELECT *, (SELECT count(*) FROM stored_risk_scores WHERE transaction_event_id = event_id) AS n
        FROM stored_transactions),
    scores AS (
        SELECT *, (SELECT count(*) FROM stored_alerts a WHERE a.risk_event_id = s.risk_event_id) AS n
        FROM stored_risk_scores s),
    findings(table_name, row_id, problem, card_id) AS (
        SELECT 'transactions', event_id, CASE WHEN n = 0 THEN 'no_score' WHEN n > 1 THEN 'several_scores' END, card_id
        FROM transactions
        UNION ALL
        SELECT 'risk_scores', risk_event_id,
               unnest([if(event_id IS NULL, 'no_transaction', NULL), if(t.card_id != s.card_id, 'other_card', NULL),
                       if(n = 0 AND {sql.KNOWN_LABEL}, 'no_alert', NULL), if(n > 1, 'several_alerts', NULL)]), s.card_id
        FROM scores s LEFT JOIN stored_transactions t ON event_id = transaction_event_id
        UNION ALL
        SELECT 'alerts', alert_id,
               unnest([if(s.card_id IS NULL, 'no_score', NULL), if(event_id IS NULL, 'no_transaction', NULL),
                       if(s.card_id != a.card_id, 'other_card', NULL),
                       if(s.card_id IS NULL OR severity = {sql.SEVERITY} AND action = {sql.ACTION},
                          NULL, 'off_policy')]),
               a.card_id
        FROM stored_alerts a LEFT JOIN stored_risk_scores s USING (risk_event_id)
        LEFT JOIN stored_transactions t ON event_id = a.transaction_event_id)
    SELECT * FROM findings WHERE problem IS NOT NULL"""


def _is_linked(id_column: str, foreign_key: str, topic: str) -> str:
    return f"""lower({id_column}) IN (
        SELECT lower({foreign_key}) FROM stored_{topic} UNION SELECT lower({sql.text(foreign_key)}) FROM {sql.topic(topic)})"""


_STAGE_INPUTS = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, topic, {sql.LOG_ORDER}, ({is_processed}) IS NOT TRUE AS waits FROM {relation} WHERE problems = ''"
    for stage, relation, is_processed in [
        (
            "scoring",
            sql.SCORING_MESSAGES,
            _is_linked("event_id", "transaction_event_id", "risk_scores"),
        ),
        (
            "alerting",
            f"(SELECT * FROM {sql.ALERTING_MESSAGES} WHERE {sql.KNOWN_LABEL})",
            _is_linked("risk_event_id", "risk_event_id", "alerts"),
        ),
        *(
            (
                "storage",
                sql.STORAGE_MESSAGES[name],
                f"{key} IN (SELECT {key} FROM stored_{name})",
            )
            for name, key in sql.PRIMARY_KEYS.items()
        ),
    ]
)

STAGE_BACKLOG = f"""
    SELECT stage, topic, msg_partition, count(*) AS messages, count(*) FILTER (waits) AS waiting,
           min(msg_offset) FILTER (waits) AS first_waiting_offset, min(appended_at) FILTER (waits) AS waiting_since,
           max(msg_offset) AS last_offset
    FROM ({_STAGE_INPUTS}) GROUP BY ALL"""

LOG_TABLE_RECONCILIATION = " UNION ALL ".join(
    f"""
    SELECT topic, row_id, messages, payloads, first_appended_at, last_appended_at,
           CASE WHEN raw_event IS NULL THEN 'missing' WHEN raw_event = first_text THEN 'same'
                ELSE 'different' END AS status
    FROM (SELECT topic, lower({sql.uuid(key)}) AS row_id, count(*) AS messages, count(DISTINCT msg_value) AS payloads,
                 min(appended_at) AS first_appended_at, max(appended_at) AS last_appended_at,
                 first(raw_event ORDER BY {sql.LOG_ORDER}) AS first_text
          FROM {sql.topic(name)} GROUP BY 1, 2)
    LEFT JOIN stored_{name} ON {key} = row_id WHERE row_id IS NOT NULL"""
    for name, key in sql.PRIMARY_KEYS.items()
)
