"""Reference SQL queries for the output of the jobs in ``services`` once all input is consumed."""

from swipeguard.plans import shared_sql as sql
from swipeguard.plans.messages_sql import DECODE_ALERT_EVENTS

RISK_SCORING_SERVICE = f"""
    SELECT msg_partition, msg_offset, {sql.derived_id("risk", "event_id")} AS risk_event_id,
           event_id AS transaction_event_id, card_id, risk_score, risk_label, reasons
    FROM {sql.SCORED_MESSAGES}"""

_MESSAGES_SINCE_START = f"(SELECT * FROM {sql.SCORING_MESSAGES} WHERE problems = '' AND appended_at >= '2026-06-26 00:00:00+00')"

WARM_START_SCORING_STREAM = f"""
    SELECT msg_partition, msg_offset, event_id AS transaction_event_id, card_id, home_device, risk_score, risk_label,
           reasons
    FROM {sql.scored(sql.with_saved_device(sql.with_first_device(_MESSAGES_SINCE_START, sql.LOG_ORDER)))}"""

ALERTING_SERVICE = f"""
    SELECT msg_partition, msg_offset, {sql.derived_id("alert", "risk_event_id")} AS alert_id, risk_event_id,
           transaction_event_id, card_id, risk_score, {sql.SEVERITY} AS severity, {sql.ACTION} AS action, reasons
    FROM {sql.ALERTING_MESSAGES} WHERE problems = '' AND {sql.KNOWN_LABEL}"""

TAIL_ALERTS = f"""
    SELECT * EXCLUDE (malformed, missing_fields, bad_fields)
    FROM ({DECODE_ALERT_EVENTS} WHERE appended_at >= '2026-06-14 00:00:00+00') WHERE NOT malformed"""


def _storage_outcomes(messages_by_topic: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT topic, msg_partition, msg_offset,
               CASE WHEN row_id IS NULL THEN 'rejected'
                    WHEN row_id IN (SELECT {key} FROM stored_{name}) THEN 'duplicate'
                    WHEN row_number() OVER (PARTITION BY row_id ORDER BY {sql.LOG_ORDER}) > 1 THEN 'duplicate'
                    ELSE 'inserted' END AS outcome, row_id
        FROM (SELECT *, if(problems = '', {key}, NULL) AS row_id FROM {messages_by_topic[name]})"""
        for name, key in sql.PRIMARY_KEYS.items()
    )


PERSISTENCE_SERVICE = f"""
    {_storage_outcomes(sql.STORAGE_MESSAGES)}
    UNION ALL
    SELECT DISTINCT topic, msg_partition, msg_offset, 'skipped', NULL FROM topic_messages
    WHERE topic NOT IN {tuple(sql.PRIMARY_KEYS)}"""

PERSIST_TO_DATABASE = f"""
    SELECT topic AS table_name, event_id AS row_id, event_id AS transaction_event_id, card_id, timestamp AS event_time
    FROM {sql.DEDUPLICATED_STORAGE_MESSAGES["transactions"]}
    UNION ALL
    SELECT topic, risk_event_id, transaction_event_id, card_id, evaluated_at FROM {sql.DEDUPLICATED_STORAGE_MESSAGES["risk_scores"]}
    UNION ALL
    SELECT topic, alert_id, transaction_event_id, card_id, created_at FROM {sql.DEDUPLICATED_STORAGE_MESSAGES["alerts"]}"""

DETECT_AND_STORE_END_TO_END = f"""
    WITH scores AS (
        SELECT lower(event_id) AS id, risk_score::DECIMAL(4,2) AS risk_score, risk_label FROM {sql.SCORED_MESSAGES}
        WHERE length(card_id) <= 50 QUALIFY row_number() OVER (PARTITION BY id ORDER BY {sql.LOG_ORDER}) = 1)
    SELECT event_id, card_id, amount, country, risk_score, risk_label,
           {sql.SEVERITY} AS severity, {sql.ACTION} AS action
    FROM {sql.DEDUPLICATED_STORAGE_MESSAGES["transactions"]} JOIN scores ON id = event_id"""

AWAIT_ALERTS_STREAM = f"""
    WITH answers AS (
        SELECT lower({sql.text("transaction_event_id")}) AS id, {sql.text("alert_id")} AS alert_id,
               {sql.text("severity")} AS severity, {sql.text("action")} AS action, {sql.LOG_ORDER}
        FROM {sql.topic("alerts")})
    SELECT event_id, card_id, if(id IS NULL, 'timed_out', {sql.OUTCOME}) AS outcome, alert_id, severity, action,
           epoch_us(appended_at) - epoch_us(transaction_timestamp) AS wait_micros
    FROM stored_transactions LEFT JOIN answers
      ON id = lower(event_id) AND appended_at >= transaction_timestamp
     AND appended_at < transaction_timestamp + INTERVAL 30 SECONDS
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {sql.LOG_ORDER}) = 1"""

ALERT_OUTAGE_WATCH = """
    WITH times AS (SELECT appended_at FROM topic_messages WHERE topic = 'alerts' UNION SELECT '-infinity'::TIMESTAMPTZ),
    silences AS (SELECT appended_at AS since, lead(appended_at) OVER (ORDER BY appended_at) AS resumed_at FROM times),
    waits AS (SELECT *, transaction_timestamp + INTERVAL 30 SECONDS AS deadline FROM stored_transactions)
    SELECT min(deadline) AS detected_at, if(isfinite(since), since, NULL) AS silent_from, resumed_at,
           count(*) AS stranded_transactions, count(DISTINCT card_id) AS stranded_cards
    FROM waits ASOF JOIN silences ON transaction_timestamp > since
    WHERE deadline <= coalesce(resumed_at, (SELECT max(transaction_timestamp) FROM stored_transactions))
    GROUP BY since, resumed_at"""

_HANDOVER_TIMESTAMP = "'2026-06-28 00:00:00+00'"


def _unconsumed_messages(
    messages: str,
    group_id: str,
    fallback_condition: str = f"appended_at >= {_HANDOVER_TIMESTAMP}",
) -> str:
    commits = sql.latest_commits(
        f"group_id = '{group_id}' AND committed_at < {_HANDOVER_TIMESTAMP}"
    )
    return f"""(
        SELECT m.* FROM {messages} m LEFT JOIN {commits} USING (topic, msg_partition)
        WHERE coalesce(msg_offset > handled_offset, {fallback_condition}))"""


_MESSAGES_TO_SCORE = _unconsumed_messages(
    sql.SCORING_MESSAGES, "risk-score-processor-group"
)
_MESSAGES_TO_STORE = {
    name: _unconsumed_messages(messages, "persistence-service-group", "true")
    for name, messages in sql.STORAGE_MESSAGES.items()
}
_SCORED = sql.scored(
    sql.with_first_device(
        f"(SELECT * FROM {_MESSAGES_TO_SCORE} WHERE problems = '')", sql.LOG_ORDER
    )
)

TAKE_OVER_CONSUMER_GROUPS = f"""
    SELECT 'risk-score-processor-group' AS group_id, topic, msg_partition, msg_offset, risk_label AS outcome
    FROM {_SCORED}
    UNION ALL
    SELECT 'risk-score-processor-group', topic, msg_partition, msg_offset, 'rejected'
    FROM {_MESSAGES_TO_SCORE} WHERE problems != ''
    UNION ALL
    SELECT 'alert-service-group', topic, msg_partition, msg_offset,
           CASE WHEN {sql.has_field("risk_label")} AND ({sql.KNOWN_LABEL}) IS NOT TRUE THEN 'skipped'
                WHEN problems = '' THEN {sql.SEVERITY} ELSE 'rejected' END
    FROM {_unconsumed_messages(sql.ALERTING_MESSAGES, "alert-service-group")}
    UNION ALL
    SELECT 'persistence-service-group', * EXCLUDE (row_id) FROM ({_storage_outcomes(_MESSAGES_TO_STORE)})"""
