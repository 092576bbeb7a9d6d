"""Reference SQL for the expected results of the jobs in ``messages``."""

from collections.abc import Callable

from swipeguard.plans import shared_sql as sql


def _decode_topic_sql(topic: str, **parsers: Callable[[str], str]) -> str:
    columns = [
        f"{parse(name)} AS {name.replace('timestamp', 'transaction_timestamp')}"
        for name, parse in parsers.items()
    ]
    missing_checks = [
        f"if({sql.has_field(name)}, NULL, '{name}')"
        for name in sorted(parsers)
        if name != "source"
    ]
    type_checks = [
        f"if({sql.has_field(name)} AND NOT {sql.is_null(name)} AND {parsers[name](name)} IS NULL, '{name}', NULL)"
        for name in sorted(parsers)
    ]
    return f"""
        SELECT msg_partition, msg_offset, event IS NULL AS malformed, {", ".join(columns)},
               if(event IS NULL, NULL, concat_ws(',', {", ".join(missing_checks)})) AS missing_fields,
               if(event IS NULL, NULL, concat_ws(',', {", ".join(type_checks)})) AS bad_fields
        FROM {sql.topic(topic)}"""


DECODE_TRANSACTION_EVENTS = _decode_topic_sql(
    "transactions",
    event_id=sql.uuid,
    timestamp=sql.time,
    card_id=sql.text,
    transaction_type=sql.text,
    merchant_category=sql.text,
    amount=sql.number,
    country=sql.text,
    device_id=sql.text,
    source=sql.text,
)

DECODE_RISK_EVENTS = _decode_topic_sql(
    "risk_scores",
    risk_event_id=sql.uuid,
    transaction_event_id=sql.uuid,
    card_id=sql.text,
    risk_score=sql.number,
    risk_label=sql.text,
    reasons=sql.joined_list,
    evaluated_at=sql.time,
)

DECODE_ALERT_EVENTS = _decode_topic_sql(
    "alerts",
    alert_id=sql.uuid,
    risk_event_id=sql.uuid,
    transaction_event_id=sql.uuid,
    card_id=sql.text,
    risk_score=sql.number,
    severity=sql.text,
    action=sql.text,
    reasons=sql.joined_list,
    created_at=sql.time,
)

_STAGES = " UNION ALL BY NAME ".join(
    [
        f"SELECT 'scoring' AS stage, * FROM {sql.SCORING_MESSAGES}",
        f"SELECT 'alerting' AS stage, * FROM {sql.ALERTING_MESSAGES} "
        f"WHERE {sql.KNOWN_LABEL} OR NOT {sql.has_field('risk_label')}",
        *(
            f"SELECT 'storage' AS stage, * FROM {relation}"
            for relation in sql.STORAGE_MESSAGES.values()
        ),
    ]
)

REJECTED_MESSAGES = f"""
    SELECT stage, topic, msg_partition, msg_offset, problems, octet_length(msg_value)::INT AS value_bytes
    FROM ({_STAGES}) WHERE problems != ''"""

REPLAY_TOPICS = r"""
    SELECT topic, msg_partition, msg_offset,
           row_number() OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS line_number,
           regexp_replace(coalesce(try(decode(msg_key)), lower(hex(msg_key)), 'null') || ' | '
                          || coalesce(try(decode(msg_value)), lower(hex(msg_value)), 'null'),
                          '[\r\n]', ' ', 'g') AS line
    FROM (SELECT DISTINCT * FROM topic_messages)"""

PARTITION_HEALTH = f"""
    WITH timed AS (
        SELECT *, epoch_us(CASE topic WHEN 'transactions' THEN {sql.time("timestamp")}
                                      WHEN 'risk_scores' THEN {sql.time("evaluated_at")}
                                      WHEN 'alerts' THEN {sql.time("created_at")} END) AS t
        FROM {sql.MESSAGES}),
    lagged AS (
        SELECT *, count(msg_key) OVER (PARTITION BY topic, msg_partition, msg_key) AS with_key,
               coalesce(max(t) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - t, 0) AS behind
        FROM timed)
    SELECT topic, msg_partition, count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
           count(*) - count(msg_key) AS null_keys, max(with_key) AS top_key_messages,
           count(*) FILTER (msg_key != encode({sql.text("card_id")})) AS wrong_keys,
           count(*) FILTER (behind > 0) AS out_of_order, max(behind) AS max_lag_micros
    FROM lagged GROUP BY topic, msg_partition"""

PAYLOAD_SCHEMA_PROFILE = f"""
    WITH events AS (
        SELECT *, count(*) OVER (PARTITION BY topic) AS in_topic FROM {sql.MESSAGES} WHERE event IS NOT NULL)
    SELECT topic, entry.key AS field_name,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(entry.type) END AS json_type,
           count(*) AS messages, count(*) / min(in_topic) AS topic_share,
           min(appended_at) AS first_seen, max(appended_at) AS last_seen
    FROM events, json_each(event) entry GROUP BY ALL"""

CONSUMER_GROUP_LAG = f"""
    WITH logged AS (SELECT DISTINCT topic, msg_partition, msg_offset, appended_at FROM topic_messages)
    SELECT group_id, topic, msg_partition, handled_offset, committed_at, max(msg_offset) AS last_offset,
           max(msg_offset) - handled_offset AS offset_lag,
           if(handled_offset IS NULL, NULL, count(*) FILTER (msg_offset > handled_offset)) AS pending_messages,
           min(appended_at) FILTER (msg_offset > handled_offset) AS oldest_pending_at
    FROM (SELECT group_id, topic FROM consumer_commits UNION {sql.SERVICE_TOPICS})
    JOIN (SELECT topic, msg_partition FROM consumer_commits UNION SELECT topic, msg_partition FROM logged) USING (topic)
    LEFT JOIN {sql.latest_commits()} USING (group_id, topic, msg_partition)
    LEFT JOIN logged USING (topic, msg_partition)
    GROUP BY group_id, topic, msg_partition, handled_offset, committed_at"""
