"""Shared SQL fragments (DuckDB dialect) for the jobs' reference queries."""

SCORABLE = "card_id IS NOT NULL AND isfinite(amount)"
HISTORY_ORDER = "transaction_timestamp NULLS LAST, event_id"
LOG_ORDER = "appended_at, msg_partition, msg_offset"
KNOWN_LABEL = "risk_label IN ('LOW', 'MEDIUM', 'HIGH')"
SEVERITY = "CASE risk_label WHEN 'LOW' THEN 'INFO' WHEN 'MEDIUM' THEN 'WARNING' WHEN 'HIGH' THEN 'CRITICAL' END"
ACTION = (
    "CASE risk_label WHEN 'LOW' THEN 'LOG_ONLY' WHEN 'MEDIUM' THEN 'REVIEW_TRANSACTION' "
    "WHEN 'HIGH' THEN 'BLOCK_CARD' END"
)
OUTCOME = (
    "CASE severity WHEN 'INFO' THEN 'accepted' WHEN 'WARNING' THEN 'review' "
    "WHEN 'CRITICAL' THEN 'blocked' ELSE 'unknown' END"
)
UUID = "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"

HISTORY = f"(SELECT DISTINCT * FROM card_transactions WHERE {SCORABLE})"
TIMED_HISTORY = f"(SELECT *, epoch_us(transaction_timestamp) AS t FROM {HISTORY} WHERE transaction_timestamp IS NOT NULL)"


def utc_date(timestamp: str) -> str:
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def derived_id(namespace: str, parent_id: str) -> str:
    digest = f"sha256('{namespace}:' || lower({parent_id}))"
    return (
        f"{digest}[1:8] || '-' || {digest}[9:12] || '-8' || {digest}[14:16] "
        f"|| '-a' || {digest}[18:20] || '-' || {digest}[21:32]"
    )


def with_first_device(relation: str, order_by: str) -> str:
    return f"(SELECT *, first_value(device_id) OVER (PARTITION BY card_id ORDER BY {order_by}) AS home_device FROM {relation})"


def with_saved_device(relation: str) -> str:
    return f"""(
        SELECT r.* REPLACE (CASE WHEN k.card_id IS NULL THEN home_device ELSE k.device_id END AS home_device),
               k.card_id IS NOT NULL AS remembered
        FROM {relation} r LEFT JOIN known_devices k ON k.card_id = r.card_id)"""


def scored(relation: str) -> str:
    """Return a subquery that scores ``relation`` with the default policy. Requires a ``home_device`` column."""
    return with_risk_labels(f"""(
        SELECT *, amount >= 800 AS high_amount, country IS DISTINCT FROM 'US' AS foreign_country,
               device_id IS DISTINCT FROM home_device AS new_device,
               coalesce(transaction_type = 'atm_withdrawal' AND amount >= 500, false) AS atm_anomaly
        FROM {relation})""")


def with_risk_labels(relation: str) -> str:
    return f"""(
        SELECT *, points / 100 AS risk_score,
               CASE WHEN points >= 70 THEN 'HIGH' WHEN points >= 30 THEN 'MEDIUM' ELSE 'LOW' END AS risk_label,
               concat_ws(',', if(high_amount, 'HIGH_AMOUNT', NULL), if(foreign_country, 'FOREIGN_COUNTRY', NULL),
                         if(new_device, 'NEW_DEVICE', NULL), if(atm_anomaly, 'ATM_ANOMALY', NULL)) AS reasons
        FROM (SELECT *, least(100, 40 * high_amount::INT + 30 * foreign_country::INT
                                   + 20 * new_device::INT + 30 * atm_anomaly::INT) AS points FROM {relation}))"""


SCORED_HISTORY = scored(with_first_device(HISTORY, HISTORY_ORDER))
HISTORY_WITH_VERDICTS = f"(SELECT * FROM {SCORED_HISTORY} JOIN fraud_verdicts USING (event_id) WHERE is_fraud IS NOT NULL)"


def with_parsed_event(relation: str) -> str:
    """Return a subquery that adds ``event``: ``raw_event`` if it is a single strict JSON object, otherwise null."""
    return rf"""(
        SELECT * EXCLUDE (lenient),
               CASE WHEN (SELECT count(*) = count(DISTINCT (parent, key)) FROM json_tree(lenient))
                    THEN lenient END AS event
        FROM (SELECT *, CASE WHEN json_valid(raw_event) AND regexp_matches(raw_event, '^\s*\{{')
                              AND NOT regexp_matches(regexp_replace(raw_event, '"(\\.|[^"\\])*"', '""', 'g'),
                                                     '(?i)nan|inf|,\s*[\]}}]')
                             THEN raw_event END AS lenient
              FROM {relation}))"""


MESSAGES = with_parsed_event(
    "(SELECT DISTINCT *, try(decode(msg_value)) AS raw_event FROM topic_messages)"
)


def topic(name: str) -> str:
    return f"(SELECT * FROM {MESSAGES} WHERE topic = '{name}')"


def has_field(name: str) -> str:
    return f"(json_type(event, '$.{name}') IS NOT NULL)"


def is_null(name: str) -> str:
    return f"coalesce(json_type(event, '$.{name}') = 'NULL', false)"


def text(name: str, at_most: int = 2**31) -> str:
    value = f"json_extract_string(event, '$.{name}')"
    return f"CASE WHEN json_type(event, '$.{name}') = 'VARCHAR' AND length({value}) <= {at_most} THEN {value} END"


def uuid(name: str) -> str:
    return f"CASE WHEN regexp_full_match({text(name)}, '{UUID}') THEN {text(name)} END"


def number(name: str, sql_type: str = "DOUBLE") -> str:
    value = f"json_extract_string(event, '$.{name}')"
    is_number = f"json_type(event, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} AND isfinite(try_cast({value} AS DOUBLE)) THEN try_cast({value} AS {sql_type}) END"


def time(name: str) -> str:
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
    )
    return f"CASE WHEN regexp_full_match({text(name)}, '{pattern}') THEN try_cast({text(name)} AS TIMESTAMPTZ) END"


def joined_list(name: str) -> str:
    all_strings = f"len(list_filter(json_type(event, '$.{name}[*]'), lambda kind: kind != 'VARCHAR')) = 0"
    joined_items = (
        f"coalesce(array_to_string(json_extract_string(event, '$.{name}[*]'), ','), '')"
    )
    return f"CASE WHEN json_type(event, '$.{name}') = 'ARRAY' AND {all_strings} THEN {joined_items} END"


def validated_messages(
    topic_name: str,
    required: dict[str, str],
    nullable: dict[str, str],
    optional: dict[str, str],
) -> str:
    """Return a subquery that extracts a topic's fields; ``problems`` lists the invalid ones, or is ``malformed``."""
    failure_conditions = {name: f"{name} IS NULL" for name in required}
    failure_conditions |= {
        name: f"{name} IS NULL AND NOT {is_null(name)}" for name in nullable
    }
    failure_conditions |= {
        name: f"{name} IS NULL AND {has_field(name)} AND NOT {is_null(name)}"
        for name in optional
    }
    error_exprs = ", ".join(
        f"if({failure_conditions[name]}, '{name}', NULL)"
        for name in sorted(failure_conditions)
    )
    field_exprs = ", ".join(
        f"{expr} AS {name}" for name, expr in (required | nullable | optional).items()
    )
    return f"""(
        SELECT *, if(event IS NULL, 'malformed', concat_ws(',', {error_exprs})) AS problems
        FROM (SELECT *, {field_exprs} FROM {topic(topic_name)}))"""


SCORING_MESSAGES = validated_messages(
    "transactions",
    {
        "event_id": text("event_id"),
        "card_id": text("card_id"),
        "amount": number("amount"),
    },
    {name: text(name) for name in ("country", "device_id", "transaction_type")},
    {},
)
ALERTING_MESSAGES = validated_messages(
    "risk_scores",
    {
        name: text(name)
        for name in ("risk_event_id", "transaction_event_id", "card_id", "risk_label")
    },
    {"risk_score": number("risk_score"), "reasons": joined_list("reasons")},
    {},
)
STORAGE_MESSAGES = {
    "transactions": validated_messages(
        "transactions",
        {
            "event_id": f"lower({uuid('event_id')})",
            "card_id": text("card_id", 50),
            "timestamp": time("timestamp"),
            "amount": number("amount", "DECIMAL(12,2)"),
        },
        {},
        {"country": text("country", 10), "device_id": text("device_id", 50)},
    ),
    "risk_scores": validated_messages(
        "risk_scores",
        {
            name: f"lower({uuid(name)})"
            for name in ("risk_event_id", "transaction_event_id")
        }
        | {"card_id": text("card_id", 50), "evaluated_at": time("evaluated_at")},
        {
            "risk_score": number("risk_score", "DECIMAL(4,2)"),
            "risk_label": text("risk_label", 20),
        },
        {},
    ),
    "alerts": validated_messages(
        "alerts",
        {
            name: f"lower({uuid(name)})"
            for name in ("alert_id", "risk_event_id", "transaction_event_id")
        }
        | {"card_id": text("card_id", 50), "created_at": time("created_at")},
        {"severity": text("severity", 20), "action": text("action", 50)},
        {},
    ),
}
PRIMARY_KEYS = {
    "transactions": "event_id",
    "risk_scores": "risk_event_id",
    "alerts": "alert_id",
}
DEDUPLICATED_STORAGE_MESSAGES = {
    name: f"""(
        SELECT * FROM {STORAGE_MESSAGES[name]} WHERE problems = ''
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {LOG_ORDER}) = 1)"""
    for name, key in PRIMARY_KEYS.items()
}
SCORED_MESSAGES = scored(
    with_first_device(
        f"(SELECT * FROM {SCORING_MESSAGES} WHERE problems = '')", LOG_ORDER
    )
)


def storable_history(relation: str) -> str:
    """Return a subquery of typed transactions that satisfy the table constraints, normalized and deduplicated by ID."""
    return f"""(
        SELECT * REPLACE (lower(event_id) AS event_id, CAST(amount::VARCHAR AS DECIMAL(12,2)) AS amount)
        FROM (SELECT * FROM {relation}
              WHERE regexp_full_match(event_id, '{UUID}') AND transaction_timestamp IS NOT NULL
                AND length(card_id) <= 50 AND coalesce(length(country), 0) <= 10
                AND coalesce(length(device_id), 0) <= 50 AND try_cast(amount::VARCHAR AS DECIMAL(12,2)) IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY lower(event_id) ORDER BY event_id) = 1))"""


SERVICE_TOPICS = """(
    FROM (VALUES ('risk-score-processor-group', 'transactions'), ('alert-service-group', 'risk_scores'),
                 ('persistence-service-group', 'transactions'), ('persistence-service-group', 'risk_scores'),
                 ('persistence-service-group', 'alerts')) services(group_id, topic))"""


def latest_commits(condition: str = "true") -> str:
    return f"""(
        SELECT * FROM consumer_commits WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY group_id, topic, msg_partition
                                   ORDER BY committed_at DESC, commit_id DESC) = 1)"""
