"""Reference SQL queries for the jobs in ``storage``."""

from swipeguard.plans import shared_sql as sql
from swipeguard.plans.reports_sql import (
    AUDIT_TRAIL,
    RECENT_CRITICAL_ALERTS,
    TABLE_COUNTS,
)


def _insert_if_absent_query(topic: str, columns: str, new_rows: str) -> str:
    return f"""
        SELECT {columns}, false AS inserted FROM stored_{topic}
        UNION ALL
        SELECT {columns}, true FROM {new_rows} ANTI JOIN stored_{topic} USING ({sql.PRIMARY_KEYS[topic]})"""


PERSIST_TRANSACTIONS = _insert_if_absent_query(
    "transactions",
    "event_id, card_id, transaction_timestamp, amount, country, device_id, raw_event",
    f"(SELECT *, timestamp AS transaction_timestamp FROM {sql.DEDUPLICATED_STORAGE_MESSAGES['transactions']})",
)

PERSIST_RISK_SCORES = _insert_if_absent_query(
    "risk_scores",
    "risk_event_id, transaction_event_id, card_id, risk_score, risk_label, evaluated_at, raw_event",
    sql.DEDUPLICATED_STORAGE_MESSAGES["risk_scores"],
)

PERSIST_ALERTS = _insert_if_absent_query(
    "alerts",
    "alert_id, risk_event_id, transaction_event_id, card_id, severity, action, created_at, raw_event",
    sql.DEDUPLICATED_STORAGE_MESSAGES["alerts"],
)

LOAD_HISTORY_IF_ABSENT = _insert_if_absent_query(
    "transactions",
    "event_id, card_id, transaction_timestamp, amount, country, device_id",
    sql.storable_history("card_transactions"),
)

_STANDARD_REPORTS = f"""
    SELECT report, row_rank::INT AS row_rank, table_name, row_count, alert_id, event_id, card_id, amount, country,
           risk_score, risk_label, severity, action, created_at
    FROM (
        SELECT 'table_counts' AS report, list_position({list(sql.PRIMARY_KEYS)}, table_name) AS row_rank, *
        FROM ({TABLE_COUNTS})
        UNION ALL BY NAME
        SELECT 'recent_critical_alerts' AS report, row_number() OVER (ORDER BY created_at DESC, alert_id) AS row_rank, *
        FROM ({RECENT_CRITICAL_ALERTS})
        UNION ALL BY NAME
        SELECT 'recent_audit_trail' AS report, * EXCLUDE (alert_id),
               row_number() OVER (ORDER BY transaction_timestamp DESC, event_id, risk_event_id, alert_id) AS row_rank
        FROM ({AUDIT_TRAIL}))
    WHERE row_rank <= 10"""

REPORTS_FROM_DATABASE = f"""
    WITH filled_transactions AS ({PERSIST_TRANSACTIONS}), filled_risk_scores AS ({PERSIST_RISK_SCORES}),
         filled_alerts AS ({PERSIST_ALERTS})
    {_STANDARD_REPORTS.replace("stored_", "filled_")}"""
