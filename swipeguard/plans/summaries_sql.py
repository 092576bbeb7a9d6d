"""Reference SQL queries for the jobs in ``summaries`` that produce exact results."""

from swipeguard.plans import shared_sql as sql

_SCORED_HISTORY_WITH_DATE = f"(SELECT *, {sql.utc_date('transaction_timestamp')} AS event_date FROM {sql.SCORED_HISTORY})"

DAILY_RISK_SUMMARY = f"""
    SELECT event_date, risk_label, count(*) AS transaction_count, count(DISTINCT card_id) AS card_count,
           sum(amount) AS total_amount, avg(risk_score) AS mean_score,
           count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS day_share
    FROM {_SCORED_HISTORY_WITH_DATE} GROUP BY event_date, risk_label"""

RISK_BY_SEGMENT = f"""
    SELECT grouping(transaction_type) = 1 AS all_types, grouping(merchant_category) = 1 AS all_categories,
           grouping(country) = 1 AS all_countries, transaction_type, merchant_category, country,
           count(*) AS transaction_count, count(*) FILTER (risk_label = 'MEDIUM') AS medium,
           count(*) FILTER (risk_label = 'HIGH') AS high, avg(risk_score) AS mean_score,
           coalesce(sum(amount) FILTER (risk_label = 'HIGH'), 0) AS blocked_amount
    FROM {sql.SCORED_HISTORY} GROUP BY CUBE (transaction_type, merchant_category, country) HAVING count(*) > 0"""

CARD_RISK_PROFILES = f"""
    SELECT card_id, count(*) AS transaction_count, count(DISTINCT device_id) AS device_count,
           count(DISTINCT country) AS country_count, median(amount) AS median_amount,
           min(transaction_timestamp) AS first_seen, max(transaction_timestamp) AS last_seen,
           count(*) FILTER (new_device) AS new_device_count, count(*) FILTER (risk_label = 'HIGH') AS high,
           max(risk_score) AS max_score, first(device_id ORDER BY uses DESC, device_id) AS usual_device
    FROM (SELECT *, count(device_id) OVER (PARTITION BY card_id, device_id) AS uses FROM {sql.SCORED_HISTORY})
    GROUP BY card_id"""

TOP_RISK_CARDS_DAILY = f"""
    SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY sum(points) DESC, card_id)::INT AS card_rank,
           card_id, sum(points)::BIGINT AS risk_points, count(*) AS transaction_count
    FROM {_SCORED_HISTORY_WITH_DATE} WHERE event_date IS NOT NULL
    GROUP BY event_date, card_id HAVING sum(points) > 0 QUALIFY card_rank <= 10"""

WEEKLY_SCORE_DRIFT = f"""
    WITH dated AS (
        SELECT date_trunc('week', event_date)::DATE AS week_start, points FROM {_SCORED_HISTORY_WITH_DATE} WHERE event_date IS NOT NULL),
    bins AS (
        SELECT week_start, count(*) AS total, avg(points) / 100 AS mean_score, unnest(range(0, 101, 10)) AS bin
        FROM dated GROUP BY week_start),
    shares AS (
        SELECT *, (SELECT count(*) + 1 FROM dated d WHERE d.week_start = b.week_start AND points = bin)
                      / (total + 11) AS p,
               (SELECT (count(*) FILTER (points = bin) + 1) / (nullif(count(*), 0) + 11)
                FROM dated d WHERE d.week_start < b.week_start) AS q
        FROM bins b)
    SELECT week_start, total AS transaction_count, mean_score, sum((p - q) * ln(p / q)) AS drift
    FROM shares GROUP BY ALL"""

HEAVY_HITTERS = """
    WITH events AS (SELECT DISTINCT * FROM card_transactions)
    SELECT entity_type, entity_id, count(*) AS estimated_count
    FROM (SELECT 'card' AS entity_type, card_id AS entity_id FROM events
          UNION ALL SELECT 'device', device_id FROM events)
    WHERE entity_id IS NOT NULL GROUP BY ALL HAVING 200 * count(*) >= (SELECT count(*) FROM events)"""
