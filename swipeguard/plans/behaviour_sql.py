"""Reference SQL for the expected results of the jobs in ``behaviour``. ``t`` is event time in microseconds."""

from swipeguard.plans import shared_sql as sql

_CARD_WINDOW = "PARTITION BY card_id ORDER BY t, event_id"

CARD_VELOCITY = f"""
    SELECT event_id, card_id, count(*) OVER last_hour AS count_1h, count(*) OVER last_day AS count_24h,
           sum(amount) OVER last_day AS amount_24h, count(DISTINCT device_id) OVER last_day AS devices_24h
    FROM {sql.TIMED_HISTORY}
    WINDOW last_hour AS (PARTITION BY card_id ORDER BY t RANGE 3599999999 PRECEDING),
           last_day AS (PARTITION BY card_id ORDER BY t RANGE 86399999999 PRECEDING)"""

RAPID_COUNTRY_CHANGES = f"""
    SELECT event_id, card_id, country, lag(event_id) OVER w AS previous_event_id,
           lag(country) OVER w AS previous_country, t - lag(t) OVER w AS gap_micros,
           device_id IS DISTINCT FROM lag(device_id) OVER w AS device_changed
    FROM {sql.TIMED_HISTORY} WHERE country != '' WINDOW w AS ({_CARD_WINDOW})
    QUALIFY country != previous_country AND gap_micros <= 3600000000"""

REPEATED_CHARGES = f"""
    WITH paired AS (
        SELECT *, lag(event_id) OVER w AS previous_event_id, t - lag(t) OVER w AS gap_micros
        FROM (SELECT *, (card_id, amount, transaction_type, merchant_category, country, device_id) AS purchase
              FROM {sql.TIMED_HISTORY})
        WINDOW w AS (PARTITION BY purchase ORDER BY t, event_id)),
    chained AS (
        SELECT *, sum(if(gap_micros <= 60000000, 0, 1)) OVER (PARTITION BY purchase ORDER BY t, event_id) AS chain
        FROM paired)
    SELECT event_id, card_id, amount, previous_event_id,
           first(event_id) OVER (PARTITION BY purchase, chain ORDER BY t, event_id) AS original_event_id, gap_micros
    FROM chained QUALIFY original_event_id != event_id"""

CARD_TESTING_RUNS = f"""
    WITH paired AS (
        SELECT *, probe AND lag(probe) OVER w AND t - lag(t) OVER w <= 600000000 AS continues,
               if(lead(t) OVER w - t <= 3600000000, lead({{event_id: event_id, amount: amount}}) OVER w, NULL)
                   AS follower
        FROM (SELECT *, amount > 0 AND amount < 5 AS probe FROM {sql.TIMED_HISTORY}) WINDOW w AS ({_CARD_WINDOW})),
    numbered AS (SELECT *, sum(if(continues, 0, 1)) OVER ({_CARD_WINDOW}) AS run FROM paired)
    SELECT first(event_id ORDER BY t, event_id) AS first_event_id, card_id, count(*) AS probes,
           min(transaction_timestamp) AS started_at, max(transaction_timestamp) AS ended_at,
           last(follower.event_id ORDER BY t, event_id) AS next_event_id,
           last(follower.amount ORDER BY t, event_id) AS next_amount
    FROM numbered WHERE probe GROUP BY card_id, run HAVING count(*) >= 3"""

AMOUNT_VS_CARD_HISTORY = f"""
    SELECT event_id, card_id, amount, count(*) OVER w AS prior_count, avg(amount) OVER w AS prior_mean,
           max(amount) OVER w AS prior_max, amount / avg(amount) OVER w AS amount_ratio,
           amount > max(amount) OVER w AS is_record
    FROM {sql.TIMED_HISTORY} WHERE amount > 0
    WINDOW w AS ({_CARD_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

SPEND_AFTER_BLOCK = """
    SELECT event_id, card_id, transaction_timestamp, amount, count(*) AS earlier_blocks,
           arg_max(alert_id, (a.created_at, alert_id)) AS alert_id, max(a.created_at) AS blocked_at
    FROM stored_transactions JOIN stored_alerts a USING (card_id)
    WHERE action = 'BLOCK_CARD' AND a.created_at < transaction_timestamp GROUP BY ALL"""

ALERT_INCIDENTS = """
    WITH gaps AS (
        SELECT *,
               epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY card_id ORDER BY created_at)) AS gap
        FROM stored_alerts WHERE severity IN ('WARNING', 'CRITICAL')),
    numbered AS (
        SELECT *, sum(if(gap <= 1800000000, 0, 1)) OVER (PARTITION BY card_id ORDER BY created_at) AS incident
        FROM gaps),
    priced AS (
        SELECT n.*,
               if(row_number() OVER (PARTITION BY n.card_id, incident, transaction_event_id) = 1, amount, 0) AS share
        FROM numbered n LEFT JOIN stored_transactions ON event_id = transaction_event_id)
    SELECT card_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS alert_count,
           count(*) FILTER (severity = 'CRITICAL') AS critical_count,
           count(DISTINCT transaction_event_id) AS transaction_count,
           coalesce(sum(share), 0)::DECIMAL(22,2) AS total_amount
    FROM priced GROUP BY card_id, incident"""
