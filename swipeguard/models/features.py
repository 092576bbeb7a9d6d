"""Point-in-time card features for each transaction."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from swipeguard.functions.times import DAY, HOUR, SECOND
from swipeguard.operators.behaviour import sequence_by_time, with_event_time_micros
from swipeguard.operators.scoring import with_device_age
from swipeguard.operators.sequences import count, max_scan, least, sum_scan
from swipeguard.policy import CATEGORIES_BY_TYPE, HOME_COUNTRY
from swipeguard.schemas import FORM_COLUMNS


def build_card_features(transactions: DataFrame) -> DataFrame:
    """Build features for each distinct, scorable, timestamped transaction, using only its card's prior history.

    - ``hour``: the UTC hour;
    - ``log_amount``, and ``log_ratio`` relative to the card's prior amounts (null for its first transaction);
    - ``earlier``: the card's prior transaction count, and ``idle_seconds`` since the previous transaction;
    - ``card_age`` and ``device_age``: seconds since the card's first use, on any device and on this one.
    """
    # Sum fixed-point integers so that the features are deterministic regardless of summation order.
    events = with_event_time_micros(
        transactions,
        *FORM_COLUMNS,
        "bigint(ln(greatest(amount, 0.01)) * 1e6) AS log_millionths",
    )
    with_history = sequence_by_time(events).before(
        earlier=count(),
        log_total=sum_scan("log_millionths"),
        first_time=least("time"),
        last_time=max_scan("time"),
    )
    features = with_history.rows.selectExpr(
        "event_id",
        "timestamp_micros(time) AS transaction_timestamp",
        *FORM_COLUMNS,
        f"int(pmod(time, {DAY}) DIV {HOUR}) AS hour",
        "log_millionths / 1e6 AS log_amount",
        "(log_millionths - try_divide(log_total, earlier)) / 1e6 AS log_ratio",
        "earlier",
        f"(time - last_time) / {SECOND} AS idle_seconds",
        f"coalesce(time - first_time, 0) / {SECOND} AS card_age",
    )
    return with_device_age(features, transactions)


def bucketize_sql(value: str, *thresholds: float) -> str:
    """Return SQL for the bucket index of ``value``: the number of thresholds it meets or exceeds, or -1 if null."""
    return f"coalesce({' + '.join(f'int({value} >= {threshold})' for threshold in thresholds)}, -1)"


def category_index_sql(column: str, categories: Iterable[str]) -> str:
    """Return SQL for the 1-based index of the column's value in ``categories``, or 0 if unknown or null."""
    return f"coalesce(find_in_set({column}, '{','.join(categories)}'), 0)"


TYPE_SQL = category_index_sql("transaction_type", CATEGORIES_BY_TYPE)
ABROAD_SQL = f"int(country IS DISTINCT FROM '{HOME_COUNTRY}')"
# 0 for the card's first device, otherwise a bucket from 1 to 4 that increases with device age.
DEVICE_NOVELTY_SQL = f"IF(device_age = card_age, 0, {bucketize_sql('device_age', 0, 1, 86_400, 259_200)})"
