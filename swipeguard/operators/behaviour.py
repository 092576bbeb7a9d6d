"""Sequence and timing patterns in a card's transactions that the scoring rules do not capture."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.functions.times import DAY, HOUR, MINUTE, SECOND
from swipeguard.operators.events import union_all
from swipeguard.operators.scoring import filter_scorable
from swipeguard.operators.sequences import Sequences, count, max_scan, nearest, sum_scan
from swipeguard.schemas import FORM_COLUMNS


def with_event_time_micros(transactions: DataFrame, *columns: str) -> DataFrame:
    """Select the scorable rows that have a timestamp, with ``time`` in epoch microseconds. Does not deduplicate."""
    events = filter_scorable(transactions).filter("transaction_timestamp IS NOT NULL")
    return events.selectExpr(
        "event_id", "unix_micros(transaction_timestamp) AS time", *columns
    )


def sequence_by_time(
    events: DataFrame, partition_by: Sequence[str] = ("card_id",)
) -> Sequences:
    """Deduplicate ``with_event_time_micros`` output and order each partition by ``time``, then ``event_id``."""
    return Sequences.of(events, partition_by, ["time", "event_id"], repeats=True)


def card_velocity_features(transactions: DataFrame) -> DataFrame:
    """Compute the card's trailing 1-hour count and 24-hour count, spend and distinct devices for each transaction.

    Window boundary markers are partitioned by card and UTC day. A marker's ``from_*`` values apply
    from its time to the end of the day. Its ``until_*`` values, carried over from the previous day,
    apply from the start of the day until its time. Each transaction sums the preceding ``from_*`` and
    following ``until_*`` values. The cost is linear even for high-volume cards, and amounts are never
    subtracted, so a very large one leaves no rounding error after it exits the window.
    """
    events = with_event_time_micros(transactions, "card_id", "amount", "device_id")
    day_sql = f"time - pmod(time, {DAY}) AS day"
    with_window_ends = events.distinct().selectExpr(
        "*",
        f"time + {HOUR} AS hour_later",
        f"time + {DAY} AS day_later",
        f"int(pmod(time, {DAY}) + {HOUR} >= {DAY}) AS overnight",
    )
    transaction_markers = with_window_ends.selectExpr(
        "card_id",
        """stack(4,
            time,       true,  NULL,          NULL,      NULL,     NULL,      NULL,        NULL,
            time,       false, 1,             NULL,      1,        NULL,      amount,      NULL,
            hour_later, false, overnight - 1, overnight, NULL,     NULL,      NULL,        NULL,
            day_later,  false, NULL,          NULL,      NULL,     1,         NULL,        amount
        ) AS (time,     asks,  from_1h,       until_1h,  from_24h, until_24h, from_amount, until_amount)""",
        "event_id",
    )

    # Count a device from its first use of the day, and before that until its last use on the previous day expires.
    device_uses = events.filter("device_id IS NOT NULL").selectExpr(
        "card_id",
        "device_id",
        f"stack(2, time, true, time + {DAY}, false) AS (time, today)",
    )
    device_markers = (
        device_uses.groupBy("card_id", "device_id", F.expr(day_sql))
        .agg(
            F.expr("min(IF(today, time, NULL)) AS first_use"),
            F.expr("max(IF(today, NULL, time)) AS expiry"),
        )
        .selectExpr(
            "card_id",
            "stack(2, first_use, 1, NULL, IF(first_use < expiry, first_use, expiry), NULL, 1) "
            "AS (time, from_devices, until_devices)",
            "false AS asks",
        )
        .filter("time IS NOT NULL")
    )

    metrics = {
        "count_1h": "1h",
        "count_24h": "24h",
        "amount_24h": "amount",
        "devices_24h": "devices",
    }
    markers = union_all([transaction_markers, device_markers]).selectExpr("*", day_sql)
    approx_markers = events.selectExpr(
        "*", day_sql, "explode(array(false, true)) AS asks"
    )
    running_totals = Sequences.of(
        markers, ["card_id", "day"], ["time", "asks", "event_id"], approx_markers
    ).scan(
        before={f"begun_{name}": sum_scan(f"from_{name}") for name in metrics.values()},
        after={f"left_{name}": sum_scan(f"until_{name}") for name in metrics.values()},
    )
    return running_totals.rows.filter("asks").selectExpr(
        "event_id",
        "card_id",
        *(
            f"begun_{name} + left_{name} AS {column}"
            for column, name in metrics.items()
        ),
    )


def country_changes(transactions: DataFrame, max_gap_micros: int = HOUR) -> DataFrame:
    """Find transactions made in a different country within ``max_gap_micros`` of the card's previous one."""
    events = with_event_time_micros(
        transactions.filter("country != ''"), "card_id", "country", "device_id"
    )
    with_previous = (
        sequence_by_time(events)
        .before(previous=nearest(F.struct("event_id", "time", "country", "device_id")))
        .rows
    )
    return with_previous.filter(
        f"country != previous.country AND time - previous.time <= {max_gap_micros}"
    ).selectExpr(
        "event_id",
        "card_id",
        "country",
        "previous.event_id AS previous_event_id",
        "previous.country AS previous_country",
        "time - previous.time AS gap_micros",
        "device_id IS DISTINCT FROM previous.device_id AS device_changed",
    )


def repeated_charges(
    transactions: DataFrame, max_gap_micros: int = 60 * SECOND
) -> DataFrame:
    """Find charges that duplicate a recent one except for id and time, and link each to the original charge."""
    sequences = (
        sequence_by_time(
            with_event_time_micros(transactions, *FORM_COLUMNS), FORM_COLUMNS
        )
        .before(previous=nearest(F.struct("event_id", "time")))
        .with_columns(
            repeats=F.expr(f"(time - previous.time <= {max_gap_micros}) IS TRUE")
        )
        .before(original_event_id=nearest(F.expr("IF(repeats, NULL, event_id)")))
    )
    return sequences.rows.filter("repeats").selectExpr(
        "event_id",
        "card_id",
        "amount",
        "previous.event_id AS previous_event_id",
        "original_event_id",
        "time - previous.time AS gap_micros",
    )


def find_card_testing_runs(
    transactions: DataFrame,
    amount_threshold: float = 5.0,
    max_gap_micros: int = 10 * MINUTE,
    min_probes: int = 3,
    follow_up_micros: int = HOUR,
) -> DataFrame:
    """Find runs of consecutive small charges (probes) on a card, with each run's follow-up transaction, if any."""
    events = (
        sequence_by_time(with_event_time_micros(transactions, "card_id", "amount"))
        .with_columns(probe=F.expr(f"amount > 0 AND amount < {amount_threshold}"))
        .before(previous=nearest(F.struct("probe", "time")))
        .with_columns(
            opens=F.expr(
                f"probe AND (previous.probe AND time - previous.time <= {max_gap_micros}) IS NOT TRUE"
            )
        )
        .before(last_run=nearest(F.expr("IF(opens, event_id, NULL)")))
        .rows
    )
    # A transaction can be both a probe in its own run and the follow-up to the previous run.
    is_follow_up_sql = f"previous.probe AND (opens OR NOT probe) AND time - previous.time <= {follow_up_micros}"
    run_assignments = events.selectExpr(
        "*",
        f"stack(2, IF(opens, event_id, last_run), true, probe, last_run, false, {is_follow_up_sql}) "
        "AS (first_event_id, inside, applies)",
    )
    runs = (
        run_assignments.filter("applies")
        .groupBy("first_event_id", "card_id")
        .agg(
            F.expr("count_if(inside) AS probes"),
            F.expr("timestamp_micros(min(time)) AS started_at"),
            F.expr("timestamp_micros(max(IF(inside, time, NULL))) AS ended_at"),
            F.expr("max(IF(inside, NULL, event_id)) AS next_event_id"),
            F.expr("max(IF(inside, NULL, amount)) AS next_amount"),
        )
    )
    return runs.filter(F.col("probes") >= min_probes)


def compare_amounts_to_history(transactions: DataFrame) -> DataFrame:
    """Return each positive amount with the count, mean and maximum of the card's prior positive amounts."""
    events = sequence_by_time(
        with_event_time_micros(transactions.filter("amount > 0"), "card_id", "amount")
    )
    events = events.before(
        prior_count=count(),
        prior_total=sum_scan("amount"),
        prior_max=max_scan("amount"),
    ).rows
    return events.withColumn(
        "prior_mean", F.try_divide("prior_total", "prior_count")
    ).selectExpr(
        "event_id",
        "card_id",
        "amount",
        "prior_count",
        "prior_mean",
        "prior_max",
        "try_divide(amount, prior_mean) AS amount_ratio",
        "amount > prior_max AS is_record",
    )
