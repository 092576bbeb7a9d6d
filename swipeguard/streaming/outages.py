"""Detect outages on the alerts topic and time out the transactions made during them.

A transaction times out if no message, not even a malformed one, is appended within its timeout window.
Transaction event time drives the clock, so timeouts fire while the topic is still idle.
If the gap was only consumer lag, the late messages retract those timeouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipeguard.functions.times import SECOND
from swipeguard.operators.events import union_all
from swipeguard.operators.sequences import Sequences, max_scan, nearest
from swipeguard.policy import ALERT_WAIT_SECONDS
from swipeguard.schemas import ALERT
from swipeguard.session import cached, run_in_parallel
from swipeguard.sources.data_folder import DataFolder
from swipeguard.sources.tables import Table, UpsertTable
from swipeguard.sources.topics import Topics
from swipeguard.streaming.pending import MIN_TIMESTAMP, PendingStore
from swipeguard.streaming.runtime import Progress, start

_OPEN_END_TIMESTAMP = -MIN_TIMESTAMP


def outage_log(folder: DataFolder) -> UpsertTable:
    """Return the table of outages that caused a timeout. Ongoing outages have a null ``resumed_at``."""
    return folder.upsert_table(
        "alert_outages", "silent_from TIMESTAMP, resumed_at TIMESTAMP", "silent_from"
    )


def timed_out_transactions(folder: DataFolder) -> UpsertTable:
    schema = (
        "event_id STRING, card_id STRING, deadline TIMESTAMP, silent_from TIMESTAMP"
    )
    return folder.upsert_table("timed_out_transactions", schema, "event_id")


def outage_report(folder: DataFolder) -> DataFrame:
    """Return each logged outage with its first timeout and its counts of affected transactions and cards."""
    impact_df = (
        timed_out_transactions(folder)
        .read()
        .groupBy(F.col("silent_from").alias("silence"))
        .agg(
            F.min("deadline").alias("detected_at"),
            F.count("*").alias("stranded_transactions"),
            F.count_distinct("card_id").alias("stranded_cards"),
        )
    )
    outages_df = (
        outage_log(folder).read().join(impact_df, F.expr("silent_from <=> silence"))
    )
    return outages_df.select(
        "detected_at",
        "silent_from",
        "resumed_at",
        "stranded_transactions",
        "stranded_cards",
    )


def _split_gaps(
    gaps_df: DataFrame, messages_df: DataFrame, timeout_us: int
) -> DataFrame:
    """Split the ``(since, until)`` gaps at new messages, keeping the intervals longer than the timeout."""
    # No such gap fits inside a bucket one timeout wide, so only each bucket's first and last message matter.
    buckets_df = messages_df.groupBy(F.expr(f"time - pmod(time, {timeout_us})")).agg(
        F.expr("array(min(time), max(time)) AS ends")
    )
    boundaries_df = union_all(
        [
            buckets_df.selectExpr("explode(ends) AS time"),
            gaps_df.selectExpr("since AS time", "until AS quiet_until"),
            gaps_df.selectExpr("until AS time"),
        ]
    )
    boundaries_df = boundaries_df.groupBy("time").agg(
        F.max("quiet_until").alias("quiet_until")
    )
    intervals_df = (
        Sequences.of(boundaries_df, [], ["time"])
        .before(since=max_scan("time"), limit=max_scan("quiet_until"))
        .rows
    )
    return intervals_df.filter(
        f"time <= limit AND time > since + {timeout_us}"
    ).selectExpr("since", "time AS until")


def _find_transactions_in_gaps(
    transactions: DataFrame, gaps_df: DataFrame, timeout_us: int
) -> DataFrame:
    """Return transactions whose entire timeout window lies in a gap, with the gap's ``since`` and ``until``."""
    gap_starts_df = gaps_df.selectExpr(
        "since + 1 AS time", "struct(since, until) AS silence"
    )
    asof_df = Sequences.of(
        union_all([transactions, gap_starts_df]), [], ["time", "event_id"]
    ).before(around=nearest("silence"))
    in_gap_df = asof_df.rows.filter(
        f"silence IS NULL AND time + {timeout_us} <= around.until"
    )
    return in_gap_df.select(*transactions.columns, "around.*")


def _with_gap_timestamps(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        f"timestamp_micros(nullif(since, {MIN_TIMESTAMP})) AS silent_from",
        f"timestamp_micros(nullif(until, {_OPEN_END_TIMESTAMP})) AS resumed_at",
    )


def start_outage_watch(
    transactions: DataFrame,
    source: Topics,
    store: DataFolder,
    progress: Progress,
    wait_seconds: int = ALERT_WAIT_SECONDS,
    partitions: int = 1,
) -> StreamingQuery:
    """Maintain ``outage_log`` and ``timed_out_transactions`` for a deduplicated transaction stream.

    A gap is final once every partition of the alerts topic (at least ``partitions`` of them) has been
    read up to the end of the gap. Only transactions in gaps that are not yet final are re-evaluated.
    """
    spark = store.spark
    timeout_us = wait_seconds * SECOND
    pending_store = PendingStore(
        spark,
        f"{progress.location}/stranded",
        "event_id STRING, card_id STRING, time BIGINT",
    )
    gaps_table = Table(
        spark, f"{progress.location}/silences", "since BIGINT, until BIGINT"
    )
    outages_table = outage_log(store)
    timeouts_table = timed_out_transactions(store)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        prev_state = pending_store.standing(before=load_id)
        state, has_messages = prev_state.after(batch_df, load_id)
        unbounded_gap_df = spark.sql(
            f"SELECT {MIN_TIMESTAMP} AS since, {_OPEN_END_TIMESTAMP} AS until"
        )
        prev_gaps_df = (
            gaps_table.read(prev_state.batch) if prev_state.batch else unbounded_gap_df
        )
        updated_gaps_df = (
            _split_gaps(
                prev_gaps_df, batch_df.filter("msg_partition IS NOT NULL"), timeout_us
            )
            if has_messages
            else prev_gaps_df
        )
        gaps_df = gaps_table.read(gaps_table.append(updated_gaps_df, load_id))

        pending_df = pending_store.rows(prev_state)
        retractable_df = _with_gap_timestamps(
            prev_gaps_df.filter(
                F.lit(has_messages) & (F.col("until") > prev_state.reached(partitions))
            )
        )
        if not has_messages:
            pending_df = pending_df.filter(
                F.col("time") > prev_state.clock - timeout_us
            )
        new_df = batch_df.filter("msg_partition IS NULL").select(
            *pending_df.columns, F.lit(True).alias("arrived")
        )
        with cached(
            _with_gap_timestamps(
                _find_transactions_in_gaps(
                    union_all([new_df, pending_df]), gaps_df, timeout_us
                )
            )
        ) as in_gap_df:
            timed_out_df = in_gap_df.filter(
                f"resumed_at IS NOT NULL OR time + {timeout_us} <= {state.clock}"
            )
            timed_out_df = timed_out_df.withColumn(
                "deadline", F.timestamp_micros(F.col("time") + timeout_us)
            )
            unresolved_df = in_gap_df.filter(
                f"until > {state.reached(partitions)} AND (arrived OR {has_messages})"
            )
            run_in_parallel(
                batch_df.sparkSession,
                lambda: timeouts_table.upsert(timed_out_df, load_id, pending_df),
                lambda: outages_table.upsert(
                    timed_out_df.select("silent_from", "resumed_at").distinct(),
                    load_id,
                    retractable_df,
                ),
                lambda: pending_store.save(
                    state, unresolved_df, replacing=has_messages
                ),
            )

    transaction_times_df = transactions.selectExpr(
        "event_id", "card_id", "unix_micros(transaction_timestamp) AS time"
    )
    alert_times_df = source.read_stream(ALERT).selectExpr(
        "msg_partition", "unix_micros(appended_at) AS time"
    )
    return start(
        union_all([transaction_times_df, alert_times_df]), progress, process_batch
    )
