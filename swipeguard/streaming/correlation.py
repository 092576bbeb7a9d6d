"""Stream-stream joins that correlate transactions with their alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipeguard.functions.times import SECOND
from swipeguard.operators.alerting import outcome_for
from swipeguard.operators.events import decode, union_all
from swipeguard.operators.skew import first_per_key
from swipeguard.policy import ALERT_WAIT_SECONDS
from swipeguard.schemas import ALERT, Field, FieldType
from swipeguard.session import cached, run_in_parallel, state_partitions
from swipeguard.sources.data_folder import DataFolder
from swipeguard.sources.datasets import StoredEvents
from swipeguard.sources.tables import Table
from swipeguard.sources.topics import Topics
from swipeguard.streaming.pending import PendingStore, PendingState
from swipeguard.streaming.runtime import Progress, start

SALTS_PER_PARTITION = 4

_ALERT_FIELDS = tuple(
    Field(name, FieldType.TEXT)
    for name in ("transaction_event_id", "alert_id", "severity", "action")
)


def transaction_outcomes(folder: DataFolder) -> Table:
    schema = (
        "event_id STRING, card_id STRING, outcome STRING, alert_id STRING, severity STRING, action STRING, "
        "wait_micros BIGINT"
    )
    return folder.table("transaction_outcomes", schema, "event_id")


def audit_records(folder: DataFolder) -> Table:
    schema = (
        "alert_id STRING, risk_event_id STRING, event_id STRING, card_id STRING, amount DECIMAL(12,2), "
        "risk_score DECIMAL(4,2), risk_label STRING, severity STRING, action STRING"
    )
    return folder.table("audit_records", schema, "alert_id")


def _pending_transaction_store(spark: SparkSession, progress: Progress) -> PendingStore:
    return PendingStore(
        spark,
        f"{progress.location}/waiting",
        "event_id STRING, card_id STRING, deadline BIGINT",
    )


def _match_alerts(
    transactions: DataFrame, messages: DataFrame, timeout_micros: int
) -> DataFrame:
    """Return a stream of all alerts within their transaction's timeout window, regardless of arrival order.

    The join key includes a time bucket as well as the ID, to reduce skew from IDs with many alerts.
    """
    bucketed_transactions = transactions.selectExpr(
        "event_id",
        "time AS made",
        "lower(event_id) AS id",
        f"explode(array(time, time + {timeout_micros})) AS touched",
    ).selectExpr(
        "* EXCEPT (touched)", f"touched - pmod(touched, {timeout_micros}) AS cell"
    )
    alerts = decode(messages, _ALERT_FIELDS).selectExpr(
        "lower(transaction_event_id) AS id",
        f"time - pmod(time, {timeout_micros}) AS cell",
        "struct(time, msg_partition, msg_offset, alert_id, severity, action) AS alert",
    )
    candidates = bucketed_transactions.join(
        alerts.filter("id IS NOT NULL"), ["id", "cell"]
    )
    matches = candidates.filter(f"alert.time - made BETWEEN 0 AND {timeout_micros - 1}")
    return matches.selectExpr(
        "event_id AS answered", "alert.time - made AS wait_micros", "alert"
    )


def start_alert_waits(
    transactions: DataFrame,
    source: Topics,
    outcomes: Table,
    progress: Progress,
    wait_seconds: int = ALERT_WAIT_SECONDS,
    partitions: int = 1,
) -> StreamingQuery:
    """Write one final outcome for each transaction in a deduplicated stream.

    A transaction is resolved by the first consumed alert whose append time is within its timeout window.
    It times out once every partition of the alerts topic (at least ``partitions`` of them) has been read
    past its deadline; until then, ``get_overdue_transactions`` lists it if overdue. Earlier alerts stay
    in the state store, so a late transaction can still be joined to its alerts by key.
    """
    timeout_micros = wait_seconds * SECOND
    pending_store = _pending_transaction_store(transactions.sparkSession, progress)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        previous_state = pending_store.standing(before=load_id)
        current_state, has_messages = previous_state.after(batch_df, load_id)
        pending_df = batch_df.filter("event_id IS NOT NULL").selectExpr(
            "event_id", "card_id", f"time + {timeout_micros} AS deadline"
        )
        if has_messages:
            pending_df = pending_df.union(pending_store.rows(previous_state))
        matched_alerts = batch_df.filter("answered IS NOT NULL").selectExpr(
            "answered AS event_id", "wait_micros", "alert.*"
        )
        first_alerts = first_per_key(
            matched_alerts, ["event_id"], ["time", "msg_partition", "msg_offset"]
        )
        timeout_outcome = F.when(
            F.col("deadline") <= current_state.reached(partitions), "timed_out"
        )
        outcome = F.when(F.isnotnull("wait_micros"), outcome_for("severity")).otherwise(
            timeout_outcome
        )
        with cached(
            pending_df.join(first_alerts, "event_id", "left").withColumn(
                "outcome", outcome
            )
        ) as results:
            run_in_parallel(
                batch_df.sparkSession,
                lambda: outcomes.append(results.filter("outcome IS NOT NULL"), load_id),
                lambda: pending_store.save(
                    current_state,
                    results.filter("outcome IS NULL"),
                    replacing=has_messages,
                ),
            )

    transaction_times = transactions.selectExpr(
        "event_id", "card_id", "unix_micros(transaction_timestamp) AS time"
    )
    messages = source.read_stream(ALERT).withColumn(
        "time", F.unix_micros("appended_at")
    )
    stream = union_all(
        [
            transaction_times,
            messages.select("msg_partition", "time"),
            _match_alerts(transaction_times, messages, timeout_micros),
        ]
    )
    return start(stream, progress, process_batch)


def get_overdue_transactions(
    spark: SparkSession, progress: Progress, now: datetime | None = None
) -> DataFrame:
    """Return pending transactions whose deadline has passed in wall-clock time but not yet on the alerts topic."""
    pending_store = _pending_transaction_store(spark, progress)
    pending_df = pending_store.rows(pending_store.standing()).withColumn(
        "deadline", F.timestamp_micros("deadline")
    )
    return pending_df.filter(
        F.col("deadline") <= (F.current_timestamp() if now is None else now)
    )


def time_out_pending_transactions(outcomes: Table, progress: Progress) -> None:
    """Time out all pending transactions. Call only when the service is stopped and no more alerts will arrive."""
    pending_store = _pending_transaction_store(outcomes.spark, progress)
    last_state = pending_store.standing()
    if last_state.loads and not last_state.batch.endswith("-closed"):
        closed_state = PendingState(
            f"{last_state.batch}-closed", [], last_state.by_partition, last_state.clock
        )
        pending_df = pending_store.rows(last_state)
        outcomes.append(
            pending_df.withColumn("outcome", F.lit("timed_out")), closed_state.batch
        )
        pending_store.save(closed_state, pending_df.filter("false"), replacing=True)


def _salted_join(
    child_df: DataFrame,
    parent_df: DataFrame,
    join_key: str,
    child_id_col: str,
    num_salts: int,
) -> DataFrame:
    """Join two streams on a salted key, spreading each parent's child rows over ``num_salts`` salt values.

    Hot keys need not be known in advance: a parent row is replicated to a salt value when the
    first child row with that salt arrives.
    """
    child_df = child_df.withColumn(
        "salt", F.pmod(F.xxhash64(child_id_col), F.lit(num_salts))
    )
    salted_parent_df = (
        child_df.select(join_key, "salt").dropDuplicates().join(parent_df, join_key)
    )
    return child_df.join(salted_parent_df, [join_key, "salt"]).drop("salt")


def start_audit_records(
    streams: StoredEvents, records: Table, progress: Progress
) -> StreamingQuery:
    """Append an audit record once an alert, its risk score and that score's transaction have all arrived.

    They can arrive in any order and arbitrarily late, so the joins have no watermark.
    """
    num_salts = SALTS_PER_PARTITION * (
        progress.state_partitions or state_partitions(records.spark)
    )
    transactions = streams.transactions.selectExpr(
        "event_id AS transaction_event_id", "card_id", "amount"
    )
    scores = streams.risk_scores.select(
        "risk_event_id", "transaction_event_id", "risk_score", "risk_label"
    )
    alerts = streams.alerts.select("alert_id", "risk_event_id", "severity", "action")
    scored_df = _salted_join(
        scores, transactions, "transaction_event_id", "risk_event_id", num_salts
    )
    audit_df = _salted_join(alerts, scored_df, "risk_event_id", "alert_id", num_salts)
    return start(
        audit_df.withColumnRenamed("transaction_event_id", "event_id"),
        progress,
        records.append,
    )
