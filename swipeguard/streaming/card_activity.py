"""Streaming aggregations per card: high-activity windows, sessions and status.

None of these uses a watermark by default. Late rows are always included, and the final tables
do not depend on arrival order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from swipeguard.functions.signals import foreign_country
from swipeguard.functions.times import MINUTE
from swipeguard.operators.scoring import deduplicate_events, filter_scorable
from swipeguard.operators.skew import map_side_combine
from swipeguard.policy import DEFAULT_RISK_POLICY
from swipeguard.sources import folders
from swipeguard.sources.data_folder import DataFolder
from swipeguard.sources.tables import UpsertTable
from swipeguard.streaming.runtime import Progress, start

_TOTALS = "transaction_count BIGINT, total_amount DOUBLE, device_count BIGINT"
_CHANGE_SCHEMA = f"card_id STRING, started BIGINT, ended BIGINT, {_TOTALS}"
_BUCKET_SCHEMA = "card_ids ARRAY<STRING>, shares BINARY"
# Partial aggregate for one session and device. ``card`` is an index into the bucket's ``card_ids``.
_SHARE = np.dtype(
    [
        ("card", "<i4"),
        ("started", "<i8"),
        ("ended", "<i8"),
        ("device", "<i8"),
        ("count", "<i8"),
        ("amount", "<f8"),
    ]
)
_NO_DEVICE = 0
_ROWS_PER_BUCKET = 4096


def _deduplicate_with_watermark(
    transactions: DataFrame, max_delay: str | None = None
) -> DataFrame:
    valid_df = filter_scorable(transactions).where("transaction_timestamp IS NOT NULL")
    if max_delay is None:
        return deduplicate_events(valid_df)
    return valid_df.withWatermark(
        "transaction_timestamp", max_delay
    ).dropDuplicatesWithinWatermark(["event_id"])


def busy_windows(folder: DataFolder) -> UpsertTable:
    schema = "card_id STRING, window_start TIMESTAMP, transaction_count BIGINT, total_amount DOUBLE, foreign_count BIGINT"
    return folder.upsert_table("busy_windows", schema, "card_id", "window_start")


def start_busy_windows(
    transactions: DataFrame,
    windows: UpsertTable,
    progress: Progress,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    at_least: int = 3,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Upsert the sliding windows in which a card made ``at_least`` transactions.

    ``max_delay`` (e.g. ``"7 days"``) sets a watermark that bounds state and drops rows arriving later than that.
    """
    window_totals = (
        _deduplicate_with_watermark(transactions, max_delay)
        .groupBy("card_id", F.window("transaction_timestamp", length, slide))
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("amount").alias("total_amount"),
            F.count_if(foreign_country(DEFAULT_RISK_POLICY)).alias("foreign_count"),
        )
    )
    busy_df = window_totals.where(F.col("transaction_count") >= at_least).withColumn(
        "window_start", F.col("window.start")
    )
    return start(busy_df, progress, windows.upsert, "update")


def card_sessions(folder: DataFolder) -> UpsertTable:
    schema = f"card_id STRING, started_at TIMESTAMP, ended_at TIMESTAMP, {_TOTALS}"
    return folder.upsert_table("card_sessions", schema, "card_id", "started_at")


def _merge_session_aggregates(
    existing: np.ndarray, incoming: list[np.ndarray], gap: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Merge partial aggregates, returning one aggregate per session and device, plus the changed sessions."""
    partials = np.concatenate([existing, *incoming])
    time_order = np.lexsort((partials["started"], partials["card"]))
    partials, is_new = partials[time_order], time_order >= len(existing)
    # A card's sessions do not overlap, so sorting end times independently keeps each within its session.
    end_times = partials["ended"][np.lexsort((partials["ended"], partials["card"]))]
    is_session_start = np.append(
        True,
        (np.diff(partials["card"]) != 0)
        | (partials["started"][1:] > end_times[:-1] + gap),
    )
    start_idx = np.flatnonzero(is_session_start)
    session_ids = is_session_start.cumsum() - 1
    card = partials["card"][start_idx]
    started = partials["started"][start_idx]
    ended = np.maximum.reduceat(end_times, start_idx)

    device_order = np.lexsort((partials["device"], session_ids))
    devices = partials["device"][device_order]
    group_starts = np.flatnonzero(
        is_session_start | np.append(True, devices[1:] != devices[:-1])
    )
    group_sessions = session_ids[group_starts]
    devices = devices[group_starts]
    sums = (
        np.add.reduceat(partials[name][device_order], group_starts)
        for name in ("count", "amount")
    )
    merged = np.rec.fromarrays(
        [
            card[group_sessions],
            started[group_sessions],
            ended[group_sessions],
            devices,
            *sums,
        ],
        _SHARE,
    )

    is_changed = np.logical_or.reduceat(is_new, start_idx)
    deleted = np.unique(
        partials[~is_new & (partials["started"] != started[session_ids])][
            ["card", "started"]
        ]
    )
    keys = {
        "card": np.append(card[is_changed], deleted["card"]),
        "started": np.append(started[is_changed], deleted["started"]),
    }
    totals = {
        "ended": ended,
        "transaction_count": np.add.reduceat(partials["count"], start_idx),
        "total_amount": np.add.reduceat(partials["amount"], start_idx),
        "device_count": np.bincount(
            group_sessions[devices != _NO_DEVICE], minlength=len(start_idx)
        ),
    }
    # Emit a tombstone (zero transactions) for each session that was merged into another.
    tombstones = np.zeros(len(deleted), np.int64)
    return merged, keys | {
        name: np.append(values[is_changed], tombstones)
        for name, values in totals.items()
    }


def start_card_sessions(
    transactions: DataFrame,
    sessions: UpsertTable,
    progress: Progress,
    gap: int = 30 * MINUTE,
    expected_rows: int | None = None,
) -> StreamingQuery:
    """Sessionize each card's transactions, grouping consecutive ones at most ``gap`` microseconds apart.

    Spark's session windows do not support update mode, so sessions are kept in the state store, with one
    partial aggregate per device for exact device counts. A map-side combine over gap-sized intervals
    reduces the rows shuffled for hot cards. Only changed sessions are written.

    Passing a state row to Python costs as much as merging thousands of transactions. If ``expected_rows``
    (the approximate total row count of the stream) is set, cards are therefore hashed into buckets of a
    few thousand transactions, with one state row per bucket. Otherwise each card has its own state row,
    which suits the small micro-batches of an unbounded stream. The setting only takes effect on the
    first start and does not affect the results.
    """

    def update_sessions(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        card_ids, state_bytes = state.get if state.exists else ([], b"")
        card_index = {card_id: i for i, card_id in enumerate(card_ids)}
        incoming = []
        for pdf in pdf_iter:
            indices = [
                card_index.setdefault(card_id, len(card_index))
                for card_id in pdf["card_id"].tolist()
            ]
            incoming.append(
                np.rec.fromarrays(
                    [indices, *(pdf[name] for name in _SHARE.names[1:])], _SHARE
                )
            )
        partials, changes = _merge_session_aggregates(
            np.frombuffer(state_bytes, _SHARE), incoming, gap
        )
        state.update((list(card_index), partials.tobytes()))
        changed_ids = np.array(list(card_index), object)[changes.pop("card")]
        yield pd.DataFrame({"card_id": changed_ids, **changes})

    def write_batch(changes: DataFrame, load_id: str) -> None:
        changes = changes.withColumns(
            {f"{bound}_at": F.timestamp_micros(bound) for bound in ("started", "ended")}
        )
        sessions.upsert(
            changes.where("transaction_count > 0"),
            load_id,
            changes.where("transaction_count = 0"),
        )

    intervals = _deduplicate_with_watermark(transactions).selectExpr(
        "card_id",
        f"IF(device_id IS NULL, {_NO_DEVICE}, xxhash64(device_id)) AS device",
        "unix_micros(transaction_timestamp) AS started",
        "started AS ended",
        f"started - pmod(started, {gap + 1}) AS stretch",
        "1L AS count",
        "amount",
    )
    aggregations = {"started": "min", "ended": "max", "count": "sum", "amount": "sum"}
    target_buckets = (
        None if expected_rows is None else expected_rows // _ROWS_PER_BUCKET + 1
    )
    num_buckets = folders.get_or_create_metadata(
        intervals.sparkSession,
        f"{progress.location}/checkpoint/buckets.json",
        lambda: target_buckets,
    )
    changes = (
        map_side_combine(intervals, ["card_id", "device", "stretch"], aggregations)
        .withColumn(
            "bucket",
            (
                F.pmod(F.xxhash64("card_id"), F.lit(num_buckets))
                if num_buckets
                else F.xxhash64("card_id")
            ),
        )
        .groupBy("bucket")
        .applyInPandasWithState(
            update_sessions,
            _CHANGE_SCHEMA,
            _BUCKET_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return start(changes, progress, write_batch)


def card_status(folder: DataFolder) -> UpsertTable:
    schema = (
        "card_id STRING, status STRING, blocked_at TIMESTAMP, alert_count BIGINT, "
        "last_alert_id STRING, last_action STRING, last_alert_at TIMESTAMP"
    )
    return folder.upsert_table("card_status", schema, "card_id")


def start_card_status(
    alerts: DataFrame, statuses: UpsertTable, progress: Progress
) -> StreamingQuery:
    """Upsert each card's status from a deduplicated alert stream. Benign alerts never clear a block or review."""
    cards = alerts.groupBy("card_id").agg(
        F.expr("min(created_at) FILTER (WHERE action = 'BLOCK_CARD') AS blocked_at"),
        F.expr("bool_or(action = 'REVIEW_TRANSACTION') AS in_review"),
        F.expr("count(*) AS alert_count"),
        F.expr(
            "max(struct(created_at AS last_alert_at, alert_id AS last_alert_id, action AS last_action)) AS latest"
        ),
    )
    status_expr = "CASE WHEN blocked_at IS NOT NULL THEN 'blocked' WHEN in_review THEN 'review' ELSE 'clear' END AS status"
    return start(
        cards.selectExpr("*", "latest.*", status_expr),
        progress,
        statuses.upsert,
        "update",
    )
