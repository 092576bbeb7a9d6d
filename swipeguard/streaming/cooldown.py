"""Rate-limited cardholder notifications for warning and critical alerts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from swipeguard.functions.times import HOUR
from swipeguard.operators.events import accepted, decode
from swipeguard.operators.skew import map_side_combine
from swipeguard.schemas import ALERT
from swipeguard.sources.data_folder import DataFolder
from swipeguard.sources.tables import Table
from swipeguard.sources.topics import Topics
from swipeguard.streaming.runtime import Progress, start

_KEY = ("card_id", "severity")
_POSITION = ("msg_partition", "msg_offset")
_STATE_SCHEMA = "ends_at BIGINT, held_back BIGINT"
_NOTIFICATION_SCHEMA = "card_id STRING, severity STRING, time BIGINT, msg_partition INT, msg_offset BIGINT, held_back BIGINT"


def notifications(folder: DataFolder) -> Table:
    schema = "msg_partition INT, msg_offset BIGINT, card_id STRING, severity STRING, appended_at TIMESTAMP, held_back BIGINT"
    return folder.table("notifications", schema)


def start_alert_cooldown(
    source: Topics, outbox: Table, progress: Progress, cooldown: int = HOUR
) -> StreamingQuery:
    """Write at most one notification per card and severity every ``cooldown`` microseconds.

    Messages within a cooldown are suppressed without extending it, and the next notification reports
    the suppressed count. Active cooldowns are kept in the state store. Each notification determines when
    the next is allowed, so a key must be processed in a single task. To limit the cost, a map-side combine
    collapses messages with the same timestamp into one row, and a binary search finds each notification.
    """

    def apply_cooldown(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        rows = np.concatenate(
            [pdf[["time", *_POSITION, "size"]].to_numpy(np.int64) for pdf in pdf_iter]
        )
        times, partitions, offsets, counts = rows[np.lexsort(rows.T[::-1])].T
        cooldown_end, prior_suppressed = state.get if state.exists else (times[0], 0)
        emit_indices = []
        while (idx := np.searchsorted(times, cooldown_end)) < len(times):
            emit_indices.append(idx)
            cooldown_end = times[idx] + cooldown
        ranks = np.concatenate(
            (
                [-1 - prior_suppressed],
                (counts.cumsum() - counts)[emit_indices],
                [counts.sum()],
            )
        )
        *suppressed_counts, suppressed_since_last = np.diff(ranks) - 1
        state.update((int(cooldown_end), int(suppressed_since_last)))
        if emit_indices:
            columns = (
                *key,
                times[emit_indices],
                partitions[emit_indices],
                offsets[emit_indices],
                suppressed_counts,
            )
            yield pd.DataFrame(
                dict(zip((*_KEY, "time", *_POSITION, "held_back"), columns))
            )

    if cooldown <= 0:
        raise ValueError("cooldown must be positive")
    alerts = accepted(decode(source.read_stream(ALERT), ALERT.pick(*_KEY))).where(
        "severity IN ('WARNING', 'CRITICAL')"
    )
    messages = alerts.selectExpr(
        *_KEY, "unix_micros(appended_at) AS time", *_POSITION, "1L AS size"
    )
    aggregations = dict.fromkeys(_POSITION, "first") | {"size": "sum"}
    notifications_df = (
        map_side_combine(messages, [*_KEY, "time"], aggregations, order=_POSITION)
        .groupBy(*_KEY)
        .applyInPandasWithState(
            apply_cooldown,
            _NOTIFICATION_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return start(
        notifications_df.withColumn("appended_at", F.timestamp_micros("time")),
        progress,
        outbox.append,
    )
