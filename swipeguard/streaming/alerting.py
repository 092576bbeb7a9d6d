"""Streaming services that publish alerts and tail the alerts topic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from swipeguard.operators.alerting import build_alerts, concerns_alerting
from swipeguard.operators.events import accepted, decode, encode, rejected_rows
from swipeguard.policy import DEFAULT_ALERT_POLICY, AlertPolicy
from swipeguard.schemas import ALERT, ALERTING_FIELDS, RISK_SCORE
from swipeguard.session import run_in_parallel
from swipeguard.sources.data_folder import DataFolder
from swipeguard.sources.tables import Table
from swipeguard.sources.topics import Topics
from swipeguard.streaming.runtime import BatchHandler, Progress, start


def start_alerting(
    source: Topics,
    destination: Topics,
    quarantine: Table,
    progress: Progress,
    policy: AlertPolicy = DEFAULT_ALERT_POLICY,
    since: datetime | None = None,
    skipped: Table | None = None,
) -> StreamingQuery:
    """Publish an alert, keyed by card, for every risk message with a known label. The query is stateless.

    Messages with other labels are skipped, and recorded in the ``skipped`` table if one is provided.
    """

    def process_batch(decoded_df: DataFrame, load_id: str) -> None:
        is_relevant = concerns_alerting(policy).eqNullSafe(True)
        relevant_df = decoded_df.filter(is_relevant)
        run_in_parallel(
            decoded_df.sparkSession,
            lambda: destination.forward(
                encode(build_alerts(accepted(relevant_df), policy), ALERT),
                ALERT,
                load_id,
            ),
            lambda: quarantine.append(rejected_rows(relevant_df, "alerting"), load_id),
            lambda: skipped
            and skipped.append(decoded_df.filter(~is_relevant), load_id),
        )

    return start(
        decode(source.read_stream(RISK_SCORE, since=since), ALERTING_FIELDS),
        progress,
        process_batch,
    )


def skipped_risk_messages(folder: DataFolder) -> Table:
    schema = "topic STRING, msg_partition INT, msg_offset BIGINT, risk_label STRING"
    return folder.table("skipped_risk_messages", schema)


def followed_alerts(folder: DataFolder) -> Table:
    alert_ddl = ", ".join(f"{field.column} {field.sql_type}" for field in ALERT.fields)
    return folder.table(
        "followed_alerts", f"msg_partition INT, msg_offset BIGINT, {alert_ddl}"
    )


def start_alert_tail(
    source: Topics,
    output: BatchHandler,
    quarantine: Table,
    progress: Progress,
    since: datetime | None = None,
) -> StreamingQuery:
    """Pass alerts from ``since`` onwards to ``output`` as typed rows, and quarantine malformed messages."""

    def process_batch(decoded_df: DataFrame, load_id: str) -> None:
        run_in_parallel(
            decoded_df.sparkSession,
            lambda: output(decoded_df.filter("NOT malformed"), load_id),
            lambda: quarantine.append(
                rejected_rows(decoded_df.filter("malformed"), "tail"), load_id
            ),
        )

    return start(
        decode(source.read_stream(ALERT, since=since), ALERT.fields),
        progress,
        process_batch,
    )
