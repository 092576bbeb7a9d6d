"""Tests for streaming services under restarts, failures and late-arriving data.

Each run restarts the query from its checkpoint. The malformed messages and failures are simulated.
"""

from __future__ import annotations

import json
import random
import re
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from swipeguard import RiskPolicy, Signal
from swipeguard.operators.scoring import score_transactions
from swipeguard.plans import monitoring, monitoring_sql, services
from swipeguard.schemas import ALERT, RISK_SCORE, TRANSACTION, TRANSACTION_SCHEMA
from swipeguard.session import settings
from swipeguard.sources.datasets import StoredEvents
from swipeguard.sources.tables import Table
from swipeguard.streaming import (
    alerting,
    card_activity,
    cooldown,
    correlation,
    deduplication,
    outages,
    scoring,
)
from swipeguard.streaming.deployment import Deployment
from swipeguard.streaming.runtime import COUNT_STATE_ROWS, start_with_row_count
from tests.builders import (
    alert_event,
    at,
    column,
    make_dataframe,
    make_message,
    records,
    risk_event,
    transaction,
    make_transaction_event,
    make_uuid,
    write_tables,
)
from tests.comparison import assert_same_rows, run_sql
from tests.event_log import measure_execution


def append_messages(folder, *messages):
    folder.topics.table.append(
        make_dataframe(folder.spark, "topic_messages", list(messages)).coalesce(1)
    )


def read_published_events(folder, event_type):
    rows = records(folder.topics.read(event_type), "msg_offset")
    events = [json.loads(row["msg_value"]) for row in rows]
    assert [row["msg_key"].decode() for row in rows] == [
        event["card_id"] for event in events
    ]
    return events


@contextmanager
def failing_write(monkeypatch, table_name: str):
    """Make appends to one table fail and expect the query to raise. Other tables remain writable."""
    original_append = Table.append

    def append_or_fail(table, rows, load=None):
        if f"/{table_name}" in table.path:
            raise OSError("disk full")
        return original_append(table, rows, load)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(Table, "append", append_or_fail)
        yield


def test_caches_and_counts_batch_in_one_pass_and_skips_empty_batches(
    spark, tmp_path, folder, progress
):
    handled_batches = []

    def record_batch(batch_df, load, row_count):
        handled_batches.append(
            (
                row_count,
                batch_df.is_cached,
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
            )
        )

    def run_query():
        start_with_row_count(
            folder.topics.read_stream(ALERT), progress, record_batch, "append"
        ).awaitTermination()

    append_messages(
        folder,
        *[make_message("alerts", 0, None)] * 2,
        make_message("alerts", 1, alert_event(1)),
    )
    metrics = measure_execution(spark, tmp_path / "events", run_query)
    assert (metrics.jobs, metrics.rows_read) == (1, 3)
    append_messages(folder, make_message("transactions", 2, make_transaction_event(2)))
    run_query()
    assert handled_batches == [(3, True, "true")]


def test_scoring_preserves_home_devices_across_restarts_and_failures(
    spark, folder, progress, monkeypatch
):
    def run_query(**device_by_card):
        known_devices_df = make_dataframe(
            spark,
            "known_devices",
            [
                {"card_id": card, "device_id": device_by_card[card]}
                for card in device_by_card
            ],
        )
        topics = folder.topics
        quarantine = folder.rejected_messages
        scoring.start_scoring(
            topics, topics, quarantine, progress, known_devices=known_devices_df
        ).awaitTermination()

    append_messages(
        folder,
        make_message("transactions", 1, make_transaction_event(1)),
        make_message("transactions", 2, b"{oops"),
    )
    run_query(saved="watch")
    append_messages(
        folder,
        make_message(
            "transactions",
            3,
            make_transaction_event(0, device_id="tablet"),
            appended_at=at(-60),
            msg_partition=1,
        ),
        make_message("transactions", 4, make_transaction_event(4, card_id="saved")),
        make_message("transactions", 5, make_transaction_event(5, amount=True)),
    )
    with failing_write(monkeypatch, "rejected_messages"):
        run_query()
    run_query(saved="phone")

    events = read_published_events(folder, RISK_SCORE)
    assert [event["reasons"] for event in events] == [
        [],
        ["NEW_DEVICE"],
        ["NEW_DEVICE"],
    ]
    assert list(events[0]) == [field.name for field in RISK_SCORE.fields]
    assert datetime.fromisoformat(events[0]["evaluated_at"]).tzinfo is not None
    assert column(folder.rejected_messages.read(), "problems", "msg_offset") == [
        "malformed",
        "amount",
    ]


def test_alerting_skips_unknown_labels_and_quarantines_invalid_events(folder, progress):
    events = [
        risk_event(0, risk_label="LOW", risk_score=0.9),
        risk_event(1, risk_score=None, reasons=None),
        risk_event(2, risk_label="SEVERE", card_id=5),
        risk_event(3, card_id=5),
        {"card_id": "card-a"},
    ]
    append_messages(
        folder, *(make_message("risk_scores", *entry) for entry in enumerate(events))
    )
    alerting.start_alerting(
        folder.topics, folder.topics, folder.rejected_messages, progress
    ).awaitTermination()
    alerts = read_published_events(folder, ALERT)
    assert [(alert["severity"], alert["risk_score"]) for alert in alerts] == [
        ("INFO", 0.9),
        ("WARNING", None),
    ]
    assert list(alerts[1]) == [field.name for field in ALERT.fields]
    assert column(folder.rejected_messages.read(), "msg_offset") == [3, 4]


def test_detection_services_run_concurrently_until_stopped(folder, progress):
    interval_progress = replace(progress, interval="100 milliseconds")
    queries = Deployment(
        folder.topics, folder.topics, folder, interval_progress
    ).detection()
    try:
        append_messages(
            folder,
            make_message(
                "transactions", 0, make_transaction_event(0, amount=900, country="JP")
            ),
        )
        for query in queries:
            query.processAllAvailable()
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
    assert column(folder.stored(ALERT).read(), "action") == ["BLOCK_CARD"]


def test_failed_replay_resumes_from_checkpoint(spark, tmp_path, folder, monkeypatch):
    archive = [
        make_message("risk_scores", offset, risk_event(offset)) for offset in range(9)
    ]
    data_dir = write_tables(tmp_path / "in", topic_messages=archive * 2)
    with failing_write(monkeypatch, "rejected_messages"):
        services.alerting_service(spark, data_dir, folder.path)
    assert 0 < folder.topics.read(ALERT).count() < 9
    assert column(
        services.alerting_service(spark, data_dir, folder.path), "msg_offset"
    ) == list(range(9))


def test_outcomes_are_final_regardless_of_stream_arrival_order(
    spark, folder, progress, monkeypatch
):
    source_table = folder.table("inbox", TRANSACTION_SCHEMA)
    outcomes = correlation.transaction_outcomes(folder)

    def run_query():
        correlation.start_alert_waits(
            source_table.read_stream(), folder.topics, outcomes, progress
        ).awaitTermination()
        return column(outcomes.read(), "outcome", "card_id")

    def append_transactions(*event_numbers):
        source_table.append(
            make_dataframe(
                spark,
                "card_transactions",
                [transaction(n, card_id=f"{n:03}") for n in event_numbers],
            )
        )

    append_transactions(0, 1, 90)
    assert run_query() == []
    append_messages(
        folder,
        make_message("alerts", 29, alert_event(0)),
        make_message("alerts", 31, alert_event(2, severity="INFO")),
    )
    with failing_write(monkeypatch, "transaction_outcomes"):
        run_query()
    assert run_query() == ["review", "timed_out"]
    append_transactions(2)
    assert run_query() == ["review", "timed_out", "accepted"]
    for _ in range(2):
        correlation.time_out_pending_transactions(outcomes, progress)
    append_messages(folder, make_message("alerts", 95, alert_event(90)))
    assert run_query() == ["review", "timed_out", "accepted", "timed_out"]


def test_audit_record_is_emitted_only_after_all_events_arrive(spark, folder, progress):
    audit_table = correlation.audit_records(folder)
    streams = StoredEvents(
        *(
            folder.stored(event_type).read_stream()
            for event_type in (TRANSACTION, RISK_SCORE, ALERT)
        )
    )
    row_by_event_type = {
        ALERT: alert_event(0, created_at=at(0)),
        TRANSACTION: transaction(0, amount=Decimal(5)),
        RISK_SCORE: risk_event(0, risk_score=None, evaluated_at=at(-(10**7))),
    }
    row_counts = []
    for event_type, row in row_by_event_type.items():
        folder.stored(event_type).append(
            make_dataframe(spark, f"stored_{event_type.topic}", [row])
        )
        correlation.start_audit_records(
            streams, audit_table, progress
        ).awaitTermination()
        row_counts.append(audit_table.read().count())
    assert row_counts == [0, 0, 1]


def test_audit_state_counts_are_opt_in_and_do_not_affect_null_or_duplicate_key_joins(
    spark, folder, progress
):
    audit_table = correlation.audit_records(folder)
    event_types = (TRANSACTION, RISK_SCORE, ALERT)
    streams = StoredEvents(
        *(folder.stored(event_type).read_stream() for event_type in event_types)
    )
    make_transaction = partial(transaction, amount=None)
    make_score = partial(risk_event, risk_score=None, evaluated_at=at(0))
    make_alert = partial(alert_event, created_at=at(0))

    def run_and_check_state_counted(*batches):
        for event_type, rows in zip(event_types, batches):
            folder.stored(event_type).append(
                make_dataframe(spark, f"stored_{event_type.topic}", rows)
            )
        query = correlation.start_audit_records(streams, audit_table, progress)
        query.awaitTermination()
        return any(
            operator.numRowsTotal > 0 for operator in query.lastProgress.stateOperators
        )

    assert not run_and_check_state_counted(
        [make_transaction(0), make_transaction(1, event_id=None), make_transaction(2)],
        [
            make_score(0),
            make_score(1, transaction_event_id=None),
            make_score(2, risk_event_id=None),
            make_score(3),
        ],
        [
            make_alert(0),
            make_alert(0),
            make_alert(1),
            make_alert(2, risk_event_id=None),
            make_alert(3, alert_id=None),
        ],
    )
    # The stored tables disallow null IDs. If any do arrive, the stream-stream joins treat them as equal.
    initial_alert_ids = [make_uuid(f"alert {i}") for i in (0, 0, 1, 2)]
    assert column(audit_table.read(), "alert_id") == sorted(initial_alert_ids)
    with settings(spark, {COUNT_STATE_ROWS: "true"}):
        assert run_and_check_state_counted([make_transaction(0), make_transaction(3)])
    assert column(audit_table.read(), "alert_id") == [
        None,
        *sorted(initial_alert_ids + [make_uuid("alert 0")] * 2),
    ]


def test_late_transaction_merges_sessions_and_duplicates_count_once(
    spark, folder, progress, monkeypatch
):
    source_table = folder.table("inbox", TRANSACTION_SCHEMA)
    sessions = card_activity.card_sessions(folder)

    def run_query():
        card_activity.start_card_sessions(
            source_table.read_stream(), sessions, progress
        ).awaitTermination()
        sessions_df = sessions.read().select(
            "started_at", "ended_at", "transaction_count", "device_count"
        )
        return [tuple(row.values()) for row in records(sessions_df, "started_at")]

    source_table.append(
        make_dataframe(
            spark,
            "card_transactions",
            [transaction(0), transaction(3600), transaction(5401)],
        )
    )
    assert len(run_query()) == 3
    source_table.append(
        make_dataframe(
            spark,
            "card_transactions",
            [transaction(1800, device_id="tablet"), transaction(0)],
        )
    )
    with failing_write(monkeypatch, "card_sessions"):
        run_query()
    assert run_query() == [(at(0), at(3600), 3, 2), (at(5401), at(5401), 1, 1)]


def test_session_replay_groups_many_cards_per_state_row(spark, tmp_path, monkeypatch):
    original_start = card_activity.start_card_sessions
    queries = []

    def start_and_capture_query(*args, **kwargs):
        queries.append(original_start(*args, **kwargs))
        return queries[-1]

    monkeypatch.setattr(card_activity, "start_card_sessions", start_and_capture_query)
    rows = [transaction(i, card_id=f"card-{i}") for i in range(10_000)]
    sessions_df = monitoring.stream_card_sessions(
        spark, write_tables(tmp_path / "tables", card_transactions=rows)
    )
    assert sessions_df.count() == len(rows)
    operators = [
        operator
        for query in queries
        for batch in query.recentProgress
        for operator in batch.stateOperators
    ]
    updated_row_counts = [
        operator.numRowsUpdated
        for operator in operators
        if operator.operatorName == "applyInPandasWithState"
    ]
    assert updated_row_counts == [3, 3, 3]


def test_cards_sharing_state_row_keep_separate_sessions_across_restarts(
    spark, tmp_path, folder, progress
):
    source_table = folder.table("inbox", TRANSACTION_SCHEMA)
    sessions = card_activity.card_sessions(folder)
    # Synthetic card IDs that would collide under case folding, trimming, NUL truncation or Unicode normalization.
    rng = random.Random(0)
    card_ids = ["a", "A", "a ", "", "a\0b", "a\0c", "\u00e9", "e\u0301", "\U0001f4b3"]
    rows = [
        transaction(
            i,
            card_id=rng.choice(card_ids),
            transaction_timestamp=at(900 * rng.randrange(120) + rng.choice([0, 1e-6])),
            device_id=rng.choice(["phone", "tablet", "", None]),
            amount=rng.uniform(-10, 100),
        )
        for i in range(600)
    ]
    for batch_index, expected_rows in enumerate([len(rows), 10**9, None]):
        source_table.append(
            make_dataframe(spark, "card_transactions", rows[batch_index::3] + rows[:10])
        )
        stream_df = source_table.read_stream()
        card_activity.start_card_sessions(
            stream_df, sessions, progress, expected_rows=expected_rows
        ).awaitTermination()
    data_dir = write_tables(tmp_path / "tables", card_transactions=rows)
    assert_same_rows(
        sessions.read().toArrow(),
        run_sql(monitoring_sql.STREAM_CARD_SESSIONS, data_dir),
    )


@pytest.mark.parametrize(("max_delay", "windows_flagged"), [(None, 2), ("1 hour", 0)])
def test_late_transaction_counts_toward_window_unless_behind_watermark(
    spark, folder, progress, max_delay, windows_flagged
):
    source_table = folder.table("inbox", TRANSACTION_SCHEMA)
    windows = card_activity.busy_windows(folder)
    for event_numbers in ([0, 1, 90_000], [2]):
        source_table.append(
            make_dataframe(
                spark, "card_transactions", [transaction(n) for n in event_numbers]
            )
        )
        card_activity.start_busy_windows(
            source_table.read_stream(), windows, progress, max_delay=max_delay
        ).awaitTermination()
    assert windows.read().count() == windows_flagged


def test_hourly_counts_include_late_events_and_ignore_duplicates(folder, progress):
    counts = deduplication.hourly_label_counts(folder)
    batches = [
        [risk_event(0), risk_event(90_000)],
        [risk_event(1, risk_score=0.6), risk_event(0, risk_score=1)],
    ]
    for batch_index, events in enumerate(batches):
        append_messages(
            folder,
            *(
                make_message("risk_scores", 2 * batch_index + i, event)
                for i, event in enumerate(events)
            ),
        )
        deduplication.start_hourly_label_counts(
            folder.topics, counts, progress
        ).awaitTermination()
    rows = records(counts.read(), "hour_start")
    assert [
        (row["event_count"], row["mean_score"], row["max_score"]) for row in rows
    ] == [(2, 0.5, 0.6), (1, 0.4, 0.4)]


def test_cooldown_persists_across_restarts_and_is_not_extended(
    folder, progress, monkeypatch
):
    notifications = cooldown.notifications(folder)
    start_query = partial(
        cooldown.start_alert_cooldown, folder.topics, notifications, progress
    )
    append_messages(
        folder, *(make_message("alerts", second, alert_event(0)) for second in (0, 10))
    )
    start_query().awaitTermination()
    append_messages(
        folder,
        *(
            make_message("alerts", second, alert_event(0))
            for second in (3599, 3600, 7199, 7201)
        ),
    )
    with failing_write(monkeypatch, "notifications"):
        start_query().awaitTermination()
    start_query().awaitTermination()
    sent_rows = records(notifications.read(), "msg_offset")
    assert [(row["msg_offset"], row["held_back"]) for row in sent_rows] == [
        (0, 0),
        (3600, 2),
        (7201, 1),
    ]


def test_published_messages_are_assigned_new_offsets_and_timestamps(
    folder, progress, monkeypatch
):
    topics = replace(folder.topics, repeats=True)
    deployment = Deployment(topics, topics, folder, progress)
    append_messages(
        folder,
        make_message("transactions", 0, make_transaction_event(0)),
        make_message("risk_scores", 0, risk_event(7)),
    )
    with failing_write(monkeypatch, "rejected_messages"):
        deployment.detection()
    append_messages(folder, make_message("alerts", 0, alert_event(8)))
    deployment.detection()
    assert [df.count() for df in folder.read_stored()] == [1, 2, 3]

    # The alert gets the current time, long after the synthetic transaction's timestamp.
    replace(deployment, progress=progress.of("outcomes")).outcomes().awaitTermination()
    correlation.time_out_pending_transactions(
        correlation.transaction_outcomes(folder), progress.of("outcomes")
    )
    assert column(correlation.transaction_outcomes(folder).read(), "outcome") == [
        "timed_out"
    ]


def test_backlog_is_read_in_order_in_bounded_batches(spark, folder, progress):
    history_df = make_dataframe(
        spark,
        "card_transactions",
        [transaction(n, device_id=f"device-{n}") for n in range(4)],
    )
    for i, predicate in enumerate(
        ["device_id < 'device-2'", "device_id >= 'device-2'"]
    ):
        folder.topics.produce(
            history_df.where(predicate),
            TRANSACTION,
            ["transaction_timestamp"],
            f"{9 - i}",
        )
    rate_limited_topics = replace(folder.topics, bytes_per_batch=1)
    query = scoring.start_scoring(
        rate_limited_topics, folder.topics, folder.rejected_messages, progress
    )
    query.awaitTermination()
    assert len(query.recentProgress) >= 2
    assert [
        event["reasons"] for event in read_published_events(folder, RISK_SCORE)
    ] == [[], *[["NEW_DEVICE"]] * 3]


def test_message_order_is_preserved_when_clock_moves_backwards(
    folder, progress, monkeypatch
):
    deployment = Deployment(folder.topics, folder.topics, folder, progress)
    append_messages(
        folder, make_message("transactions", 5, make_transaction_event(0, amount=10))
    )
    for stage in ("scoring", "persistence"):
        with failing_write(monkeypatch, "rejected_messages"):
            getattr(
                replace(deployment, progress=progress.of(stage)), stage
            )().awaitTermination()
        # Set the uncommitted first batch's timestamp to the far future.
        offset_log = Path(progress.location, stage, "checkpoint/offsets/0")
        offset_log.write_text(
            re.sub(
                r'"batchTimestampMs":\d+',
                '"batchTimestampMs":9999999999999',
                offset_log.read_text(),
            )
        )
        offset_log.with_name(".0.crc").unlink(missing_ok=True)
    append_messages(
        folder,
        make_message(
            "transactions",
            6,
            make_transaction_event(0, amount=20, device_id="tablet"),
            appended_at=at(-9),
        ),
    )
    deployment.detection()
    assert column(folder.stored(TRANSACTION).read(), "amount") == [10]
    assert [
        event["reasons"] for event in read_published_events(folder, RISK_SCORE)
    ] == [[], ["NEW_DEVICE"]]


def test_device_age_rules_match_between_streaming_and_batch_scoring(
    spark, folder, progress
):
    rule = Signal(
        "FRESH",
        35,
        "device_id IS DISTINCT FROM home_device AND device_age BETWEEN 1 AND 3600",
    )
    policy = RiskPolicy(extra_signals=(rule,))
    device_events = [
        (0, "phone"),
        (10, "tablet"),
        (20, None),
        (30, "tablet"),
        (3610, "tablet"),
        (3611, "tablet"),
        (3612, None),
    ]
    for batch in (device_events[:4], device_events[4:]):
        append_messages(
            folder,
            *(
                make_message(
                    "transactions", n, make_transaction_event(n, device_id=device)
                )
                for n, device in batch
            ),
        )
        Deployment(
            folder.topics, folder.topics, folder, progress, policy
        ).scoring().awaitTermination()
    history_df = make_dataframe(
        spark,
        "card_transactions",
        [transaction(n, device_id=device) for n, device in device_events],
    )
    reasons = [event["reasons"] for event in read_published_events(folder, RISK_SCORE)]
    assert reasons == column(
        score_transactions(history_df, policy), "reasons", "transaction_timestamp"
    )
    assert ["FRESH" in event_reasons for event_reasons in reasons] == [
        False,
        False,
        False,
        True,
        True,
        False,
        True,
    ]


def test_new_tail_skips_existing_alerts_and_delivers_all_new_alerts(folder, progress):
    deployment = Deployment(folder.topics, folder.topics, folder, progress)
    for offsets in (range(3), range(3, 253)):
        append_messages(
            folder,
            *(
                make_message("alerts", offset, alert_event(offset))
                for offset in offsets
            ),
        )
        deployment.tail().awaitTermination()
    assert column(alerting.followed_alerts(folder).read(), "msg_offset") == list(
        range(3, 253)
    )


@pytest.mark.parametrize(
    ("job", "topic", "expected"),
    [
        (services.tail_alerts, "alerts", [("tail", 0, b"{oops", "malformed")]),
        (
            monitoring.stream_deduplicate_transactions,
            "transactions",
            [
                ("deduplication", 0, b"{oops", "malformed"),
                ("deduplication", 1, b'{"event_id": "12"}', "event_id"),
            ],
        ),
    ],
)
def test_invalid_messages_are_quarantined_unchanged(
    spark, tmp_path, folder, job, topic, expected
):
    archive = [
        make_message(topic, *entry)
        for entry in enumerate(
            [b"{oops", {"event_id": "12"}, make_transaction_event(2)]
        )
    ]
    result_df = job(
        spark, write_tables(tmp_path / "in", topic_messages=archive * 2), folder.path
    )
    quarantine_df = folder.rejected_messages.read().select(
        "stage", "msg_offset", "msg_value", "problems"
    )
    assert [
        tuple(row.values()) for row in records(quarantine_df, "msg_offset")
    ] == expected
    assert result_df.count() == 3 - len(expected)
    state_partitions = {
        path.name
        for path in Path(folder.path, "progress/checkpoint/state").glob("0/[0-9]*")
    }
    assert len(state_partitions) == (8 if topic == "transactions" else 0)


def test_overdue_transaction_does_not_time_out_while_partition_lags(
    spark, folder, progress
):
    source_table = folder.table("inbox", TRANSACTION_SCHEMA)
    outcomes = correlation.transaction_outcomes(folder)

    def run_query(*messages):
        append_messages(folder, *messages)
        query = correlation.start_alert_waits(
            source_table.read_stream(), folder.topics, outcomes, progress, partitions=2
        )
        query.awaitTermination()
        overdue_df = correlation.get_overdue_transactions(spark, progress, at(100))
        return column(outcomes.read(), "outcome", "card_id"), column(
            overdue_df, "card_id"
        )

    source_table.append(
        make_dataframe(
            spark,
            "card_transactions",
            [transaction(n, card_id=f"{n}") for n in (0, 1, 99)],
        )
    )
    assert run_query(make_message("alerts", 100, alert_event(50))) == ([], ["0", "1"])
    assert run_query(make_message("alerts", 5, alert_event(0), msg_partition=1)) == (
        ["review"],
        ["1"],
    )
    assert run_query(make_message("alerts", 31, b"", msg_partition=1)) == (
        ["review", "timed_out"],
        [],
    )


def test_ongoing_outage_is_reported_and_corrected_by_late_messages(
    spark, folder, progress, monkeypatch
):
    source_table = folder.table("inbox", TRANSACTION_SCHEMA)

    def run_query(transactions=(), messages=()):
        source_table.append(
            make_dataframe(
                spark,
                "card_transactions",
                [transaction(n, card_id=f"{n % 2}") for n in transactions],
            )
        )
        append_messages(
            folder, *(make_message("alerts", second, None) for second in messages)
        )
        outages.start_outage_watch(
            source_table.read_stream(), folder.topics, folder, progress
        ).awaitTermination()
        report = [
            tuple(row.values())
            for row in records(outages.outage_report(folder), "detected_at")
        ]
        assert outages.outage_log(folder).read().count() == len(report)
        return report

    assert run_query([0, 10, 41], [0]) == [(at(40), at(0), None, 1, 1)]
    assert run_query([200]) == [(at(40), at(0), None, 2, 2)]
    with failing_write(monkeypatch, "alert_outages"):
        run_query(messages=[20, 71])
    assert run_query([22]) == [(at(52), at(20), at(71), 2, 2)]


@pytest.mark.parametrize("service", ["outcomes", "sessions", "cooldown"])
def test_late_row_processing_cost_does_not_grow_with_state_size(
    spark, tmp_path, folder, progress, service
):
    start_query = getattr(
        Deployment(folder.topics, folder.topics, folder, progress), service
    )
    costs = []

    def make_message_pair(offset, **overrides):
        transaction_message = make_message(
            "transactions",
            offset,
            make_transaction_event(offset, card_id=f"{offset}", **overrides),
        )
        return transaction_message, make_message(
            "alerts", offset, alert_event(offset, card_id=f"{offset}")
        )

    for offsets in (range(20), range(100, 280)):
        append_messages(
            folder,
            *(message for offset in offsets for message in make_message_pair(offset)),
        )
        start_query().awaitTermination()
        append_messages(
            folder, *make_message_pair(offsets.stop, timestamp=at(-60).isoformat())
        )
        metrics = measure_execution(
            spark,
            tmp_path / f"events-{offsets.stop}",
            lambda: start_query().awaitTermination(),
        )
        costs.append(metrics.rows_read + metrics.rows_shuffled)
    assert 0 < costs[1] <= costs[0]
