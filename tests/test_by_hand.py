"""Test jobs on small synthetic datasets against hand-computed results."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from swipeguard.plans import backtests, messages, reports, submissions
from tests.builders import (
    at,
    column,
    make_message,
    records,
    risk_event,
    transaction,
    make_transaction_event,
    write_tables,
)


def make_stored_transaction(event_id, second, card_id, amount, **overrides):
    event = make_transaction_event(
        second, event_id=event_id, card_id=card_id, amount=float(amount), **overrides
    )
    return event | {
        "transaction_timestamp": at(second),
        "amount": Decimal(amount),
        "raw_event": json.dumps(event),
    }


def stored_score(risk_event_id, transaction_id, second, card_id, score, label):
    base_fields = {
        "risk_event_id": risk_event_id,
        "transaction_event_id": transaction_id,
        "card_id": card_id,
        "evaluated_at": at(second),
    }
    return base_fields | {
        "risk_score": Decimal(score),
        "risk_label": label,
        "raw_event": '{"reasons": ["B", "A"]}',
    }


def make_stored_alert(
    alert_id, risk_event_id, transaction_id, second, card_id, severity, action
):
    ids = {
        "alert_id": alert_id,
        "risk_event_id": risk_event_id,
        "transaction_event_id": transaction_id,
        "card_id": card_id,
    }
    return ids | {
        "severity": severity,
        "action": action,
        "created_at": at(second),
        "raw_event": '{"risk_score": 1}',
    }


def make_submission(submission_id, second, **overrides):
    return transaction(
        submission_id, submission_id=submission_id, submitted_at=at(second), **overrides
    )


def make_commit(commit_id, group_id, topic, second, offset):
    offset_key = {"group_id": group_id, "topic": topic, "msg_partition": 0}
    return offset_key | {
        "commit_id": commit_id,
        "committed_at": at(second),
        "handled_offset": offset,
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    base_policy = {
        "home_country": "US",
        "atm_amount_from": 500.0,
        "medium_from": 30,
        "high_from": 70,
    }
    points = {
        "high_amount_points": 40,
        "foreign_points": 30,
        "new_device_points": 20,
        "atm_points": 30,
    }
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        stored_transactions=[
            make_stored_transaction("t1", 10, "x", "900", source="ui"),
            make_stored_transaction("t2", 10, "y", "5", country="GB"),
            make_stored_transaction("t3", 20, "x", "7", device_id="tablet"),
            make_stored_transaction("t4", 30, "z", "1"),
        ],
        stored_risk_scores=[
            stored_score("s1", "t1", 11, "x", "0.4", "MEDIUM"),
            stored_score("s2", "t1", 10, "x", "0.7", "HIGH"),
            stored_score("s3", "t2", 13, "y", "0.3", "MEDIUM"),
            stored_score("s4", "t3", 21, "y", "0", "LOW"),
            stored_score("s5", "t9", 40, "z", "0", "ODD"),
        ],
        stored_alerts=[
            make_stored_alert(
                "a1", "s1", "t1", 15, "x", "WARNING", "REVIEW_TRANSACTION"
            ),
            make_stored_alert("a2", "s2", "t1", 12, "x", "CRITICAL", "BLOCK_CARD"),
            make_stored_alert("a3", "s2", "t1", 14, "y", "WARNING", "CALL"),
            make_stored_alert(
                "a4", "s3", "t2", 13, "y", "WARNING", "REVIEW_TRANSACTION"
            ),
            make_stored_alert(
                "a5", "s9", "t8", 1, "z", "WARNING", "REVIEW_TRANSACTION"
            ),
        ],
        card_inquiries=[
            {"inquiry_id": i, "card_id": card_id}
            for i, card_id in enumerate(["x", "x", None])
        ],
        card_registry=[{"card_id": "card-a"}],
        device_registry=[{"device_id": "phone"}, {"device_id": "tablet"}],
        form_submissions=[
            make_submission(1, 0, amount=0.009, device_id="watch"),
            make_submission(2, 5, amount=800.0, country="JP"),
            *[make_submission(3, 1, device_id="tablet")] * 2,
            make_submission(4, 2, merchant_category="atm"),
        ],
        topic_messages=[
            *(
                make_message("transactions", 10 * i, make_transaction_event(i))
                for i in (1, 2, 3, 3)
            ),
            make_message("transactions", 40, b"{oops"),
            make_message("risk_scores", 11, risk_event(1)),
        ],
        consumer_commits=[
            make_commit(1, "risk-score-processor-group", "transactions", 50, 40),
            make_commit(2, "risk-score-processor-group", "transactions", 50, 20),
            make_commit(3, "listener", "risk_scores", 50, 15),
            make_commit(4, "alert-service-group", "risk_scores", 50, None),
        ],
        card_transactions=[
            transaction(0, amount=100.0),
            transaction(1, amount=200.0, country="GB"),
        ]
        * 2,
        fraud_verdicts=[transaction(0, is_fraud=True), transaction(1, is_fraud=False)],
        risk_policies=[
            {"policy_id": i, "high_amount_from": float(i)} | base_policy | points
            for i in range(257)
        ],
    )


def collect_sorted_tuples(df, *columns):
    return sorted(tuple(row.values()) for row in records(df.select(*columns or "*")))


def test_audit_trail_includes_all_score_alert_pairs_per_transaction(spark, data_dir):
    pairs = [
        ("t1", "x", risk_event_id, alert_id)
        for risk_event_id in ("s1", "s2")
        for alert_id in ("a1", "a2", "a3")
    ]
    actual = collect_sorted_tuples(
        reports.audit_trail(spark, data_dir),
        "event_id",
        "card_id",
        "risk_event_id",
        "alert_id",
    )
    assert actual == [*pairs, ("t2", "y", "s3", "a4")]


@pytest.mark.parametrize("rows", [0, 2, 4, 7, 5000])
def test_recent_audit_trail_breaks_ties_by_id_and_can_truncate_mid_transaction(
    spark, data_dir, rows
):
    actions = ("REVIEW_TRANSACTION", "BLOCK_CARD", "CALL")
    expected = [
        ("t1", label, action) for label in ("MEDIUM", "HIGH") for action in actions
    ]
    expected.append(("t2", "MEDIUM", "REVIEW_TRANSACTION"))
    actual = reports.recent_audit_trail(spark, data_dir, rows).collect()
    assert [(row.event_id, row.risk_label, row.action) for row in actual] == expected[
        :rows
    ]


def test_restore_events_extracts_fields_from_raw_json(spark, data_dir):
    assert collect_sorted_tuples(
        reports.restore_events(spark, data_dir).filter(
            "row_id IN ('t1', 't2', 's1', 'a1')"
        )
    ) == [
        ("alerts", "a1", "x", None, None, None, 1.0, None),
        ("risk_scores", "s1", "x", None, None, None, None, "B,A"),
        ("transactions", "t1", "x", "pos_purchase", "grocery", "ui", None, None),
        ("transactions", "t2", "y", "pos_purchase", "grocery", None, None, None),
    ]


def test_card_history_is_ordered_by_time_then_stage(spark, data_dir):
    actual = collect_sorted_tuples(
        reports.card_history(spark, data_dir), "step", "row_id"
    )
    assert actual == list(enumerate(["t1", "s2", "s1", "a2", "a1", "t3"], 1))


def test_review_queue_is_ordered_by_risk_score_of_first_warning(spark, data_dir):
    queue_df = reports.review_queue(spark, data_dir)
    assert collect_sorted_tuples(
        queue_df, "queue_position", "alert_id", "warnings", "risk_score", "amount"
    ) == [
        (1, "a3", 2, Decimal("0.7"), 900),
        (2, "a4", 1, Decimal("0.3"), 5),
        (3, "a5", 1, None, None),
    ]


def test_scores_are_filtered_by_transaction_timestamp(spark, data_dir):
    scores_df = reports.scores_for_transactions(spark, data_dir, at(10), at(20))
    assert column(scores_df, "risk_event_id") == ["s1", "s2", "s3"]


def test_consumer_lag_counts_all_messages_after_latest_committed_offset(
    spark, data_dir
):
    assert collect_sorted_tuples(
        messages.consumer_group_lag(spark, data_dir).drop("msg_partition")
    ) == [
        ("alert-service-group", "risk_scores", None, at(50), 11, None, None, None),
        ("listener", "risk_scores", 15, at(50), 11, -4, 0, None),
        ("persistence-service-group", "risk_scores", None, None, 11, None, None, None),
        ("persistence-service-group", "transactions", None, None, 40, None, None, None),
        ("risk-score-processor-group", "transactions", 20, at(50), 40, 20, 2, at(30)),
    ]


def test_publishes_valid_submissions_and_quarantines_invalid(spark, data_dir, folder):
    published_df = submissions.submit_transactions(spark, data_dir, folder.path)
    assert collect_sorted_tuples(
        published_df,
        "submission_id",
        "msg_key",
        "transaction_timestamp",
        "amount",
        "source",
    ) == [
        (2, "card-a", at(5), 800, "ui"),
        (3, "card-a", at(1), 50, "ui"),
    ]
    quarantined = collect_sorted_tuples(
        folder.rejected_submissions.read(), "submission_id", "stage", "problems"
    )
    assert quarantined == [
        (1, "form", "amount,device_id"),
        (4, "form", "merchant_category"),
    ]


def test_only_valid_submissions_set_the_home_device(spark, data_dir):
    outcomes_df = submissions.submission_outcomes(spark, data_dir)
    assert collect_sorted_tuples(
        outcomes_df, "submission_id", "outcome", "risk_score", "reasons"
    ) == [
        (1, "invalid", None, None),
        (2, "blocked", 0.9, "HIGH_AMOUNT,FOREIGN_COUNTRY,NEW_DEVICE"),
        (3, "accepted", 0, ""),
        (4, "invalid", None, None),
    ]


def test_policy_sweep_supports_many_policies(spark, data_dir):
    both_high = (0, 1, 1, 110, 1, 1)
    one_high = (1, 0, 1, 70, 0, 1)
    none_high = (1, 1, 0, 30, 0, 0)
    expected = [both_high] * 101 + [one_high] * 100 + [none_high] * 56
    assert collect_sorted_tuples(backtests.policy_sweep(spark, data_dir)) == [
        (policy_id, *row) for policy_id, row in enumerate(expected)
    ]


def test_rescoring_looks_up_policy_by_id(spark, data_dir):
    label_columns = ("old_label", "new_label")
    assert collect_sorted_tuples(
        backtests.rescore_changes(spark, data_dir), *label_columns
    ) == [("LOW", "MEDIUM"), ("MEDIUM", "HIGH")]
    assert collect_sorted_tuples(
        backtests.rescore_changes(spark, data_dir, 150), *label_columns
    ) == [("MEDIUM", "HIGH")]
    with pytest.raises(ValueError, match="no policy 300"):
        backtests.rescore_changes(spark, data_dir, 300)
