"""Tests for scoring rules, home devices and alerts using hand-written cases."""

from __future__ import annotations

import uuid
from itertools import product

import pytest

from swipeguard import RiskPolicy, Signal
from swipeguard.functions.signals import SIGNAL_NAMES
from swipeguard.operators.scoring import (
    risk_events,
    score_transactions,
    filter_unscorable,
    with_home_device,
)
from swipeguard.operators.submissions import validate
from tests.builders import at, column, make_dataframe, records, transaction


def scored(spark, rows, **options):
    scored_df = score_transactions(
        make_dataframe(spark, "card_transactions", rows), **options
    )
    rows_by_id = {row["event_id"]: row for row in records(scored_df)}
    return [rows_by_id.get(row["event_id"]) for row in rows]


def test_scores_every_combination_of_signals(spark):
    combinations = list(product([False, True], repeat=4))
    rows = [
        transaction(
            i,
            amount=900.0 if is_high_value else 600.0,
            country="JP" if is_foreign else "US",
            device_id="tablet" if is_new_device else "phone",
            transaction_type="atm_withdrawal" if is_atm else "pos_purchase",
        )
        for i, (is_high_value, is_foreign, is_new_device, is_atm) in enumerate(
            combinations
        )
    ]
    results = scored(spark, rows)
    assert [row["risk_score"] for row in results] == [
        0,
        0.3,
        0.2,
        0.5,
        0.3,
        0.6,
        0.5,
        0.8,
        0.4,
        0.7,
        0.6,
        0.9,
        0.7,
        1,
        0.9,
        1,
    ]
    assert "".join(row["risk_label"][0] for row in results) == "LMLMMMMHMHMHHHHH"
    for signal_flags, row in zip(combinations, results):
        assert row["reasons"] == [
            name for name, triggered in zip(SIGNAL_NAMES, signal_flags) if triggered
        ]


def test_thresholds_apply_to_unrounded_amount(spark):
    amounts = [799.99, 799.995, 800.0, 0.0, -5.0]
    purchases = [transaction(i, amount=amount) for i, amount in enumerate(amounts)]
    withdrawals = [
        transaction(10 + i, amount=amount, transaction_type="atm_withdrawal")
        for i, amount in enumerate([499.99, 500.0, 800.0])
    ]
    assert [row["risk_score"] for row in scored(spark, purchases + withdrawals)] == [
        0,
        0,
        0.4,
        0,
        0,
        0,
        0.3,
        0.7,
    ]


def test_country_is_foreign_unless_it_exactly_matches_home_country(spark):
    rows = [
        transaction(i, country=country)
        for i, country in enumerate(["US", "us", "US ", "", None])
    ]
    assert [row["foreign_country"] for row in scored(spark, rows)] == [
        False,
        True,
        True,
        True,
        True,
    ]


@pytest.mark.parametrize(
    ("devices", "fires"),
    [
        (["a", "b", "b", "a"], [False, True, True, False]),
        ([None, "a", None], [False, True, False]),
    ],
)
def test_earliest_device_remains_home_device(spark, devices, fires):
    rows = [transaction(i, device_id=device) for i, device in enumerate(devices)]
    assert [row["new_device"] for row in scored(spark, rows[::-1])] == fires[::-1]


def test_unscorable_and_null_timestamp_rows_do_not_set_home_device(spark):
    rows = [
        transaction(0, amount=float("nan"), device_id="broken"),
        transaction(1, card_id=None, amount=None),
        transaction(2, transaction_timestamp=None, device_id="undated"),
        transaction(3),
    ]
    assert [row and row["home_device"] for row in scored(spark, rows)] == [
        None,
        None,
        "phone",
        "phone",
    ]
    assert column(
        filter_unscorable(make_dataframe(spark, "card_transactions", rows)), "problems"
    ) == ["amount", "amount,card_id"]


def test_subset_uses_home_device_from_full_history(spark):
    history_df = make_dataframe(
        spark, "card_transactions", [transaction(0), transaction(1, device_id="tablet")]
    )
    assert column(
        with_home_device(history_df.filter("device_id = 'tablet'"), history_df),
        "home_device",
    ) == ["phone"]


def test_null_known_device_is_used_as_home_device(spark):
    known_devices_df = make_dataframe(
        spark, "known_devices", [{"card_id": "card-a", "device_id": None}]
    )
    known_card, new_card = scored(
        spark,
        [transaction(0), transaction(1, card_id="card-b")],
        known_devices=known_devices_df,
    )
    assert (
        known_card["remembered"],
        known_card["home_device"],
        known_card["new_device"],
    ) == (True, None, True)
    assert (
        new_card["remembered"],
        new_card["home_device"],
        new_card["new_device"],
    ) == (False, "phone", False)


def test_policy_can_override_thresholds_and_add_signals(spark):
    policy = RiskPolicy(
        home_country="GB",
        high_from=45,
        extra_signals=(Signal("TINY", 15, "amount < 5"),),
    )
    domestic, foreign = scored(
        spark, [transaction(0, country="GB"), transaction(1, amount=1.0)], policy=policy
    )
    assert (domestic["risk_score"], domestic["risk_label"]) == (0, "LOW")
    assert (foreign["risk_score"], foreign["risk_label"]) == (0.45, "HIGH")
    assert foreign["reasons"] == ["FOREIGN_COUNTRY", "TINY"]


def test_derived_ids_ignore_case_and_differ_by_namespace(spark):
    event_ids_df = spark.sql("SELECT explode(array('ab', 'AB', 'ac')) AS event_id")
    default_ids, trial_ids = (
        set(column(risk_events(event_ids_df, namespace=name), "risk_event_id"))
        for name in ("risk", "trial")
    )
    assert len(default_ids) == len(trial_ids) == 2 and not default_ids & trial_ids


def test_validation_reports_every_failed_check(spark):
    rows = [
        transaction(0),
        transaction(1, amount=0.004, merchant_category="hotel"),
        transaction(2, transaction_type="refund", country="FR", device_id=None),
    ]
    validated_df = validate(
        make_dataframe(spark, "card_transactions", rows), "event_id"
    )
    problems = column(validated_df, "problems", "transaction_timestamp")
    assert problems == [
        None,
        "amount,merchant_category",
        "transaction_type,merchant_category,country,device_id",
    ]
