"""Tests that fraud patterns are injected at the expected rates and values, leaving other data unchanged."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest

from swipeguard.operators import scenarios
from swipeguard.plans import backtests, scoring_sql
from tests.builders import column, make_dataframe, records, transaction, write_tables
from tests.comparison import run_sql

INJECTION_RATES = {
    "high_value": 0.10,
    "foreign": 0.08,
    "new_device": 0.06,
    "atm_anomaly": 0.04,
}
CHANGED_COLUMNS = {
    "high_value": {"amount", "transaction_type", "merchant_category"},
    "foreign": {"country"},
    "new_device": {"device_id"},
    "atm_anomaly": {"amount", "transaction_type", "merchant_category", "country"},
}
DEVICES = ["a", "b", "phone", "y", "z"]
EDGE_CASE_FIELDS = [
    {},
    {},
    {"card_id": None, "device_id": "unregistered"},
    {"card_id": "never-scorable", "amount": None, "device_id": None},
    {"transaction_timestamp": None},
]
HISTORY = sorted(
    (transaction(n, **EDGE_CASE_FIELDS[n % 5]) for n in range(12_000)),
    key=lambda row: row["event_id"],
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    registry = [{"device_id": device} for device in DEVICES]
    rows_with_duplicates = HISTORY + HISTORY[:99]
    return write_tables(
        tmp_path_factory.mktemp("history"),
        card_transactions=rows_with_duplicates,
        device_registry=registry,
    )


@pytest.fixture(scope="module")
def alone(spark, data_dir):
    return {
        pattern: records(
            getattr(backtests, f"inject_{pattern}")(spark, data_dir), "event_id"
        )
        for pattern in INJECTION_RATES
    }


@pytest.fixture(scope="module")
def together(spark, data_dir):
    return records(backtests.inject_scenarios(spark, data_dir), "event_id")


def assert_within_binomial_bounds(successes: int, trials: int, probability: float):
    assert abs(successes - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def assert_uniform(values: list, categories):
    assert set(values) == set(categories)
    for count in Counter(values).values():
        assert_within_binomial_bounds(count, len(values), 1 / len(categories))


def get_injected_values(rows, column_name):
    return [row[column_name] for row in rows if row["injected"]]


@pytest.mark.parametrize("pattern", INJECTION_RATES)
def test_pattern_changes_only_target_columns_at_expected_rate(alone, pattern):
    assert_within_binomial_bounds(
        len(get_injected_values(alone[pattern], "event_id")),
        len(HISTORY),
        INJECTION_RATES[pattern],
    )
    for row, original in zip(alone[pattern], HISTORY, strict=True):
        changed_columns = {
            name for name, value in original.items() if row[name] != value
        }
        assert (
            changed_columns <= CHANGED_COLUMNS[pattern]
            and bool(changed_columns) == row["injected"]
        )


@pytest.mark.parametrize(
    ("pattern", "least", "most"),
    [("high_value", 800, 2500), ("atm_anomaly", 500, 2000)],
)
def test_injected_amounts_are_uniform_and_rounded_to_cents(alone, pattern, least, most):
    amounts = get_injected_values(alone[pattern], "amount")
    assert all(amount == round(amount, 2) for amount in amounts)
    assert_uniform(
        [
            math.floor((amount - least) / (most - least + 0.01) * 5)
            for amount in amounts
        ],
        range(5),
    )


def test_injected_categorical_values_are_uniform(alone):
    type_category_pairs = list(
        zip(
            get_injected_values(alone["high_value"], "transaction_type"),
            get_injected_values(alone["high_value"], "merchant_category"),
        )
    )
    categories = ["electronics", "e-commerce", "luxury_goods"]
    assert_uniform(
        type_category_pairs,
        [
            (txn_type, category)
            for txn_type in ("online_purchase", "high_value_retail")
            for category in categories
        ],
    )
    assert_uniform(
        get_injected_values(alone["foreign"], "country"),
        "GB NG RU CN BR IN MX JP DE AE".split(),
    )
    assert_uniform(
        [
            country == "US"
            for country in get_injected_values(alone["atm_anomaly"], "country")
        ],
        [True, False],
    )


def test_new_device_is_sampled_from_registry_excluding_home_device(alone):
    for home_device in ("phone", None):
        rows = [row for row in alone["new_device"] if row["home_device"] == home_device]
        assert {row["card_id"] for row in rows} == (
            {"card-a"} if home_device else {None, "never-scorable"}
        )
        assert_uniform(
            get_injected_values(rows, "device_id"),
            [device for device in DEVICES if device != home_device],
        )


@pytest.mark.parametrize("registered", [[], ["phone"]])
def test_skips_new_device_injection_without_alternative_device(spark, registered):
    history_df = make_dataframe(spark, "card_transactions", [transaction(0)])
    devices_df = make_dataframe(
        spark, "device_registry", [{"device_id": device} for device in registered]
    )
    assert column(
        scenarios.inject_new_device(history_df, history_df, devices_df, seed=1, rate=1),
        "patterns",
    ) == [[]]


def test_combined_patterns_match_individual_runs_and_are_independent(alone, together):
    for i, (row, original) in enumerate(zip(together, HISTORY, strict=True)):
        expected = dict(original)
        patterns = [
            pattern for pattern in INJECTION_RATES if alone[pattern][i]["injected"]
        ]
        for pattern in patterns:
            expected |= {
                key: alone[pattern][i][key]
                for key in original
                if alone[pattern][i][key] != original[key]
            }
        assert row == expected | {"injected": ",".join(patterns)}
    for first, second in combinations(INJECTION_RATES, 2):
        overlap_count = sum(
            {first, second} <= set(row["injected"].split(",")) for row in together
        )
        assert_within_binomial_bounds(
            overlap_count,
            len(together),
            INJECTION_RATES[first] * INJECTION_RATES[second],
        )


def test_sampling_depends_on_seed_and_not_on_partitioning(spark):
    history_df = make_dataframe(spark, "card_transactions", HISTORY[:300])
    baseline, repartitioned, reseeded = (
        column(scenarios.inject_high_value(df, seed), "amount", "event_id")
        for df, seed in (
            (history_df, 1),
            (history_df.repartition(7), 1),
            (history_df, 2),
        )
    )
    assert baseline == repartitioned != reseeded


def test_detection_rates_match_sql_scoring_of_injected_history(
    spark, data_dir, together, tmp_path
):
    scored_rows = run_sql(
        scoring_sql.SCORE_HISTORY, write_tables(tmp_path, card_transactions=together)
    ).to_pylist()
    patterns_by_event = {
        row["event_id"]: (row["injected"] or "none").split(",") for row in together
    }
    expected = Counter(
        (pattern, row["risk_label"].lower())
        for row in scored_rows
        for pattern in patterns_by_event[row["event_id"]]
    )
    rates = records(backtests.scenario_detection_rates(spark, data_dir))
    assert {row["pattern"] for row in rates} == {*INJECTION_RATES, "none"}
    for row in rates:
        low, medium, high = (
            expected[row["pattern"], label] for label in ("low", "medium", "high")
        )
        assert (row["low"], row["medium"], row["high"], row["scored"]) == (
            low,
            medium,
            high,
            low + medium + high,
        )
        assert row["flagged_share"] == pytest.approx(1 - low / row["scored"])
