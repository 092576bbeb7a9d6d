"""Test that sketches and samples stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from swipeguard.plans import reports, summaries
from tests.builders import records
from tests.comparison import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantile(estimate, values: list, quantile: float):
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    tolerance = 0.001 * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def test_active_cards_and_devices(spark, data_dir):
    reference_sql = """SELECT transaction_timestamp::DATE AS day, list(card_id) AS cards, list(device_id) AS devices
               FROM card_transactions WHERE day IS NOT NULL GROUP BY day ORDER BY day"""
    days = run_sql(reference_sql, data_dir).to_pylist()
    for row, current_day in zip(
        records(summaries.approx_active_cards(spark, data_dir), "event_date"),
        days,
        strict=True,
    ):
        assert row.pop("event_date") == current_day["day"]
        for metric, estimate in row.items():
            entity, window_days = metric.removesuffix("d").split("_")
            window_rows = [
                day
                for day in days
                if 0 <= (current_day["day"] - day["day"]).days < int(window_days)
            ]
            exact_count = len(
                {value for day in window_rows for value in day[entity]} - {None}
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_amount_quantiles(spark, data_dir):
    reference_sql = """SELECT transaction_type, list(amount ORDER BY amount) FROM (SELECT DISTINCT * FROM card_transactions)
               WHERE isfinite(amount) GROUP BY 1"""
    amounts_by_type = dict(
        tuple(row.values()) for row in run_sql(reference_sql, data_dir).to_pylist()
    )
    actual = records(summaries.approx_amount_quantiles(spark, data_dir))
    expected_counts = {
        transaction_type: len(values)
        for transaction_type, values in amounts_by_type.items()
    }
    assert {
        row["transaction_type"]: row["transaction_count"] for row in actual
    } == expected_counts
    for row in actual:
        for percentile in (50, 90, 99):
            assert_quantile(
                row[f"p{percentile}"],
                amounts_by_type[row["transaction_type"]],
                percentile / 100,
            )


def test_stage_latency(spark, data_dir):
    reference_sql = """
        WITH steps(stage, began, ended) AS (
            SELECT 'scoring', transaction_timestamp, evaluated_at
            FROM stored_risk_scores JOIN stored_transactions ON event_id = transaction_event_id
            UNION ALL SELECT 'alerting', evaluated_at, a.created_at
            FROM stored_alerts a JOIN stored_risk_scores USING (risk_event_id)
            UNION ALL SELECT 'overall', transaction_timestamp, a.created_at
            FROM stored_alerts a JOIN stored_transactions ON event_id = transaction_event_id)
        SELECT stage, began::DATE AS day, list_sort(list(epoch_us(ended) - epoch_us(began))) AS delays
        FROM steps GROUP BY ALL ORDER BY ALL"""
    actual = records(
        summaries.approx_stage_latency(spark, data_dir), "stage", "event_date"
    )
    for row, expected in zip(
        actual, run_sql(reference_sql, data_dir).to_pylist(), strict=True
    ):
        delays = expected["delays"]
        assert (row["stage"], row["event_date"], row["delay_count"]) == (
            expected["stage"],
            expected["day"],
            len(delays),
        )
        assert (row["slow_count"], row["max_micros"]) == (
            sum(delay >= 30e6 for delay in delays),
            delays[-1],
        )
        for percentile in (50, 95, 99):
            assert_quantile(row[f"p{percentile}_micros"], delays, percentile / 100)


def test_audit_sample_is_uniform_within_each_stratum(spark, data_dir):
    reference_sql = """SELECT risk_event_id, (evaluated_at::DATE, risk_label)::VARCHAR AS stratum, count(*) OVER w AS size,
                      2 * row_number() OVER (w ORDER BY evaluated_at, risk_event_id) <= size AS early
               FROM stored_risk_scores WINDOW w AS (PARTITION BY evaluated_at::DATE, risk_label)"""
    scores = {
        row["risk_event_id"]: row
        for row in run_sql(reference_sql, data_dir).to_pylist()
    }
    sample = records(reports.audit_sample(spark, data_dir), "risk_event_id")
    sampled_scores = [
        scores[event_id] for event_id in {row["risk_event_id"] for row in sample}
    ]

    assert Counter(row["stratum"] for row in sampled_scores) == {
        row["stratum"]: min(row["size"], 20) for row in scores.values()
    }
    assert all(
        row["stratum_size"] == scores[row["risk_event_id"]]["size"] for row in sample
    )
    assert sum(row["weight"] for row in sample) == pytest.approx(len(scores))
    expected_early = sum(row["size"] // 2 / row["size"] for row in sampled_scores)
    assert abs(
        sum(row["early"] for row in sampled_scores) - expected_early
    ) <= 5 * math.sqrt(len(sampled_scores) / 4)
    assert sample != records(
        reports.audit_sample(spark, data_dir, seed=2), "risk_event_id"
    )
