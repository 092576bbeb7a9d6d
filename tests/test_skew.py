"""Tests that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from swipeguard.operators.events import accepted, decode
from swipeguard.operators.scoring import score_transactions
from swipeguard.operators.sequences import Sequences, count, max_scan, nearest, sum_scan
from swipeguard.operators.skew import Salt, first_per_key
from swipeguard.plans import behaviour, reports
from swipeguard.schemas import SCORING_FIELDS
from swipeguard.session import settings
from swipeguard.sources.datasets import read_archive, read_input, read_transactions
from tests.comparison import assert_same_rows

ROWS = 30_000
FIXED_PARTITION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows share one key and timestamp, and a quarter have a null key."""
    return spark.range(ROWS, numPartitions=4).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN concat('key', id % 997) END AS key",
        "IF(id % 2 = 0, timestamp_micros(1234567), timestamp_micros(pmod(hash(id), 5000))) AS time",
        "xxhash64(id) AS id",
        "IF(id % 11 = 0, pmod(hash(id, 1), 100), NULL) AS value",
    )


def largest_task_share(df) -> float:
    with settings(df.sparkSession, FIXED_PARTITION_SETTINGS):
        partition_stats = (
            df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max(F.hash("*")))
            .collect()
        )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("key", [["key"], []])
def test_scans_match_native_window_functions(skewed, key):
    with_duplicates_df = skewed.union(skewed.filter("value < 50"))
    actual = Sequences.of(with_duplicates_df, key, ["time", "id"], repeats=True).scan(
        before={"earlier": sum_scan("value"), "previous": nearest("value")},
        through={"rank": count(), "record": max_scan("value")},
        after={"following": nearest("value"), "left": count()},
    )
    asc_window = Window.partitionBy(*key).orderBy("time", "id")
    desc_window = Window.partitionBy(*key).orderBy(F.desc("time"), F.desc("id"))
    preceding_window, following_window = (
        window.rowsBetween(Window.unboundedPreceding, -1)
        for window in (asc_window, desc_window)
    )
    expected_df = skewed.withColumns(
        {
            "earlier": F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
            "previous": F.last("value", ignorenulls=True).over(preceding_window),
            "rank": F.row_number().over(asc_window).cast("long"),
            "record": F.max("value").over(asc_window),
            "following": F.last("value", ignorenulls=True).over(following_window),
            "left": F.count("*").over(following_window),
        }
    )
    assert_same_rows(actual.rows.toArrow(), expected_df.toArrow())


def test_hot_key_sequence_is_split_despite_tied_timestamps(skewed):
    assert largest_task_share(skewed.repartition("key")) >= 0.5
    assert (
        largest_task_share(
            Sequences.of(skewed, ["key"], ["time", "id"]).through(rank=count()).rows
        )
        < 0.3
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_match_unsalted_joins(spark, skewed, how):
    right_df = spark.sql(
        "SELECT * FROM VALUES ('hot', 1), ('hot', 2), ('key5', 3), (NULL, 4), ('idle', 5) t(key, tag)"
    )
    joined_df = Salt.measure(skewed, ["key"], ["id"]).join(skewed, right_df, how)
    assert_same_rows(joined_df.toArrow(), skewed.join(right_df, "key", how).toArrow())


def test_salted_join_balances_partitions(skewed):
    joined_df = Salt.measure(skewed, ["key"], ["id"]).join(
        skewed, skewed.groupBy("key").count(), "left"
    )
    assert largest_task_share(joined_df) < 0.25


def test_scoring_splits_hot_card_and_deduplicates_before_shuffle(skewed):
    history_df = skewed.selectExpr(
        "IF(key IS NULL, 'copied', string(id)) AS event_id",
        "coalesce(key, 'other') AS card_id",
        "IF(key IS NULL, NULL, time) AS transaction_timestamp",
        "inline(array(struct(1D AS amount, 'US' AS country, 'phone' AS device_id, 'sale' AS transaction_type)))",
    )
    scored_df = score_transactions(history_df)
    assert re.search(
        r"WindowGroupLimit \[event_id.*Partial", get_executed_plan(scored_df)
    )
    assert scored_df.count() == ROWS * 3 // 4 + 1
    assert largest_task_share(scored_df) < 0.25


def test_first_per_key_applies_partial_limit_before_shuffle(skewed):
    plan = get_executed_plan(first_per_key(skewed, ["key"], ["time", "id"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_scoring_shuffles_history_once_without_python_udfs(spark, sample_dir):
    history_df = read_transactions(spark, sample_dir)
    known_devices_df = read_input(spark, sample_dir, "known_devices")
    with settings(spark, FIXED_PARTITION_SETTINGS):
        plan = get_executed_plan(
            score_transactions(history_df, known_devices=known_devices_df).select(
                "event_id", "risk_score"
            )
        )
    assert plan.split("BroadcastExchange")[0].count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "merchant_category" not in plan


def test_filtering_decoded_messages_parses_json_once(spark, sample_dir):
    filtered_df = accepted(
        decode(read_archive(spark, sample_dir), SCORING_FIELDS)
    ).filter("amount > 1 AND country = 'US'")
    assert get_executed_plan(filtered_df).count("parseJson") == 1


@pytest.mark.parametrize(
    "job",
    [behaviour.card_velocity, behaviour.spend_after_block, reports.inquiry_scores],
)
def test_range_conditions_avoid_nested_loop_joins(spark, sample_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        get_executed_plan(job(spark, sample_dir)),
    )
