"""Tests that table writes and batch jobs are idempotent."""

from __future__ import annotations

import json
from datetime import date

import pytest
from swipeguard.operators.scoring import score_transactions
from swipeguard.plans import learning, messages, scoring, submissions, summaries
from swipeguard.sources import folders
from swipeguard.sources.datasets import read_input, read_stored
from swipeguard.sources.tables import Table, UpsertTable
from tests.builders import (
    at,
    column,
    make_dataframe,
    records,
    transaction,
    write_tables,
)


def pairs(spark, *rows):
    return spark.sql(f"SELECT * FROM VALUES {', '.join(map(str, rows))} t(key, value)")


def collect_as_dict(df):
    return {row["key"]: row["value"] for row in records(df)}


def test_append_is_idempotent_and_insert_absent_skips_existing_keys(spark, folder):
    table = folder.table("pairs", "key STRING, value INT", "key")
    for value in (1, 2):
        table.append(pairs(spark, ("a", value)), "first")
    table.insert_absent(pairs(spark, ("a", 3), ("b", 3)))
    assert table.read().count() == 2 and collect_as_dict(table.read()) == {
        "a": 1,
        "b": 3,
    }


def test_failed_append_commits_nothing_and_can_be_retried(spark, folder):
    table = folder.table("pairs", "key STRING, value INT", "key")
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "'a' AS key", "IF(id = 3, raise_error('lost'), 1) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, "first")
    assert table.read().isEmpty() and table.loads() == []
    table.append(pairs(spark, ("a", 2)), "first")
    assert column(table.read(), "value") == [2]


def test_upsert_updates_and_deletes_persist_across_generations(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key STRING, value INT", ("key",), loads_per_generation=2
    )
    table.upsert(pairs(spark, ("a", 1), ("b", 1), ("c", 1)), "z")
    table.upsert(
        pairs(spark, ("a", 2)), "y", replacing=pairs(spark, ("a", 0), ("b", 0))
    )
    table.upsert(pairs(spark, ("c", 3)), "x")
    table.upsert(pairs(spark, ("c", 9)), "x")
    assert collect_as_dict(table.read()) == {"a": 2, "c": 3}
    assert collect_as_dict(table.read(before="x")) == {"a": 2, "c": 1}
    assert all("generation=1" in file for file in table.read().inputFiles())


def test_work_folder_paths_are_unique_and_under_checkpoint_folder(spark):
    checkpoint_folder = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or folders.get_checkpoint_folder(spark)
    assert folders.new_work_folder_path(spark, "job").startswith(checkpoint_folder)
    assert folders.new_work_folder_path(spark, "job") != folders.new_work_folder_path(
        spark, "job"
    )


def test_scratch_space_deletes_intermediate_tables_and_keeps_result(spark):
    with folders.ScratchSpace(spark, "test") as scratch:
        intermediate_df = scratch.table(spark.range(3))
        result_df = scratch.result(intermediate_df.filter("id > 0"))
    assert not any(folders.exists(spark, file) for file in intermediate_df.inputFiles())
    assert column(result_df, "id") == [1, 2]


@pytest.mark.parametrize(
    "job", [messages.export_transaction_messages, submissions.submit_transactions]
)
def test_rerun_does_not_publish_or_send_duplicates(
    spark, awkward_dir, tmp_path, folder, job
):
    first, second = (
        job(spark, awkward_dir, folder.path, f"{tmp_path}/sent").count()
        for _ in range(2)
    )
    assert (
        folder.topics.read().count()
        == spark.read.parquet(f"{tmp_path}/sent").count()
        == first
        == second
        > 0
    )


def test_rerun_preserves_segment_profiles(spark, tmp_path, folder):
    data_dir = write_tables(tmp_path / "in", card_transactions=[transaction(0)])
    assert [
        learning.card_segments(spark, data_dir, folder.path).count() for _ in range(2)
    ] == [1, 1]
    assert spark.read.parquet(f"{folder.path}/segment_profiles.parquet").count() == 1


@pytest.mark.parametrize("job", [scoring.merge_known_devices])
def test_merge_is_idempotent(spark, awkward_dir, folder, job):
    first_df, second_df = (job(spark, awkward_dir, folder.path) for _ in range(2))
    assert records(first_df, first_df.columns[0]) == records(
        second_df, second_df.columns[0]
    )


def test_scoring_uses_saved_home_devices(spark, tmp_path, folder):
    scoring.home_devices(
        spark,
        write_tables(tmp_path / "in", card_transactions=[transaction(0)]),
        folder.path,
    )
    new_transactions_df = make_dataframe(
        spark, "card_transactions", [transaction(1, device_id="tablet")]
    )
    scored_df = score_transactions(
        new_transactions_df,
        known_devices=read_input(spark, folder.path, "known_devices"),
    )
    assert column(scored_df, "reasons") == [["NEW_DEVICE"]]


def test_recomputing_one_date_replaces_only_its_rows(spark, tmp_path, folder):
    next_day_txn = transaction(1, transaction_timestamp=at(86_400))
    original_dir = write_tables(
        tmp_path / "before", card_transactions=[transaction(0), next_day_txn]
    )
    updated_txns = [
        transaction(0, amount=1.0),
        next_day_txn | {"device_id": "tablet", "country": "GB"},
    ]
    updated_dir = write_tables(tmp_path / "after", card_transactions=updated_txns)
    summaries.daily_risk_summary(spark, original_dir, folder.path)
    rows = records(
        summaries.daily_risk_summary(
            spark, updated_dir, folder.path, day=date(2026, 6, 26)
        ),
        "event_date",
    )
    assert [
        (row["risk_label"], row["total_amount"], row["mean_score"]) for row in rows
    ] == [
        ("LOW", 50, 0),
        ("MEDIUM", 50, 0.5),
    ]
