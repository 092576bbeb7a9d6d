"""In-process tests for the command-line interface."""

from __future__ import annotations

import json

import pytest

from swipeguard.cli import SERVICES, main
from swipeguard.plans.catalog import jobs
from tests.builders import column, transaction, write_tables


def test_every_job_and_service_is_listed_with_a_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=2) for line in capsys.readouterr().out.splitlines()]
    assert [name for _, name, _ in lines] == [*jobs(), *SERVICES]


def test_run_applies_policy_file_and_saves_result(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", card_transactions=[transaction(0)])
    policy = {
        "high_amount_from": 10,
        "extra_signals": [{"name": "SHOP", "points": 5, "condition": "amount > 0"}],
    }
    (tmp_path / "policy.json").write_text(json.dumps(policy))
    options = ["--policy", f"{tmp_path}/policy.json", "--save", f"{tmp_path}/out"]
    main(["run", "score_history", "--data", data_dir, *options])
    assert column(spark.read.parquet(f"{tmp_path}/out"), "reasons") == [
        "HIGH_AMOUNT,SHOP"
    ]


def test_export_serve_and_report_end_to_end(spark, tmp_path, folder, capsys):
    history = [transaction(0), transaction(1, amount=900.0, country="MX")]
    data_dir = write_tables(tmp_path / "in", card_transactions=history)
    path_args = ["--source", folder.topics.path, "--store", folder.path]
    main(
        [
            "run",
            "export_transaction_messages",
            "--data",
            data_dir,
            "--output",
            folder.path,
        ]
    )
    main(["serve", "detection", *path_args, "--progress", f"{tmp_path}/detection"])
    capsys.readouterr()

    main(["run", "recent_critical_alerts", "--data", folder.path])
    assert capsys.readouterr().out.count("BLOCK_CARD") == 1
    main(
        [
            "serve",
            "tail",
            *path_args,
            "--progress",
            f"{tmp_path}/tail",
            "--since",
            "2020-01-01",
        ]
    )
    assert capsys.readouterr().out.count("card-a") == 2
    blocked_sql = "SELECT amount FROM transactions JOIN alerts ON event_id = transaction_event_id WHERE action LIKE 'B%'"
    main(["sql", blocked_sql, "--data", folder.path])
    assert "900.00" in capsys.readouterr().out
