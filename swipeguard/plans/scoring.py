"""Batch jobs that score historical transactions and maintain the ``known_devices`` table used for scoring."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.functions.signals import SIGNAL_COLUMNS
from swipeguard.functions.values import join_with_commas
from swipeguard.operators import scoring, storage
from swipeguard.operators.alerting import build_alerts
from swipeguard.operators.events import accepted, rejected_rows
from swipeguard.operators.reports import AUDIT_COLUMNS, audit_trail
from swipeguard.policy import DEFAULT_RISK_POLICY, RiskPolicy
from swipeguard.schemas import EVENT_TYPES, TRANSACTION, EventType
from swipeguard.session import cached, run_in_parallel
from swipeguard.sources.data_folder import COPIED_LOAD_NAME, DataFolder
from swipeguard.sources.datasets import read_input, read_transactions


def score_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: RiskPolicy = DEFAULT_RISK_POLICY,
) -> DataFrame:
    """Return scores and risk signals for historical transactions, quarantining unscorable rows with a reason."""
    history = read_transactions(spark, data_dir)
    unscorable = rejected_rows(
        scoring.deduplicate_events(scoring.filter_unscorable(history)), "scoring"
    )
    DataFolder.for_job(
        spark, output, "score-history"
    ).rejected_transactions.insert_absent(unscorable)
    return scoring.score_transactions(history, policy).select(
        "event_id",
        "card_id",
        *SIGNAL_COLUMNS,
        "risk_score",
        "risk_label",
        join_with_commas("reasons"),
    )


def score_with_known_devices(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Score new transactions against saved home devices, without reading the older history."""
    known_devices = read_input(spark, data_dir, "known_devices")
    return scoring.score_transactions(
        read_transactions(spark, data_dir), policy, known_devices
    ).select(
        "event_id",
        "card_id",
        "home_device",
        "remembered",
        "risk_score",
        "risk_label",
        join_with_commas("reasons"),
    )


def alert_history(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Return the alert each historical transaction would have raised, without publishing or storing it."""
    alerts = build_alerts(
        scoring.risk_events(
            scoring.score_transactions(read_transactions(spark, data_dir), policy)
        )
    )
    id_columns = ("alert_id", "risk_event_id", "transaction_event_id")
    return alerts.select(
        *id_columns,
        "card_id",
        "risk_score",
        "severity",
        "action",
        join_with_commas("reasons"),
    )


def home_devices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each card's first device to a ``known_devices`` table that can warm-start a scorer."""
    table = DataFolder.for_job(spark, output, "home-devices").known_devices
    table.insert_absent(scoring.home_devices(read_transactions(spark, data_dir)))
    return table.read().selectExpr(
        "card_id", "device_id AS home_device", "first_event_id", "first_seen"
    )


def merge_known_devices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert each new card's first device into a copy of ``known_devices``, leaving existing rows unchanged."""
    table = DataFolder.for_job(spark, output, "known-devices").known_devices
    table.append(read_input(spark, data_dir, "known_devices"), COPIED_LOAD_NAME)
    table.insert_absent(scoring.home_devices(read_transactions(spark, data_dir)))
    added_expr = f"load != '{COPIED_LOAD_NAME}' AS added"
    return table.read().selectExpr(
        "card_id", "device_id AS home_device", "first_event_id", added_expr
    )


def history_to_audit_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: RiskPolicy = DEFAULT_RISK_POLICY,
) -> DataFrame:
    """Score historical transactions, build alerts, store all three event types and return the audit trail.

    IDs are derived from the transaction ID, so the job is idempotent: a rerun only inserts missing rows.
    """
    folder = DataFolder.for_job(spark, output, "history-audit")
    history = read_transactions(spark, data_dir)
    validated = storage.check_events(history, TRANSACTION)
    errors_by_stage = F.create_map(
        F.lit("scoring"),
        scoring.scoring_problems(),
        F.lit("storage"),
        F.col("problems"),
    )
    rejected = validated.select(
        *history.columns, F.explode(errors_by_stage).alias("stage", "problems")
    ).filter("problems != ''")
    deduplicated = storage.first_spellings(accepted(validated), TRANSACTION)

    with cached(
        folder.stored(TRANSACTION).arrange(
            scoring.score_subset(deduplicated, history, policy)
        )
    ) as scored:
        events = build_alerts(scoring.risk_events(scored))

        def store_events(event_type: EventType) -> None:
            folder.stored(event_type).insert_absent(
                storage.rows_from_events(events, event_type), arranged=True
            )

        run_in_parallel(
            spark,
            lambda: folder.rejected_transactions.insert_absent(
                rejected.dropDuplicates(["stage", "event_id"])
            ),
            *(partial(store_events, event_type) for event_type in EVENT_TYPES),
        )
    return audit_trail(folder.read_stored(), one_to_one=True).select(*AUDIT_COLUMNS)
