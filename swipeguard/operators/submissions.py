"""Validate and process transaction form submissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipeguard.functions.ids import derived_uuid
from swipeguard.functions.values import (
    join_with_commas,
    is_finite,
    matching_condition_names,
)
from swipeguard.operators.alerting import build_alerts, outcome_for
from swipeguard.operators.events import accepted
from swipeguard.operators.scoring import risk_events, score_subset
from swipeguard.operators.skew import Salt, deduplicate
from swipeguard.policy import (
    DEFAULT_FORM_CHOICES,
    DEFAULT_RISK_POLICY,
    FormChoices,
    RiskPolicy,
)


def validate(
    df: DataFrame,
    id_column: str,
    cards: DataFrame | None = None,
    devices: DataFrame | None = None,
    choices: FormChoices = DEFAULT_FORM_CHOICES,
) -> DataFrame:
    """Deduplicate rows and validate them against the form rules. ``problems`` is null or lists the failed checks.

    ``cards`` and ``devices`` are registries of unique IDs; if one is omitted, any non-null ID passes.
    Nulls fail validation, and strings must match exactly.
    """
    txn_type = F.col("transaction_type")
    category = F.col("merchant_category")
    checks = {
        "amount": is_finite("amount") & (F.col("amount") >= choices.min_amount),
        "transaction_type": txn_type.isin(list(choices.categories)),
        "merchant_category": F.coalesce(
            *(
                F.when(txn_type == name, category.isin(*allowed))
                for name, allowed in choices.categories.items()
            )
        ),
        "country": F.col("country").isin(*choices.countries),
    }
    checks |= {column: F.isnotnull(column) for column in ("card_id", "device_id")}
    registries = {
        name: table
        for name, table in (("card_id", cards), ("device_id", devices))
        if table is not None
    }
    deduplicated = deduplicate(df, [id_column])
    for column, salt in zip(
        registries,
        Salt.measure_all(df, [([column], [id_column]) for column in registries]),
    ):
        deduplicated = salt.join(
            deduplicated,
            registries[column].selectExpr(column, f"true AS _listed_{column}"),
            "left",
        )
        checks[column] = F.col(f"_listed_{column}")
    failed_checks = matching_condition_names(
        {name: ~check.eqNullSafe(True) for name, check in checks.items()}
    )
    return deduplicated.select(
        *df.columns,
        F.nullif(F.array_join(failed_checks, ","), F.lit("")).alias("problems"),
    )


def submission_event_id(source: str = "ui") -> Column:
    """Derive a deterministic event ID for a submission, so that resubmissions can be detected."""
    return derived_uuid(source, F.col("submission_id").cast("string"))


def stamp(submissions: DataFrame, source: str = "ui") -> DataFrame:
    """Convert submissions to transaction events by adding an event ID, timestamp and source."""
    return submissions.withColumns(
        {
            "event_id": submission_event_id(source),
            "transaction_timestamp": F.col("submitted_at"),
            "source": F.lit(source),
        }
    )


def process_submissions(
    validated: DataFrame, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Score the valid submissions, build their alerts, and join each alert back to its submission."""
    events = stamp(validated)
    valid_events = accepted(events)
    scored = score_subset(valid_events, valid_events, policy, tie_break="submission_id")
    alerts = build_alerts(risk_events(scored)).selectExpr(
        "transaction_event_id AS event_id",
        "severity",
        "action",
        "risk_score",
        "reasons",
    )
    outcome = (
        F.when(F.isnull("problems"), outcome_for("severity"))
        .otherwise("invalid")
        .alias("outcome")
    )
    return events.join(alerts, "event_id", "left").select(
        "submission_id",
        "card_id",
        outcome,
        "severity",
        "action",
        "risk_score",
        join_with_commas("reasons"),
    )
