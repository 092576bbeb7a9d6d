"""Jobs that validate, publish and score transaction form submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swipeguard.operators import submissions
from swipeguard.operators.events import accepted, decode, rejected_rows
from swipeguard.policy import DEFAULT_RISK_POLICY, RiskPolicy
from swipeguard.schemas import FORM_COLUMNS, TRANSACTION
from swipeguard.session import cached
from swipeguard.sources.data_folder import DataFolder
from swipeguard.sources.datasets import derive_load_name, read_input
from swipeguard.sources.folders import materialize


def _read_and_validate(
    spark: SparkSession, data_dir: str, table: str, id_column: str
) -> DataFrame:
    df, cards, devices = (
        read_input(spark, data_dir, name)
        for name in (table, "card_registry", "device_registry")
    )
    return submissions.validate(df, id_column, cards, devices)


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate historical transactions against the form's allowed values and the registries, listing failed checks."""
    validated = _read_and_validate(spark, data_dir, "card_transactions", "event_id")
    return validated.selectExpr(
        "event_id", "problems IS NULL AS is_valid", "coalesce(problems, '') AS errors"
    )


def submit_transactions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Publish valid submissions as transaction events, quarantine invalid ones, and return the events.

    Events are written to the output folder's topics and forwarded to ``destination`` if it is set.
    """
    folder = DataFolder.for_job(spark, output, "submit")
    with cached(
        _read_and_validate(spark, data_dir, "form_submissions", "submission_id")
    ) as validated:
        folder.rejected_submissions.insert_absent(rejected_rows(validated, "form"))
        events = submissions.stamp(accepted(validated))
        load_name = derive_load_name(
            spark, data_dir, "form_submissions", "card_registry", "device_registry"
        )
        messages = folder.publish(
            events,
            TRANSACTION,
            ["submitted_at", "submission_id"],
            load_name,
            destination,
        )

    input_ids = (
        read_input(spark, data_dir, "form_submissions")
        .select("submission_id")
        .distinct()
    )
    published = decode(messages, TRANSACTION.fields)
    return published.join(
        input_ids.withColumn("event_id", submissions.submission_event_id()), "event_id"
    ).selectExpr(
        "submission_id",
        "event_id",
        "string(msg_key) AS msg_key",
        "transaction_timestamp",
        *FORM_COLUMNS,
        "source",
    )


def submission_outcomes(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Return the outcome of each submission: invalid, accepted, review or blocked."""
    validated = materialize(
        _read_and_validate(spark, data_dir, "form_submissions", "submission_id"),
        "submissions",
    )
    return submissions.process_submissions(validated, policy)
