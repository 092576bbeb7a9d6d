"""Transaction scoring: resolve each card's home device, evaluate signals and build risk events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipeguard.functions import signals
from swipeguard.functions.ids import derived_uuid
from swipeguard.functions.times import SECOND, micros_between
from swipeguard.functions.values import is_finite, matching_condition_names
from swipeguard.operators.skew import Salt, deduplicate, deduplicate_hot_keys
from swipeguard.policy import DEFAULT_RISK_POLICY, RiskPolicy

_SCORABLE = "card_id IS NOT NULL AND abs(amount) < double('Infinity')"


def deduplicate_events(transactions: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``. Events are immutable, so rows with the same ID are identical."""
    return deduplicate(transactions, ["event_id"])


def filter_scorable(transactions: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``card_id`` and a finite amount."""
    return transactions.filter(_SCORABLE)


def filter_unscorable(transactions: DataFrame) -> DataFrame:
    """Return the rows that cannot be scored, listing their invalid columns in ``problems``."""
    return transactions.filter(f"({_SCORABLE}) IS NOT TRUE").withColumn(
        "problems", scoring_problems()
    )


def scoring_problems() -> Column:
    """Return the comma-separated names of the columns that prevent scoring, or an empty string."""
    return F.array_join(
        matching_condition_names(
            {"amount": ~is_finite("amount"), "card_id": F.isnull("card_id")}
        ),
        ",",
    )


def home_devices(history: DataFrame, tie_break: str = "event_id") -> DataFrame:
    """Return ``device_id``, ``first_event_id`` and ``first_seen`` from each card's first scorable transaction.

    Null timestamps sort last. The first device is the home device even if it is null.
    """
    first_event_sql = f"""min(struct(transaction_timestamp IS NULL, transaction_timestamp, {tie_break} AS tie_break,
                           event_id, device_id)) AS first"""
    first_events = (
        filter_scorable(history).groupBy("card_id").agg(F.expr(first_event_sql))
    )
    return first_events.selectExpr(
        "card_id",
        "first.device_id",
        "first.event_id AS first_event_id",
        "first.transaction_timestamp AS first_seen",
    )


def with_home_device(
    df: DataFrame, history: DataFrame, tie_break: str = "event_id"
) -> DataFrame:
    """Add ``home_device`` to a deduplicated subset of ``history``.

    Filter ``df``, never ``history``: excluding a card's first transaction would change its
    home device.
    """
    home_lookup = home_devices(history, tie_break).selectExpr(
        "card_id", "device_id AS home_device"
    )
    return Salt.measure(history, ["card_id"], ["event_id"]).join(
        df, home_lookup, "left"
    )


def history_with_home_device(
    history: DataFrame, known_devices: DataFrame | None = None
) -> DataFrame:
    """Deduplicate the scorable events in ``history`` and add ``home_device`` in a single shuffle.

    Sorting by card and time makes duplicates adjacent and puts the home device first. Hot cards
    are salted across tasks instead, and get their home device from a small broadcast table.

    An entry in ``known_devices`` takes precedence over the history, even if its device is null.
    When that table is given, the ``remembered`` column marks the rows that matched an entry.
    """
    salt = Salt.measure(history, ["card_id"], ["event_id"])
    partition_cols = ["card_id", *salt.columns]
    # Sorting by a hash first resolves most comparisons without reading the card ID.
    card_window = Window.partitionBy(F.xxhash64(*partition_cols), *partition_cols)
    ordered_window = card_window.orderBy(
        F.asc_nulls_last("transaction_timestamp"), "event_id"
    )
    window_exprs = {
        "home_device": F.first("device_id").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "_previous_id": F.lag("event_id").over(ordered_window),
    }
    df = salt.spread(
        deduplicate_hot_keys(filter_scorable(history), salt.identity, salt.much_copied)
    ).repartition(*partition_cols)
    df = (
        df.withColumns(window_exprs)
        .filter("event_id IS DISTINCT FROM _previous_id")
        .drop("_previous_id")
    )

    def override_home_device(
        df: DataFrame, overrides: DataFrame, on: list[str], flag_col: str
    ) -> DataFrame:
        entries = overrides.selectExpr(*on, "struct(device_id) AS _entry")
        columns = {
            "home_device": "IF(_entry IS NULL, home_device, _entry.device_id)",
            flag_col: "_entry IS NOT NULL",
        }
        return (
            df.join(entries, on, "left")
            .withColumns({n: F.expr(sql) for n, sql in columns.items()})
            .drop("_entry")
        )

    if salt.hot:
        # One row per hot card, so the broadcast is bounded by the sample size.
        hot_card_devices = F.broadcast(home_devices(history.filter(salt.is_hot)))
        df = override_home_device(df, hot_card_devices, ["card_id"], "_hot").drop(
            "_hot"
        )
    if known_devices is not None:
        df = override_home_device(
            df, salt.repeat(known_devices), partition_cols, "remembered"
        )
    return df.drop(*salt.columns)


def with_device_age(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``device_age`` (seconds since the card first used the device) to a deduplicated subset of ``history``."""
    join_keys = ["card_id", "_device"]
    df, history = (
        side.withColumn("_device", F.struct("device_id"))
        for side in (df, filter_scorable(history))
    )
    first_uses = history.groupBy(*join_keys).agg(
        F.min("transaction_timestamp").alias("_first_use")
    )
    joined = Salt.measure(history, join_keys, ["event_id"]).join(df, first_uses, "left")
    age = micros_between("_first_use", "transaction_timestamp") / SECOND
    return joined.withColumn("device_age", age).drop("_device", "_first_use")


def with_scores(df: DataFrame, policy: RiskPolicy = DEFAULT_RISK_POLICY) -> DataFrame:
    """Score rows that already have a ``home_device`` column.

    Adds a boolean column per signal, named in lowercase, plus ``risk_points``, ``risk_score``,
    ``risk_label`` and the ``reasons`` array.
    """
    conditions = signals.signal_conditions(policy)
    return with_points(
        df.withColumns({name.lower(): flag for name, flag in conditions.items()}),
        policy,
    )


def with_points(df: DataFrame, policy: RiskPolicy = DEFAULT_RISK_POLICY) -> DataFrame:
    """Add the points, score, label and reasons to rows that have a boolean column per signal."""
    signal_names = [
        *signals.SIGNAL_NAMES,
        *(signal.name for signal in policy.extra_signals),
    ]
    signal_flags = {name: F.col(name.lower()) for name in signal_names}
    points = F.col("risk_points")
    return df.withColumn(
        "risk_points", signals.risk_points(signal_flags, policy)
    ).withColumns(
        {
            "risk_score": signals.risk_score(points),
            "risk_label": signals.risk_label(points, policy),
            "reasons": matching_condition_names(signal_flags),
        }
    )


def score_transactions(
    transactions: DataFrame,
    policy: RiskPolicy = DEFAULT_RISK_POLICY,
    known_devices: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate and score all scorable transactions."""
    return _score_with_history(
        history_with_home_device(transactions, known_devices), transactions, policy
    )


def score_subset(
    df: DataFrame, history: DataFrame, policy: RiskPolicy, tie_break: str = "event_id"
) -> DataFrame:
    """Score a deduplicated, scorable subset of ``history``, using the full history as context."""
    return _score_with_history(
        with_home_device(df, history, tie_break), history, policy
    )


def _score_with_history(
    df: DataFrame, history: DataFrame, policy: RiskPolicy
) -> DataFrame:
    if policy.needs_device_age:
        df = with_device_age(df, history)
    return with_scores(df, policy)


def risk_events(
    scored: DataFrame, evaluated_at: Column | None = None, namespace: str = "risk"
) -> DataFrame:
    """Convert scored transactions to risk events by adding an ID and an evaluation timestamp.

    The ID is derived from the transaction ID. Pass a different ``namespace`` to store scores
    from a new policy alongside the existing ones.
    """
    return scored.withColumns(
        {
            "risk_event_id": derived_uuid(namespace, "event_id"),
            "transaction_event_id": F.col("event_id"),
            "evaluated_at": (
                F.current_timestamp() if evaluated_at is None else evaluated_at
            ),
        }
    )
