"""Inject synthetic fraud patterns into real transactions to backtest the rules.

A pattern's random draws depend only on the seed and the ``event_id``, so it selects the same rows
and values whether applied alone or with other patterns. The ``patterns`` array records which ones
were applied to a row. All functions expect deduplicated events.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipeguard.functions.draws import RandomDraws
from swipeguard.operators.events import union_all
from swipeguard.operators.scoring import home_devices
from swipeguard.operators.sequences import Sequences, count
from swipeguard.operators.skew import Salt
from swipeguard.policy import FOREIGN_COUNTRIES

# Fraction of rows sampled for each pattern, in the order the patterns are applied.
PATTERN_RATES = {
    "high_value": 0.10,
    "foreign": 0.08,
    "new_device": 0.06,
    "atm_anomaly": 0.04,
}

# Values injected into the sampled rows. Amounts are in dollars.
HIGH_VALUE_AMOUNTS = (800, 2500)
HIGH_VALUE_TYPES = ("online_purchase", "high_value_retail")
HIGH_VALUE_CATEGORIES = ("electronics", "e-commerce", "luxury_goods")
ATM_AMOUNTS = (500, 2000)
ATM_SHARE_ABROAD = 0.5


def _ensure_patterns_column(rows: DataFrame) -> DataFrame:
    return (
        rows
        if "patterns" in rows.columns
        else rows.withColumn("patterns", F.array().cast("array<string>"))
    )


def _apply_pattern(
    rows: DataFrame, pattern: str, is_sampled: Column, overrides: Mapping[str, Column]
) -> DataFrame:
    overrides = {**overrides, "patterns": F.array_append("patterns", pattern)}
    updates = {
        name: F.when(is_sampled, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    return _ensure_patterns_column(rows).withColumns(updates)


def inject_high_value(
    rows: DataFrame, seed: int, rate: float = PATTERN_RATES["high_value"]
) -> DataFrame:
    """Rewrite a fraction of the rows as high-value purchases. Type and category are drawn independently."""
    draws = RandomDraws(seed, "high_value")
    overrides = {
        "amount": draws.amount("amount", *HIGH_VALUE_AMOUNTS),
        "transaction_type": draws.choice("type", HIGH_VALUE_TYPES),
        "merchant_category": draws.choice("category", HIGH_VALUE_CATEGORIES),
    }
    return _apply_pattern(rows, draws.purpose, draws.chance("pick", rate), overrides)


def inject_foreign(
    rows: DataFrame, seed: int, rate: float = PATTERN_RATES["foreign"]
) -> DataFrame:
    """Assign a foreign country to a fraction of the rows."""
    draws = RandomDraws(seed, "foreign")
    overrides = {"country": draws.choice("country", FOREIGN_COUNTRIES)}
    return _apply_pattern(rows, draws.purpose, draws.chance("pick", rate), overrides)


def inject_new_device(
    rows: DataFrame,
    history: DataFrame,
    devices: DataFrame,
    seed: int,
    rate: float = PATTERN_RATES["new_device"],
) -> DataFrame:
    """Reassign a fraction of the rows to a device in ``devices`` other than their home device in ``history``.

    To support a registry of any size, the devices are indexed, each row draws a random index that
    excludes its home device, and a join looks up the device. Only the sampled rows are joined.
    """
    draws = RandomDraws(seed, "new_device")
    rows = _ensure_patterns_column(rows)
    is_sampled = draws.chance("pick", rate)
    indexed_devices = (
        Sequences.of(devices.select("device_id"), [], ["device_id"])
        .before(number=count())
        .rows
    )
    device_salt, card_salt = Salt.measure_all(
        history, [(["device_id"], ["card_id"]), (["card_id"], ["event_id"])]
    )
    indexed_home_devices = device_salt.join(
        home_devices(history).select("card_id", "device_id"), indexed_devices
    )

    home_indices = indexed_home_devices.selectExpr("card_id", "number AS home_number")
    sampled = card_salt.join(rows.filter(is_sampled), home_indices, "left")
    num_candidates = devices.count() - F.isnotnull("home_number").cast("int")
    with_random_index = sampled.withColumn(
        "draw", draws.index("device", num_candidates)
    )
    joined = with_random_index.withColumn(
        "number", F.expr("IF(draw >= home_number, draw + 1, draw)")
    ).join(
        indexed_devices.selectExpr("number", "device_id AS other_device"),
        "number",
        "left",
    )
    injected = _apply_pattern(
        joined,
        draws.purpose,
        F.isnotnull("other_device"),
        {"device_id": F.col("other_device")},
    )
    return rows.filter(~is_sampled).unionByName(injected.select(*rows.columns))


def inject_atm_anomaly(
    rows: DataFrame, seed: int, rate: float = PATTERN_RATES["atm_anomaly"]
) -> DataFrame:
    """Rewrite a fraction of the rows as large ATM withdrawals, some in a foreign country."""
    draws = RandomDraws(seed, "atm_anomaly")
    foreign_country = F.when(
        draws.chance("abroad", ATM_SHARE_ABROAD),
        draws.choice("country", FOREIGN_COUNTRIES),
    )
    overrides = {
        "transaction_type": F.lit("atm_withdrawal"),
        "merchant_category": F.lit("atm"),
        "amount": draws.amount("amount", *ATM_AMOUNTS),
        "country": foreign_country.otherwise(F.col("country")),
    }
    return _apply_pattern(rows, draws.purpose, draws.chance("pick", rate), overrides)


def inject_scenarios(
    rows: DataFrame,
    history: DataFrame,
    devices: DataFrame,
    seed: int,
    rates: Mapping[str, float] = PATTERN_RATES,
) -> DataFrame:
    """Apply all four patterns independently. Later patterns take precedence for the columns they set."""
    return (
        rows.transform(inject_high_value, seed, rates["high_value"])
        .transform(inject_foreign, seed, rates["foreign"])
        .transform(inject_new_device, history, devices, seed, rates["new_device"])
        .transform(inject_atm_anomaly, seed, rates["atm_anomaly"])
    )


def detection_rates(scored: DataFrame) -> DataFrame:
    """Return risk label counts and the detection rate for each pattern and for unmodified rows."""
    exploded = scored.selectExpr(
        "risk_label",
        "explode(IF(size(patterns) = 0, array('none'), patterns)) AS pattern",
    )
    all_patterns = F.explode(F.lit([*PATTERN_RATES, "none"])).alias("pattern")
    label_counts = (
        union_all(
            [
                exploded,
                scored.sparkSession.range(1, numPartitions=1).select(all_patterns),
            ]
        )
        .groupBy("pattern")
        .agg(
            F.expr("count(risk_label) AS scored"),
            *(
                F.expr(f"count_if(risk_label = '{label}') AS {label.lower()}")
                for label in ("LOW", "MEDIUM", "HIGH")
            ),
        )
    )
    return label_counts.selectExpr(
        "*", "try_divide(medium + high, scored) AS flagged_share"
    )
