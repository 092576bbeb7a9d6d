"""Traffic statistics that use map-side aggregation, mostly with fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.functions.times import SECOND, micros_between, utc_date
from swipeguard.functions.values import is_finite
from swipeguard.operators.events import union_all
from swipeguard.operators.skew import salted_join
from swipeguard.policy import ALERT_WAIT_SECONDS
from swipeguard.schemas import ALERT, RISK_SCORE, TRANSACTION, EventType
from swipeguard.sources.datasets import StoredEvents

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000


def active_cards(transactions: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct cards and devices per date and over a trailing window of ``window_days``.

    Daily sketches are built in a single pass, then merged for the trailing window.
    """
    entities = {"cards": "card_id", "devices": "device_id"}
    # Hash the values first because the sketch ignores empty strings.
    sketches = [
        F.expr(
            f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {DISTINCT_SKETCH_BITS}) AS {name}"
        )
        for name, column in entities.items()
    ]
    timestamped = transactions.filter("transaction_timestamp IS NOT NULL")
    daily_sketches = timestamped.groupBy(
        utc_date("transaction_timestamp").alias("day")
    ).agg(*sketches)
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {window_days - 1})) AS age"
    )
    estimates = exploded.groupBy(F.date_add("day", "age").alias("event_date")).agg(
        F.expr("min(age) AS age"),
        *(
            F.expr(f"max(IF(age = 0, hll_sketch_estimate({name}), 0)) AS {name}_1d")
            for name in entities
        ),
        *(
            F.expr(
                f"hll_sketch_estimate(hll_union_agg({name})) AS {name}_{window_days}d"
            )
            for name in entities
        ),
    )
    return estimates.filter("age = 0").drop("age")


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of finite amounts for each transaction type."""
    amounts = (
        transactions.filter(is_finite("amount"))
        .select("event_id", "transaction_type", "amount")
        .distinct()
    )
    stats = amounts.groupBy("transaction_type").agg(
        F.expr("count(*) AS transaction_count"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("at"),
    )
    return stats.selectExpr(
        "transaction_type",
        "transaction_count",
        "at[0] AS p50",
        "at[1] AS p90",
        "at[2] AS p99",
    )


def stage_latency(
    events: StoredEvents, slow_threshold_seconds: int = ALERT_WAIT_SECONDS
) -> DataFrame:
    """Compute daily latency percentiles: transaction to score, score to alert, and end to end."""

    def compute_latency(
        stage: str, upstream: EventType, downstream: EventType, join_key: str
    ) -> DataFrame:
        start_times = events.of(upstream).selectExpr(
            f"{upstream.key} AS {join_key}", f"{upstream.time.column} AS began"
        )
        return salted_join(
            events.of(downstream), start_times, [join_key], [downstream.key]
        ).select(
            F.lit(stage).alias("stage"),
            utc_date("began").alias("event_date"),
            micros_between("began", downstream.time.column).alias("delay"),
        )

    latencies = union_all(
        [
            compute_latency("scoring", TRANSACTION, RISK_SCORE, "transaction_event_id"),
            compute_latency("alerting", RISK_SCORE, ALERT, "risk_event_id"),
            compute_latency("overall", TRANSACTION, ALERT, "transaction_event_id"),
        ]
    )
    daily_stats = latencies.groupBy("stage", "event_date").agg(
        F.expr("count(*) AS delay_count"),
        F.expr(f"count_if(delay >= {slow_threshold_seconds * SECOND}) AS slow_count"),
        F.expr("max(delay) AS max_micros"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("at"),
    )
    return daily_stats.selectExpr(
        "* EXCEPT (at)",
        "at[0] AS p50_micros",
        "at[1] AS p95_micros",
        "at[2] AS p99_micros",
    )


def heavy_hitters(transactions: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return exact counts for cards and devices that appear in at least ``min_share`` of distinct transactions."""
    deduplicated = transactions.select("event_id", "card_id", "device_id").distinct()
    entities = deduplicated.selectExpr(
        "stack(2, 'card', card_id, 'device', device_id) AS (entity_type, entity_id)"
    )
    entity_counts = (
        entities.dropna()
        .groupBy("entity_type", "entity_id")
        .agg(F.expr("count(*) AS estimated_count"))
    )
    return entity_counts.filter(
        F.col("estimated_count") / deduplicated.select(F.count("*")).scalar()
        >= min_share
    )
