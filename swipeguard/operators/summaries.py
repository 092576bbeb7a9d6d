"""Summaries of scored transactions by day, week, segment and card."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swipeguard.functions.times import utc_date
from swipeguard.operators.scoring import filter_scorable, score_transactions
from swipeguard.operators.sequences import Sequences, count
from swipeguard.policy import DEFAULT_RISK_POLICY, MAX_POINTS, RiskPolicy

_MEAN_SCORE = f"avg(risk_points) / {MAX_POINTS} AS mean_score"


def _with_event_date(scored: DataFrame) -> DataFrame:
    return scored.withColumn("event_date", utc_date("transaction_timestamp"))


def daily_summary(scored: DataFrame) -> DataFrame:
    """Aggregate transactions, cards and amounts by UTC date and label. Null timestamps group under a null date."""
    grouped = _with_event_date(scored).groupBy("event_date", "risk_label")
    return grouped.agg(
        F.expr("count(*) AS transaction_count"),
        F.expr("count(DISTINCT card_id) AS card_count"),
        F.expr("sum(amount) AS total_amount"),
        F.expr(_MEAN_SCORE),
    ).selectExpr(
        "*",
        "transaction_count / sum(transaction_count) OVER (PARTITION BY event_date) AS day_share",
    )


def segment_summary(scored: DataFrame) -> DataFrame:
    """Cube risk metrics by type, category and country. Grouping flags distinguish subtotals from null values."""
    flags = {
        "transaction_type": "all_types",
        "merchant_category": "all_categories",
        "country": "all_countries",
    }
    measures = {
        "transaction_count": "count(*)",
        "medium": "count_if(risk_label = 'MEDIUM')",
        "high": "count_if(risk_label = 'HIGH')",
        "points": "sum(risk_points)",
        "blocked_amount": "sum(IF(risk_label = 'HIGH', amount, 0))",
    }
    # The cube expands its input eightfold, so pre-aggregate to the finest grain first.
    preaggregated = scored.groupBy(*flags).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
    )
    cube = preaggregated.cube(*flags).agg(
        *(
            F.expr(f"grouping({column}) = 1 AS {flag}")
            for column, flag in flags.items()
        ),
        *(F.expr(f"sum({name}) AS {name}") for name in measures),
    )
    mean_score = f"points / transaction_count / {MAX_POINTS} AS mean_score"
    return cube.selectExpr(
        *flags.values(),
        *flags,
        "transaction_count",
        "medium",
        "high",
        mean_score,
        "blocked_amount",
    )


def median_amounts(transactions: DataFrame) -> DataFrame:
    """Compute each card's exact median amount by rank, so no task has to buffer all of a card's amounts."""
    amounts = filter_scorable(transactions).select("card_id", "amount", "event_id")
    by_amount = Sequences.of(amounts, ["card_id"], ["amount", "event_id"], repeats=True)
    median_rows = by_amount.scan(
        before={"below": count()}, after={"above": count()}
    ).rows.filter("abs(below - above) <= 1")
    return median_rows.groupBy("card_id").agg(
        F.expr("min(amount) / 2 + max(amount) / 2 AS median_amount")
    )


def card_profiles(
    transactions: DataFrame, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Return one row per card with spending, device, country and risk metrics."""
    scored = score_transactions(transactions, policy)
    grouped = scored.groupingSets(
        [["card_id", "device_id"], ["card_id", "country"]],
        "card_id",
        "device_id",
        "country",
    )
    # Each transaction appears in both grouping sets, so sum only the device groups to avoid double counting.
    group_stats = grouped.agg(
        F.expr("grouping(country) = 1 AS of_device"),
        F.expr("count(*) AS uses"),
        F.expr("min(transaction_timestamp) AS first_seen"),
        F.expr("max(transaction_timestamp) AS last_seen"),
        F.expr("count_if(new_device) AS new_device_count"),
        F.expr("count_if(risk_label = 'HIGH') AS high"),
        F.expr("max(risk_score) AS max_score"),
    )
    profiles = group_stats.groupBy("card_id").agg(
        F.expr("sum(uses) FILTER (WHERE of_device) AS transaction_count"),
        F.expr("count(device_id) AS device_count"),
        F.expr("count(country) AS country_count"),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr("sum(new_device_count) FILTER (WHERE of_device) AS new_device_count"),
        F.expr("sum(high) FILTER (WHERE of_device) AS high"),
        F.expr("max(max_score) AS max_score"),
        F.expr(
            "min_by(device_id, struct(-uses, device_id)) FILTER (WHERE device_id IS NOT NULL) AS usual_device"
        ),
    )
    leading_cols = profiles.columns[:4]
    other_cols = profiles.columns[4:]
    return profiles.join(median_amounts(transactions), "card_id").select(
        *leading_cols, "median_amount", *other_cols
    )


def riskiest_cards_by_day(scored: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` cards by total risk points for each date."""
    totals = (
        _with_event_date(scored)
        .filter("event_date IS NOT NULL")
        .groupBy("event_date", "card_id")
        .agg(
            F.expr("sum(risk_points) AS risk_points"),
            F.expr("count(*) AS transaction_count"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("event_date").orderBy(F.desc("risk_points"), "card_id")
    )
    ranked = totals.filter("risk_points > 0").select(
        "event_date",
        rank.alias("card_rank"),
        "card_id",
        "risk_points",
        "transaction_count",
    )
    return ranked.filter(F.col("card_rank") <= top_n)


def weekly_drift(scored: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each week's scores against all prior weeks combined.

    Scores are grouped into 11 bins of width 0.1, with add-one smoothing. The unpartitioned window
    processes only one row per calendar week.
    """
    bins = range(MAX_POINTS // 10 + 1)
    weekly_stats = (
        _with_event_date(scored)
        .filter("event_date IS NOT NULL")
        .groupBy(F.trunc("event_date", "week").alias("week_start"))
        .agg(
            F.expr("count(*) AS transaction_count"),
            F.expr(_MEAN_SCORE),
            *(F.expr(f"count_if(risk_points DIV 10 = {i}) AS bin_{i}") for i in bins),
        )
    )
    prior_weeks = (
        "OVER (ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    bin_shares = weekly_stats.selectExpr(
        "*",
        *(
            f"(bin_{i} + 1) / (transaction_count + {len(bins)}) AS now_{i}"
            for i in bins
        ),
        *(
            f"(sum(bin_{i}) {prior_weeks} + 1) / (sum(transaction_count) {prior_weeks} + {len(bins)}) AS past_{i}"
            for i in bins
        ),
    )
    psi_sql = " + ".join(f"(now_{i} - past_{i}) * ln(now_{i} / past_{i})" for i in bins)
    return bin_shares.selectExpr(
        "week_start", "transaction_count", "mean_score", f"{psi_sql} AS drift"
    )
