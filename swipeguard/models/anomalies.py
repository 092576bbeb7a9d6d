"""Unsupervised anomaly scoring for transactions."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.models.features import (
    ABROAD_SQL,
    DEVICE_NOVELTY_SQL,
    TYPE_SQL,
    bucketize_sql,
)

# Each feature is a (value, conditioning variable) pair of SQL expressions. Both are integers from -1 to 98.
ANOMALY_FEATURES = {
    "amount_for_type": (bucketize_sql("log_amount", *range(-1, 10)), TYPE_SQL),
    "place_for_type": (ABROAD_SQL, TYPE_SQL),
    "time_of_day": ("hour DIV 2", "0"),
    "device": (DEVICE_NOVELTY_SQL, "0"),
    "against_usual": (
        bucketize_sql("log_ratio", -3, -2, -1, 0, 1, 2, 3),
        bucketize_sql("earlier", 1, 4),
    ),
}


def with_anomaly_score(features: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, the summed negative log-likelihood of a row's features under their histograms.

    This is a histogram-based outlier score (Goldstein and Dengel, 2012). The histograms have a few
    hundred bins regardless of the data, and are fitted in one pass over the ``build_card_features`` output.
    """
    bin_exprs = {
        name: f"int(100 * ({condition}) + ({value}) + 1)"
        for name, (value, condition) in ANOMALY_FEATURES.items()
    }
    stack_args = ", ".join(f"'{name}', {sql}" for name, sql in bin_exprs.items())
    stacked = features.selectExpr(
        f"stack({len(bin_exprs)}, {stack_args}) AS (aspect, cell)"
    )
    histograms = sorted(stacked.groupBy("aspect", "cell").count().collect())

    totals = Counter()
    for feature, bin_id, row_count in histograms:
        totals[feature, bin_id // 100] += row_count
    map_entries = {name: [] for name in bin_exprs}
    for feature, bin_id, row_count in histograms:
        map_entries[feature].append(
            f"{bin_id}, {math.log(totals[feature, bin_id // 100] / row_count)}D"
        )
    score_exprs = [
        f"map({', '.join(map_entries[name])})[{sql}]"
        for name, sql in bin_exprs.items()
        if map_entries[name]
    ]
    return features.withColumn(
        "anomaly_score", F.expr(" + ".join(["0D", *score_exprs]))
    )
