"""Weight fitting for the four risk signals and risk score calibration, using verdicts as labels."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipeguard.functions.signals import SIGNAL_COLUMNS, SIGNAL_NAMES
from swipeguard.operators.evaluation import count_verdicts_by
from swipeguard.sources.folders import materialize

INTERCEPT = "INTERCEPT"
MAX_STEPS = 200
WEIGHTS_SCHEMA = "term STRING, coefficient DOUBLE, fired BIGINT"


def fit_signal_weights(labelled: DataFrame) -> DataFrame:
    """Fit a logistic regression of fraud on the signals, with an L2 penalty of 1 on all terms but the intercept.

    Spark aggregates the labelled rows into counts per signal combination. Those sixteen rows are
    sufficient statistics for the likelihood, so the exact optimum is computed on the driver without
    a pass over the data per iteration. The result is empty unless both classes are present.
    """
    counts = count_verdicts_by(labelled, *SIGNAL_COLUMNS).collect()
    count_table = np.array(sorted(counts), dtype=np.int64).reshape(
        -1, len(SIGNAL_COLUMNS) + 2
    )
    design_matrix = np.column_stack(
        [count_table[:, :-2], np.ones(len(count_table), dtype=np.int64)]
    )
    totals = count_table[:, -2]
    frauds = count_table[:, -1]
    terms = []
    if 0 < frauds.sum() < totals.sum():
        coefficients = _fit_damped_newton(design_matrix, totals, frauds)
        terms = list(
            zip(
                [*SIGNAL_NAMES, INTERCEPT],
                coefficients.tolist(),
                (totals @ design_matrix).tolist(),
            )
        )
    return labelled.sparkSession.createDataFrame(terms, WEIGHTS_SCHEMA)


def _fit_damped_newton(
    design_matrix: np.ndarray, totals: np.ndarray, frauds: np.ndarray
) -> np.ndarray:
    """Fit the weights with damped Newton steps. Capping each row's log-odds change at 1 ensures the loss decreases."""
    penalty = np.diag([1.0] * len(SIGNAL_NAMES) + [0.0])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(MAX_STEPS):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (totals * probabilities - frauds) + penalty @ weights
        )
        hessian = (
            design_matrix.T * (totals * probabilities * (1 - probabilities))
        ) @ design_matrix + penalty
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(design_matrix @ step).max())
        if np.abs(step).max() < 1e-12:
            return weights
    raise ArithmeticError(f"the signal weights did not converge in {MAX_STEPS} steps")


def fraud_probability(weights: DataFrame) -> Column | None:
    """Return an expression for a scored row's predicted fraud probability, or None if no model could be fitted."""
    coefficients = dict(
        weights.select("term", "coefficient").take(len(SIGNAL_NAMES) + 1)
    )
    if not coefficients:
        return None
    weighted_sum = sum(
        F.col(name.lower()).cast("int") * coefficients[name] for name in SIGNAL_NAMES
    )
    return 1 / (1 + F.exp(-(weighted_sum + coefficients[INTERCEPT])))


def calibrate(labelled: DataFrame) -> DataFrame:
    """Return the fraud rate at each risk score, smoothed by isotonic regression to be non-decreasing."""
    counts_by_score = materialize(
        count_verdicts_by(labelled, "risk_points"), "score-levels"
    )
    rates = VectorAssembler(inputCols=["risk_points"], outputCol="features").transform(
        counts_by_score.withColumn("rate", F.expr("frauds / judged"))
    )
    regression = IsotonicRegression(
        labelCol="rate", weightCol="judged", predictionCol="fraud_probability"
    )
    return (
        regression.fit(rates)
        .transform(rates)
        .select(*counts_by_score.columns, "fraud_probability")
    )
