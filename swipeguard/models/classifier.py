"""Supervised fraud model: logistic regression on bucketized transaction features and feature crosses."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipeguard.models.features import (
    ABROAD_SQL,
    DEVICE_NOVELTY_SQL,
    TYPE_SQL,
    bucketize_sql,
    category_index_sql,
)
from swipeguard.operators.evaluation import closed_verdicts
from swipeguard.policy import CATEGORIES
from swipeguard.session import cached

_AMOUNT_BUCKET_SQL = bucketize_sql("amount", 0.05, 5, 50, 150, 400, 800)
_IDLE_BUCKET_SQL = bucketize_sql("idle_seconds", 60, 900, 21_600)

# Each feature combines SQL expressions over the ``build_card_features`` columns. Total cardinality
# is about 250, regardless of the data.
CATEGORICAL_FEATURES = {
    "amount": (_AMOUNT_BUCKET_SQL,),
    "category": (category_index_sql("merchant_category", CATEGORIES),),
    "time_of_day": ("hour DIV 2",),
    "device": (DEVICE_NOVELTY_SQL,),
    "against_usual": (bucketize_sql("log_ratio", -3, -2, 0, 1, 2, 3),),
    "type_and_amount": (TYPE_SQL, _AMOUNT_BUCKET_SQL),
    "type_and_place": (TYPE_SQL, ABROAD_SQL),
    "device_and_type": (DEVICE_NOVELTY_SQL, TYPE_SQL),
    "pace_and_history": (_IDLE_BUCKET_SQL, bucketize_sql("earlier", 10, 100)),
    "pace_and_type": (_IDLE_BUCKET_SQL, TYPE_SQL),
}
# L2 regularization strength, divided by the number of examples at fit time.
L2_PENALTY = 20.0


def training_rows(
    features: DataFrame, verdicts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the transactions that both occurred and were labelled before ``cutoff``."""
    labels = closed_verdicts(verdicts.filter(F.col("decided_at") < cutoff))
    return features.filter(F.col("transaction_timestamp") < cutoff).join(
        labels, "event_id"
    )


def fit_classifier(training_data: DataFrame) -> PipelineModel:
    """Fit the feature encoder and the regression as one pipeline. Unseen feature values are ignored.

    The solver is iteratively reweighted least squares (IRLS), which takes about ten passes over the
    data and converges tightly enough that row order does not affect the result.
    """
    features_sql = ", ".join(
        f"concat('{name}', string(array({', '.join(exprs)})))"
        for name, exprs in CATEGORICAL_FEATURES.items()
    )
    featurizer = SQLTransformer(
        statement=f"SELECT *, array({features_sql}) AS traits FROM __THIS__"
    )
    labelled = featurizer.transform(training_data).selectExpr(
        "traits", "double(is_fraud) AS label"
    )
    # One dummy example per class acts as a prior and keeps the fit well defined with few or no labels.
    prior = training_data.sparkSession.sql(
        "SELECT array('blank') AS traits, explode(array(0D, 1D)) AS label"
    )
    with cached(labelled.unionByName(prior)) as examples:
        vectorizer = CountVectorizer(inputCol="traits", outputCol="features")
        regression = GeneralizedLinearRegression(
            family="binomial",
            regParam=L2_PENALTY / examples.count(),
            predictionCol="fraud_probability",
        )
        return PipelineModel(
            [
                featurizer,
                *Pipeline(stages=[vectorizer, regression]).fit(examples).stages,
            ]
        )


def with_fraud_probability(features: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(features).select(*features.columns, "fraud_probability")
