"""Jobs that train models on transactions and fraud verdicts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipeguard.models import anomalies, classifier, patterns, segments, signal_weights
from swipeguard.models.features import build_card_features
from swipeguard.operators.evaluation import (
    closed_verdicts,
    scores_with_verdicts,
    roc_auc,
)
from swipeguard.operators.scoring import score_subset, with_device_age
from swipeguard.policy import DEFAULT_RISK_POLICY, RiskPolicy
from swipeguard.sources import folders
from swipeguard.sources.data_folder import DataFolder
from swipeguard.sources.datasets import (
    derive_load_name,
    read_transactions,
    read_verdicts,
)
from swipeguard.sources.folders import ScratchSpace

_FITTED = "fitted"


def _load_scores_with_verdicts(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    return scores_with_verdicts(
        read_transactions(spark, data_dir), read_verdicts(spark, data_dir), policy
    )


def learn_signal_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save each signal's log-odds weight. Reuses an existing model in ``output``."""
    table = DataFolder.for_job(spark, output, "signal-weights").table(
        "signal_weights", signal_weights.WEIGHTS_SCHEMA
    )
    if _FITTED not in table.loads():
        table.append(
            signal_weights.fit_signal_weights(
                _load_scores_with_verdicts(spark, data_dir)
            ),
            _FITTED,
        )
    return table.read(_FITTED).drop("load")


def calibrate_risk_score(
    spark: SparkSession, data_dir: str, policy: RiskPolicy = DEFAULT_RISK_POLICY
) -> DataFrame:
    """Calibrate rule-based scores to fraud probabilities using transactions that have a verdict."""
    return signal_weights.calibrate(_load_scores_with_verdicts(spark, data_dir, policy))


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = datetime(2026, 5, 4, tzinfo=timezone.utc),
) -> DataFrame:
    """Train on data available as of ``cutoff`` and predict fraud probabilities for transactions from then on.

    Saves the model as ``fraud_model`` and writes the holdout ROC AUC of the model and the rule-based
    score to ``fraud_model_quality``. Reuses an existing model in ``output`` instead of retraining.
    """
    folder = DataFolder.for_job(spark, output, "fraud-model")
    history = read_transactions(spark, data_dir)
    verdicts = read_verdicts(spark, data_dir)
    model_path = f"{folder.path}/fraud_model"
    with ScratchSpace(spark, "fraud-probabilities") as scratch:
        features = scratch.table(build_card_features(history))
        if folders.exists(spark, model_path):
            model = PipelineModel.read().session(spark).load(model_path)
        else:
            model = classifier.fit_classifier(
                classifier.training_rows(features, verdicts, cutoff)
            )
            folders.write_once(spark, model.write().session(spark).save, model_path)
        predictions = classifier.with_fraud_probability(
            features.filter(F.col("transaction_timestamp") >= cutoff), model
        )

        score_columns = ("fraud_probability", "risk_score")
        labelled = score_subset(
            predictions.join(closed_verdicts(verdicts), "event_id"),
            history,
            DEFAULT_RISK_POLICY,
        )
        metrics = roc_auc(
            scratch.table(labelled.select("is_fraud", *score_columns)), *score_columns
        )
        load_name = derive_load_name(
            spark, data_dir, "card_transactions", "fraud_verdicts"
        )
        folder.table("fraud_model_quality", metrics.schema.toDDL()).append(
            metrics, load_name
        )
        return scratch.result(
            predictions.select("event_id", "card_id", "fraud_probability")
        )


def transaction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score from the rarity of each transaction's amount, location, hour and device."""
    with ScratchSpace(spark, "anomalies") as scratch:
        features = scratch.table(
            build_card_features(read_transactions(spark, data_dir))
        )
        return scratch.result(
            anomalies.with_anomaly_score(features).select(
                "event_id", "card_id", "anomaly_score"
            )
        )


def card_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster cards into four segments by transaction type mix and save each segment's mean profile."""
    segmented_cards, mean_profiles = segments.segment_cards(
        read_transactions(spark, data_dir)
    )
    table = DataFolder.for_job(spark, output, "segments").table(
        "segment_profiles", mean_profiles.schema.toDDL()
    )
    table.append(mean_profiles, derive_load_name(spark, data_dir, "card_transactions"))
    return segmented_cards


def fraud_pattern_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of transaction attributes in confirmed fraud and report their lift."""
    return patterns.frequent_fraud_patterns(
        read_transactions(spark, data_dir), read_verdicts(spark, data_dir)
    )


def learn_new_rules(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: RiskPolicy = DEFAULT_RISK_POLICY,
    seed: int = 0,
) -> DataFrame:
    """Learn and save a few candidate rules, with SQL conditions and points, for fraud that is scored LOW."""
    labelled = with_device_age(
        _load_scores_with_verdicts(spark, data_dir, policy),
        read_transactions(spark, data_dir),
    )
    rules = patterns.learn_rules(labelled, policy, seed=seed)
    table = DataFolder.for_job(spark, output, "rules").table(
        "learned_rules", rules.schema.toDDL()
    )
    return table.read(table.append(rules)).drop("load")
