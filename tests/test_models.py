"""Test models against their optimality conditions and held-out labels."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from swipeguard import RiskPolicy
from swipeguard.functions.signals import SIGNAL_COLUMNS, SIGNAL_NAMES
from swipeguard.models import classifier, patterns, segments, signal_weights
from swipeguard.models.features import build_card_features
from swipeguard.operators.evaluation import scores_with_verdicts
from swipeguard.plans import learning, monitoring, shared_sql
from swipeguard.sources.datasets import read_transactions, read_verdicts, table_path
from swipeguard.sources.folders import materialize
from tests.builders import (
    at,
    column,
    make_dataframe,
    records,
    transaction,
    make_uuid,
    write_tables,
)
from tests.comparison import run_sql

CUTOFF = datetime(2026, 5, 4, tzinfo=timezone.utc)


def table(relation: str, data_dir: str) -> pd.DataFrame:
    return run_sql(f"FROM {relation}", data_dir).to_pandas()


def area_under_roc(pdf: pd.DataFrame, score_col: str) -> float:
    fraud_scores, legitimate_scores = (
        pdf.loc[pdf.is_fraud == label, score_col].to_numpy() for label in (True, False)
    )
    return (np.sign(fraud_scores[:, None] - legitimate_scores).mean() + 1) / 2


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_signal_weights_minimize_regularized_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fitted_pdf = (
        learning.learn_signal_weights(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("term")
    )
    fitted_pdf = fitted_pdf.loc[[*SIGNAL_NAMES, "INTERCEPT"]]
    labeled_pdf = table(shared_sql.HISTORY_WITH_VERDICTS, data_dir)
    design_matrix = labeled_pdf[list(SIGNAL_COLUMNS)].assign(one=1).to_numpy(float)
    weights = fitted_pdf.coefficient.to_numpy()
    residuals = 1 / (
        1 + np.exp(-design_matrix @ weights)
    ) - labeled_pdf.is_fraud.to_numpy(float)
    assert design_matrix.T @ residuals + weights * [1, 1, 1, 1, 0] == pytest.approx(
        np.zeros(5), abs=1e-8
    )
    assert list(fitted_pdf.fired) == list(design_matrix.sum(axis=0))


def test_single_class_labels_produce_no_model(spark, tmp_path):
    verdicts = [{"event_id": make_uuid(0), "is_fraud": True}]
    data_dir = write_tables(
        tmp_path, card_transactions=[transaction(0)], fraud_verdicts=verdicts
    )
    assert learning.learn_signal_weights(spark, data_dir).isEmpty()


def test_fit_raises_on_non_convergence(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(signal_weights, "MAX_STEPS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        learning.learn_signal_weights(spark, awkward_dir)


def test_stream_scoring_applies_saved_weights(spark, awkward_dir, folder):
    actual = records(
        monitoring.stream_model_scoring(spark, awkward_dir, folder.path), "msg_offset"
    )
    weights_df = spark.read.parquet(table_path(folder.path, "signal_weights"))
    weights = {row["term"]: row["coefficient"] for row in records(weights_df)}
    expected = table(shared_sql.SCORED_MESSAGES, awkward_dir).sort_values("msg_offset")
    log_odds = weights["INTERCEPT"] + sum(
        expected[name.lower()] * weights[name] for name in SIGNAL_NAMES
    )
    assert [row["transaction_event_id"] for row in actual] == list(expected.event_id)
    assert [row["fraud_probability"] for row in actual] == pytest.approx(
        list(1 / (1 + np.exp(-log_odds)))
    )


def test_classifier_outperforms_rules_on_temporal_holdout_and_can_be_loaded(
    spark, sample_dir, awkward_dir, folder
):
    predictions_pdf = (
        learning.fraud_classifier(spark, sample_dir, folder.path).toArrow().to_pandas()
    )
    history_pdf = table(shared_sql.TIMED_HISTORY, sample_dir)
    assert sorted(predictions_pdf.event_id) == sorted(
        history_pdf[history_pdf.transaction_timestamp >= CUTOFF].event_id
    )

    labeled_pdf = predictions_pdf.merge(
        table(shared_sql.HISTORY_WITH_VERDICTS, sample_dir), on="event_id"
    )
    auc_by_score = {
        score_col: area_under_roc(labeled_pdf, score_col)
        for score_col in ("fraud_probability", "risk_score")
    }
    assert auc_by_score["fraud_probability"] >= max(0.85, auc_by_score["risk_score"])
    metrics = records(
        spark.read.parquet(table_path(folder.path, "fraud_model_quality"))
    )
    assert {
        row["score_name"]: row["area_under_roc"] for row in metrics
    } == pytest.approx(auc_by_score, abs=1e-12)
    rerun_predictions = records(
        learning.fraud_classifier(spark, sample_dir, folder.path), "event_id"
    )
    assert rerun_predictions == predictions_pdf.sort_values("event_id").to_dict(
        "records"
    )
    assert spark.read.parquet(
        table_path(folder.path, "fraud_model_quality")
    ).count() == len(metrics)

    unseen_df = build_card_features(read_transactions(spark, awkward_dir))
    scored_df = classifier.with_fraud_probability(
        unseen_df, PipelineModel.load(f"{folder.path}/fraud_model")
    )
    assert all(
        0 <= probability <= 1 for probability in column(scored_df, "fraud_probability")
    )


def test_features_and_training_set_do_not_leak_future_data(spark):
    rows = [
        transaction(i, device_id=f"device-{i % 3}", amount=10.0**i) for i in range(6)
    ]
    early_df, full_df = (
        build_card_features(make_dataframe(spark, "card_transactions", subset))
        for subset in (rows[:4], rows)
    )
    assert records(early_df, "earlier") == records(full_df, "earlier")[:4]

    cases = [(0, True, at(2)), (1, True, at(3)), (2, None, at(2)), (4, False, at(1))]
    verdicts = [
        {"event_id": make_uuid(i), "is_fraud": is_fraud, "decided_at": decided_at}
        for i, is_fraud, decided_at in cases
    ]
    training_df = classifier.training_rows(
        full_df, make_dataframe(spark, "fraud_verdicts", verdicts), at(3)
    )
    assert column(training_df, "event_id") == [make_uuid(0)]


def test_classifier_is_invariant_to_training_row_order(spark, sample_dir):
    features_df = materialize(
        build_card_features(read_transactions(spark, sample_dir)), "context"
    )
    training_df = classifier.training_rows(
        features_df, read_verdicts(spark, sample_dir), CUTOFF
    )
    models = [
        classifier.fit_classifier(df)
        for df in (training_df, training_df.repartition(5))
    ]
    scored_dfs = [
        classifier.with_fraud_probability(features_df, model) for model in models
    ]
    original_scores, repartitioned_scores = (
        column(df, "fraud_probability", "event_id") for df in scored_dfs
    )
    assert original_scores == pytest.approx(repartitioned_scores, abs=1e-11)


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_dir):
    scores_pdf = learning.transaction_anomalies(spark, sample_dir).toArrow().to_pandas()
    assert (
        area_under_roc(
            scores_pdf.merge(table("fraud_verdicts", sample_dir)), "anomaly_score"
        )
        >= 0.75
    )


def test_anomaly_scores_are_finite_for_edge_case_rows(spark, awkward_dir):
    scores = column(learning.transaction_anomalies(spark, awkward_dir), "anomaly_score")
    assert len(scores) == len(table(shared_sql.TIMED_HISTORY, awkward_dir)) and all(
        map(math.isfinite, scores)
    )


def test_segments_are_compact_and_cards_are_assigned_to_nearest_centroid(
    spark, sample_dir, folder
):
    actual = (
        learning.card_segments(spark, sample_dir, folder.path).toArrow().to_pandas()
    )
    actual = actual.set_index("card_id").sort_index()
    history_pdf = table(shared_sql.HISTORY, sample_dir).query(
        "transaction_type in @segments.TYPES"
    )
    profiles_pdf = pd.crosstab(
        history_pdf.card_id, history_pdf.transaction_type, normalize="index"
    )[list(segments.TYPES)]
    centroids = profiles_pdf.groupby(actual.segment).mean().to_numpy()
    distances = ((profiles_pdf.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)

    assert list(actual.segment.drop_duplicates()) == [0, 1, 2, 3]
    assert actual.squared_distance.to_numpy() == pytest.approx(
        distances[np.arange(len(actual)), actual.segment]
    )
    assert (actual.squared_distance - distances.min(axis=1)).max() <= 0.01
    assert (
        actual.squared_distance.sum()
        <= 0.55 * ((profiles_pdf - profiles_pdf.mean()) ** 2).to_numpy().sum()
    )
    saved_df = (
        spark.read.parquet(table_path(folder.path, "segment_profiles"))
        .orderBy("segment")
        .select(*segments.TYPES)
    )
    assert np.array(saved_df.collect()) == pytest.approx(centroids)


@pytest.mark.parametrize("kinds", [2, 5])
def test_segments_are_populated_with_few_distinct_profiles(spark, kinds):
    types = [segments.TYPES[min(i, kinds - 1)] for i in range(40)]
    rows = [
        transaction(i, card_id=f"card-{i:02}", transaction_type=transaction_type)
        for i, transaction_type in enumerate(types)
    ]
    cards_df, _ = segments.segment_cards(
        make_dataframe(spark, "card_transactions", rows)
    )
    assert set(column(cards_df, "segment")) == set(range(min(kinds, 4)))


@pytest.fixture(scope="module")
def learned(spark, sample_dir):
    """Return a cached function mapping a scale to learned rules and LOW-labeled fraud counts without and with them."""

    def learn_and_evaluate_rules(scale: str):
        data_dir = str(Path(sample_dir).with_name(scale))
        history_df = read_transactions(spark, data_dir)
        verdicts_df = read_verdicts(spark, data_dir)
        rules = learning.learn_new_rules(spark, data_dir).collect()
        false_negatives_before, false_negatives_after = (
            scores_with_verdicts(history_df, verdicts_df, policy)
            .where("is_fraud AND risk_label = 'LOW'")
            .count()
            for policy in (
                RiskPolicy(),
                RiskPolicy(extra_signals=patterns.rules_to_signals(rules)),
            )
        )
        return rules, false_negatives_before, false_negatives_after

    return cache(learn_and_evaluate_rules)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_learned_rules_generalize_to_holdout_cards_and_integrate_with_scorer(
    learned, scale
):
    rules, false_negatives_before, false_negatives_after = learned(scale)
    assert 1 <= len(rules) <= 6
    assert (
        sum(rule.holdout_frauds for rule in rules)
        >= 0.6 * sum(rule.holdout_judged for rule in rules)
        > 0
    )
    assert false_negatives_before - false_negatives_after == sum(
        rule.frauds + rule.holdout_frauds for rule in rules
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_learned_rules_detect_half_of_missed_fraud_on_holdout_cards(
    spark, sample_dir, seed
):
    rules = learning.learn_new_rules(
        spark, str(Path(sample_dir).with_name("sf0.1")), seed=seed
    ).collect()
    assert sum(rule.holdout_missed_fraud_share for rule in rules) >= 0.5
    assert sum(rule.holdout_frauds for rule in rules) >= 0.5 * sum(
        rule.holdout_judged for rule in rules
    )
