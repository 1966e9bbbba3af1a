"""Tests that full-size models meet the release thresholds on held-out flows."""

from collections import Counter

import pytest

from flowsentry.operators.evaluation import EXPECTED_CLASSES
from flowsentry.operators.requests import predict
from flowsentry.plans import flows_sql, requests, training
from flowsentry.sources.inputs import read_input
from flowsentry.sources.model_store import load_model
from tests.comparing import run_sql


def assert_test_prediction_quality(rows, data_dir):
    expected_counts = {
        r["label"]: r["test_rows"]
        for r in run_sql(flows_sql.SPLIT_SIZES, data_dir).to_pylist()
    }
    support = Counter(row.label for row in rows)
    predicted_counts = Counter(row.prediction for row in rows)
    true_positives = Counter(row.label for row in rows if row.label == row.prediction)
    threat_predictions = [row.prediction for row in rows if row.label != "BENIGN"]
    weighted_f1_sum = sum(
        2
        * true_positives[label]
        / (support[label] + predicted_counts[label])
        * support[label]
        for label in support
    )

    assert support == Counter(expected_counts)
    assert true_positives.total() >= 0.98 * len(rows)
    assert weighted_f1_sum >= 0.98 * len(rows)
    assert threat_predictions.count("BENIGN") <= 0.02 * len(threat_predictions)
    assert predicted_counts.keys() >= set(EXPECTED_CLASSES)
    assert all(0 < row.confidence <= 1 for row in rows)


@pytest.mark.parametrize(
    "query", [training.train_boosted_classifier, training.train_forest_classifier]
)
def test_standard_models_meet_release_thresholds(spark, sample_dir, query):
    assert_test_prediction_quality(query(spark, sample_dir).collect(), sample_dir)


def test_trained_model_has_additive_shap_values_for_every_test_flow(spark, sample_dir):
    rows = training.trained_model_attributions(spark, sample_dir).collect()
    assert_test_prediction_quality(rows, sample_dir)
    for row in rows:
        assert len(row.shap_values) == 20
        assert row.base_value + sum(row.shap_values) == pytest.approx(
            row.model_output, abs=1e-9
        )


def test_retrained_model_agrees_with_saved_model(spark, sample_dir):
    saved_predictions = dict(
        requests.predict_requests(spark, sample_dir)[
            "request_id", "prediction"
        ].collect()
    )
    rows = training.retrain_and_score_requests(spark, sample_dir).collect()
    assert sorted(row.request_id for row in rows) == sorted(saved_predictions)

    complete_requests_sql = """
        SELECT request_id FROM (SELECT *, unnest(map_keys(features)) AS feature FROM score_requests)
        JOIN model_features USING (feature) WHERE isfinite(features[feature])
        GROUP BY request_id HAVING count(DISTINCT feature) = 20"""
    complete_predictions = {
        row.request_id: row.prediction for row in rows if row.complete
    }
    assert complete_predictions.keys() == set(
        run_sql(complete_requests_sql, sample_dir)["request_id"].to_pylist()
    )
    assert len(complete_predictions.items() & saved_predictions.items()) >= 0.95 * len(
        complete_predictions
    )


def test_lineage_links_each_decision_to_its_model(spark, sample_dir):
    rows = training.decision_lineage(spark, sample_dir).collect()
    scorable_ids = (
        requests.predict_requests(spark, sample_dir).select("request_id").collect()
    )
    assert sorted(row[:1] for row in rows) == sorted(scorable_ids)
    runs = {(row.model_version, row.run_name, row.run_id): row for row in rows}
    assert runs.keys() == {
        ("2.0.0", "boosted_trees", "1"),
        ("2.1.0", "random_forest", "2"),
    }

    split_sizes = run_sql(flows_sql.SPLIT_SIZES, sample_dir).to_pydict()
    for run in runs.values():
        assert all(
            run[column] == sum(split_sizes[column])
            for column in ("train_rows", "test_rows")
        )
        assert min(run.accuracy, run.f1_weighted) >= 0.98
        model = load_model(spark, run.model_location)
        rescored_rows = predict(
            read_input(spark, sample_dir, "score_requests"), model
        ).collect()
        run_decisions = {
            (r.request_id, r.prediction, r.confidence)
            for r in rows
            if r.run_id == run.run_id
        }
        assert run_decisions <= {row[:3] for row in rescored_rows}
