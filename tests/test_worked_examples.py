"""Tests that check reports against hand-calculated results on small synthetic datasets."""

import math

import pytest

from flowsentry.plans import audit, requests, runs
from tests import odd_tables
from tests.rows import make_timestamp, make_audit_row, request, write_tables


def write_run_tables(data_dir, data_versions, predictions):
    """Write input tables from per-run data versions and (run, sample, label, prediction) tuples."""
    columns = ("run_id", "sample_id", "true_label", "prediction")
    run_rows = [
        {
            "run_id": run_id,
            "run_name": "trees",
            "data_version": version,
            "started_at": make_timestamp(0),
        }
        for run_id, version in data_versions.items()
    ]
    prediction_rows = [dict(zip(columns, values)) for values in predictions]
    return write_tables(
        data_dir, {"training_runs": run_rows, "test_predictions": prediction_rows}
    )


def test_classification_report(spark, tmp_path):
    pairs = [
        ("A", "A"),
        ("A", "A"),
        ("A", "B"),
        ("B", "B"),
        ("B", "C"),
        (None, "A"),
        ("A", None),
    ]
    rows = [(1, sample_id, *pair) for sample_id, pair in enumerate(pairs)]
    report_df = runs.classification_report(
        spark, write_run_tables(tmp_path, {1: "v"}, rows + rows[:1])
    )
    assert {row[1:3]: row[3:] for row in report_df.collect()} == {
        ("class", "A"): pytest.approx((1, 2 / 3, 0.8, 3)),
        ("class", "B"): (0.5, 0.5, 0.5, 2),
        ("class", "C"): (0, 0, 0, 0),
        ("macro avg", ""): pytest.approx((0.5, 7 / 18, 1.3 / 3, 5)),
        ("weighted avg", ""): pytest.approx((0.8, 0.6, 0.68, 5)),
        ("accuracy", ""): (0.6, 0.6, 0.6, 5),
    }


def test_quality_gate_thresholds_are_inclusive(spark, tmp_path):
    def make_predictions(run_id, false_negatives):
        threats = [
            (run_id, n, "DDoS", "BENIGN" if n < false_negatives else "DDoS")
            for n in range(50)
        ]
        return threats + [
            (run_id, 50 + n, "BENIGN", "BENIGN" if n else "DDoS") for n in range(50)
        ]

    data_dir = write_run_tables(
        tmp_path,
        dict.fromkeys((1, 2, 3), "v"),
        make_predictions(1, 1) + make_predictions(2, 2),
    )
    assert sorted(runs.run_quality_gate(spark, data_dir).collect()) == [
        (1, "accuracy", 0.98, 0.98, True, True),
        (1, "f1_weighted", 0.98, 0.98, True, True),
        (1, "false_negative_rate", 0.02, 0.02, True, True),
        (2, "accuracy", 0.97, 0.98, False, False),
        (2, "f1_weighted", pytest.approx((96 / 99 + 98 / 101) / 2), 0.98, False, False),
        (2, "false_negative_rate", 0.04, 0.02, False, False),
        (3, "accuracy", None, 0.98, False, False),
        (3, "f1_weighted", None, 0.98, False, False),
        (3, "false_negative_rate", None, 0.02, False, False),
    ]


def test_model_comparison(spark, tmp_path):
    # The true label is always A. Run 2 has no prediction for the last sample.
    predictions_by_run = {
        1: "AAABBBA",
        2: "ABCABC",
        3: "AAAAAAA",
        4: "AAAAAAA",
        5: "AAAAAAA",
    }
    rows = [
        (run_id, n, "A", label)
        for run_id, labels in predictions_by_run.items()
        for n, label in enumerate(labels)
    ]
    data_dir = write_run_tables(
        tmp_path, {1: "v", 2: "v", 3: "w", 4: None, 5: None}, rows * 2
    )
    assert runs.model_comparison(spark, data_dir).collect() == [
        (1, 2, 6, 1, 2, 1, 2, 4)
    ]


def test_prediction_count_check(spark, tmp_path):
    samples_by_run = {1: [1, 2, 3], 2: [1, 2], 3: [1, 2, 3, 3], 4: [], 5: [9], 6: []}
    rows = [
        (run_id, sample_id, None, "A")
        for run_id, sample_ids in samples_by_run.items()
        for sample_id in sample_ids
    ]
    data_versions = {1: "v", 2: "v", 3: "v", 4: "v", 5: None, 6: None}
    data_dir = write_run_tables(
        tmp_path, data_versions, [*rows, (2, 3, "A", None), (99, 7, "A", "A")]
    )
    assert sorted(runs.prediction_count_check(spark, data_dir).collect()) == [
        (1, 3, 3, 0, 0, True),
        (2, 3, 2, 1, 0, False),
        (3, 3, 3, 0, 1, False),
        (4, 3, 0, 3, 0, False),
        (5, 1, 1, 0, 0, True),
        (6, 0, 0, 0, 0, False),
    ]


def test_audit_compliance_check(spark, tmp_path):
    audit_rows = [
        make_audit_row(1),
        make_audit_row(2, prediction="BENIGN", technique_id=None, tactic=None),
        make_audit_row(3, ip_hash="192.0.2.1", model_version=""),
        make_audit_row(4, top_features='[{"feature": "pkt_rate", "shap_value": "1"}]'),
        make_audit_row(5, prediction="PortScan", technique_id="T1046", tactic="Impact"),
        make_audit_row(6, prediction="BENIGN"),
    ]
    violations_df = audit.audit_compliance_check(
        spark, write_tables(tmp_path, {"audit_log": audit_rows})
    )
    assert sorted(violations_df.collect()) == [
        (3, "bad_pseudonym", make_timestamp(3)),
        (3, "no_model_version", make_timestamp(3)),
        (4, "no_features", make_timestamp(4)),
        (5, "wrong_technique", make_timestamp(5)),
        (6, "wrong_technique", make_timestamp(6)),
    ]


def test_train_serve_skew(spark, tmp_path):
    def max_softmax(*margins):
        return math.exp(max(margins)) / sum(map(math.exp, margins))

    # Both ratios default to 0 at serving time. When derived, fwd_bwd_ratio is 0.75 and pkt_rate is 4.
    features = {
        "flow_duration": 10.0,
        "total_fwd_packets": 30.0,
        "total_backward_packets": 10.0,
    }
    request_rows = [
        *(request(request_id, features=features) for request_id in (1, 1, 2)),
        request(3),
    ]
    data_dir = write_tables(
        tmp_path, odd_tables.MODEL_TABLES | {"score_requests": request_rows}
    )
    (row,) = requests.train_serve_skew(spark, data_dir).collect()
    served_confidence = max_softmax(0.375, -0.5, -0.5, 0.25)
    derived_confidence = max_softmax(0.625, 0.75, 0.75, 0.25)
    assert row == (
        "BENIGN",
        "Bot",
        2,
        pytest.approx(served_confidence),
        pytest.approx(derived_confidence),
    )
