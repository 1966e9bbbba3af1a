"""DuckDB reference queries for `flowsentry.plans.runs`."""

from flowsentry.plans.shared_sql import EXPECTED_CLASSES

_SAMPLES_CTE = """
WITH samples AS (
    SELECT DISTINCT *, prediction = true_label AS is_right FROM test_predictions
    WHERE true_label IS NOT NULL AND prediction IS NOT NULL),
class_counts AS (
    SELECT run_id, class_name, count(*) FILTER (true_label = class_name) AS support,
        count(*) FILTER (prediction = class_name) AS predicted,
        count(*) FILTER (is_right) AS correct
    FROM (SELECT *, unnest(list_distinct([true_label, prediction])) AS class_name FROM samples)
    GROUP BY ALL),
classes AS (
    SELECT *, correct / greatest(predicted, 1) AS "precision",
        correct / greatest(support, 1) AS recall, 2 * correct / (support + predicted) AS f1
    FROM class_counts),
metrics AS (
    SELECT run_id, count(*) AS sample_count, avg(is_right::INT) AS accuracy,
        (SELECT weighted_avg(f1, support) FROM classes WHERE run_id = samples.run_id)
            AS f1_weighted,
        avg((prediction = 'BENIGN')::INT) FILTER (true_label <> 'BENIGN') AS false_negative_rate
    FROM samples GROUP BY run_id)"""

RUN_METRICS_LOG = f"""{_SAMPLES_CTE}
SELECT run_id, run_name, data_version, started_at, coalesce(sample_count, 0) AS samples,
    accuracy, f1_weighted
FROM training_runs LEFT JOIN metrics USING (run_id)"""

CONFUSION_MATRIX = f"""{_SAMPLES_CTE}
SELECT run_id, true_label, prediction, count(*) AS samples,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id, true_label) AS share_of_class
FROM samples GROUP BY run_id, true_label, prediction"""

CLASSIFICATION_REPORT = f"""{_SAMPLES_CTE}
SELECT run_id, 'class' AS kind, class_name, "precision", recall, f1, support FROM classes
UNION ALL
SELECT run_id, 'macro avg', '', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', '', weighted_avg("precision", support),
    weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', '', accuracy, accuracy, accuracy, sample_count FROM metrics"""

MISSED_ATTACK_RATES = f"""{_SAMPLES_CTE}
SELECT run_id, true_label, count(*) AS support, count(*) FILTER (prediction = 'BENIGN') AS missed,
    count(*) FILTER (prediction NOT IN ('BENIGN', true_label)) AS confused,
    missed / support AS false_negative_rate
FROM samples WHERE true_label <> 'BENIGN' GROUP BY run_id, true_label"""

RUN_QUALITY_GATE = f"""{_SAMPLES_CTE},
verdicts AS (
    SELECT run_id, unnest(['accuracy', 'f1_weighted', 'false_negative_rate']) AS metric,
        unnest([accuracy, f1_weighted, false_negative_rate]) AS observed,
        unnest([0.98, 0.98, 0.02])::DOUBLE AS required,
        unnest([accuracy >= 0.98, f1_weighted >= 0.98, false_negative_rate <= 0.02]) IS TRUE
            AS passed
    FROM training_runs LEFT JOIN metrics USING (run_id))
SELECT *, bool_and(passed) OVER (PARTITION BY run_id) AS run_passed FROM verdicts"""

CLASS_COVERAGE_CHECK = f"""
SELECT expected.run_id, expected_class, count(DISTINCT sample_id) AS predicted_count,
    count(sample_id) > 0 AS covered
FROM (SELECT run_id, unnest({EXPECTED_CLASSES}) AS expected_class FROM training_runs) expected
LEFT JOIN test_predictions made ON made.run_id = expected.run_id AND prediction = expected_class
GROUP BY ALL"""

PREDICTION_COUNT_CHECK = """
WITH counts AS (
    SELECT run_id,
        (SELECT count(DISTINCT sample_id) FROM test_predictions JOIN training_runs USING (run_id)
         WHERE data_version = run.data_version OR run_id = run.run_id) AS expected_samples,
        (SELECT count(DISTINCT sample_id) FROM test_predictions
         WHERE run_id = run.run_id AND prediction IS NOT NULL) AS predicted_samples,
        (SELECT count(*) - count(DISTINCT sample_id) FROM test_predictions
         WHERE run_id = run.run_id) AS repeated_rows
    FROM training_runs run)
SELECT run_id, expected_samples, predicted_samples,
    expected_samples - predicted_samples AS missing_samples, repeated_rows,
    expected_samples > 0 AND missing_samples = 0 AND repeated_rows = 0 AS passed
FROM counts"""

MODEL_COMPARISON = f"""{_SAMPLES_CTE},
versioned AS (FROM samples JOIN training_runs USING (run_id))
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared_samples,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (b.is_right AND NOT a.is_right) AS only_b_right,
    count(*) FILTER (NOT (a.is_right OR b.is_right)) AS both_wrong,
    count(*) FILTER (a.prediction <> b.prediction) AS disagreements
FROM versioned a JOIN versioned b USING (data_version, sample_id)
WHERE a.run_id < b.run_id GROUP BY ALL"""

ALERT_PRECISION_BY_CONFIDENCE = f"""{_SAMPLES_CTE}
SELECT run_id, CASE
    WHEN isnan(confidence) IS NOT FALSE THEN 'unknown'
    WHEN confidence > 0.9 THEN 'above_0.9' WHEN confidence > 0.7 THEN 'above_0.7'
    ELSE 'low' END AS band,
    count(*) AS alerts, count(*) FILTER (is_right) AS correct,
    count(*) FILTER (true_label = 'BENIGN') AS false_alarms, avg(is_right::INT) AS "precision"
FROM samples WHERE prediction <> 'BENIGN' GROUP BY ALL"""
