"""DuckDB reference queries for `flowsentry.plans.saved_model`."""

from flowsentry.plans.shared_sql import (
    LABEL_CLASS_EXPR,
    CLEAN_FLOWS,
    EXPECTED_CLASSES,
    FINITE_MEASURES_PREDICATE,
    IP_HASH_EXPR,
    build_flow_inputs_sql,
    build_scoring_ctes,
    build_technique_lookup_sql,
)

SAVED_MODEL_RELEASE_GATE = f"""{build_scoring_ctes(build_flow_inputs_sql(CLEAN_FLOWS))},
classes AS (
    SELECT count(*) AS support, count(*) FILTER (prediction = label) AS correct,
        (SELECT count(*) FROM scored other WHERE other.prediction = scored.label) AS predicted
    FROM scored GROUP BY label),
metrics(metric, observed, required, at_least) AS (
    SELECT 'accuracy', sum(correct) / sum(support), 0.98::DOUBLE, true FROM classes
    UNION ALL
    SELECT 'f1_weighted', weighted_avg(2 * correct / (support + predicted), support), 0.98, true
    FROM classes
    UNION ALL
    SELECT 'false_negative_rate', avg((prediction = 'BENIGN')::INT), 0.02, false
    FROM scored WHERE label <> 'BENIGN'
    UNION ALL
    SELECT 'missing_classes', count(*), 0, false
    FROM (SELECT unnest({EXPECTED_CLASSES}) EXCEPT SELECT prediction FROM scored))
SELECT metric, observed, required,
    if(at_least, observed >= required, observed <= required) IS TRUE AS passed
FROM metrics"""

_KNOWN_FLOWS = (
    f"FROM ({CLEAN_FLOWS}) WHERE label IN (SELECT class_name FROM model_trees)"
)
BOOSTING_ROUND_CURVE = f"""{build_scoring_ctes(build_flow_inputs_sql(_KNOWN_FLOWS))},
rounds AS (SELECT DISTINCT boost_round AS last_round FROM model_trees),
margins AS (
    SELECT row_id, class_name, last_round,
        sum(if(boost_round <= last_round, leaf_value, 0)) AS margin
    FROM (SELECT *, unnest((SELECT list(last_round) FROM rounds)) AS last_round FROM leaves)
    GROUP BY ALL),
losses AS (
    SELECT row_id, last_round,
        ln(sum(exp(margin))) - max(margin) FILTER (class_name = label) AS loss,
        first(class_name = label ORDER BY margin DESC, class_name) AS is_right
    FROM margins JOIN given USING (row_id) GROUP BY ALL)
SELECT last_round AS boost_round, count(row_id) AS flow_count, avg(loss) AS log_loss,
    avg(is_right::INT) AS accuracy
FROM rounds LEFT JOIN losses USING (last_round) GROUP BY ALL"""

_SCORABLE_FLOWS = f"SELECT DISTINCT * FROM flows WHERE {FINITE_MEASURES_PREDICATE}"
SCORE_FLOWS_BULK = f"""{build_scoring_ctes(build_flow_inputs_sql(_SCORABLE_FLOWS))}
SELECT flow_ts, {IP_HASH_EXPR} AS ip_hash, destination_port, prediction, confidence,
    {build_technique_lookup_sql("prediction")}.technique_id AS technique_id
FROM scored"""

_LABELLED_FLOWS = f"""
SELECT * REPLACE ({LABEL_CLASS_EXPR} AS label) FROM flows WHERE label IS NOT NULL AND {FINITE_MEASURES_PREDICATE}"""
LABELLED_FLOW_COUNTS = f"""{build_scoring_ctes(build_flow_inputs_sql(_LABELLED_FLOWS))}
SELECT label, prediction, count(*) AS flow_count, avg(confidence) AS avg_confidence
FROM scored GROUP BY ALL"""
