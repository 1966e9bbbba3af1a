"""DuckDB SQL equivalents of the queries in `flowsentry.plans.audit`."""

from flowsentry.plans.shared_sql import build_technique_lookup_sql

_EVENTS_CTE = """
WITH events AS (
    SELECT *, prediction <> 'BENIGN' AS is_threat,
        CASE WHEN prediction = 'BENIGN' THEN 'none' WHEN confidence > 0.9 THEN 'high'
            ELSE 'medium' END AS severity,
        (row_number() OVER (ORDER BY logged_at DESC, audit_id DESC))::INT AS age,
        list_transform(
            list_filter(
                json_extract(if(json_valid(top_features), top_features, '[]'), '$[*]'),
                lambda item: json_type(item, '$.feature') = 'VARCHAR'
                    AND json_type(item, '$.shap_value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')),
            lambda item: {feature: item ->> 'feature', shap_value: (item ->> 'shap_value')::DOUBLE}
        ) AS features
    FROM audit_log),
newest AS (FROM events WHERE age <= 200)"""

_THREAT_COUNT = "count(*) FILTER (is_threat)"
_TOP_ATTACK = """coalesce(
    (SELECT prediction FROM newest WHERE is_threat GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
    if(count(*) = 0, '\N{EM DASH}', 'None'))"""

AUDIT_RECENT = f"""{_EVENTS_CTE}
SELECT audit_id, age AS place,
    replace(strftime(logged_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS logged_at_text,
    ip_hash, prediction, confidence, technique_id, tactic, top_features, model_version
FROM events WHERE age <= 100"""

DASHBOARD_SNAPSHOT = f"""{_EVENTS_CTE}
SELECT count(*) AS total_events, {_THREAT_COUNT} AS threats,
    if(count(*) = 0, '0%', printf('%.1f%%', 100 * threats / count(*))) AS threat_rate,
    avg(confidence) AS avg_confidence, {_TOP_ATTACK} AS top_attack
FROM newest"""

LIVE_KPIS = f"""{_EVENTS_CTE}
SELECT count(*) AS total_events, {_THREAT_COUNT} AS threats,
    100 * threats / greatest(count(*), 1) AS threat_rate_pct, avg(confidence) AS avg_confidence,
    {_TOP_ATTACK} AS top_attack, min(logged_at) AS oldest_at, max(logged_at) AS newest_at
FROM newest"""

LIVE_FEED = f"""{_EVENTS_CTE}
SELECT show_benign, (row_number() OVER (PARTITION BY show_benign ORDER BY age))::INT AS place,
    audit_id, logged_at, prediction, confidence, technique_id, tactic, severity
FROM (SELECT *, unnest([false, true]) AS show_benign FROM newest)
WHERE show_benign OR is_threat QUALIFY place <= 50"""

LIVE_THREAT_FEED = (
    f"SELECT * EXCLUDE show_benign FROM ({LIVE_FEED}) WHERE NOT show_benign"
)

LATEST_THREAT_DETAIL = f"""{_EVENTS_CTE}
SELECT audit_id, logged_at, ip_hash, prediction,
    printf('%.2f%%', 100 * confidence) AS confidence_text, nullif(technique_id, '') AS technique_id,
    if(technique_id <> '', tactic, NULL) AS tactic, features
FROM newest WHERE is_threat ORDER BY age LIMIT 1"""

AUDIT_VIEW = f"""{_EVENTS_CTE}
SELECT age AS place, logged_at, ip_hash, prediction, confidence, technique_id, model_version
FROM newest"""

AUDIT_DAILY_KPIS = f"""{_EVENTS_CTE}
SELECT logged_at::DATE AS log_date, count(*) AS total_events, {_THREAT_COUNT} AS threats,
    100 * threats / total_events AS threat_rate_pct, avg(confidence) AS avg_confidence,
    coalesce(first(prediction ORDER BY alike DESC, prediction) FILTER (is_threat), 'None')
        AS top_attack
FROM (SELECT *, count(*) OVER (PARTITION BY logged_at::DATE, prediction) AS alike FROM events)
GROUP BY log_date"""

SEVERITY_BY_TECHNIQUE = f"""{_EVENTS_CTE}
SELECT coalesce(tactic, 'Unknown') AS tactic, coalesce(technique_id, 'Unknown') AS technique_id,
    count(*) FILTER (severity = 'high') AS high_count,
    count(*) FILTER (severity = 'medium') AS medium_count,
    count(DISTINCT ip_hash) AS source_count, max(logged_at) AS last_seen
FROM events WHERE is_threat GROUP BY 1, 2"""

LATEST_THREAT_PER_SOURCE = f"""{_EVENTS_CTE}
SELECT ip_hash, {_THREAT_COUNT} OVER source AS threat_count, count(*) OVER source AS event_count,
    audit_id, logged_at, prediction, confidence, technique_id, severity
FROM events WINDOW source AS (PARTITION BY ip_hash)
QUALIFY age = min(age) FILTER (is_threat) OVER source"""

AUDIT_FEATURE_ROWS = f"""{_EVENTS_CTE}
SELECT audit_id, generate_subscripts(features, 1)::INT AS place, prediction,
    unnest(features, recursive := true)
FROM events"""

AUDIT_TOP_FEATURE_RANKING = f"""
SELECT prediction,
    (row_number() OVER (PARTITION BY prediction ORDER BY mentions DESC, feature))::INT AS place,
    feature, mentions, mean_abs_shap
FROM (
    SELECT prediction, feature, count(*) AS mentions, avg(abs(shap_value)) AS mean_abs_shap
    FROM ({AUDIT_FEATURE_ROWS}) WHERE prediction <> 'BENIGN' GROUP BY ALL)
QUALIFY place <= 5"""

AUDIT_COMPLIANCE_CHECK = f"""{_EVENTS_CTE}
SELECT audit_id, 'bad_pseudonym' AS violation, logged_at
FROM events WHERE ip_hash NOT SIMILAR TO '[0-9a-f]{{16}}'
UNION ALL
SELECT audit_id, 'no_model_version', logged_at FROM events WHERE nullif(model_version, '') IS NULL
UNION ALL
SELECT audit_id, 'no_features', logged_at FROM events WHERE len(features) = 0
UNION ALL
SELECT audit_id, 'wrong_technique', logged_at
FROM (SELECT *, {build_technique_lookup_sql("prediction")} AS due FROM events)
WHERE technique_id IS DISTINCT FROM due.technique_id OR tactic IS DISTINCT FROM due.tactic"""

MODEL_VERSION_REPORT = f"""{_EVENTS_CTE}
SELECT if(model_version <> '', model_version, 'unknown') AS model_version,
    min(logged_at) AS first_seen, max(logged_at) AS last_seen, count(*) AS total_events,
    {_THREAT_COUNT} AS threats, count(*) FILTER (severity = 'high') AS high_severity,
    count(*) FILTER (is_threat AND confidence > 0.7) AS narratives_due,
    avg(confidence) AS avg_confidence
FROM events GROUP BY 1"""
