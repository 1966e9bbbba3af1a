"""DuckDB SQL equivalents of the queries in `flowsentry.plans.detections`."""

from flowsentry.functions.techniques import DESCRIPTIONS
from flowsentry.plans.shared_sql import (
    MITRE_TECHNIQUES,
    IP_HASH_EXPR,
    build_round_sql,
    build_technique_lookup_sql,
)

_DETECTIONS_CTE = f"""
WITH delivered AS (
    SELECT DISTINCT ON (detection_id) *, {build_technique_lookup_sql("prediction")} AS found FROM detections),
entries AS (
    FROM (
        SELECT detection_id, prediction, generate_subscripts(attributions, 1) AS listed,
            unnest(attributions, recursive := true)
        FROM delivered)
    WHERE feature IS NOT NULL AND isfinite(shap_value)),
top_entries AS (
    SELECT detection_id,
        (row_number() OVER (
            PARTITION BY detection_id ORDER BY abs(entries.shap_value) DESC, listed))::INT AS place,
        feature, {build_round_sql("shap_value")} AS shap_value
    FROM entries QUALIFY place <= 5),
enriched AS (
    SELECT *, {IP_HASH_EXPR} AS ip_hash, coalesce(largest, []) AS top_features,
        'https://attack.mitre.org/techniques/' || replace(found.technique_id, '.', '/') || '/'
            AS technique_url,
        CASE WHEN prediction IS NULL THEN 'no_prediction'
            WHEN isnan(confidence) IS NOT FALSE THEN 'no_confidence' END AS error
    FROM delivered LEFT JOIN (
        SELECT detection_id, list(struct_pack(feature, shap_value) ORDER BY place) AS largest
        FROM top_entries GROUP BY detection_id) USING (detection_id)),
threats AS (FROM enriched WHERE error IS NULL AND prediction <> 'BENIGN')"""

TOP_FEATURES_PER_DETECTION = f"{_DETECTIONS_CTE} FROM top_entries"

FEATURE_IMPORTANCE_BY_CLASS = f"""{_DETECTIONS_CTE}
SELECT *, (row_number() OVER (
    PARTITION BY prediction ORDER BY round(mean_abs_shap, 9) DESC, feature))::INT AS place
FROM (
    SELECT prediction, feature, count(*) AS entries, avg(abs(shap_value)) AS mean_abs_shap,
        count(*) FILTER (shap_value > 0) AS positive_entries
    FROM entries WHERE prediction IS NOT NULL GROUP BY ALL)"""

TECHNIQUE_ENRICHMENT = f"""{_DETECTIONS_CTE}
SELECT detection_id, prediction, found.technique_id, found.technique_name, found.tactic,
    technique_url
FROM enriched"""

TECHNIQUE_MATCH_REPORT = f"""{_DETECTIONS_CTE}
SELECT prediction, CASE
    WHEN prediction = 'BENIGN' THEN 'benign' WHEN prediction = found.attack THEN 'exact'
    WHEN found IS NULL THEN 'unmapped' ELSE 'partial' END AS match_kind,
    found.technique_id, count(*) AS detection_count
FROM enriched WHERE prediction IS NOT NULL GROUP BY ALL"""

TECHNIQUE_COVERAGE = f"""{_DETECTIONS_CTE}
SELECT technique_id, technique_name, tactic,
    'https://attack.mitre.org/techniques/' || replace(technique_id, '.', '/') || '/'
        AS technique_url,
    count(detection_id) AS detection_count, max(detected_at) AS last_seen,
    map({list(DESCRIPTIONS)}, {list(DESCRIPTIONS.values())})[technique_id] AS description
FROM (SELECT unnest({MITRE_TECHNIQUES}, recursive := true))
LEFT JOIN threats ON technique_id = found.technique_id GROUP BY 1, 2, 3"""

PROMPT_TEXTS = rf"""{_DETECTIONS_CTE}
SELECT detection_id,
    coalesce(found.technique_name || ' (' || found.technique_id || ')', 'Unknown')
        AS technique_text,
    coalesce(found.tactic, 'Unknown') AS tactic_text, printf('%.2f', confidence) AS confidence_text,
    array_to_string(list_transform(top_features, lambda item:
        '  - ' || item.feature || ': SHAP value '
        || regexp_replace(printf('%.4f', item.shap_value + 0.0), '0{{1,3}}$', '')
    ), chr(10)) AS feature_lines,
    confidence > 0.7 AS narrative_required
FROM threats"""

DETECTION_RESPONSES = f"""{_DETECTIONS_CTE}
SELECT detection_id, prediction, confidence, top_features,
    if(found IS NULL, NULL, {{
        technique_id: found.technique_id, technique_name: found.technique_name,
        tactic: found.tactic, technique_url: technique_url
    }}) AS technique,
    prediction <> 'BENIGN' AS wants_narrative, error
FROM enriched WHERE error IS NULL
UNION ALL BY NAME SELECT detection_id, error FROM enriched WHERE error IS NOT NULL"""

DETECTION_FEED_LINES = f"""{_DETECTIONS_CTE}
SELECT detection_id, concat_ws(' | ',
    printf('[%05d] %s', detection_id, if(shown = 'BENIGN', 'ok    ', 'THREAT')),
    shown || repeat(' ', 20 - length(shown)),
    printf('conf=%.2f', if(isfinite(confidence), confidence, 0)),
    rpad(coalesce(found.technique_id, ''), 10, ' '),
    coalesce(found.tactic, '')) AS feed_line
FROM (SELECT *, coalesce(prediction, '?') AS shown FROM enriched)"""

SOURCE_HISTORY_LOOKUP = f"""{_DETECTIONS_CTE}
SELECT detection_id, threats.ip_hash, count(audit_id) AS prior_events,
    count(*) FILTER (past.prediction <> 'BENIGN') AS prior_threats,
    max(logged_at) FILTER (past.prediction <> 'BENIGN') AS last_threat_at,
    last(past.prediction ORDER BY logged_at, audit_id) FILTER (past.prediction <> 'BENIGN')
        AS last_threat
FROM threats LEFT JOIN audit_log past ON past.ip_hash = threats.ip_hash AND logged_at < detected_at
GROUP BY ALL"""

AUDITED_DETECTIONS = f"""{_DETECTIONS_CTE}
SELECT detection_id, detected_at AS logged_at, ip_hash, prediction, confidence, found.technique_id,
    found.tactic, top_features, coalesce(model_version, '1.0.0') AS model_version
FROM enriched WHERE error IS NULL"""

HOURLY_THREAT_COUNTS = f"""{_DETECTIONS_CTE}
SELECT date_trunc('hour', detected_at) AS hour_start, prediction, count(*) AS threats,
    count(*) FILTER (confidence > 0.9) AS high_severity, max(confidence) AS max_confidence
FROM threats GROUP BY ALL"""

SOURCE_STATUS = f"""{_DETECTIONS_CTE}
SELECT ip_hash, count(*) OVER (PARTITION BY ip_hash) AS threat_count, detection_id, detected_at,
    prediction, confidence
FROM threats
QUALIFY row_number() OVER (PARTITION BY ip_hash ORDER BY detected_at DESC, detection_id DESC) = 1"""
