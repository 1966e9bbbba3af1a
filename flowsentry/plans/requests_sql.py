"""DuckDB reference queries for `flowsentry.plans.requests`.

DuckDB's JSON parser accepts trailing commas and ``NaN``, and keeps the first of any duplicate keys.
Such request bodies are covered by separate tests.
"""

from flowsentry.plans.shared_sql import (
    FEATURE_MAP_EXPR,
    IP_HASH_EXPR,
    RATIO_FEATURE_EXPRS,
    build_round_sql,
    build_scoring_ctes,
    build_technique_lookup_sql,
)
from flowsentry.schema import MEASURES

_FEATURE_NAMES = "(SELECT list(feature ORDER BY feature_pos) FROM model_features)"

_ALIGNED_REQUESTS = f"""
SELECT *, if(features IS NULL, NULL, list_transform(
    names, lambda name: if(map_contains(features, name), features[name], 0))) AS feature_values
FROM (SELECT DISTINCT ON (request_id) *, {_FEATURE_NAMES} AS names FROM score_requests)"""

_VALID_REQUESTS = f"""
SELECT request_id AS row_id, map(names, feature_values) AS inputs, * FROM ({_ALIGNED_REQUESTS})
WHERE list_filter(feature_values, lambda value: isinf(value) IS NOT FALSE) = []"""

_BODIES_WITH_STATUS = f"""
SELECT *, CASE
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN json_type(document, 'features') IS DISTINCT FROM 'OBJECT' THEN 'bad_features'
    WHEN json_type(document, 'source_ip') <> 'VARCHAR' THEN 'bad_source_ip'
    WHEN list_filter(known, lambda name:
        json_type(sent, name) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        OR NOT isfinite(try_cast(sent ->> name AS DOUBLE))) <> [] THEN 'bad_value'
    ELSE 'ok' END AS status
FROM (
    SELECT *, if(json_valid(body), body, NULL) AS document, document -> 'features' AS sent,
        list_intersect(json_keys(sent), names) AS known
    FROM (SELECT *, {_FEATURE_NAMES} AS names FROM request_bodies))"""

_VALID_BODIES = f"""
SELECT body_id AS row_id, received_at, document ->> 'source_ip' AS source_ip,
    map(names, list_transform(names, lambda name: coalesce((sent ->> name)::DOUBLE, 0))) AS inputs
FROM ({_BODIES_WITH_STATUS}) WHERE status = 'ok'"""

# Extends the WITH clause from `build_scoring_ctes`. Computes exact Shapley values for each leaf
# by enumerating all subsets of the features on its path.
_ATTRIBUTION_CTES = f""",
paths AS (
    SELECT tree_id, 0 AS node, []::STRUCT(parent INT, child INT)[] AS steps FROM model_trees
    UNION ALL
    SELECT tree_id, child, list_append(steps, {{parent: node, child: child}})
    FROM (
        SELECT *, unnest([yes_child, no_child]) AS child
        FROM paths JOIN tree_nodes USING (tree_id, node) WHERE feature IS NOT NULL)),
conditions AS (
    SELECT step.tree_id, leaf, step.leaf_value, split.class_name AS prediction, split.feature,
        product(target.cover / split.cover) AS share,
        max(if(child = split.no_child, split.threshold, '-inf')) AS lowest,
        min(if(child = split.yes_child, split.threshold, 'inf')) AS beyond,
        bool_and(child = split.missing_child) AS takes_nan
    FROM (
        SELECT tree_id, node AS leaf, leaf_value, unnest(steps, recursive := true)
        FROM paths JOIN tree_nodes USING (tree_id, node) WHERE feature IS NULL) step
    JOIN tree_nodes split ON split.tree_id = step.tree_id AND split.node = parent
    JOIN tree_nodes target ON target.tree_id = step.tree_id AND target.node = child
    GROUP BY ALL),
games AS (
    SELECT row_id, tree_id, leaf, leaf_value, list({{
        feature: feature, share: share,
        passes: if(isnan(value), takes_nan, value >= lowest AND value < beyond)::INT
    }} ORDER BY feature) AS players
    FROM scored JOIN conditions USING (prediction) JOIN input_values USING (row_id, feature)
    GROUP BY row_id, tree_id, leaf, leaf_value),
subsets AS (
    SELECT *, len(players)::INT AS n, bit_count(subset)::INT AS k,
        unnest(range(len(players))) AS seat,
        list_product(list_transform(players, lambda player, i:
            if((subset >> (i - 1)) & 1 = 1, player.passes, player.share))) AS worth
    FROM (
        SELECT *, unnest(range(1 << len(players))) AS subset
        FROM (SELECT DISTINCT players FROM games))),
credits AS (
    SELECT players, players[seat + 1].feature AS feature, sum(worth / factorial(n) * CASE
        WHEN (subset >> seat) & 1 = 1 THEN factorial(k - 1) * factorial(n - k)
        ELSE -factorial(k) * factorial(n - k - 1) END) AS credit
    FROM subsets GROUP BY ALL),
explained AS (
    SELECT row_id, feature, feature_pos, coalesce(total, 0) AS shap_value
    FROM input_values JOIN model_features USING (feature) LEFT JOIN (
        SELECT row_id, feature, sum(leaf_value * credit) AS total
        FROM games JOIN credits USING (players) GROUP BY ALL) USING (row_id, feature)),
decisions AS (
    SELECT *, {build_technique_lookup_sql("prediction")} AS technique FROM scored JOIN (
        SELECT row_id, list(
            {{feature: feature, shap_value: {build_round_sql("shap_value")}}}
            ORDER BY abs(shap_value) DESC, feature_pos)[:5] AS top_features
        FROM explained GROUP BY row_id) USING (row_id))"""

REQUEST_BODY_VALIDATION = f"""
SELECT body_id, status, if(status = 'ok', len(known), NULL)::INT AS known_features,
    (len(list_distinct(json_keys(sent))) - known_features)::INT AS unknown_features,
    if(status = 'ok', NOT json_exists(document, 'source_ip'), NULL) AS default_ip
FROM ({_BODIES_WITH_STATUS})"""

REQUEST_FEATURE_ALIGNMENT = f"""
SELECT request_id, feature_values, (len(names) - known)::INT AS absent_count,
    (cardinality(features) - known)::INT AS dropped_count
FROM (
    SELECT *, len(list_filter(map_keys(features), lambda name: name IN names)) AS known
    FROM ({_ALIGNED_REQUESTS}))"""

REQUEST_FEATURE_COVERAGE = """
WITH taken AS (SELECT DISTINCT ON (request_id) * FROM score_requests WHERE features IS NOT NULL),
entries AS (
    SELECT request_id, unnest(map_keys(features)) AS feature, unnest(map_values(features)) AS value
    FROM taken)
SELECT feature, feature_pos IS NOT NULL AS known, count(request_id) AS sent,
    (SELECT count(*) FROM taken) - sent AS absent, sent - count(value) AS null_values,
    count(*) FILTER (NOT isfinite(value)) AS non_finite_values
FROM entries FULL JOIN model_features USING (feature) GROUP BY 1, 2"""

PREDICT_REQUESTS = f"""{build_scoring_ctes(_VALID_REQUESTS)}
SELECT request_id, prediction, confidence, class_name AS runner_up,
    probability AS runner_up_probability
FROM scored LEFT JOIN (FROM ranked WHERE place = 2) USING (row_id)"""

REQUEST_ATTRIBUTIONS = f"""{build_scoring_ctes(_VALID_REQUESTS)}{_ATTRIBUTION_CTES},
bases AS (
    SELECT class_name AS prediction, sum(mean) AS base_value
    FROM (
        SELECT class_name, tree_id, weighted_avg(leaf_value, cover) AS mean
        FROM tree_nodes WHERE feature IS NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT request_id, feature, prediction, {build_round_sql("shap_value")} AS shap_value,
    {build_round_sql("base_value")} AS base_value
FROM scored JOIN explained USING (row_id) JOIN bases USING (prediction)"""

_SENT_MEASURES = ", ".join(f"inputs['{measure}'] AS {measure}" for measure in MEASURES)
_SERVED_AND_DERIVED = f"""
SELECT row_number() OVER () AS row_id, * FROM (
    SELECT request_id, unnest([false, true]) AS is_derived,
        unnest([inputs, map_concat({FEATURE_MAP_EXPR}, features)]) AS inputs
    FROM (SELECT *, {_SENT_MEASURES}, {RATIO_FEATURE_EXPRS} FROM ({_VALID_REQUESTS}))
    WHERE NOT list_has_all(map_keys(features), ['fwd_bwd_ratio', 'fwd_bytes_ratio', 'pkt_rate']))"""
TRAIN_SERVE_SKEW = f"""{build_scoring_ctes(_SERVED_AND_DERIVED)}
SELECT served.prediction AS served_prediction, derived.prediction AS derived_prediction,
    count(*) AS requests, avg(served.confidence) AS served_confidence,
    avg(derived.confidence) AS derived_confidence
FROM scored served JOIN scored derived USING (request_id)
WHERE derived.is_derived AND NOT served.is_derived GROUP BY ALL"""

AUDITED_REQUESTS = f"""{build_scoring_ctes(_VALID_REQUESTS)}{_ATTRIBUTION_CTES}
SELECT request_id, {IP_HASH_EXPR} AS ip_hash, prediction, confidence, top_features,
    technique.technique_id, technique.tactic, '1.0.0' AS model_version
FROM decisions"""

AUDITED_BODIES = f"""{build_scoring_ctes(_VALID_BODIES)}{_ATTRIBUTION_CTES}
SELECT row_id AS body_id, received_at AS logged_at, {IP_HASH_EXPR} AS ip_hash, prediction, confidence,
    technique.technique_id, technique.tactic, top_features, '1.0.0' AS model_version
FROM decisions"""
