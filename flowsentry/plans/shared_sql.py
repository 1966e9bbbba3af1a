"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The operators and their constants are deliberately not imported, so their bugs can't propagate here.
"""

from flowsentry.schema import IDENTITY_COLUMNS, MEASURES

FINITE_MEASURES_PREDICATE = " AND ".join(
    f"coalesce(isfinite({measure}), false)" for measure in MEASURES
)
COMPLETE_FLOW_PREDICATE = " AND ".join(
    [
        *(f"{column} IS NOT NULL" for column in (*IDENTITY_COLUMNS, "label")),
        FINITE_MEASURES_PREDICATE,
    ]
)

_TRIMMED_LABEL_EXPR = (
    r"regexp_replace(label, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"
)
_DOS_PATTERN = "'DoS (Hulk|GoldenEye|slowloris|Slowhttptest)'"
_WEB_ATTACK_PATTERN = r"'Web Attack \xef\xbf\xbd (Brute Force|XSS|Sql Injection)'"
LABEL_CLASS_EXPR = f"""CASE
    WHEN {_TRIMMED_LABEL_EXPR} SIMILAR TO {_DOS_PATTERN} THEN 'DDoS'
    WHEN {_TRIMMED_LABEL_EXPR} SIMILAR TO {_WEB_ATTACK_PATTERN} THEN 'Web Attack'
    ELSE {_TRIMMED_LABEL_EXPR} END"""

CLEAN_FLOWS = f"""
SELECT * REPLACE ({LABEL_CLASS_EXPR} AS label) FROM (SELECT DISTINCT * FROM flows) WHERE {COMPLETE_FLOW_PREDICATE}"""

_TOTAL_PACKETS_EXPR = "(total_fwd_packets + total_backward_packets)"
_TOTAL_BYTES_EXPR = "(total_length_of_fwd_packets + total_length_of_bwd_packets)"
RATIO_FEATURE_EXPRS = f"""
    coalesce(total_fwd_packets / nullif({_TOTAL_PACKETS_EXPR} + 1e-9, 0), 'nan') AS fwd_bwd_ratio,
    coalesce(total_length_of_fwd_packets / nullif({_TOTAL_BYTES_EXPR} + 1e-9, 0), 'nan') AS fwd_bytes_ratio,
    coalesce({_TOTAL_PACKETS_EXPR} / nullif(flow_duration + 1e-9, 0), 'nan') AS pkt_rate"""
FEATURES = [*MEASURES, "fwd_bwd_ratio", "fwd_bytes_ratio", "pkt_rate"]
FEATURE_MAP_EXPR = f"map({FEATURES}, [{', '.join(FEATURES)}])"

IP_HASH_EXPR = "left(sha256(coalesce(source_ip, '0.0.0.0')), 16)"

EXPECTED_CLASSES = (
    "['BENIGN', 'DDoS', 'PortScan', 'FTP-Patator', 'SSH-Patator', 'Bot', 'Web Attack']"
)

# Attack classes, in order of precedence, with their ATT&CK ID, technique and tactic.
MITRE_TECHNIQUES = """[
    ('DDoS', 'T1498', 'Network Denial of Service', 'Impact'),
    ('PortScan', 'T1046', 'Network Service Discovery', 'Discovery'),
    ('Bot', 'T1071', 'Application Layer Protocol', 'Command and Control'),
    ('FTP-Patator', 'T1110', 'Brute Force', 'Credential Access'),
    ('SSH-Patator', 'T1110.001', 'Password Guessing', 'Credential Access'),
    ('Web Attack', 'T1190', 'Exploit Public-Facing Application', 'Initial Access'),
    ('Infiltration', 'T1078', 'Valid Accounts', 'Defense Evasion'),
    ('Heartbleed', 'T1557', 'Adversary-in-the-Middle', 'Credential Access')
]::STRUCT(attack TEXT, technique_id TEXT, technique_name TEXT, tactic TEXT)[]"""


def build_technique_lookup_sql(column: str) -> str:
    """Build SQL to look up the first ATT&CK entry whose class is a substring of the column value."""
    match_predicate = f"contains(lower({column}), lower(entry.attack))"
    return f"list_filter({MITRE_TECHNIQUES}, lambda entry: {match_predicate})[1]"


def build_round_sql(expr: str) -> str:
    """Build SQL to round an expression to four decimal places using half-even rounding."""
    return f"printf('%.4f', {expr})::DOUBLE"


def build_flow_inputs_sql(flows_sql: str) -> str:
    """Build SQL that adds a sequential ``row_id`` and an ``inputs`` feature map to each flow."""
    return f"""
    SELECT row_number() OVER () AS row_id, {FEATURE_MAP_EXPR} AS inputs, *
    FROM (SELECT *, {RATIO_FEATURE_EXPRS} FROM ({flows_sql}))"""


def build_scoring_ctes(inputs_sql: str) -> str:
    """Build a ``WITH`` clause that scores rows of ``row_id`` and ``inputs`` with the saved model.

    ``leaves`` holds the leaf value reached in each tree, ``ranked`` holds the class probabilities,
    and ``scored`` holds the input rows with their ``prediction`` and ``confidence``.
    """
    return f"""
WITH RECURSIVE given AS MATERIALIZED ({inputs_sql}),
input_values AS (
    SELECT row_id, unnest(map_keys(inputs)) AS feature, unnest(map_values(inputs)) AS value
    FROM given),
tree_nodes AS (
    SELECT tree_id, class_name, boost_round, unnest(range(len(nodes)))::INT AS node,
        unnest(nodes, recursive := true)
    FROM model_trees),
visits AS (
    SELECT row_id, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node FROM given
    UNION ALL
    SELECT row_id, tree_id, CASE
        WHEN isnan(value) THEN missing_child WHEN value < threshold THEN yes_child ELSE no_child END
    FROM visits JOIN tree_nodes USING (tree_id, node) JOIN input_values USING (row_id, feature)),
leaves AS (
    SELECT row_id, class_name, boost_round, leaf_value
    FROM visits JOIN tree_nodes USING (tree_id, node) WHERE feature IS NULL),
ranked AS (
    SELECT row_id, class_name,
        exp(sum(leaf_value)) / sum(exp(sum(leaf_value))) OVER (PARTITION BY row_id) AS probability,
        row_number() OVER (PARTITION BY row_id ORDER BY sum(leaf_value) DESC, class_name) AS place
    FROM leaves GROUP BY row_id, class_name),
scored AS (
    SELECT given.*, class_name AS prediction, probability AS confidence
    FROM given JOIN ranked USING (row_id) WHERE place = 1)"""
