"""DuckDB reference queries for `flowsentry.plans.flows`."""

from flowsentry.plans.shared_sql import (
    LABEL_CLASS_EXPR,
    CLEAN_FLOWS,
    COMPLETE_FLOW_PREDICATE,
    FEATURES,
    IP_HASH_EXPR,
    RATIO_FEATURE_EXPRS,
    build_technique_lookup_sql,
)
from flowsentry.schema import FLOW_COLUMNS, MEASURES

FLOWS_DEDUPE = "SELECT *, count(*) AS copies FROM flows GROUP BY ALL"

FLOWS_CLEAN = CLEAN_FLOWS

_STAGE_COUNTS = f"""
    coalesce(sum(copies), 0)::BIGINT AS input_rows,
    coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_rows,
    count(*) FILTER (NOT ({COMPLETE_FLOW_PREDICATE})) AS incomplete_rows,
    count(*) FILTER ({COMPLETE_FLOW_PREDICATE}) AS clean_rows"""

CLEANING_COUNTS = f"""
SELECT *, clean_rows - ceil(clean_rows / 5)::BIGINT AS train_rows,
    ceil(clean_rows / 5)::BIGINT AS test_rows
FROM (SELECT {_STAGE_COUNTS} FROM ({FLOWS_DEDUPE}))"""

LABEL_CONSOLIDATION_REPORT = f"""
SELECT label AS raw_label, {LABEL_CLASS_EXPR} AS class_name, {_STAGE_COUNTS}
FROM ({FLOWS_DEDUPE}) GROUP BY label"""

_AS_NUMBERS = ", ".join(
    column if column in MEASURES else f"if({column} IS NULL, NULL, 0)"
    for column in FLOW_COLUMNS
)
MISSING_VALUE_PROFILE = f"""
WITH records AS (SELECT [{_AS_NUMBERS}] AS cells FROM (SELECT DISTINCT * FROM flows)),
cells AS (
    SELECT unnest({list(FLOW_COLUMNS)}) AS column_name, unnest(cells) AS value,
        len(list_filter(cells, lambda cell: isfinite(cell) IS NOT TRUE)) AS faults
    FROM records
    UNION ALL SELECT unnest({list(FLOW_COLUMNS)}), 0, 0)
SELECT column_name, count(*) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (isnan(value)) AS nan_rows, count(*) FILTER (isinf(value)) AS infinite_rows,
    count(*) FILTER (faults = 1 AND isfinite(value) IS NOT TRUE) AS sole_cause_rows
FROM cells GROUP BY column_name"""

LABEL_DISTRIBUTION = f"""
SELECT label, count(*) AS flow_count, count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, label))::INT AS place
FROM ({CLEAN_FLOWS}) GROUP BY label"""

CLASS_DICTIONARY = f"""
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS class_index, count(*) AS flow_count
FROM ({CLEAN_FLOWS}) GROUP BY label"""


def split_sizes_sql(flows_sql: str) -> str:
    """Build SQL for the expected train and test row counts per class from a clean flows query."""
    return f"""
WITH classes AS (
    SELECT label, count(*) AS size, sum(count(*)) OVER () AS total FROM ({flows_sql}) GROUP BY label),
claims AS (
    SELECT label, size, total - (total + 4) // 5 AS places, places * size // total AS whole,
        places * size % total AS remainder
    FROM classes),
quotas AS (
    SELECT label, size, whole + (
        row_number() OVER (ORDER BY remainder DESC, label) <= places - sum(whole) OVER ()
    )::INT AS quota
    FROM claims)
SELECT label, quota::BIGINT AS train_rows, (size - quota)::BIGINT AS test_rows FROM quotas"""


SPLIT_SIZES = split_sizes_sql(CLEAN_FLOWS)

CLEAN_FEATURES = (
    f"SELECT {', '.join(MEASURES)}, {RATIO_FEATURE_EXPRS}, label FROM ({CLEAN_FLOWS})"
)

FEATURE_VALUES = f"""
SELECT label, unnest({FEATURES}) AS feature,
    nullif(unnest([{", ".join(FEATURES)}]), 'nan'::DOUBLE) AS value
FROM ({CLEAN_FEATURES})"""

FEATURE_PROFILE_BY_CLASS = f"""
SELECT label, feature, count(value) AS value_count, min(value) AS min_value,
    max(value) AS max_value, avg(value) AS mean_value, count(*) FILTER (value = 0) AS zero_count
FROM ({FEATURE_VALUES}) GROUP BY label, feature"""

FLOW_TECHNIQUE_COUNTS = f"""
SELECT label, technique.technique_id, technique.tactic, count(*) AS flow_count,
    count(DISTINCT source_ip) AS source_count, min(flow_ts) AS first_seen, max(flow_ts) AS last_seen
FROM (SELECT *, {build_technique_lookup_sql("label")} AS technique FROM ({CLEAN_FLOWS})) GROUP BY ALL"""

SOURCE_PSEUDONYMS = f"""
SELECT {IP_HASH_EXPR} AS ip_hash, count(*) AS flow_count,
    count(*) FILTER (label <> 'BENIGN') AS threat_count,
    min(flow_ts) AS first_seen, max(flow_ts) AS last_seen
FROM ({CLEAN_FLOWS}) GROUP BY ALL"""
