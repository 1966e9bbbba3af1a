"""DuckDB SQL equivalents of the queries in `flowsentry.plans.captures`."""

from flowsentry.sources.exports import HEADER_NAMES

_TEXT_COLUMNS = ("flow_id", "source_ip", "destination_ip", "flow_ts", "label")
_NUMERIC_COLUMNS = [name for name in HEADER_NAMES if name not in _TEXT_COLUMNS]
_MISSING_CELLS = "('', 'NA', 'NaN', 'nan', 'null')"
_NUMBER_PATTERN = r"'\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))\s*'"


def _position_sql(name: str) -> str:
    occurrence = 2 if name == "fwd_header_length_1" else 1
    positions = f"list_filter(range(1, len(names) + 1), lambda i: names[i] = '{HEADER_NAMES[name]}')"
    return f"{positions}[{occurrence}] AS {name}_at"


def _value_sql(name: str) -> str:
    cell = f"cells[{name}_at]"
    if name in _TEXT_COLUMNS:
        return f"CASE WHEN {cell} NOT IN {_MISSING_CELLS} THEN {cell} END AS {name}"
    return f"CASE WHEN {cell} SIMILAR TO {_NUMBER_PATTERN} THEN try_cast({cell} AS DOUBLE) END AS {name}"


_LINES_CTE = rf"""
WITH decoded AS (
    SELECT file_name, line_no, regexp_replace(array_to_string(
        list_transform(regexp_extract_all(hex(line), '..'), lambda code: chr(('0x' || code)::INT)),
        ''), '\r$', '') AS text
    FROM capture_lines WHERE file_name LIKE '%.csv'),
lines AS (SELECT *, string_split(text, ',') AS cells FROM decoded WHERE text <> ''),
first_lines AS (
    SELECT file_name, line_no AS header_no, text AS header, list_transform(
        cells, lambda cell: regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    ) AS names
    FROM lines QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)),
headers AS (SELECT *, {", ".join(map(_position_sql, HEADER_NAMES))} FROM first_lines),
body AS (
    SELECT *, {", ".join(map(_value_sql, HEADER_NAMES))}
    FROM lines JOIN headers USING (file_name) WHERE line_no > header_no)"""

COMPLETE_LINE = " AND ".join(
    (
        f"{name} IS NOT NULL"
        if name in _TEXT_COLUMNS
        else f"coalesce(isfinite({name}), false)"
    )
    for name in HEADER_NAMES
)

CAPTURE_LOAD = f"""{_LINES_CTE}
SELECT file_name, {", ".join(HEADER_NAMES)} FROM body WHERE len(cells) <= len(names)"""

_ABSENT_COLUMNS = ", ".join(
    f"if({name}_at IS NULL, '{name}', NULL)" for name in HEADER_NAMES
)
CAPTURE_HEADER_CHECK = f"""{_LINES_CTE}
SELECT file_name, len(names)::INT AS header_cells,
    (SELECT count(*) FROM body WHERE body.file_name = headers.file_name) AS data_lines,
    list_sort(list_filter([{_ABSENT_COLUMNS}], lambda name: name IS NOT NULL)) AS missing_columns,
    names = {list(HEADER_NAMES.values())} AS standard_order
FROM headers"""

_HAS_INVALID_NUMBER = " OR ".join(
    f"(cells[{name}_at] NOT SIMILAR TO {_NUMBER_PATTERN} AND cells[{name}_at] NOT IN {_MISSING_CELLS})"
    for name in _NUMERIC_COLUMNS
)
CAPTURE_LINE_VALIDATION = f"""{_LINES_CTE}
SELECT file_name, CASE
    WHEN len(cells) > len(names) THEN 'too_many_cells'
    WHEN len(cells) < len(names) THEN 'too_few_cells'
    WHEN text SIMILAR TO ',*' THEN 'blank'
    WHEN text = header THEN 'repeated_header'
    WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number'
    WHEN {COMPLETE_LINE} THEN 'ok'
    ELSE 'incomplete' END AS status, count(*) AS line_count
FROM body GROUP BY ALL"""
