"""Read raw CSV exports from flow sensors as lines joined with their file's header metadata.

A single ``spark.read.csv`` over many files binds columns by position and silently swaps values
when headers differ, while one read per file is too expensive to plan for thousands of files.
Instead, all files are scanned together as plain text lines, large files in parallel splits, and
header metadata is carried in columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    min_by,
    sequence,
    size,
    split,
    substring_index,
    transform,
    when,
    zip_with,
)

from flowsentry.functions.strict_json import bind_once
from flowsentry.functions.text import strip_white_space
from flowsentry.operators import further_measures
from flowsentry.operators.relational import LookupTable
from flowsentry.sources import export_lines, files
from flowsentry.sources.export_lines import ENCODING

SUFFIX = ".csv"
# Exceeding this many header names usually means that some files have no header row.
MAX_COLUMNS = 1_000

# The header name of each flow column, in the standard order. The duplicate name is intentional.
HEADER_NAMES = {
    "flow_id": "Flow ID",
    "source_ip": "Source IP",
    "source_port": "Source Port",
    "destination_ip": "Destination IP",
    "destination_port": "Destination Port",
    "protocol": "Protocol",
    "flow_ts": "Timestamp",
    "flow_duration": "Flow Duration",
    "total_fwd_packets": "Total Fwd Packets",
    "total_backward_packets": "Total Backward Packets",
    "total_length_of_fwd_packets": "Total Length of Fwd Packets",
    "total_length_of_bwd_packets": "Total Length of Bwd Packets",
    "fwd_packet_length_max": "Fwd Packet Length Max",
    "bwd_packet_length_max": "Bwd Packet Length Max",
    "flow_bytes_s": "Flow Bytes/s",
    "flow_packets_s": "Flow Packets/s",
    "flow_iat_max": "Flow IAT Max",
    "fwd_header_length": "Fwd Header Length",
    "packet_length_mean": "Packet Length Mean",
    "syn_flag_count": "SYN Flag Count",
    "urg_flag_count": "URG Flag Count",
    "init_win_bytes_forward": "Init_Win_bytes_forward",
    "init_win_bytes_backward": "Init_Win_bytes_backward",
    "fwd_header_length_1": "Fwd Header Length",
    "label": "Label",
}


@dataclass(frozen=True)
class Exports:
    """A set of export files. ``columns`` maps each column to be read to its header name.

    ``headers`` has one row per file that has a header: the unique ``file`` key, ``file_name``,
    the ``header`` text, its field count (``header_cells``), a ``standard_order`` flag,
    and ``positions``: the zero-based field index of each column, or -1 if it is missing.
    ``lines`` has the same columns for each non-empty line after a header, plus its ``text`` and a
    ``position`` that increases within its file.
    """

    columns: Mapping[str, str]
    headers: DataFrame
    lines: DataFrame

    @property
    def further_columns(self) -> dict[str, str]:
        """The extra ``columns`` that are not in the standard schema."""
        return {
            column: name
            for column, name in self.columns.items()
            if column not in HEADER_NAMES
        }


def read_export_folder(
    spark: SparkSession,
    folder: str,
    all_columns: bool = False,
    max_columns: int = MAX_COLUMNS,
) -> Exports:
    """Read every ``.csv`` file in a folder, or in all folders matching a glob pattern."""
    uris = files.glob_files(spark, f"{folder}/*{SUFFIX}")
    if not uris:
        raise FileNotFoundError(f"There is no {SUFFIX} file in {folder}")
    return read_export_files(spark, uris, all_columns, max_columns)


def read_export_files(
    spark: SparkSession,
    uris: Sequence[str],
    all_columns: bool = False,
    max_columns: int = MAX_COLUMNS,
) -> Exports:
    """Read the export files at the given fully qualified URIs.

    With ``all_columns``, non-standard columns are read as extra measures; more than
    ``max_columns`` of them raises ``ValueError``.
    """
    files_df = spark.createDataFrame(pa.table({"file": uris}))
    raw_headers = LookupTable(export_lines.read_headers(files_df), "file").rows
    raw_headers = raw_headers.withColumn("file_name", substring_index("file", "/", -1))
    extra_columns = (
        _discover_extra_columns(raw_headers, max_columns) if all_columns else {}
    )
    columns = HEADER_NAMES | extra_columns
    headers = LookupTable(
        _resolve_column_positions(
            raw_headers.drop("header_end", "size"), extra_columns
        ),
        "file",
    )
    return Exports(
        columns,
        headers.rows,
        headers.attach_to(export_lines.read_data_lines(raw_headers)),
    )


def exports_from_lines(capture_lines: DataFrame) -> Exports:
    """Build `Exports` from ``.csv`` files archived as ``file_name``, ``line_no``, ``line`` rows."""
    csv_lines = capture_lines.filter(col("file_name").endswith(SUFFIX))
    strip_cr_sql = (
        "if(endswith(line, X'0D'), substring(line, 1, length(line) - 1), line)"
    )
    decoded_lines = csv_lines.filter("line NOT IN (X'', X'0D')").selectExpr(
        "file_name AS file", "line_no", f"decode({strip_cr_sql}, '{ENCODING}') AS text"
    )
    raw_headers = decoded_lines.groupBy("file").agg(
        col("file").alias("file_name"),
        min_by("text", "line_no").alias("header"),
        F.min("line_no").alias("header_line_no"),
    )
    headers = LookupTable(_resolve_column_positions(raw_headers, {}), "file")
    if headers.is_empty and csv_lines.isEmpty():
        raise FileNotFoundError(f"There is no {SUFFIX} file among the captured lines")
    lines = (
        headers.attach_to(decoded_lines)
        .filter("line_no > header_line_no")
        .drop("header_line_no")
    )
    lines = lines.withColumnRenamed("line_no", "position")
    return Exports(HEADER_NAMES, headers.rows.drop("header_line_no"), lines)


def _parse_headers(raw_headers: DataFrame) -> DataFrame:
    """Add the header's ``names``, the standard columns' ``positions`` and ``further_names``.

    ``further_names`` has one entry per field, null for standard and unnamed fields. A duplicate
    name gets the first suffix ``.1``, ``.2``, ... that makes it unique within its header.
    """
    standard_names = list(HEADER_NAMES.values())
    prior_occurrences = [
        standard_names[:index].count(name) for index, name in enumerate(standard_names)
    ]
    names = col("names")
    indices = sequence(lit(0), size(names) - 1)
    positions = zip_with(
        lit(standard_names),
        lit(prior_occurrences),
        lambda name, occurrence: coalesce(
            get(F.filter(indices, lambda index: names[index] == name), occurrence),
            lit(-1),
        ),
    )

    def append_unique_name(acc: Column, name: Column) -> Column:
        candidates = transform(indices, lambda index: concat_ws(".", name, index + 1))
        unused = array_except(candidates, concat(names, acc))
        return array_append(
            acc, when(array_contains(acc, name), unused[0]).otherwise(name)
        )

    extra_names = transform(
        aggregate(names, array().cast("array<string>"), append_unique_name),
        lambda name, index: when(
            (names[index] != "") & ~array_contains("positions", index), name
        ),
    )
    return (
        raw_headers.withColumn(
            "names", transform(split("header", ","), strip_white_space)
        )
        .withColumn("positions", positions)
        .withColumn("further_names", extra_names)
    )


def _resolve_column_positions(
    raw_headers: DataFrame, extra_columns: Mapping[str, str]
) -> DataFrame:
    """Resolve the field index of each standard and extra column, once per file."""
    metadata_columns = {
        "header_cells": size("names"),
        "standard_order": col("names") == lit(list(HEADER_NAMES.values())),
    }
    if extra_columns:
        extra_names = lit(list(extra_columns.values()))

        def find_positions(names: Column) -> Column:
            return transform(
                extra_names, lambda name: (array_position(names, name) - 1).cast("int")
            )

        metadata_columns["positions"] = concat(
            "positions", bind_once(col("further_names"), find_positions)
        )
    return (
        _parse_headers(raw_headers)
        .withColumns(metadata_columns)
        .drop("names", "further_names")
    )


def _discover_extra_columns(raw_headers: DataFrame, max_columns: int) -> dict[str, str]:
    names_df = (
        _parse_headers(raw_headers).select(explode("further_names")).dropna().distinct()
    )
    extra_names = [name for (name,) in names_df.limit(max_columns + 1).collect()]
    if len(extra_names) > max_columns:
        raise ValueError(f"The headers hold more than {max_columns} further names")
    return further_measures.map_headers_to_columns(extra_names)
