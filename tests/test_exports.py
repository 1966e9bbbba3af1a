"""Tests for reading folders of CSV exports and preparing them for training."""

import logging

import pytest

from flowsentry.jobs import preparation
from flowsentry.operators import captures
from flowsentry.sources.exports import exports_from_lines, read_export_folder
from flowsentry.streaming.ingest import ExportIngestJob, stream_export_paths
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_tables import (
    EXPORTS,
    HEADER,
    WIDE_EXPORTS,
    to_capture_lines,
    export_line,
)
from tests.rows import FEATURES, create_input_df, write_exports


@pytest.mark.parametrize("piece_bytes", ["128m", "700"])
def test_folder_and_archive_yield_same_rows(spark, setting, tmp_path, piece_bytes):
    setting("spark.sql.files.maxPartitionBytes", piece_bytes)
    from_folder = read_export_folder(spark, write_exports(tmp_path, EXPORTS))
    from_archive = exports_from_lines(
        create_input_df(spark, "capture_lines", to_capture_lines(EXPORTS))
    )
    for operator in (captures.load_flows, captures.header_check):
        assert_same_rows(
            collect_rows(operator(from_folder)), collect_rows(operator(from_archive))
        )


def test_loads_hidden_files_and_whitespace_only_lines(spark, tmp_path):
    exports = {
        "_a.csv": [HEADER, export_line(1), " "],
        ".b.csv": [HEADER, export_line(2), ""],
    }
    flows_df = captures.load_flows(
        read_export_folder(spark, write_exports(tmp_path, exports))
    )
    expected = {("_a.csv", "flow-1"), ("_a.csv", " "), (".b.csv", "flow-2")}
    assert set(map(tuple, flows_df["file_name", "flow_id"].collect())) == expected


def test_raises_when_no_csv_file_exists(spark, tmp_path):
    non_csv_files = {"notes.txt": [HEADER]}
    with pytest.raises(FileNotFoundError, match="no .csv file"):
        read_export_folder(spark, write_exports(tmp_path, non_csv_files))
    with pytest.raises(FileNotFoundError, match="no .csv file"):
        exports_from_lines(
            create_input_df(spark, "capture_lines", to_capture_lines(non_csv_files))
        )


def test_quarantines_malformed_lines_with_reason(spark, tmp_path):
    malformed = {"too_many_cells": export_line(2) + ",1", "too_few_cells": "1,2"}
    lines = to_capture_lines({"a.csv": [HEADER, export_line(1), *malformed.values()]})
    exports = exports_from_lines(create_input_df(spark, "capture_lines", lines))
    quarantine = preparation.line_quarantine_table(spark, str(tmp_path))

    preparation.validate_exports(exports, str(tmp_path))
    assert {row.status: row.text for row in quarantine.read().collect()} == malformed
    assert preparation.load_exports(exports, str(tmp_path)).count() == 2
    assert [row.text for row in quarantine.read().collect()] == [
        malformed["too_many_cells"]
    ]


def test_preprocessing_ignores_file_layout_and_overwrites_tables(
    spark, tmp_path, caplog
):
    def reverse_columns(line):
        return ",".join(reversed(line.split(","))) + "\r"

    def preprocess(name, exports):
        folder = write_exports(tmp_path / name, exports)
        split_sizes_df = preparation.preprocess_exports(spark, folder, str(tmp_path))
        assert sorted(split_sizes_df.collect()) == [("BENIGN", 12, 3), ("DDoS", 4, 1)]
        return collect_rows(preparation.split_table(spark, str(tmp_path)).read())

    lines = [export_line(n, label="BENIGN" if n % 4 else "DoS Hulk") for n in range(20)]
    with caplog.at_level(logging.INFO, "flowsentry"):
        baseline = preprocess(
            "one", {"a.csv": [HEADER, *lines, *lines[:3], ",,,", "," * 25]}
        )
    assert "Set aside 1 lines with too many cells" in caplog.text
    assert "Loaded 24 rows, dropped 3 duplicates and 1 incomplete rows" in caplog.text
    overlapping_exports = {
        "a.csv": list(map(reverse_columns, [HEADER, *lines[8:]])),
        "b.csv": [HEADER, *lines[:12]],
    }
    assert_same_rows(preprocess("two", overlapping_exports), baseline)
    assert spark.read.parquet(f"{tmp_path}/flows").count() == len(baseline)


def test_ignores_missing_columns_and_optionally_uses_extra_columns(spark, tmp_path):
    header = "Total Fwd Packets,Total Backward Packets, Idle Max,Down/Up Ratio,Label"
    lines = [f"{n},1,{n},0.5,Bot" for n in range(5)]
    input_dir = write_exports(tmp_path / "in", {"a.csv": [header, *lines]})
    output_dir = str(tmp_path)

    def build_feature_list(all_columns):
        preparation.preprocess_exports(spark, input_dir, output_dir, all_columns)
        assert preparation.build_features(spark, output_dir, output_dir).count() == 5
        feature_list_df = (
            preparation.feature_list_table(spark, output_dir)
            .read()
            .orderBy("feature_pos")
        )
        return [row.feature for row in feature_list_df.collect()]

    assert build_feature_list(False) == [*FEATURES[1:3], "fwd_bwd_ratio"]
    assert build_feature_list(True) == [
        *FEATURES[1:3],
        "down_up_ratio",
        "idle_max",
        "fwd_bwd_ratio",
    ]


def collect_extra_values(flows_df):
    """Check the extra column names and return each flow's duration, label and extra values."""
    rows = flows_df.collect()
    expected_names = [
        "IDLE MAX",
        "Idle Max",
        "Idle Max.1",
        "Protocol.1",
        "tcp.mss (\xb5)",
    ]
    assert all(
        [name for name, _ in row.further_measures] == expected_names for row in rows
    )
    return sorted(
        (r.flow_duration, r.label, *(v for _, v in r.further_measures)) for r in rows
    )


WIDE_FLOWS = [
    (2, "BENIGN", 2, 1, 3, 6, 4),
    (2, "BENIGN", 2, 5, 3, 6, 4),
    *[(3, "DDoS", 2, 0, 3, 6, 4)] * 2,
]


def test_each_numeric_column_becomes_a_distinct_feature(spark, tmp_path, caplog):
    input_dir = write_exports(tmp_path / "in", WIDE_EXPORTS)
    with caplog.at_level(logging.INFO, "flowsentry"):
        flows_df = preparation.exports_to_features(spark, input_dir, str(tmp_path))
    assert collect_extra_values(flows_df) == WIDE_FLOWS
    assert "Ignored 2 columns: Site, Spare" in caplog.text
    feature_list_df = (
        preparation.feature_list_table(spark, str(tmp_path))
        .read()
        .orderBy("feature_pos")
    )
    extra_features = ["idle_max", "idle_max_2", "idle_max_1", "protocol_1", "tcp_mss"]
    assert [row.feature for row in feature_list_df.collect()] == [
        *FEATURES[:17],
        *extra_features,
        *FEATURES[17:],
    ]
    with pytest.raises(ValueError, match="more than 6 further names"):
        read_export_folder(spark, input_dir, all_columns=True, max_columns=6)


def test_stream_ingests_columns_added_in_later_files(spark, tmp_path):
    def ingest_file(name):
        input_dir = write_exports(tmp_path / "in", {name: WIDE_EXPORTS[name]})
        job = ExportIngestJob(spark, f"{tmp_path}/job", all_columns=True)
        return (
            job.catch_up(stream_export_paths(spark, input_dir)),
            job.quarantine.read().count(),
        )

    flows_df, quarantined_count = ingest_file("basic.csv")
    assert (flows_df["flow_id", "further_measures"].collect(), quarantined_count) == (
        [("flow-1", [])],
        0,
    )
    ingest_file("wide.csv")
    flows_df, quarantined_count = ingest_file("_moved.csv")
    assert (collect_extra_values(flows_df), quarantined_count) == (WIDE_FLOWS, 1)


def test_partitions_flows_by_date_with_hash_fallback(spark, tmp_path):
    timestamps = ["9/3/2026 02:30", "2026-03-10T02:30", *["noon"] * 40]
    lines = [
        export_line(n, flow_ts=timestamp) for n, timestamp in enumerate(timestamps)
    ]
    job = ExportIngestJob(spark, f"{tmp_path}/job")
    input_dir = write_exports(tmp_path / "in", {"a.csv": [HEADER, *lines]})
    job.catch_up(stream_export_paths(spark, input_dir))
    first, second, *hash_partitions = job.flows.table.partitions()
    assert (first, second) == ("2026-03-09", "2026-03-10") and len(hash_partitions) > 20


def test_can_consolidate_web_attack_labels_with_any_separator(spark, tmp_path):
    lines = [
        export_line(n, label=f"Web Attack {dash} XSS")
        for n, dash in enumerate("-\x96?")
    ]
    input_dir = write_exports(tmp_path / "in", {"a.csv": [HEADER, *lines]})
    split_sizes_df = preparation.preprocess_exports(
        spark, input_dir, str(tmp_path), all_web_attacks=True
    )
    assert split_sizes_df.collect() == [("Web Attack", 2, 1)]
