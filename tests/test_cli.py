"""End-to-end CLI tests, from raw exports to the dashboard."""

import json
import os
import re
import signal
import threading
import time
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from flowsentry import cli
from flowsentry.sources.run_log import RunLog
from flowsentry.sources.tables import Table
from tests import odd_tables
from tests.rows import FEATURES, write_exports


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a CLI runner that uses the test session, checks the exit status and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(command_line, status=0):
        assert cli.main(command_line.split()) == status
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_exports_to_dashboard(spark, run, sample_dir, tmp_path):
    exports = defaultdict(list)
    for row in (
        pq.read_table(f"{sample_dir}/capture_lines.parquet")
        .sort_by("line_no")
        .to_pylist()
    ):
        exports[row["file_name"]].append(row["line"].decode("latin-1"))
    raw_dir = write_exports(tmp_path / "raw", exports)
    work_dir = tmp_path / "work"
    model_dir = f"{work_dir}/models/boosted_trees/model"
    audit_dir = f"{work_dir}/audit"

    # Models this small fail the release gate.
    gate_output = run(
        f"exports-to-models {raw_dir} {work_dir} --rounds 2 --trees 1 --version 2.0.0",
        status=1,
    )
    assert "boosted_trees" in gate_output and "random_forest" in gate_output
    training_runs = (
        RunLog(spark, f"{work_dir}/models/runs").read().orderBy("run_id").collect()
    )
    assert [row.run_name for row in training_runs] == ["boosted_trees", "random_forest"]
    assert training_runs[0].params["rounds"] == "2" and training_runs[0].accuracy > 0.8
    assert "Version 2.0.0" in run(f"model-info {model_dir}")

    run(f"replay {work_dir} {work_dir}/inbox --rows-per-file 50")
    run(
        f"serve-stream {work_dir}/inbox {model_dir} {audit_dir} {work_dir}/service --files-per-batch 3"
    )
    audit_rows = [
        json.loads(line) for line in run(f"recent {audit_dir} --limit -1").splitlines()
    ]
    assert len(audit_rows) == spark.read.parquet(f"{work_dir}/inbox").count() > 0
    assert {row["model_version"] for row in audit_rows} == {"2.0.0"}
    assert Table(spark, f"{work_dir}/service/responses").read().count() == len(
        audit_rows
    )
    assert "generation=1" in run(f"compact {audit_dir}")
    run(f"dashboard {audit_dir} {work_dir}/panels --limit 20")
    assert Table(spark, f"{work_dir}/panels/headline").read().first().total_events == 20


def test_each_stage_reads_previous_stage_output(run, odd_dir, tmp_path):
    assert "Heartbleed" in run(f"split {odd_dir}/flows.parquet {tmp_path}/split")
    raw_dir = write_exports(tmp_path / "raw", odd_tables.WIDE_EXPORTS)
    run(f"ingest-stream {raw_dir} {tmp_path}/ingested --all-columns")
    assert "Heartbleed" not in run(f"split {tmp_path}/ingested/flows {tmp_path}/split")
    stdout = run(f"build-features {tmp_path}/split {tmp_path}/features")
    listed_features = re.findall(r"^\|(\w+)", stdout, re.MULTILINE)
    extra_features = ["idle_max", "idle_max_2", "idle_max_1", "protocol_1", "tcp_mss"]
    assert listed_features[1:] == [*FEATURES[:17], *extra_features, *FEATURES[17:]]
    gate_output = run(
        f"train {tmp_path}/features {tmp_path}/models --rounds 0 --trees 2", status=1
    )
    assert "random_forest" in gate_output and "boosted_trees" not in gate_output


def test_release_gate_sets_exit_status_and_logs_missing_classes(
    run, sample_dir, odd_dir, caplog
):
    run(f"gate {sample_dir}/flows.parquet {sample_dir}")
    run(f"gate {odd_dir}/flows.parquet {odd_dir}", status=1)
    assert "never predicts DDoS" in caplog.text
    assert "The release gate failed: accuracy" in caplog.text


def test_missing_inputs_log_clear_errors(run, tmp_path, caplog):
    run(f"preprocess {tmp_path} {tmp_path}/out", status=2)
    run(f"model-info {tmp_path}", status=2)
    assert "no .csv file" in caplog.text and "saved model is incomplete" in caplog.text


@pytest.mark.parametrize(
    "line, table",
    [
        ("check-exports {raw} {out}", "quarantined_lines"),
        ("ingest-stream {raw} {out}", "flows"),
        ("serve {data}/score_requests.parquet {data} {out}/audit {out}", "responses"),
        (
            "narrative-backlog {data}/detections.parquet {data}/narrator_replies.parquet {out}",
            "narrative_backlog",
        ),
        ("score-archive {data}/flows.parquet {data} {out}", "detections"),
        ("import-audit {data}/audit_log.parquet {out}/audit", "audit"),
        ("audit-detections {data}/detections.parquet {out}/audit {out}", "audit"),
        ("audit-stream {data}/detections.parquet {out}/audit {out}", "audit"),
        ("totals-stream {data}/detections.parquet {out} --by-source", "totals"),
        ("tally-stream {data}/flows.parquet {data} {out}", "tally"),
    ],
)
def test_commands_write_output_tables(spark, run, odd_dir, tmp_path, line, table):
    raw_dir = write_exports(tmp_path / "raw", odd_tables.EXPORTS)
    run(line.format(raw=raw_dir, data=odd_dir, out=tmp_path))
    assert not Table(spark, f"{tmp_path}/{table}").read().isEmpty()


def test_queries_run_by_name(spark, run, odd_dir, tmp_path):
    assert "BENIGN" in run(f"query label_distribution {odd_dir}")
    run(f"query audit_recent {odd_dir} --output {tmp_path}/recent")
    assert spark.read.parquet(f"{tmp_path}/recent").count() == 100
    with pytest.raises(SystemExit, match="label_distribution"):
        run(f"query unknown {odd_dir}")


def test_sigterm_stops_running_stream(spark, run, tmp_path):
    def terminate_once_started():
        while not spark.streams.active:
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=terminate_once_started, daemon=True).start()
    run(f"dashboard-stream {tmp_path}/audit {tmp_path}/live --every-seconds 0.5")
    assert not spark.streams.active
