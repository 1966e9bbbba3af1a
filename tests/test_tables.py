"""Idempotency and failure recovery tests for stored tables, the audit log and the run log."""

import json
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from flowsentry.jobs import dashboard, serving, training
from flowsentry.plans import audit as audit_queries
from flowsentry.plans import detections, detections_sql
from flowsentry.schema import AUDIT_LOG_SCHEMA
from flowsentry.sources import tables
from flowsentry.sources.audit_log import AuditLog
from flowsentry.sources.daily_tables import Quarantine
from flowsentry.sources.id_blocks import IdBlockAllocator
from flowsentry.sources.inputs import read_input
from flowsentry.sources.tables import Table
from tests import odd_tables
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.odd_tables import SECONDS_PER_DAY
from tests.rows import make_timestamp, make_audit_row, detection, create_input_df


def ids(df):
    return sorted(row[0] for row in df.collect())


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter("assert_true(id < 8) IS NULL"))
    assert ids(table.read()) == [0, 1, 2]
    table.replace(table.read().selectExpr("id + 1 AS id"))
    assert ids(table.read()) == [1, 2, 3]


def test_process_deletes_only_its_own_superseded_generations(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    Table(spark, str(tmp_path)).replace(spark.range(1))
    del tables._own_generations[
        str(tmp_path)
    ]  # Simulate a generation written by another process.
    for size in (2, 3, 4):
        writer = Table(spark, str(tmp_path), kept_generations=1)
        writer.replace(spark.range(size))
    remaining_entries = {path.name for path in tmp_path.iterdir()}
    assert remaining_entries == {
        "notes.txt",
        "_commits",
        "generation=1",
        "generation=4",
    }
    assert writer.superseded_folders() == [f"{tmp_path}/generation=1"]


def test_log_runs_upserts_by_run_id(spark, odd_dir, tmp_path):
    runs_df = read_input(spark, odd_dir, "training_runs")
    predictions_df = read_input(spark, odd_dir, "test_predictions")
    before = collect_rows(training.log_runs(runs_df, predictions_df, str(tmp_path)))
    updated_run_df = runs_df.filter("run_id = 2").withColumn(
        "params", expr("map('depth', '8')")
    )
    after = collect_rows(
        training.log_runs(updated_run_df, predictions_df, str(tmp_path))
    )
    expected = [
        row | {"params": [("depth", "8")]} if row["run_id"] == 2 else row
        for row in before
    ]
    assert_same_rows(after, expected)


def test_append_preserves_existing_rows_and_assigns_ids_in_time_order(spark, data_dir):
    rows = collect_rows(
        detections.audit_log_append(spark, data_dir).orderBy("audit_id")
    )
    before = run_sql("FROM audit_log", data_dir).to_pylist()
    existing_rows = rows[: len(before)]
    new_rows = rows[len(before) :]
    assert all(row.pop("detection_id") is None for row in existing_rows)
    assert_same_rows(existing_rows, before)

    assert len({row.pop("audit_id") for row in new_rows}) == len(new_rows)
    assert new_rows == sorted(
        new_rows, key=lambda row: (row["logged_at"], row["detection_id"])
    )
    parsed_rows = [
        row | {"top_features": json.loads(row["top_features"])} for row in new_rows
    ]
    assert_same_rows(
        parsed_rows, run_sql(detections_sql.AUDITED_DETECTIONS, data_dir).to_pylist()
    )


def test_repeated_append_inserts_only_new_rows(spark, tmp_path):
    def append_detections(rows):
        audit_log = AuditLog(spark, f"{tmp_path}/audit", rows_per_file=5)
        serving.audit_detections(
            create_input_df(spark, "detections", rows), audit_log, quarantine
        )
        return audit_log.read().orderBy("audit_id").collect()

    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")
    initial_rows = append_detections(odd_tables.DETECTIONS)
    assert initial_rows == sorted(
        initial_rows, key=lambda row: (row.logged_at, row.origin_id)
    )
    assert len({row.audit_id for row in initial_rows}) == len(initial_rows)
    *existing_rows, late_row = append_detections(
        [
            *odd_tables.DETECTIONS,
            detection(77, detected_at=make_timestamp(-400 * SECONDS_PER_DAY)),
        ]
    )
    assert (existing_rows, late_row.origin_id) == (initial_rows, 77)
    quarantined_rows = sorted(
        quarantine.table.read().select("origin_id", "reason").collect()
    )
    assert quarantined_rows == [
        (22, "no_prediction"),
        (30, "no_confidence"),
        (31, "no_confidence"),
    ]


def test_two_writers_assign_unique_ids_without_reading_other_partitions(
    spark, tmp_path
):
    first_writer, second_writer = (
        AuditLog(spark, f"{tmp_path}/audit") for _ in range(2)
    )
    first_writer.import_rows(
        create_input_df(
            spark,
            "audit_log",
            [make_audit_row(70, logged_at=make_timestamp(-9 * SECONDS_PER_DAY))],
        )
    )
    for path in tmp_path.rglob("*.parquet"):
        path.write_text("Made unreadable for the test.")
    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")
    for detection_id, writer in enumerate([first_writer, second_writer, first_writer]):
        serving.audit_detections(
            create_input_df(spark, "detections", [detection(detection_id)]),
            writer,
            quarantine,
        )
    assert ids(first_writer.read([make_timestamp(0).date()])) == [71, 72, 73]


def test_concurrently_reserved_id_blocks_do_not_overlap(spark, tmp_path):
    def reserve_ids(block_size):
        allocator = IdBlockAllocator(spark, str(tmp_path))
        start_ids = [allocator.reserve(block_size) for _ in range(5)]
        return [
            start_id + offset for start_id in start_ids for offset in range(block_size)
        ]

    with ThreadPoolExecutor() as pool:
        reserved_ids = [
            n for worker_ids in pool.map(reserve_ids, (1, 2, 3, 4)) for n in worker_ids
        ]
    assert len(set(reserved_ids)) == len(reserved_ids) == 50


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path):
    audit_log = AuditLog(spark, str(tmp_path))
    audit_log.import_rows(create_input_df(spark, "audit_log", [make_audit_row(1)]))
    # Simulate orphaned output: a completed task's files are staged here until the job commits.
    staging_dir = (
        tmp_path / "_temporary/0/task_202603080200000000_0001_m_000000/generation=1"
    )
    shutil.copytree(
        tmp_path / "generation=1/log_date=2026-03-08",
        staging_dir / "log_date=2026-03-09",
    )
    audit_log.import_rows(create_input_df(spark, "audit_log", [make_audit_row(2)]))
    assert ids(audit_log.read()) == [1, 2]


def test_audit_log_rejects_null_in_required_column(spark, tmp_path):
    audit_log = AuditLog(spark, str(tmp_path))
    with pytest.raises(PySparkException, match="needs a prediction"):
        audit_log.import_rows(
            create_input_df(
                spark,
                "audit_log",
                [make_audit_row(1), make_audit_row(2, prediction=None)],
            )
        )
    assert audit_log.read().isEmpty()


@pytest.fixture
def fragmented(spark, tmp_path):
    """An audit log of 120 rows in many small files, with two thirds in the first date partition."""
    rows = [
        make_audit_row(
            n, logged_at=make_timestamp(n + max(n % 6 - 3, 0) * SECONDS_PER_DAY)
        )
        for n in range(120)
    ]
    audit_log = AuditLog(spark, str(tmp_path), rows_per_file=50)
    audit_log.import_rows(create_input_df(spark, "audit_log", rows).repartition(8))
    return audit_log


def test_compaction_reduces_file_count_and_preserves_rows(spark, fragmented):
    before = collect_rows(fragmented.read())
    assert len(fragmented.compact()) == 3
    assert_same_rows(collect_rows(fragmented.read()), before)
    assert len(fragmented.read().inputFiles()) <= 4
    assert len(fragmented.read([date(2026, 3, 9)]).inputFiles()) == 1
    assert fragmented.compact() == []

    fragmented.import_rows(
        create_input_df(
            spark,
            "audit_log",
            [make_audit_row(500, logged_at=make_timestamp(SECONDS_PER_DAY))],
        )
    )
    assert fragmented.compact() == [date(2026, 3, 9)]
    assert ids(fragmented.read()) == [*range(120), 500]
    active_files = " ".join(fragmented.read().inputFiles())
    superseded_dirs = fragmented.table.superseded_folders()
    assert len(superseded_dirs) == 4
    assert all(
        Path(path).exists() and path not in active_files for path in superseded_dirs
    )


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    fragmented, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(tables.GenerationStore, "commit", interrupt)
        fragmented.compact()
    assert ids(fragmented.read()) == list(range(120))
    assert fragmented.compact()
    assert ids(fragmented.read()) == list(range(120))


def test_compaction_is_not_committed_on_row_count_mismatch(fragmented, monkeypatch):
    original_write = Table._write_generation
    monkeypatch.setattr(
        Table,
        "_write_generation",
        lambda table, df: original_write(table, df.filter("audit_id != 7")),
    )
    with pytest.raises(RuntimeError, match="Row counts differ"):
        fragmented.compact()
    assert ids(fragmented.read()) == list(range(120))


def test_dashboard_reads_only_required_date_partitions(
    spark, fragmented, tmp_path_factory
):
    assert all(
        "2026-03-10" in path for path in fragmented.read_newest_days(20).inputFiles()
    )
    output_dir = tmp_path_factory.mktemp("panels")
    dashboard.refresh(spark, fragmented.table.path, str(output_dir), limit=30)
    expected_panels = dashboard.build_panels(
        fragmented.read().select(*AUDIT_LOG_SCHEMA.names), limit=30
    )
    for name, expected_df in expected_panels._asdict().items():
        assert_same_rows(
            collect_rows(Table(spark, f"{output_dir}/{name}").read()),
            collect_rows(expected_df),
        )


def test_missing_audit_log_reads_as_empty(spark, tmp_path):
    panels = dashboard.refresh(spark, f"{tmp_path}/absent", f"{tmp_path}/panels")
    assert panels.headline.collect() == [(0, 0, "0%", None, "\N{EM DASH}")]
    assert audit_queries.audit_recent(spark, str(tmp_path)).isEmpty()
