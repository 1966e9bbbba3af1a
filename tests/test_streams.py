"""Tests that streaming output is unaffected by arrival order, batch size, restarts and crashes."""

import os
import random
import time
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flowsentry.operators import captures, cleaning, narratives
from flowsentry.plans import audit_sql, detections_sql, requests_sql, saved_model_sql
from flowsentry.schema import INPUT_SCHEMAS
from flowsentry.sources.audit_log import AuditLog
from flowsentry.sources.exports import read_export_folder
from flowsentry.sources.inputs import read_input, stream_parquet
from flowsentry.streaming.auditing import (
    ResponseService,
    DetectionAudit,
    ScoringService,
)
from flowsentry.streaming.flow_tally import FlowTally
from flowsentry.streaming.ingest import ExportIngestJob, stream_export_paths
from flowsentry.streaming.live_dashboard import LiveDashboard
from flowsentry.streaming.threat_totals import HourlyThreatCounts, SourceStatus
from tests import odd_tables
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.rows import create_arrow_table, detection, create_input_df, write_exports

# Job class -> (input table, paths required besides the job directory, SQL for the expected result).
STREAMS = {
    DetectionAudit: ("detections", ["audit"], detections_sql.AUDITED_DETECTIONS),
    ScoringService: ("request_bodies", ["audit", "model"], requests_sql.AUDITED_BODIES),
    HourlyThreatCounts: ("detections", [], detections_sql.HOURLY_THREAT_COUNTS),
    SourceStatus: ("detections", [], detections_sql.SOURCE_STATUS),
    LiveDashboard: ("audit_log", [], audit_sql.LIVE_KPIS),
    FlowTally: ("flows", ["model"], saved_model_sql.LABELLED_FLOW_COUNTS),
}


def write_stream_input(input_dir, table_name, rows):
    input_dir.mkdir(exist_ok=True)
    path = input_dir / f"{uuid4().hex}.parquet"
    pq.write_table(create_arrow_table(table_name, rows), path)
    return path


def crash(*_):
    raise RuntimeError("made-up crash")


def crash_before_batch_commit(job, stream_df):
    """Fail after a micro-batch is written but before Spark commits it, so a restart replays it."""
    original_process = job.process
    job.process = lambda batch_df, batch_id: crash(original_process(batch_df, batch_id))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up(stream_df)


@pytest.mark.parametrize("job_class", STREAMS)
def test_result_is_unaffected_by_out_of_order_batches_and_crash(
    spark, odd_dir, tmp_path, job_class
):
    table_name, path_keys, expected_sql = STREAMS[job_class]
    paths = {"audit": f"{tmp_path}/audit", "model": odd_dir}
    rows = random.Random(3).sample(
        odd_tables.TABLES[table_name], len(odd_tables.TABLES[table_name])
    )
    input_dir = tmp_path / "inbox"

    def create_job():
        return job_class(spark, f"{tmp_path}/job", *map(paths.get, path_keys))

    def read_stream():
        return stream_parquet(
            spark, str(input_dir), INPUT_SCHEMAS[table_name], files_per_batch=1
        )

    write_stream_input(input_dir, table_name, rows[0::3])
    crash_before_batch_commit(create_job(), read_stream())
    write_stream_input(input_dir, table_name, rows[1::3])
    duplicates = [] if job_class is FlowTally else rows[0::3]
    write_stream_input(input_dir, table_name, rows[2::3] + duplicates)
    assert_matches_sql(create_job().catch_up(read_stream()), expected_sql, odd_dir)


def test_recovers_from_crash_between_ledger_and_totals_writes(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = f"{tmp_path}/job"
    write_stream_input(input_dir, "detections", odd_tables.DETECTIONS[::2])
    stream_df = stream_parquet(spark, str(input_dir), INPUT_SCHEMAS["detections"])
    SourceStatus(spark, job_dir).catch_up(stream_df)

    write_stream_input(input_dir, "detections", odd_tables.DETECTIONS)
    failing_job = SourceStatus(spark, job_dir)
    failing_job.totals.replace_partitions = crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        failing_job.catch_up(stream_df)
    result_df = SourceStatus(spark, job_dir).catch_up(stream_df)
    assert_matches_sql(result_df, detections_sql.SOURCE_STATUS, odd_dir)


def test_small_batch_writes_only_updated_sources_until_compaction(spark, tmp_path):
    def ingest_batch(detection_ids):
        rows = [detection(n, source_ip=f"source {n % 500}") for n in detection_ids]
        write_stream_input(tmp_path / "inbox", "detections", rows)
        job.catch_up(
            stream_parquet(spark, f"{tmp_path}/inbox", INPUT_SCHEMAS["detections"])
        )
        return dict(job.totals.read().groupBy("part").count().collect())

    job = SourceStatus(spark, f"{tmp_path}/job", max_parts=2)
    ingest_batch(range(500))
    assert ingest_batch(range(500, 503)) == {"batch0": 500, "batch1": 3}
    assert ingest_batch([1_000]) == {"merged": 500}
    repeat_sources_df = job.result().filter("threat_count > 1")[
        "threat_count", "detection_id"
    ]
    assert sorted(repeat_sources_df.collect()) == [(2, 501), (2, 502), (3, 1_000)]


def test_each_request_gets_exactly_one_response_despite_crashes(
    spark, odd_dir, tmp_path
):
    def create_service():
        narration = narratives.recorded_narration(
            read_input(spark, odd_dir, "narrator_replies"), "body_id"
        )
        return ResponseService(
            spark, f"{tmp_path}/job", f"{tmp_path}/audit", odd_dir, narration
        )

    threat_body = odd_tables.REQUEST_BODIES[0]
    bodies = [
        *odd_tables.REQUEST_BODIES[3:],
        *(threat_body | {"body_id": n} for n in range(3)),
    ]
    write_stream_input(tmp_path / "inbox", "request_bodies", bodies[::2])
    stream_df = stream_parquet(
        spark, f"{tmp_path}/inbox", INPUT_SCHEMAS["request_bodies"]
    )
    failing_service = create_service()
    failing_service.answers.add_responses = crash
    crash_before_batch_commit(failing_service, stream_df)
    write_stream_input(tmp_path / "inbox", "request_bodies", bodies)
    service = create_service()
    responses = service.catch_up(stream_df).orderBy("body_id").collect()

    expected_statuses = run_sql(
        f"{requests_sql.REQUEST_BODY_VALIDATION} ORDER BY 1", odd_dir
    )["status"]
    assert [row.error or "ok" for row in responses] == expected_statuses.to_pylist()
    assert [row.narrative for row in responses[:3]] == [
        "LLM unavailable: no call was recorded",
        " Second. ",
        "LLM unavailable: timed out",
    ]
    assert all(
        bool(row.prompt) == (row.prediction not in (None, "BENIGN"))
        for row in responses
    )
    audit_df = service.audit.decisions("body_id").select(*service.result().columns[:4])
    assert sorted(audit_df.collect()) == [row[:4] for row in responses if not row.error]
    assert all(set(row[1:-1]) == {None} for row in responses if row.error)


def test_processes_file_with_old_modification_time(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = HourlyThreatCounts(spark, f"{tmp_path}/job")
    write_stream_input(input_dir, "detections", [detection(1)])
    stream_df = stream_parquet(spark, str(input_dir), INPUT_SCHEMAS["detections"])
    job.catch_up(stream_df)
    last_year = time.time() - 365 * odd_tables.SECONDS_PER_DAY
    os.utime(
        write_stream_input(input_dir, "detections", [detection(2)]),
        (last_year, last_year),
    )
    assert job.catch_up(stream_df).first().threats == 2


def test_live_dashboard_streams_from_compacted_audit_log(spark, odd_dir, tmp_path):
    audit_log = AuditLog(spark, f"{tmp_path}/audit")
    audit_log.import_rows(
        create_input_df(spark, "audit_log", odd_tables.AUDIT_LOG).repartition(3)
    )
    assert audit_log.compact()
    job = LiveDashboard(spark, f"{tmp_path}/job")
    job.catch_up(audit_log.stream())
    assert_matches_sql(job.kpi_table.read(), audit_sql.LIVE_KPIS, odd_dir)
    assert_matches_sql(job.feed_table.read(), audit_sql.LIVE_THREAT_FEED, odd_dir)


def test_incremental_export_ingestion_matches_batch_cleaning(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = f"{tmp_path}/job"
    write_exports(input_dir, {"early.csv": odd_tables.EXPORTS["reordered.csv"]})
    crash_before_batch_commit(
        ExportIngestJob(spark, job_dir), stream_export_paths(spark, str(input_dir))
    )
    write_exports(input_dir, odd_tables.EXPORTS)
    result_df = ExportIngestJob(spark, job_dir).catch_up(
        stream_export_paths(spark, str(input_dir), 3)
    )

    flows_df = captures.load_flows(read_export_folder(spark, str(input_dir))).drop(
        "file_name"
    )
    assert_same_rows(
        collect_rows(result_df), collect_rows(cleaning.clean_flows(flows_df))
    )
