"""The ``flowsentry`` CLI, with one subcommand per job.

Each subcommand is a function in this module. Parameters without defaults are paths on any file
system that Spark can access; the rest are options. A failed release gate exits with status 1.
"""

import argparse
import inspect
import logging
import signal
import threading
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flowsentry import schema
from flowsentry.jobs import dashboard as dashboard_job
from flowsentry.jobs import preparation, serving, training
from flowsentry.jobs import replay as replay_job
from flowsentry.models.boosting import BoostedTrees
from flowsentry.models.forest import RandomForest
from flowsentry.operators import captures, cleaning, sampling
from flowsentry.operators.dashboard import (
    DASHBOARD_ROWS,
    RECENT_ROWS,
    export_recent_records,
)
from flowsentry.operators.features import feature_table
from flowsentry.operators.lineage import trace_decisions
from flowsentry.operators.narratives import live_narration, configured_narrator
from flowsentry.operators.requests import derive_omitted_ratios
from flowsentry.plans.catalogue import QUERIES
from flowsentry.session import build_session
from flowsentry.sources.audit_log import AuditLog
from flowsentry.sources.daily_tables import Quarantine
from flowsentry.sources.exports import read_export_folder
from flowsentry.sources.ingested_flows import read_flows
from flowsentry.sources.inputs import FILES_PER_BATCH, stream_parquet
from flowsentry.sources.model_store import load_model
from flowsentry.sources.run_log import RunLog
from flowsentry.sources.tables import Table
from flowsentry.streaming.auditing import (
    ResponseService,
    DetectionAudit,
    ScoringService,
)
from flowsentry.streaming.base import StreamJob
from flowsentry.streaming.flow_tally import FlowTally
from flowsentry.streaming.ingest import ExportIngestJob, stream_export_paths
from flowsentry.streaming.live_dashboard import LiveDashboard
from flowsentry.streaming.threat_totals import HourlyThreatCounts, SourceStatus

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 200

_COMMANDS: list[Callable[..., None]] = []


class GateFailed(Exception):
    """Raised when a model does not meet the release thresholds."""


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a subcommand."""
    _COMMANDS.append(function)
    return function


@command
def check_exports(spark: SparkSession, exports: str, output: str) -> None:
    """Validate the headers and lines of CSV exports, and quarantine invalid lines."""
    raw_exports = read_export_folder(spark, exports)
    _show(captures.header_check(raw_exports).orderBy("standard_order", "file_name"))
    _show(
        preparation.validate_exports(raw_exports, output).orderBy("file_name", "status")
    )


@command
def preprocess(
    spark: SparkSession,
    exports: str,
    output: str,
    all_columns: bool = False,
    all_web_attacks: bool = False,
) -> None:
    """Clean a directory of CSV exports and split it into train and test sets."""
    sizes = preparation.preprocess_exports(
        spark, exports, output, all_columns, all_web_attacks
    )
    _show(sizes.orderBy("label"))


@command
def split(spark: SparkSession, flows: str, output: str) -> None:
    """Clean Parquet flows or those of ingest-stream, and split them into train and test rows."""
    preparation.clean_and_split(read_flows(spark, flows), output)
    _show(
        sampling.split_sizes(preparation.split_table(spark, output).read()).orderBy(
            "label"
        )
    )


@command
def build_features(spark: SparkSession, prepared: str, output: str) -> None:
    """Build the feature tables from the output of preprocess or split."""
    preparation.build_features(spark, prepared, output)
    _show(preparation.feature_list_table(spark, output).read().orderBy("feature_pos"))


@command
def train(
    spark: SparkSession,
    features: str,
    models: str,
    rounds: int = BoostedTrees.rounds,
    trees: int = RandomForest.trees,
    version: str = schema.DEFAULT_MODEL_VERSION,
) -> None:
    """Train, save, log and gate the boosted and forest models; a size of 0 skips that model."""
    learners = _build_learners(rounds, trees)
    gate_results = training.train_and_gate(spark, features, models, learners, version)
    for learner in learners:
        print(learner.name)
        _show(
            training.report_table(spark, models, learner)
            .read()
            .orderBy("class_name", "kind")
        )
    _report_and_enforce_gate(gate_results)


@command
def exports_to_models(
    spark: SparkSession,
    exports: str,
    output: str,
    rounds: int = BoostedTrees.rounds,
    trees: int = RandomForest.trees,
    version: str = schema.DEFAULT_MODEL_VERSION,
    all_columns: bool = False,
) -> None:
    """Run preprocess, build-features and train in one go."""
    learners = _build_learners(rounds, trees)
    _report_and_enforce_gate(
        training.exports_to_models(
            spark, exports, output, learners, version, all_columns
        )
    )


@command
def gate(spark: SparkSession, flows: str, model: str) -> None:
    """Run the release gate for a saved model against labelled Parquet flows."""
    features_df = feature_table(cleaning.clean_flows(read_flows(spark, flows)))
    _report_and_enforce_gate(training.release_gate(features_df, model))


@command
def model_info(spark: SparkSession, model: str) -> None:
    """Check that a saved model loads, and print its metadata."""
    loaded_model = load_model(spark, model)
    print(f"Version {loaded_model.version} with {len(loaded_model.trees)} trees")
    print("Classes:", ", ".join(loaded_model.classes))
    print("Features:", ", ".join(loaded_model.features))


@command
def serve(
    spark: SparkSession,
    requests: str,
    model: str,
    audit: str,
    output: str,
    narrate: bool = False,
    derive_ratios: bool = False,
) -> None:
    """Classify, explain and audit parsed requests, and write responses and prompts."""
    requests_df = spark.read.schema(schema.SCORE_REQUESTS_SCHEMA).parquet(requests)
    if derive_ratios:
        requests_df = derive_omitted_ratios(requests_df)
    narration = live_narration(configured_narrator(spark)) if narrate else None
    serving.serve_requests(requests_df, model, audit, output, narration)


@command
def narrative_backlog(
    spark: SparkSession, detections: str, replies: str, output: str
) -> None:
    """Queue high-confidence threats that have no narrative in the recorded narrator replies."""
    detections_df = spark.read.schema(schema.DETECTIONS_SCHEMA).parquet(detections)
    replies_df = spark.read.schema(schema.NARRATOR_REPLIES_SCHEMA).parquet(replies)
    _show(
        serving.queue_missing_narratives(detections_df, replies_df, output)
        .groupBy("reason")
        .count()
    )


@command
def trace(
    spark: SparkSession, audit: str, models: str, output: str, kind: str = "request"
) -> None:
    """Write the lineage from each audited request, body or detection to its training run."""
    decisions = AuditLog(spark, audit).decisions(f"{kind}_id")
    runs = RunLog(spark, f"{models}/runs").read()
    trace_decisions(decisions, runs, f"{kind}_id").write.parquet(output)


@command
def score_archive(spark: SparkSession, flows: str, model: str, output: str) -> None:
    """Batch-score Parquet flows and write pseudonymised detections."""
    serving.score_archive(read_flows(spark, flows), model, output)


@command
def replay(
    spark: SparkSession,
    prepared: str,
    bodies: str,
    unbalanced: bool = False,
    rows_per_file: int = replay_job.ROWS_PER_FILE,
    first_id: int | None = None,
) -> None:
    """Write the test rows that preprocess or split stored as requests for serve-stream."""
    test_df = training.filter_split(
        preparation.split_table(spark, prepared).read(), sampling.TEST
    )
    replay_job.send_requests(test_df, bodies, not unbalanced, rows_per_file, first_id)


@command
def audit_detections(
    spark: SparkSession, detections: str, audit: str, output: str
) -> None:
    """Append detections from other scoring services to the audit log, skipping duplicates."""
    detections_df = spark.read.schema(schema.DETECTIONS_SCHEMA).parquet(detections)
    quarantine = Quarantine(spark, f"{output}/quarantine")
    serving.audit_detections(detections_df, AuditLog(spark, audit), quarantine)


@command
def import_audit(spark: SparkSession, rows: str, audit: str) -> None:
    """Initialise an empty audit log from the Parquet rows of a previous one."""
    audit_log = AuditLog(spark, audit)
    if audit_log.table.partitions():
        raise SystemExit(
            f"{audit} already has rows, whose ids could clash with imported ones"
        )
    audit_log.import_rows(spark.read.schema(schema.AUDIT_LOG_SCHEMA).parquet(rows))


@command
def recent(spark: SparkSession, audit: str, limit: int = RECENT_ROWS) -> None:
    """Print the latest audit records as JSON lines; a negative limit prints all of them."""
    recent_df = export_recent_records(
        AuditLog(spark, audit).read_newest_days(limit), limit
    ).orderBy("place")
    for (line,) in recent_df.selectExpr("to_json(struct(*))").toLocalIterator():
        print(line)


@command
def compact(spark: SparkSession, audit: str) -> None:
    """Compact the audit log's small files, and list the superseded directories."""
    audit_log = AuditLog(spark, audit)
    log.info("Compacted %d days", len(audit_log.compact()))
    print(*audit_log.table.superseded_folders(), sep="\n")


@command
def superseded(spark: SparkSession, table: str) -> None:
    """List a table's superseded directories, left by earlier jobs and no longer read."""
    print(*Table(spark, table).superseded_folders(), sep="\n")


@command
def dashboard(
    spark: SparkSession,
    audit: str,
    output: str,
    limit: int = DASHBOARD_ROWS,
    show_benign: bool = False,
) -> None:
    """Publish the dashboard panels from the latest audit records."""
    panels = dashboard_job.refresh(spark, audit, output, limit, show_benign)
    for panel_df in (panels.headline, panels.feed, panels.latest_threat):
        _show(panel_df)


@command
def ingest_stream(
    spark: SparkSession,
    exports: str,
    output: str,
    every_seconds: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    all_columns: bool = False,
) -> None:
    """Ingest CSV exports into a cleaned flow table as they arrive."""
    source = stream_export_paths(spark, exports, files_per_batch)
    _run_stream(ExportIngestJob(spark, output, all_columns), source, every_seconds)


@command
def serve_stream(
    spark: SparkSession,
    bodies: str,
    model: str,
    audit: str,
    output: str,
    every_seconds: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    audit_only: bool = False,
) -> None:
    """Validate, classify, explain, audit and respond to raw JSON requests as they arrive."""
    source = stream_parquet(
        spark, bodies, schema.REQUEST_BODIES_SCHEMA, files_per_batch
    )
    if audit_only:
        service = ScoringService(spark, output, audit, model)
    else:
        service = ResponseService(
            spark, output, audit, model, live_narration(configured_narrator(spark))
        )
    _run_stream(service, source, every_seconds)


@command
def audit_stream(
    spark: SparkSession,
    detections: str,
    audit: str,
    output: str,
    every_seconds: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Append detections from other scoring services to the audit log as they arrive."""
    source = stream_parquet(
        spark, detections, schema.DETECTIONS_SCHEMA, files_per_batch
    )
    _run_stream(DetectionAudit(spark, output, audit), source, every_seconds)


@command
def totals_stream(
    spark: SparkSession,
    detections: str,
    output: str,
    by_source: bool = False,
    every_seconds: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Incrementally update hourly threat counts or the latest threat per source."""
    source = stream_parquet(
        spark, detections, schema.DETECTIONS_SCHEMA, files_per_batch
    )
    job = (
        SourceStatus(spark, output) if by_source else HourlyThreatCounts(spark, output)
    )
    _run_stream(job, source, every_seconds)


@command
def tally_stream(
    spark: SparkSession,
    flows: str,
    model: str,
    output: str,
    every_seconds: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Score labelled flows as they arrive, and count them by actual and predicted class."""
    source = stream_parquet(spark, flows, schema.FLOWS_SCHEMA, files_per_batch)
    _run_stream(FlowTally(spark, output, model), source, every_seconds)


@command
def dashboard_stream(
    spark: SparkSession,
    audit: str,
    output: str,
    limit: int = DASHBOARD_ROWS,
    every_seconds: float | None = None,
) -> None:
    """Update the headline metrics and the threat feed as new audit records arrive."""
    _run_stream(
        LiveDashboard(spark, output, limit),
        AuditLog(spark, audit).stream(),
        every_seconds,
    )


@command
def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a predefined query on a directory of input tables; show the result or write Parquet."""
    if name not in QUERIES:
        raise SystemExit(
            f"There is no query {name}. Choose from: {', '.join(sorted(QUERIES))}"
        )
    result = QUERIES[name](spark, data)
    if output is None:
        _show(result)
    else:
        result.write.parquet(output)


def _build_learners(rounds: int, trees: int) -> list[training.Learner]:
    if not rounds and not trees:
        raise SystemExit("There is nothing to train without rounds or trees")
    boosted = [BoostedTrees(rounds=rounds)] if rounds else []
    return boosted + ([RandomForest(trees=trees)] if trees else [])


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _report_and_enforce_gate(gate_results: DataFrame) -> None:
    _show(gate_results)
    if failures := [row[0] for row in gate_results.filter("NOT passed").collect()]:
        raise GateFailed(", ".join(failures))


def _run_stream(job: StreamJob, source: DataFrame, every_seconds: float | None) -> None:
    """Process all available input or, given a trigger interval, run until SIGINT or SIGTERM."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        streaming_query = job.start(source, every_seconds)
        while not streaming_query.awaitTermination(1):
            if stop_event.is_set():
                streaming_query.stop()
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _build_parser(
    program: str, commands: Sequence[Callable[..., None]]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(program)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in commands:
        name = function.__name__.replace("_", "-")
        help_text = function.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )


def main(
    argv: Sequence[str] | None = None,
    program: str = "flowsentry",
    commands: Sequence[Callable[..., None]] = _COMMANDS,
) -> int:
    """Run one of the ``commands`` and return the exit status."""
    options = vars(_build_parser(program, commands).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flowsentry").setLevel(logging.INFO)
    spark_conf = {"spark.log.level": "ERROR"}
    spark_conf.update(setting.split("=", 1) for setting in options.pop("conf"))
    spark = build_session(options.pop("master"), spark_conf)
    try:
        options.pop("function")(spark, **options)
    except GateFailed as exc:
        log.error("The release gate failed: %s", exc)
        return 1
    except FileNotFoundError as exc:
        log.error("%s", exc)
        return 2
    return 0
