"""Jobs that score requests with a saved model and record the decisions."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from flowsentry.functions.labels import needs_narrative
from flowsentry.functions.numbers import is_complete
from flowsentry.functions.pseudonyms import pseudonym
from flowsentry.models.trees import TreeEnsemble
from flowsentry.operators import decisions, detections, narratives, requests
from flowsentry.operators.features import add_ratios, feature_names
from flowsentry.operators.narratives import Narration
from flowsentry.operators.scoring import classify
from flowsentry.sources.answers import ResponseStore, to_partition_date
from flowsentry.sources.audit_log import AuditLog
from flowsentry.sources.daily_tables import Quarantine
from flowsentry.sources.model_store import load_feature_list, load_model
from flowsentry.sources.scratch import stage, staged
from flowsentry.sources.tables import Table

log = logging.getLogger(__name__)


class ArchiveScores(NamedTuple):
    """Result of `score_archive`: stored detections and the number of distinct unscored flows."""

    detections: DataFrame
    unscored_flows: int


@contextmanager
def audited_decisions(
    checked: DataFrame,
    model: TreeEnsemble,
    audit: AuditLog,
    quarantine: Quarantine,
    id_column: str,
) -> Iterator[DataFrame]:
    """Yield decisions for deduplicated, staged requests after the quarantine and audit writes."""
    quarantine.add(requests.rejected_requests(checked, id_column), id_column)
    with staged(requests.score_and_explain(checked, model, id_column)) as decisions_df:
        audit.append(decisions_df, id_column)
        yield decisions_df


def build_responses(
    decisions_df: DataFrame, store: ResponseStore, narration: Narration | None
) -> DataFrame:
    """Store the prompts for staged decisions and return the responses without storing them.

    If ``narration`` is given, threat responses also include ``prompt`` and ``narrative``.
    """
    key = store.id_column
    prompts = decisions.build_analyst_prompts(decisions_df, key, to_partition_date())
    store.add_prompts(prompts)
    responses = decisions.responses(decisions_df, key, to_partition_date())
    if narration is None:
        return responses
    return responses.join(
        store.add_narratives(prompts, narration).drop("answered"), key, "left"
    )


def serve_requests(
    batch: DataFrame,
    model_dir: str,
    audit_dir: str,
    output_dir: str,
    narration: Narration | None = None,
) -> DataFrame:
    """Classify, explain and audit a batch of parsed requests; return all stored responses.

    Results are appended to the `ResponseStore` and ``quarantine`` in ``output_dir``. Audit rows
    are written first, so every response has an audit record. Reruns add no duplicates.
    """
    spark, key = batch.sparkSession, "request_id"
    model = load_model(spark, model_dir)
    store = ResponseStore(spark, output_dir, key)
    audit = AuditLog(spark, audit_dir)
    quarantine = Quarantine(spark, f"{output_dir}/quarantine")
    with (
        staged(requests.to_validated_requests(batch, model.features)) as validated_df,
        audited_decisions(validated_df, model, audit, quarantine, key) as decisions_df,
    ):
        store.add_responses(build_responses(decisions_df, store, narration))
    return store.responses()


def validate_bodies(bodies: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Assign a ``status`` to each raw JSON request and quarantine those that are not ``ok``."""
    spark, key = bodies.sparkSession, "body_id"
    result_columns = ["status", "known_features", "unknown_features", "default_ip"]
    validated_df = requests.checked_bodies(bodies, load_feature_list(spark, model_dir))
    results = stage(validated_df.select(key, "received_at", *result_columns))
    Quarantine(spark, f"{output_dir}/quarantine").add(
        requests.rejected_requests(results, key), key
    )
    return results.drop("received_at")


def respond_to_detections(batch: DataFrame, output_dir: str) -> DataFrame:
    """Store a response for each external detection and return all stored responses."""
    store = ResponseStore(batch.sparkSession, output_dir, detections.ID_COLUMN)
    decisions_df = detections.to_decisions(batch)
    store.add_responses(
        decisions.responses(decisions_df, detections.ID_COLUMN, to_partition_date())
    )
    return store.responses()


def classify_requests(batch: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Quarantine invalid requests and classify the rest, without explanations or auditing.

    ``complete`` indicates whether a request has a finite value for every model feature.
    """
    spark, key = batch.sparkSession, "request_id"
    model = load_model(spark, model_dir)
    complete = requests.has_all_features(model.features).alias("complete")
    validated_df = requests.validate_requests(
        batch, model.features, "received_at", complete
    )
    Quarantine(spark, f"{output_dir}/quarantine").add(
        requests.rejected_requests(validated_df, key), key
    )
    scored_df = classify(requests.filter_valid(validated_df), model, [key, "complete"])
    return scored_df.select(key, "complete", "prediction", "confidence")


def score_archive(flows: DataFrame, model_dir: str, output_dir: str) -> ArchiveScores:
    """Score distinct flows with finite measures and store them with pseudonymised source IPs."""
    spark = flows.sparkSession
    model = load_model(spark, model_dir)
    is_scorable = is_complete(flows.schema[name] for name in feature_names(flows))
    skipped = Observation()
    inputs = (
        flows.distinct()
        .observe(skipped, count_if(~is_scorable).alias("flows"))
        .filter(is_scorable)
        .withColumn("ip_hash", pseudonym(col("source_ip")))
    )
    flow_columns = ["flow_ts", "ip_hash", "destination_port"]
    scored_df = decisions.with_technique(
        classify(add_ratios(inputs), model, flow_columns)
    )
    table = Table(spark, f"{output_dir}/detections")
    table.replace(
        scored_df.select(
            *flow_columns, "prediction", "confidence", "technique.technique_id"
        )
    )
    log.info("%d distinct flows could not be scored", skipped.get["flows"])
    return ArchiveScores(table.read(), skipped.get["flows"])


def audit_detections(batch: DataFrame, audit: AuditLog, quarantine: Quarantine) -> None:
    """Append external detections to the audit log without duplicates; quarantine invalid ones."""
    quarantine.add(detections.rejected_detections(batch), detections.ID_COLUMN)
    with staged(detections.accepted_decisions(batch)) as decisions_df:
        audit.append(decisions_df, detections.ID_COLUMN)


def narrate_threats(
    batch: DataFrame,
    narration: Narration,
    store: ResponseStore,
    required_only: bool = False,
) -> DataFrame:
    """Generate and store a narrative for each detected threat; return all stored narratives.

    A rerun keeps existing narratives and retries only those where the model was unavailable.
    ``required_only`` skips threats whose confidence does not require a narrative.
    """
    threats = detections.to_decisions(detections.filter_threats(batch))
    prompts = decisions.build_analyst_prompts(
        threats, detections.ID_COLUMN, to_partition_date()
    )
    selected_prompts = (
        prompts.filter("narrative_required") if required_only else prompts
    )
    store.add_narratives(selected_prompts, narration)
    return store.narratives()


def queue_missing_narratives(
    batch: DataFrame, replies: DataFrame, output_dir: str
) -> DataFrame:
    """Write threats that are missing a required narrative to ``narrative_backlog``."""
    required_df = detections.filter_threats(batch).filter(
        needs_narrative(col("confidence"))
    )
    decision_columns = ("detected_at", "prediction", "confidence")
    threats = detections.to_decisions(required_df).withColumnRenamed(
        "logged_at", "detected_at"
    )
    prompts = decisions.build_analyst_prompts(
        threats, detections.ID_COLUMN, *decision_columns
    )
    backlog = narratives.find_backlog(prompts, replies, detections.ID_COLUMN)
    table = Table(
        batch.sparkSession, f"{output_dir}/narrative_backlog", kept_generations=1
    )
    table.replace(
        backlog.select(
            detections.ID_COLUMN,
            *decision_columns,
            "reason",
            "calls",
            "failure",
            "prompt",
        )
    )
    return table.read()
