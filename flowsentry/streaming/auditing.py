"""Streaming jobs that write to the audit log.

Records are deduplicated against the log's existing rows for the same day. This needs no watermark,
so late data is never dropped, and no state store has to track every ID.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, LongType, StringType

from flowsentry.functions.techniques import Technique
from flowsentry.jobs.serving import audit_detections, audited_decisions, build_responses
from flowsentry.operators import detections, requests
from flowsentry.operators.narratives import Narration
from flowsentry.schema import ATTRIBUTIONS_TYPE, build_schema
from flowsentry.sources.answers import (
    PARTITION_COLUMN,
    ResponseStore,
    to_partition_date,
)
from flowsentry.sources.audit_log import AuditLog
from flowsentry.sources.daily_tables import Quarantine
from flowsentry.sources.model_store import load_model
from flowsentry.sources.scratch import staged
from flowsentry.streaming.base import StreamJob

_RESPONSE_SCHEMA = build_schema(
    body_id=LongType(),
    prediction=StringType(),
    confidence=DoubleType(),
    top_features=ATTRIBUTIONS_TYPE,
    technique=build_schema(
        **dict.fromkeys([*Technique._fields, "technique_url"], StringType())
    ),
    prompt=StringType(),
    narrative=StringType(),
    error=StringType(),
)


class _AuditingJob(StreamJob):
    id_column: str

    def __init__(self, spark: SparkSession, job_dir: str, audit_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.audit = AuditLog(spark, audit_dir)
        self.quarantine = Quarantine(spark, f"{job_dir}/quarantine")

    def result(self) -> DataFrame:
        return self.audit.decisions(self.id_column)


class DetectionAudit(_AuditingJob):
    """Logs detections from external scoring services exactly once and quarantines invalid ones."""

    id_column = detections.ID_COLUMN

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        audit_detections(batch_df, self.audit, self.quarantine)


class ScoringService(_AuditingJob):
    """Validates, classifies and explains raw JSON requests, and logs each decision exactly once."""

    id_column = "body_id"

    def __init__(
        self, spark: SparkSession, job_dir: str, audit_dir: str, model_dir: str
    ) -> None:
        super().__init__(spark, job_dir, audit_dir)
        self.model = load_model(spark, model_dir)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return requests.checked_bodies(source_df, self.model.features)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        id_column = self.id_column
        with (
            staged(batch_df.distinct()) as validated_df,
            audited_decisions(
                validated_df, self.model, self.audit, self.quarantine, id_column
            ) as decisions_df,
        ):
            self.answer(
                decisions_df, requests.rejected_requests(validated_df, id_column)
            )

    def answer(self, decisions_df: DataFrame, rejected_df: DataFrame) -> None:
        """Hook called after a micro-batch is written to the audit log. No-op by default."""


class ResponseService(ScoringService):
    """Scoring service that also writes one response per request: a decision and narrative, or an error."""

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        audit_dir: str,
        model_dir: str,
        narration: Narration,
    ) -> None:
        super().__init__(spark, job_dir, audit_dir, model_dir)
        self.narration = narration
        self.answers = ResponseStore(spark, job_dir, self.id_column)

    def answer(self, decisions_df: DataFrame, rejected_df: DataFrame) -> None:
        errors_df = rejected_df.select(
            self.id_column, expr("reason AS error"), to_partition_date("received_at")
        )
        responses_df = build_responses(
            decisions_df, self.answers, self.narration
        ).unionByName(errors_df, True)
        self.answers.add_responses(
            responses_df.select(*_RESPONSE_SCHEMA.names, PARTITION_COLUMN)
        )

    def result(self) -> DataFrame:
        return self.answers.responses(_RESPONSE_SCHEMA)
