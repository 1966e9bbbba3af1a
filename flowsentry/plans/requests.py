"""Queries over parsed ``score_requests`` and raw ``request_bodies``, using the saved model."""

from pyspark.sql import DataFrame, SparkSession

from flowsentry.jobs import serving
from flowsentry.operators import requests
from flowsentry.operators.narratives import Narration, resolve_narration
from flowsentry.sources.audit_log import AuditLog
from flowsentry.sources.inputs import read_input, stream_input
from flowsentry.sources.model_store import load_feature_list, load_model
from flowsentry.sources.scratch import create_scratch_folder
from flowsentry.streaming.auditing import ResponseService, ScoringService


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "score_requests")


def _load_narration(spark: SparkSession, data_dir: str, id_column: str) -> Narration:
    replies_df = read_input(spark, data_dir, "narrator_replies", empty_if_absent=True)
    return resolve_narration(replies_df, id_column)


def request_body_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each raw JSON request and quarantine invalid requests."""
    bodies_df = read_input(spark, data_dir, "request_bodies")
    return serving.validate_bodies(
        bodies_df, data_dir, create_scratch_folder(spark, "bodies")
    )


def request_feature_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each request's free-form feature map to an array in the model's input order."""
    return requests.align_features(
        _read_requests(spark, data_dir), load_feature_list(spark, data_dir)
    )


def request_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unknown and invalid request features; missing ones are scored as 0."""
    model_features_df = read_input(spark, data_dir, "model_features")
    return requests.feature_coverage(_read_requests(spark, data_dir), model_features_df)


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the two most probable classes for each valid request."""
    return requests.predict(
        _read_requests(spark, data_dir), load_model(spark, data_dir)
    )


def request_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-feature SHAP values for each valid request's prediction."""
    return requests.compute_attributions(
        _read_requests(spark, data_dir), load_model(spark, data_dir)
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions with missing ratios derived as in training versus defaulted to 0."""
    return requests.train_serve_skew(
        _read_requests(spark, data_dir), load_model(spark, data_dir)
    )


def score_and_audit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all parsed requests and return the resulting audit log records."""
    scratch_dir = create_scratch_folder(spark, "serve")
    serving.serve_requests(
        _read_requests(spark, data_dir), data_dir, f"{scratch_dir}/audit", scratch_dir
    )
    audit_df = AuditLog(spark, f"{scratch_dir}/audit").decisions("request_id")
    decision_columns = (
        "prediction",
        "confidence",
        "top_features",
        "technique_id",
        "tactic",
    )
    return audit_df.select("request_id", "ip_hash", *decision_columns, "model_version")


def narrated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's full response: prediction, attributions, technique and narrative."""
    scratch_dir = create_scratch_folder(spark, "serve")
    narration = _load_narration(spark, data_dir, "request_id")
    requests_df = _read_requests(spark, data_dir)
    return serving.serve_requests(
        requests_df, data_dir, f"{scratch_dir}/audit", scratch_dir, narration
    )


def score_and_audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw requests through the scoring service and return the audit log."""
    scratch_dir = create_scratch_folder(spark, "service")
    service = ScoringService(spark, scratch_dir, f"{scratch_dir}/audit", data_dir)
    return service.catch_up(stream_input(spark, data_dir, "request_bodies"))


def answer_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw requests through the response service and return the response to each."""
    scratch_dir = create_scratch_folder(spark, "service")
    narration = _load_narration(spark, data_dir, "body_id")
    service = ResponseService(
        spark, scratch_dir, f"{scratch_dir}/audit", data_dir, narration
    )
    return service.catch_up(stream_input(spark, data_dir, "request_bodies"))
