"""Queries that train a classifier on ``flows`` and use it for inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flowsentry.jobs import serving, training
from flowsentry.models.boosting import BoostedTrees
from flowsentry.models.forest import RandomForest
from flowsentry.operators.features import add_ratios
from flowsentry.operators.lineage import trace_decisions
from flowsentry.operators.sampling import TEST
from flowsentry.operators.scoring import explain
from flowsentry.plans.flows import stratified_split
from flowsentry.sources.audit_log import AuditLog
from flowsentry.sources.inputs import read_input
from flowsentry.sources.model_store import save_model
from flowsentry.sources.run_log import RunLog
from flowsentry.sources.scratch import create_scratch_folder


def _train_and_predict(
    spark: SparkSession, data_dir: str, learner: training.Learner
) -> DataFrame:
    features_df = add_ratios(stratified_split(spark, data_dir))
    scratch_dir = create_scratch_folder(spark, "models")
    (run,) = training.train_and_evaluate(
        features_df, [learner], scratch_dir, keep=["flow_id", "flow_ts"]
    )
    return run.predictions


def train_boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and log the boosted trees; return their prediction for each test flow."""
    return _train_and_predict(spark, data_dir, BoostedTrees())


def train_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and log the random forest; return its prediction for each test flow."""
    return _train_and_predict(spark, data_dir, RandomForest())


def retrain_and_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a compact model, then reload it to classify ``score_requests``."""
    scratch_dir = create_scratch_folder(spark, "retrain")
    features_df = add_ratios(stratified_split(spark, data_dir))
    save_model(
        spark,
        training.train(features_df, training.COMPACT_LEARNER),
        f"{scratch_dir}/model",
    )
    requests_df = read_input(spark, data_dir, "score_requests")
    return serving.classify_requests(requests_df, f"{scratch_dir}/model", scratch_dir)


def trained_model_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a compact model and compute feature attributions for each test flow's prediction."""
    features_df = add_ratios(stratified_split(spark, data_dir))
    model = training.train(features_df, training.COMPACT_LEARNER)
    return explain(
        training.filter_split(features_df, TEST), model, ["flow_id", "label"]
    )


def decision_lineage(
    spark: SparkSession, data_dir: str, second_release_at: str = "2026-04-16 00:00:00"
) -> DataFrame:
    """Serve requests with two successive model versions; return each audited decision's lineage."""
    scratch_dir = create_scratch_folder(spark, "lineage")
    features_df = add_ratios(stratified_split(spark, data_dir))
    requests_df = read_input(spark, data_dir, "score_requests")
    before_second_release = col("received_at") < lit(second_release_at).cast(
        "timestamp_ntz"
    )
    for learner, version, request_filter in (
        (training.COMPACT_LEARNER, "2.0.0", before_second_release),
        (training.COMPACT_FOREST, "2.1.0", ~before_second_release),
    ):
        training.train_and_evaluate(features_df, [learner], scratch_dir, version)
        model_dir = training.model_folder(scratch_dir, learner)
        serving.serve_requests(
            requests_df.filter(request_filter),
            model_dir,
            f"{scratch_dir}/audit",
            scratch_dir,
        )
    audit_df = AuditLog(spark, f"{scratch_dir}/audit").decisions("request_id")
    return trace_decisions(
        audit_df, RunLog(spark, f"{scratch_dir}/runs").read(), "request_id"
    )
