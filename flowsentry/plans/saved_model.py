"""Queries that apply the saved model (``model_trees`` and ``model_features``) to ``flows``."""

from pyspark.sql import DataFrame, SparkSession

from flowsentry.jobs import replay, serving, training
from flowsentry.operators import scoring
from flowsentry.operators.cleaning import clean_flows
from flowsentry.operators.features import add_ratios, feature_table
from flowsentry.operators.sampling import TEST
from flowsentry.plans.flows import stratified_split
from flowsentry.schema import MEASURES, REQUEST_BODIES_SCHEMA
from flowsentry.sources.inputs import (
    FILES_PER_BATCH,
    read_input,
    stream_input,
    stream_parquet,
)
from flowsentry.sources.model_store import load_model
from flowsentry.sources.scratch import create_scratch_folder
from flowsentry.streaming.auditing import ScoringService
from flowsentry.streaming.flow_tally import FlowTally


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(clean_flows(read_input(spark, data_dir, "flows"), MEASURES))


def saved_model_release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the saved model meets each release threshold on the clean flows."""
    return training.release_gate(_build_features(spark, data_dir), data_dir)


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and accuracy after each boosting round to help tune the number of rounds."""
    model = load_model(spark, data_dir)
    return scoring.boosting_round_curve(_build_features(spark, data_dir), model)


def score_flows_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a pseudonymised detection for every distinct flow that can be scored."""
    flows_df = read_input(spark, data_dir, "flows")
    return serving.score_archive(
        flows_df, data_dir, create_scratch_folder(spark, "archive")
    ).detections


def flow_importance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's mean absolute SHAP value without explaining every flow."""
    flows_df = read_input(spark, data_dir, "flows")
    model = load_model(spark, data_dir)
    flow_count = clean_flows(flows_df, columns=[]).count()
    return scoring.estimate_importance(
        add_ratios(clean_flows(flows_df)), flow_count, model
    )


def labelled_flow_stream_scoring(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Score all flows as a stream and return counts by true label and prediction."""
    job = FlowTally(spark, create_scratch_folder(spark, "tally"), data_dir)
    return job.catch_up(stream_input(spark, data_dir, "flows", files_per_batch))


def replay_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a balanced sample of test flows through the scoring service; return the text feed."""
    scratch_dir = create_scratch_folder(spark, "replay")
    test_df = training.filter_split(stratified_split(spark, data_dir), TEST)
    replay.send_requests(test_df, f"{scratch_dir}/requests")
    service = ScoringService(spark, scratch_dir, f"{scratch_dir}/audit", data_dir)
    decisions_df = service.catch_up(
        stream_parquet(spark, f"{scratch_dir}/requests", REQUEST_BODIES_SCHEMA)
    )
    return replay.feed(spark.read.parquet(f"{scratch_dir}/requests"), decisions_df)
