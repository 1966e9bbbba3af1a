"""Replay held-out flows through the scoring service to test it on labelled traffic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from flowsentry.functions.times import utc_literal
from flowsentry.operators import decisions, requests, sampling
from flowsentry.operators.features import add_ratios, feature_names
from flowsentry.schema import REQUEST_BODIES_SCHEMA
from flowsentry.sources import files

ROWS_PER_FILE = 100_000


def send_requests(
    flows: DataFrame,
    request_dir: str,
    balanced: bool = True,
    rows_per_file: int = ROWS_PER_FILE,
    first_id: int | None = None,
) -> None:
    """Shuffle cleaned flows and write them as raw JSON requests to the service's input directory.

    Benign traffic is downsampled to the threat count unless ``balanced`` is false. Each request
    keeps its true ``label`` in a column that the service ignores. The replay rate depends on
    ``rows_per_file`` and on the service's files per trigger and trigger interval.

    The service deduplicates requests by ID, so IDs continue from the highest one in the directory
    unless ``first_id`` is given.
    """
    if first_id is None:
        first_id = _next_free_id(flows.sparkSession, request_dir)
    flows = add_ratios(flows)
    shuffled_df = (
        sampling.balanced_sample(flows) if balanced else sampling.shuffle(flows)
    )
    bodies = requests.with_json_body(shuffled_df, feature_names(flows)).select(
        (col("place") + first_id).alias("body_id"),
        utc_literal(datetime.now(UTC)).alias("received_at"),
        "body",
        "label",
    )
    bodies.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
        request_dir
    )


def _next_free_id(spark: SparkSession, request_dir: str) -> int:
    if not files.exists(spark, request_dir):
        return 0
    requests_df = spark.read.schema(REQUEST_BODIES_SCHEMA).parquet(request_dir)
    return requests_df.agg(coalesce(F.max("body_id") + 1, lit(0))).first()[0]


def feed(requests_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the true label, prediction, confidence and feed line of each replayed request."""
    joined_df = requests_df.select("body_id", "label").join(
        decisions_df, "body_id", "left"
    )
    return decisions.with_feed_line(joined_df, "body_id").select(
        "body_id", "label", "prediction", "confidence", "feed_line"
    )
