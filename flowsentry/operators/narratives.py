"""Generate a narrative for each prompt with an LLM."""

import json
import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    nvl2,
    octet_length,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, StringType, StructType

from flowsentry.schema import build_schema
from flowsentry.session import ship_package

UNAVAILABLE = "LLM unavailable: "
URL_SETTING = "spark.flowsentry.narrator.url"
MODEL_SETTING = "spark.flowsentry.narrator.model"
# Number of tasks calling the server in parallel, each with up to CALLS_PER_TASK calls in flight.
TASKS_SETTING = "spark.flowsentry.narrator.tasks"
CALLS_PER_TASK = 4

# Generates text for a prompt, or raises. It is pickled and called on the executors.
Narrator = Callable[[str], str]
# Adds the ``OUTCOME_SCHEMA`` columns to a DataFrame with a ``prompt`` column.
Narration = Callable[[DataFrame], DataFrame]
OUTCOME_SCHEMA = build_schema(narrative=StringType(), answered=BooleanType())


@dataclass(frozen=True)
class OllamaNarrator:
    """Client for the ``/api/generate`` endpoint of an Ollama server."""

    url: str
    model: str = "llama3.2"
    timeout_seconds: float = 30.0

    def __call__(self, prompt: str) -> str:
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/api/generate",
            json.dumps(
                {"model": self.model, "prompt": prompt, "stream": False}
            ).encode(),
            {"Content-Type": "application/json"},
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["response"]


def configured_narrator(spark: SparkSession) -> Narrator | None:
    """Build a narrator from the Spark session config, or return None if no URL is set."""
    url = spark.conf.get(URL_SETTING, None)
    return (
        OllamaNarrator(url, spark.conf.get(MODEL_SETTING, OllamaNarrator.model))
        if url
        else None
    )


@dataclass
class BackoffNarrator:
    """Narrator wrapper that returns errors as text and backs off on repeated failures.

    Each prompt is attempted once. After ``patience`` consecutive failures, calls are delayed
    with exponential backoff, capped at ``max_wait_seconds``.
    """

    narrator: Narrator
    patience: int = 20
    max_wait_seconds: float = 2.0
    _failures: int = 0
    _wait_seconds: float = 0.0

    def __call__(self, prompt: str) -> tuple[str, bool]:
        """Return the narrative or error message, and whether the call succeeded."""
        if self._failures >= self.patience:
            self._wait_seconds = min(
                2 * self._wait_seconds or 0.05, self.max_wait_seconds
            )
            time.sleep(self._wait_seconds)
        try:
            text = self.narrator(prompt).strip()
        except (
            Exception
        ) as error:  # A client exception must not fail the other rows in the task.
            self._failures += 1
            return f"{UNAVAILABLE}{type(error).__name__}: {error}", False
        self._failures, self._wait_seconds = 0, 0.0
        return text, True


def narrate(prompts: DataFrame, narrator: Narrator | None) -> DataFrame:
    """Add a ``narrative`` and an ``answered`` success flag for each ``prompt``.

    Every evaluation of the result calls the model again, so write it to storage before using it.
    """
    if narrator is None:
        reason = f"{UNAVAILABLE}{URL_SETTING} is not set"
        return prompts.withColumns({"narrative": lit(reason), "answered": lit(False)})
    spark = prompts.sparkSession
    ship_package(spark)
    num_tasks = int(
        spark.conf.get(TASKS_SETTING, None) or spark.sparkContext.defaultParallelism
    )

    def narrate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        backoff_narrator = BackoffNarrator(narrator)
        with ThreadPoolExecutor(CALLS_PER_TASK) as pool:
            for batch in batches:
                narratives, answered = zip(
                    *pool.map(backoff_narrator, batch["prompt"].to_pylist())
                )
                with_narrative = batch.append_column("narrative", pa.array(narratives))
                yield with_narrative.append_column("answered", pa.array(answered))

    return prompts.repartition(num_tasks).mapInArrow(
        narrate_partition, StructType([*prompts.schema, *OUTCOME_SCHEMA])
    )


def live_narration(narrator: Narrator | None) -> Narration:
    """Return a transform that generates narratives by calling an LLM."""
    return partial(narrate, narrator=narrator)


def recorded_narration(replies: DataFrame, id_column: str) -> Narration:
    """Return a transform that replays the latest recorded call per ID, for use without an LLM."""

    def join_recorded_replies(prompts: DataFrame) -> DataFrame:
        failure = nvl2("calls", "failure", lit("no call was recorded"))
        narrative = coalesce("reply", concat_ws("", lit(UNAVAILABLE), failure))
        return prompts.join(
            get_latest_calls(replies, id_column), id_column, "left"
        ).select(
            *prompts.columns,
            narrative.alias("narrative"),
            isnotnull("reply").alias("answered"),
        )

    return join_recorded_replies


def resolve_narration(replies: DataFrame, id_column: str) -> Narration:
    """Use the configured LLM, falling back to recorded calls if none is configured."""
    narrator = configured_narrator(replies.sparkSession)
    return (
        live_narration(narrator) if narrator else recorded_narration(replies, id_column)
    )


def get_latest_calls(replies: DataFrame, id_column: str) -> DataFrame:
    """Return the number of ``calls`` and the latest call's ``reply`` and ``failure`` per ID."""
    latest_call = F.max(struct("reply_id", "reply", "failure")).alias("last")
    by_id = replies.filter(col(id_column).isNotNull()).groupBy(id_column)
    return by_id.agg(count("*").alias("calls"), latest_call).select(
        id_column, "calls", "last.reply", "last.failure"
    )


def find_backlog(
    eligible_df: DataFrame, replies: DataFrame, id_column: str
) -> DataFrame:
    """Return eligible rows still lacking a narrative, with ``reason``, ``calls`` and ``failure``."""
    # Only whether a reply is null or empty matters, so shuffle its length instead of its text.
    latest_calls = get_latest_calls(
        replies.withColumn("reply", octet_length("reply")), id_column
    )
    reason = (
        when(col("calls").isNull(), "never_asked")
        .when(col("reply").isNull(), "failed")
        .when(col("reply") == 0, "empty")
    )
    with_reason = eligible_df.join(latest_calls, id_column, "left").select(
        *eligible_df.columns,
        reason.alias("reason"),
        zeroifnull("calls").alias("calls"),
        "failure",
    )
    return with_reason.filter(col("reason").isNotNull())
