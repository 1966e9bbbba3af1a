"""Score documents for toxicity using a model trained on a bounded sample of labelled documents."""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    octet_length,
    xxhash64,
)

from flowsentry.llm import toxicity_model
from flowsentry.llm.frames import hash_sample, coalesce_empty, repartition_if_small
from flowsentry.llm.toxicity_model import Settings, ToxicityModel
from flowsentry.session import ship_package
from flowsentry.sources.scratch import staged


def is_held_out(folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the fold held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % folds == 0


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_per_label: int = 3_000,
    max_bytes_per_label: int = 8 << 20,
    settings: Settings = Settings(),
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` (0 or 1, keyed by ``doc_id``) from text alone.

    For each label, full texts are sampled in hash order, up to ``max_per_label`` texts and
    ``max_bytes_per_label`` bytes; only this sample is sent to the training task. Texts are
    deduplicated. Null ids and other label values are ignored; conflicting labels resolve to toxic.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.max("toxic").alias("toxic"))
    texts = documents.select("doc_id", coalesce_empty("text").alias("text"))
    texts = texts.withColumn("draw", xxhash64("text"))
    hashed = texts.select("doc_id", "draw", octet_length("text").alias("bytes"))
    grouped = hashed.join(valid_labels, "doc_id").groupBy("draw", "bytes")
    deduplicated = grouped.agg(
        F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id")
    )
    with staged(deduplicated.filter(col("bytes") <= max_bytes_per_label)) as eligible:
        text_hash = col("draw")
        counts = dict(eligible.groupBy("toxic").count().collect())
        non_toxic, toxic = (
            hash_sample(
                eligible.filter(col("toxic") == label),
                text_hash,
                max_per_label,
                counts.get(label, 0),
            )
            for label in (0, 1)
        )
        running_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw"))
        candidates = non_toxic.union(toxic).withColumn(
            "fits", running_bytes <= max_bytes_per_label
        )
        selected = candidates.filter("fits").select("doc_id", "draw", "toxic")
        # Duplicate input rows make the join return the same text more than once.
        sample = (
            texts.join(broadcast(selected), ["doc_id", "draw"])
            .drop("doc_id")
            .distinct()
        )
        return _train_on_an_executor(sample, settings)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 per document, based on its most toxic windows.

    Texts are scored in full, without truncation. Null and empty texts are scored as a single empty
    word. Identical texts get identical scores, regardless of their ids.
    """
    texts = repartition_if_small(documents.select("doc_id", "text"))
    return texts.select(
        "doc_id", _score_column(documents.sparkSession, model).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``documents`` that score below ``threshold``, unchanged."""
    return repartition_if_small(documents).filter(
        _score_column(documents.sparkSession, model) < threshold
    )


def _train_on_an_executor(sample: DataFrame, settings: Settings) -> ToxicityModel:
    """Train on an executor for its memory and fault tolerance, and collect only the model."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            rows = pa.concat_batches(all_batches).sort_by("draw")
            model = toxicity_model.train(
                rows["text"], rows["toxic"].to_numpy() == 1, settings
            )
            yield pa.record_batch({"model": [pickle.dumps(model)]})

    ship_package(sample.sparkSession)
    if (
        model_rows := sample.repartition(1)
        .mapInArrow(train_partition, "model binary")
        .collect()
    ):
        return pickle.loads(model_rows[0].model)
    return toxicity_model.train(pa.array([], pa.string()), np.zeros(0, bool), settings)


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Round off floating-point noise that depends on a window's position in its batch.
            yield pa.array(broadcast_model.value.score(texts).round(5))

    # Mark the UDF nondeterministic so the optimiser cannot re-evaluate it or move it before a shuffle.
    return score_udf.asNondeterministic()(coalesce_empty("text"))
