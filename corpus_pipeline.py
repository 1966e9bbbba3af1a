"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, near duplicates, long repeated passages and benchmark-contaminated
documents, in that order, then packs the rest. Each stage takes the session, the previous stage's
output, and the data directory, which also contains the ``labels`` and ``benchmark`` tables.

Null and empty texts are not inherently toxic or contaminated. They are near duplicates of each
other, so one is kept and packed as just the end token. Duplicate rows are deduplicated. Other
nulls and extra columns pass through unchanged, and empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from flowsentry.llm import (
    decontamination,
    near_duplicates,
    packing,
    repeats,
    tokens,
    toxicity,
)
from flowsentry.llm.queries import TOKENIZER, read_table
from flowsentry.sources.scratch import StagedRows


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it flags."""
    labels = read_table(spark, sf_dir, "labels").filter(~toxicity.is_held_out())
    model = toxicity.fit_toxicity(read_table(spark, sf_dir, "documents"), labels)
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or 51 words; drop documents left empty."""
    return repeats.strip_repeated_text(docs, min_bytes=400, min_words=51)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks, each with its position in a 4,096-token sequence."""
    return packing.pack_documents(
        docs, tokens.tokenizer_file(TOKENIZER), end_id=2, capacity=4_096
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_staged = None
    for _, stage_fn in STAGES:
        staged = StagedRows(stage_fn(spark, docs, sf_dir))
        if previous_staged:
            previous_staged.release()
        docs, previous_staged = staged.rows, staged
    return docs
