"""CLI commands for the corpus operators. Each reads Parquet and requires a new output directory."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from flowsentry import cli
from flowsentry.llm import (
    chat,
    decontamination,
    near_duplicates,
    packing,
    quality,
    repeats,
    token_files,
    toxicity,
    url_filter,
    warc,
)


def filter_urls(
    spark: SparkSession, pages: str, labelled: str, output: str, rules: str = ""
) -> None:
    """Classify each page's URL. Rules look like block:example.com/ads/,allow:example.org/."""
    parsed_rules = [url_filter.Rule.parse(rule) for rule in rules.split(",") if rule]
    model = url_filter.fit_url_model(spark.read.parquet(labelled))
    url_filter.classify_urls(
        spark.read.parquet(pages), parsed_rules, model
    ).write.parquet(output)


def archive_pages(spark: SparkSession, pages: str, output: str) -> None:
    """Write pages as dictionary-compressed WARC files with deduplicated payloads."""
    warc.write_archives(spark.read.parquet(pages), output)


def filter_quality(
    spark: SparkSession, documents: str, output: str, fence: float = 6.0
) -> None:
    """Drop documents that are quality outliers for their language and source."""
    quality.drop_low_quality(spark.read.parquet(documents), fence=fence).write.parquet(
        output
    )


def filter_toxic(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    threshold: float = 0.5,
) -> None:
    """Train a toxicity model on the labels and keep documents that score below the threshold."""
    df = spark.read.parquet(documents)
    model = toxicity.fit_toxicity(df, spark.read.parquet(labels))
    toxicity.drop_toxic(df, model, threshold).write.parquet(output)


def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> None:
    """Keep one document from each cluster of near duplicates."""
    df = spark.read.parquet(documents)
    near_duplicates.drop_near_duplicates(df, shingle_words, max_distance).write.parquet(
        output
    )


def cut_repeats(
    spark: SparkSession, documents: str, output: str, min_bytes: int = 400
) -> None:
    """Remove every long substring that occurs more than once."""
    repeats.strip_repeated_text(spark.read.parquet(documents), min_bytes).write.parquet(
        output
    )


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> None:
    """Drop documents that contain a benchmark item."""
    df = spark.read.parquet(documents)
    benchmark_df = spark.read.parquet(benchmark)
    decontamination.drop_contaminated(df, benchmark_df).write.parquet(output)


def format_chats(spark: SparkSession, conversations: str, output: str) -> None:
    """Render conversations with the chat template and compute their loss masks."""
    chat.format_conversations(spark.read.parquet(conversations)).write.parquet(output)


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    output: str,
    end_id: int = 2,
    pad_id: int = 0,
    capacity: int = 4_096,
) -> None:
    """Tokenise documents and write them as padded training sequences."""
    chunks = packing.pack_documents(
        spark.read.parquet(documents), tokenizer, end_id, capacity
    )
    packing.assemble_sequences(chunks, capacity, pad_id).write.parquet(output)


def write_tokens(
    spark: SparkSession, documents: str, tokenizer: str, output: str, end_id: int = 1
) -> None:
    """Tokenise documents and write the token IDs as range-coded token files."""
    token_files.write_token_files(
        spark.read.parquet(documents), output, tokenizer, end_id
    )


COMMANDS = (
    filter_urls,
    archive_pages,
    filter_quality,
    filter_toxic,
    drop_near_duplicates,
    cut_repeats,
    decontaminate,
    format_chats,
    pack,
    write_tokens,
)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    return cli.main(arguments, "python -m flowsentry.llm", COMMANDS)
