"""Predefined corpus queries over a folder of ``<table>.parquet`` inputs.

Each query runs one operator with production settings and summarises its output in a few columns,
such as lengths and checksums, for comparison across runs or systems.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    expr,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from flowsentry.llm import (
    chat,
    decontamination,
    near_duplicates,
    packing,
    quality,
    repeats,
    token_files,
    tokens,
    toxicity,
    url_filter,
    warc,
)
from flowsentry.llm.batches import rows_to_batch
from flowsentry.sources.inputs import get_input_path
from flowsentry.sources.scratch import create_scratch_folder

TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)
_CHAT_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(get_input_path(data_dir, name))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each piece's position."""
    documents = read_table(spark, data_dir, "documents")
    return packing.pack_documents(
        documents, tokens.tokenizer_file(TOKENIZER), end_id=2
    ).drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and return each page's record metadata."""
    folder = create_scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least 400 bytes and return per-document statistics.

    A passage of over 50 words can be too short to be removed, so ``n_passage_words`` counts the
    words in all repeated passages of over 50 words.
    """
    documents = read_table(spark, data_dir, "documents")
    deduplicated = repeats.remove_repeats(documents, min_bytes=400, report_words=51)
    passage_words = expr(
        "aggregate(word_runs, 0L, (words, run) -> words + run.end - run.start)"
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        passage_words.alias("n_passage_words"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality measures and whether it passes for its language and source."""
    evaluated = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc.doc_id", *quality.MEASURES, "base_failed", "kept", "outliers"
    )


def range_coded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return token counts and checksums."""
    documents = read_table(spark, data_dir, "documents")
    folder = create_scratch_folder(spark, "tokens")
    token_files.write_token_files(
        documents, folder, tokens.tokenizer_file(TOKENIZER), end_id=1
    )
    stored = token_files.read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact and near matches of benchmark items in each document."""
    return decontamination.contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity(documents, labels.filter(~toxicity.is_held_out()))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        toxicity.is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to a model fit on labelled URLs."""
    return url_filter.classify_urls(
        pages, URL_RULES, url_filter.fit_url_model(labelled_urls)
    )


def chat_digests(
    turns: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Format each conversation, parse it back and hash its turns and loss-mask spans.

    Single-part conversations are hashed in the task that formats them. Hashing is order-dependent,
    so multi-part conversations are repartitioned by id, sorted by part and hashed incrementally.
    """

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            _digest_conversation(*group, template)
            for group in groupby(parts, itemgetter("conv_id"))
        )
        return (
            rows_to_batch(chunk, _CHAT_DIGEST_SCHEMA) for chunk in batched(rows, 4_096)
        )

    single_part, multi_part = (
        chat.format_conversations(df, template)
        for df in chat.split_by_conversation_length(turns)
    )
    multi_part = multi_part.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part")
    )
    return single_part.mapInArrow(digest_batches, _CHAT_DIGEST_SCHEMA).union(
        multi_part.mapInArrow(digest_batches, _CHAT_DIGEST_SCHEMA)
    )


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], template: chat.ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        row["formatted_chars"] += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            row["n_turns"] += 1
        for span in part["loss_mask"]:
            text = template.unescape(part["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            row["loss_chars"] += len(text)
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
