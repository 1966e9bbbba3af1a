"""Archive web pages as dictionary-compressed WARC files with deduplicated payloads."""

import base64
import hashlib
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha1,
    struct,
    xxhash64,
)

from flowsentry.llm import shard_files
from flowsentry.llm.batches import rows_to_batch
from flowsentry.llm.frames import hash_sample, coalesce_empty, aggregate_for_skew_join
from flowsentry.llm.warc_format import (
    ArchiveWriter,
    Record,
    read_records,
    train_dictionary,
)
from flowsentry.session import ship_package
from flowsentry.sources.scratch import staged

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_MAX_SAMPLE_BYTES = 32 << 10
_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string,"
    " refers_to long, payload binary, file string, offset long"
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1_000,
    sample_records: int = 1_000,
    dictionary_bytes: int = 110 << 10,
    level: int = 3,
    file_bytes: int = 128 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new folder and return its manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the rest as revisits of it. The compression dictionary is trained on
    ``sample_records`` sampled records of up to 32 KiB. Files roll over on reaching ``file_bytes``.

    Null html becomes an empty payload and a null url becomes ``about:blank``; invalid URI
    characters are percent-encoded. Rows tied for the largest id, such as duplicate rows, are all
    written as responses. A page with a null id can be a revisit but never the target of one.
    """
    spark = pages_df.sparkSession
    ship_package(spark)
    folder = shard_files.create_output_folder(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce_empty("html").cast("binary")
    payloads_df = pages_df.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        sha1(payload).alias("digest"),
        F.length(payload).alias("length"),
        payload.alias("payload"),
    )
    sample = payloads_df.filter(
        col("length") + octet_length("url") <= _MAX_SAMPLE_BYTES
    )
    sample_hash = xxhash64("page_id", "url")
    sample = hash_sample(
        sample, sample_hash, sample_records, pages_df.count()
    ).toArrow()
    samples = [
        _build_info_record("", date),
        *(_build_page_record(date, **page) for page in sample.to_pylist()),
    ]
    dictionary = train_dictionary(samples, dictionary_bytes, level)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_idx, first_record in enumerate(records):
            filename = (
                f"part-{TaskContext.get().partitionId():07d}-{file_idx:05d}.warc.zst"
            )
            with shard_files.create_shard(folder, filename) as stream:
                writer = ArchiveWriter(stream, dictionary, level)
                writer.write(_build_info_record(filename, date))
                for record in chain([first_record], records):
                    writer.write(record)
                    if writer.size >= file_bytes:
                        break
            entry = {
                "file": filename,
                "pages": writer.records - 1,
                "bytes": writer.size,
            }
            yield pa.RecordBatch.from_pylist([entry])

    with staged(
        _find_revisits(payloads_df.filter(col("length") >= min_revisit_bytes))
    ) as revisits_df:
        keyed_df = payloads_df.withColumn("page", struct("page_id", "digest"))
        joined_df = keyed_df.join(revisits_df, "page", "left").drop("page")
        shards_df = joined_df.mapInArrow(
            write_partition, "file string, pages long, bytes long"
        )
        return shard_files.commit_manifest(shards_df, folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archived page, including the ``file`` and ``offset`` of its record.

    ``payload_bytes`` and ``payload_digest`` (SHA-1, hex) describe the full payload. For revisits,
    ``payload`` is null and ``refers_to`` holds the response's ``page_id``. The job fails if a
    response payload does not match its digest or a file is missing records.
    """
    return shard_files.read_shards(
        shard_files.read_manifest(spark, folder), _read_file, _RECORD_SCHEMA
    )


def _find_revisits(df: DataFrame) -> DataFrame:
    """Map each ``page`` with a duplicate payload to its ``original`` without shuffling payloads."""
    pages_df = df.select("page_id", "url", "digest")
    original = F.max(struct("page_id", "url")).alias("original")
    originals_df = aggregate_for_skew_join(
        pages_df, "digest", original, count("*").alias("copies")
    )
    duplicates_df = pages_df.join(originals_df.filter("copies > 1"), "digest")
    duplicates_df = duplicates_df.filter(
        ~col("page_id").eqNullSafe(col("original.page_id"))
    )
    return duplicates_df.select(
        struct("page_id", "digest").alias("page"), "original"
    ).distinct()


def _record_id(*parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr(parts)).urn}>"


def _encode_uri(url: str) -> str:
    return quote(url, safe=string.punctuation)


def _build_info_record(filename: str, date: str) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: flowsentry\r\nformat: WARC File Format 1.1\r\n")


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str,
    digest: str,
    length: int,
    payload: bytes,
    original: dict | None = None,
) -> Record:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": str(original["page_id"]),
        }
    return Record(
        fields, b"%b%d\r\n\r\n%b" % (_HTTP_HEADER, length, b"" if original else payload)
    )


def _parse_page_record(record: Record) -> dict:
    fields = record.fields
    http_header, _, payload = record.block.partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": len(payload) if is_response else int(http_header.split()[-1]),
        "payload_digest": digest.hex(),
        "refers_to": None if is_response else int(fields["Refers-To-Page-ID"]),
        "payload": payload if is_response else None,
    }


def _read_file(shard: dict) -> Iterator[pa.RecordBatch]:
    rows = []
    batch_bytes = 0
    remaining_pages = shard["pages"]
    with shard_files.open_shard(shard["address"]) as stream:
        for offset, record in read_records(stream):
            if record.fields["WARC-Type"] != "warcinfo":
                rows.append(
                    _parse_page_record(record)
                    | {"file": shard["file"], "offset": offset}
                )
                batch_bytes, remaining_pages = (
                    batch_bytes + len(record.block),
                    remaining_pages - 1,
                )
            if batch_bytes >= _BATCH_BYTES:
                yield rows_to_batch(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    if remaining_pages:
        raise ValueError(
            f"{shard['address']} does not hold the pages that were written"
        )
    yield rows_to_batch(rows, _RECORD_SCHEMA)
