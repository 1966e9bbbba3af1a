"""Tests for lossless WARC round trips and compatibility with the plain Zstandard library."""

import hashlib
import io
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from flowsentry.llm import warc
from flowsentry.llm.warc_format import read_records
from tests.llm.corpora import (
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

HTML_TEMPLATE = (
    f"<html><head><title>{generate_text(60, 0)}</title></head><body>%s</body></html>"
)


def create_pages_df(spark, rows):
    schema = "page_id long, url string, html string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    duplicate_html = HTML_TEMPLATE % generate_text(200, 1)
    refers_to = {
        (1, at_threshold): 30,
        (30, at_threshold): None,
        (-2, at_threshold): 30,
        (None, at_threshold): 30,
        (4, below_threshold): None,
        (5, below_threshold): None,
        (6, None): None,
        (7, ""): None,
        (8, "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"): None,
        (8, duplicate_html): 9,
        (9, duplicate_html): None,
        (None, generate_text(400_000, 2)): None,
    }
    cases = [*refers_to, (8, duplicate_html), (9, duplicate_html)]
    urls = [
        None,
        "",
        "http://a.example/ä b\r\nX: y",
        *["http://a.example/"] * len(cases),
    ]
    rows = [(page_id, url, html) for (page_id, html), url in zip(cases, urls)]
    warc.write_archives(create_pages_df(spark, rows), str(tmp_path))

    expected = []
    for page_id, html in cases:
        payload = (html or "").encode()
        original_id = refers_to[page_id, html]
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        digest = hashlib.sha1(payload).hexdigest()
        expected.append(
            (page_id, record_type, len(payload), digest, original_id, stored_payload)
        )
    records_df = warc.read_archives(spark, str(tmp_path))
    assert collect_sorted_tuples(
        records_df, "page_id", *records_df.columns[2:7]
    ) == sort_rows(expected)
    expected_urls = {
        "about:blank",
        "",
        "http://a.example/%C3%A4%20b%0D%0AX:%20y",
        urls[-1],
    }
    assert {url for (url,) in collect_sorted_tuples(records_df, "url")} == expected_urls


def test_each_record_is_a_zstd_frame_using_embedded_dictionary(spark, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", HTML_TEMPLATE % generate_text(30, n))
        for n in range(600)
    ]
    manifest = warc.write_archives(
        create_pages_df(spark, rows),
        str(tmp_path),
        dictionary_bytes=8_192,
        file_bytes=30_000,
    ).collect()
    assert len(manifest) > 4 and sum(shard.pages for shard in manifest) == 600

    path = Path(tmp_path, max(manifest, key=lambda shard: shard.pages).file)
    content = path.read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + dictionary_size])
    assert magic == 0x184D2A5D and dictionary.dict_id()
    (_, warcinfo), (start, record), (end, _), *_ = read_records(io.BytesIO(content))
    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(content[start:end])
    assert warcinfo.fields["WARC-Type"] == "warcinfo"
    assert decompressed.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and decompressed.endswith(b">\r\n\r\n")
    assert end - start < len(zstandard.compress(decompressed)) / 2
    assert next(read_records(io.BytesIO(content), start)) == (start, record)

    # Simulate truncation within a frame and at a frame boundary.
    for length, message in ((end - 1, "cut short"), (end, "does not hold the pages")):
        path.write_bytes(content[:length])
        with pytest.raises(PythonException, match=message):
            warc.read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_round_trip_without_dictionary_training_data(spark, tmp_path, rows):
    warc.write_archives(create_pages_df(spark, rows), str(tmp_path))
    assert warc.read_archives(spark, str(tmp_path)).count() == len(rows)
