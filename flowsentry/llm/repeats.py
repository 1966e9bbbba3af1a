"""Exact substring deduplication: remove long byte sequences that occur more than once in a corpus.

An index of the whole corpus would not fit in one task, so texts are split into overlapping
passages, keyed so that equal windows share a key (see ``anchors``). Passages with the same key are
indexed together (see ``run_length_index``). Only hashes are shuffled before indexing: a unique key
cannot contain a repeat, and identical passages are deduplicated. A key with too many distinct
passages for one index is split again with longer keys, so no match is lost at any group size.

Passages are considered identical if two independent 64-bit hashes match; all other comparisons are
byte-exact.

Repeated word sequences use the same search, after replacing each word with its 32-bit hash. A given
word count then corresponds to a fixed byte count, regardless of word length.
"""

import re
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)

from flowsentry.llm import anchors, batches
from flowsentry.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_findings,
    coalesce_empty,
    shuffle_partitions,
    repartition_if_small,
    prepare_udf_input,
    aggregate_for_skew_join,
)
from flowsentry.llm.run_length_index import MAX_SYMBOLS, RunLengthIndex
from flowsentry.sources.scratch import stage, staged

_CUT_BYTES = 1 << 20
_INDEX_BYTES = 1 << 18
_GROUP_BYTES = 1 << 19
_BAND_SHRINK = 8
_PASSAGE_KEYS = ["core", "digest"]
_WORD_HASH_DTYPE = np.dtype("<u4")
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    report_words: int | None = None,
    **options: int,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes for each document.

    A byte is removed if it is part of a substring of ``min_bytes`` UTF-8 bytes that also occurs at
    another position, in any document. All occurrences are removed, so no tie-breaking is needed,
    and duplicate rows count as repeats of each other. Null and short texts have nothing removed.
    Null and duplicate ids get no special handling.

    If ``report_words`` is set, ``word_runs`` lists the input's repeats of at least that many words,
    as word offsets. They are reported even if they have too few bytes to be removed.
    """
    findings = find_repeated_spans(documents, min_bytes, **options)
    report_columns = []
    if report_words is not None:
        findings = findings.join(
            repeated_words(documents, report_words, **options), "doc", "full"
        )
        report_columns = [coalesce("finding.runs", array()).alias("word_runs")]
    return join_findings(documents, findings, "left").select(
        "document.doc_id",
        octet_length(coalesce_empty("document.text")).cast("long").alias("n_bytes"),
        coalesce("finding.removed", array()).alias("removed"),
        concat_ws("", _retained_segments()).cast("binary").alias("kept"),
        *report_columns,
    )


def strip_repeated_text(
    documents: DataFrame,
    min_bytes: int = 400,
    min_words: int | None = None,
    **options: int,
) -> DataFrame:
    """Strip repeats (see ``remove_repeats``) from ``text`` and update ``n_chars`` if present.

    If ``min_words`` is set, any sequence of that many words that also occurs at another position is
    removed too, regardless of its byte length. Words are delimited by any run of ASCII whitespace.

    A character split by a span boundary is also removed. Documents left empty are dropped;
    documents without repeats, including those with null text, are returned unchanged.
    """
    spans = find_repeated_spans(documents, min_bytes, **options)
    if min_words is None:
        joined = join_findings(documents, spans, "left")
    else:
        joined = _join_merged_spans(
            documents, spans, repeated_words(documents, min_words, **options)
        )
    valid_segments = transform(
        _retained_segments(),
        lambda segment: coalesce(
            try_validate_utf8(segment), btrim(make_valid_utf8(segment), lit("�"))
        ),
    )
    is_unchanged = col("finding.removed").isNull()
    text = when(is_unchanged, col("document.text")).otherwise(
        concat_ws("", valid_segments)
    )
    n_chars = when(is_unchanged, col("document.n_chars")).otherwise(length(text))
    updated_columns = {"text": text.alias("text"), "n_chars": n_chars.alias("n_chars")}
    columns = [
        updated_columns.get(name, col(f"document.`{name.replace('`', '``')}`"))
        for name in documents.columns
    ]
    return joined.filter(is_unchanged | (text != "")).select(*columns)


def find_repeated_spans(
    documents: DataFrame, min_bytes: int = 400, max_group_bytes: int = _GROUP_BYTES
) -> DataFrame:
    """Return the maximal ``removed`` byte spans, in ascending order, for each ``doc`` with repeats.

    Keys whose distinct passages exceed ``max_group_bytes`` are split without affecting the result.
    """
    return _find_content_repeats(
        _select_contents(documents), min_bytes, max_group_bytes
    )


def repeated_words(
    documents: DataFrame, min_words: int, max_group_bytes: int = _GROUP_BYTES
) -> DataFrame:
    """Return ``runs`` as word offsets for each ``doc`` with repeats of ``min_words`` words."""
    width = _WORD_HASH_DTYPE.itemsize
    hashed = _select_contents(documents).mapInArrow(
        _hash_words, f"{DOCUMENT_KEY}, content binary"
    )
    # Stage the hashes: hashing and splitting in one task would need two Python workers per core.
    with staged(hashed) as hashes:
        spans = _find_content_repeats(
            repartition_if_small(hashes), min_words * width, max_group_bytes
        )
    # A match can extend into an adjacent word's hash by chance, so round its bounds inwards.
    run_expr = f"struct((it.start + {width - 1}) div {width} AS start, it.end div {width} AS end)"
    return spans.selectExpr("doc", f"transform(removed, it -> {run_expr}) AS runs")


def _select_contents(documents: DataFrame) -> DataFrame:
    content = col("text").cast("binary").alias("content")
    return prepare_udf_input(documents).select(document_key().alias("doc"), content)


def _hash_words(contents: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.bounded_batches(contents, "content", _CUT_BYTES):
        hashes = [
            np.fromiter(
                map(xxhash.xxh32_intdigest, content.split()), _WORD_HASH_DTYPE
            ).tobytes()
            for content in batch["content"].to_pylist()
        ]
        yield pa.record_batch(
            {"doc": batch["doc"], "content": pa.array(hashes, pa.binary())}
        )


def _join_merged_spans(
    documents: DataFrame, spans: DataFrame, runs: DataFrame
) -> DataFrame:
    """Like ``join_findings``, but merge the byte ranges of word ``runs`` into ``removed``."""

    @arrow_udf("array<struct<start: int, end: int>>")
    def merge_spans_udf(
        contents: pa.Array, removed: pa.Array, word_runs: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (contents, removed, word_runs))
        return pa.array(list(map(_merge_spans_and_runs, *columns)), _SPANS_TYPE)

    joined = join_findings(documents, spans.join(runs, "doc", "full"), "left")
    content = when(
        col("finding.runs").isNotNull(), coalesce_empty("document.text").cast("binary")
    )
    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it in filters.
    removed = merge_spans_udf.asNondeterministic()(
        content, "finding.removed", "finding.runs"
    )
    finding = struct(removed.alias("removed"))
    return joined.select(
        struct("document.*").alias("document"), finding.alias("finding")
    )


def _merge_spans_and_runs(
    content: bytes | None, spans: list | None, runs: list | None
) -> list | None:
    if runs is None:
        return spans
    word_spans = np.fromiter(
        (word.span() for word in re.finditer(rb"\S+", content)), (np.int32, 2)
    )
    intervals = [(span["start"], span["end"]) for span in spans or []]
    intervals += [
        (word_spans[run["start"], 0], word_spans[run["end"] - 1, 1]) for run in runs
    ]
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    return merged


def _find_content_repeats(
    contents: DataFrame, min_bytes: int, max_group_bytes: int
) -> DataFrame:
    """Run the ``find_repeated_spans`` search on the binary ``content`` of each ``doc``."""
    if not 1 <= min_bytes <= max_group_bytes <= MAX_SYMBOLS // 2 - _INDEX_BYTES:
        raise ValueError(
            "A repeat's length and max_group_bytes must be positive and fit one index"
        )
    texts = _split_sections(contents, min_bytes)
    matches = []
    band = anchors.max_band_width(min_bytes)
    with ExitStack() as stack:
        while True:
            shared = _find_shared_passages(texts, min_bytes, band, stack)
            variants = stack.enter_context(staged(_deduplicate_passages(shared)))
            matches.append(
                shared.join(variants.filter("copies > 1"), _PASSAGE_KEYS, "left_semi")
            )
            unresolved = stack.enter_context(
                staged(_with_content(_filter_unresolved_variants(variants), texts))
            )
            within_limit = col("group_bytes") <= max_group_bytes
            matches.append(
                _find_indexed_matches(unresolved.filter(within_limit), min_bytes)
            )
            texts, band = unresolved.filter(~within_limit), -(-band // _BAND_SHRINK)
            if not texts.count():
                break
        spans = reduce(
            DataFrame.union, (df.select("doc", "start", "length") for df in matches)
        )
        return stage(_merge_spans(spans))


def _split_sections(texts: DataFrame, window: int) -> DataFrame:
    """Split ``content`` into bounded sections at ``start`` offsets, covering each window once."""
    starts = sequence(lit(0), length("content") - window, lit(_CUT_BYTES))
    starts = explode(when(length("content") >= window, starts))
    section = substring("content", col("start") + 1, _CUT_BYTES + window - 1)
    return texts.withColumn("start", starts).withColumn("content", section)


def _find_shared_passages(
    texts: DataFrame, window: int, band: int, stack: ExitStack
) -> DataFrame:
    """Return the passages whose key occurs more than once, staged until ``stack`` is closed."""
    schema = (
        f"{DOCUMENT_KEY}, origin int, start int, length int, core long, digest long"
    )
    split_fn = partial(_cut, window=window, band=band)
    with staged(
        texts.select("doc", "start", "content").mapInArrow(split_fn, schema)
    ) as passages:
        shared_keys = aggregate_for_skew_join(
            passages, "core", count("*").alias("uses")
        ).filter("uses > 1")
        # Rebalance by doc: partitioned by key, a hot key would fill one file and skew the next join.
        shared = passages.join(shared_keys, "core", "left_semi").hint(
            "rebalance", "doc"
        )
        return stack.enter_context(staged(shared))


def _cut(
    texts: Iterator[pa.RecordBatch], window: int, band: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches.bounded_batches(texts, "content", _CUT_BYTES):
        passages = anchors.extract_passages(
            *batches.flat_bytes(batch["content"]), window, band
        )
        origins = batch["start"].to_numpy()[passages.owners]
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(passages.owners),
                "origin": origins,
                "start": (origins + passages.starts).astype(np.int32),
                "length": passages.lengths.astype(np.int32),
                "core": passages.cores,
                "digest": passages.digests,
            }
        )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Return one row per distinct passage, with its occurrence count."""
    location = F.min(struct("doc", "origin", "start", "length")).alias("place")
    counts = passages.groupBy(*_PASSAGE_KEYS).agg(count("*").alias("copies"), location)
    return counts.select(*_PASSAGE_KEYS, "copies", "place.*")


def _filter_unresolved_variants(variants: DataFrame) -> DataFrame:
    """Keep all variants of each key that has at least one passage with no exact duplicate."""
    aggregates = F.min("copies").alias("fewest_copies"), F.sum("length").alias(
        "group_bytes"
    )
    groups = aggregate_for_skew_join(variants, "core", *aggregates)
    return variants.join(groups.filter("fewest_copies = 1"), "core")


def _with_content(passages: DataFrame, texts: DataFrame) -> DataFrame:
    sources = texts.select("doc", col("start").alias("origin"), "content")
    content = substring("content", col("start") - col("origin") + 1, col("length"))
    joined = sources.join(passages, ["doc", "origin"])
    columns = [*_PASSAGE_KEYS, "group_bytes", "doc", "start", content.alias("content")]
    # Duplicate input rows make the join return the same passage more than once.
    return joined.select(*columns).distinct()


def _find_indexed_matches(passages: DataFrame, window: int) -> DataFrame:
    shards = passages.select("core", "doc", "start", "content")
    shards = shards.repartition(shuffle_partitions(passages.sparkSession), "core")
    return shards.sortWithinPartitions("core").mapInArrow(
        partial(_find_long_matches, window=window),
        f"{DOCUMENT_KEY}, start int, length int",
    )


def _find_long_matches(
    passages: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Index complete passage groups and yield spans with matches of at least ``window`` bytes."""
    for batch in batches.align_batches_to_groups(passages, ["core"]):
        bounds = np.append(batches.group_starts(batch, ["core"]), batch.num_rows)
        sizes = np.add.reduceat(
            pc.binary_length(batch["content"]).to_numpy(), bounds[:-1]
        )
        for first, end in batches.bounded_ranges(sizes, _INDEX_BYTES):
            shard = batch.slice(bounds[first], bounds[end] - bounds[first])
            content, offsets = batches.flat_bytes(shard["content"])
            is_repeat = (
                RunLengthIndex.build(content, offsets).matching_statistics() >= window
            )
            continues_run = np.append(False, is_repeat) & np.append(is_repeat, False)
            continues_run[offsets] = False
            starts = np.flatnonzero(is_repeat & ~continues_run[:-1])
            last_positions = np.flatnonzero(is_repeat & ~continues_run[1:])
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            doc_offsets = (
                shard["start"].to_numpy()[row_indices] + starts - offsets[row_indices]
            )
            yield pa.record_batch(
                {
                    "doc": shard["doc"].take(row_indices),
                    "start": doc_offsets.astype(np.int32),
                    "length": (last_positions - starts + window).astype(np.int32),
                }
            )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    end = col("start") + col("length")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = when(col("start") <= prev_max_end, 0).otherwise(1)
    flagged = spans.select(
        "doc", "start", end.alias("end"), is_run_start.alias("opens")
    )
    with_run_ids = flagged.withColumn("run", F.sum("opens").over(doc_window))
    runs = with_run_ids.groupBy("doc", "run").agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return runs.groupBy("doc").agg(sort_array(collect_list("span")).alias("removed"))


def _retained_segments() -> Column:
    """Return the bytes outside the removed spans, as strings that may not be valid UTF-8."""
    content = coalesce_empty("document.text").cast("binary")
    starts = array_prepend(coalesce("finding.removed.end", array()), 0)
    ends = array_append(coalesce("finding.removed.start", array()), length(content))
    return zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
