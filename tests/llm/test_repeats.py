"""Tests for repeated substring removal and its index, compared with brute-force window counts."""

from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsentry.llm import anchors, queries, repeats
from flowsentry.llm.batches import flat_bytes
from flowsentry.llm.run_length_index import RunLengthIndex
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)


def repetitive_texts(min_length):
    text = st.lists(
        st.sampled_from(b"\x00a\xff"), min_size=min_length, max_size=60
    ).map(bytes)
    return st.lists(text, min_size=1, max_size=6)


def remove_repeats_brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if window_counts[text[pos : pos + window]] > 1:
                removal_mask[pos : pos + window] = b"\x01" * window
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(text), spans, bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )


def assert_matches_brute_force(spark, rows, window, **options):
    result_df = repeats.remove_repeats(
        create_documents_df(spark, rows), window, **options
    )
    assert collect_sorted_tuples(result_df, *result_df.columns) == sort_rows(
        remove_repeats_brute_force(rows, window)
    )


@settings(deadline=None, database=None)
@given(repetitive_texts(1))
def test_matching_statistics_equal_longest_repeat_lengths(texts):
    substring_counts = Counter(
        text[start:end]
        for text in texts
        for start in range(len(text))
        for end in range(start + 1, len(text) + 1)
    )
    expected = [
        sum(
            substring_counts[text[start:end]] > 1
            for end in range(start + 1, len(text) + 1)
        )
        for text in texts
        for start in range(len(text))
    ]
    index = RunLengthIndex.build(*flat_bytes(pa.array(texts)))
    assert index.matching_statistics().tolist() == expected


def test_index_size_is_nearly_constant_for_duplicate_texts():
    text = generate_text(200, 1)
    single_index, duplicated_index = (
        RunLengthIndex.build(*flat_bytes(pa.array([text] * n))) for n in (1, 50)
    )
    assert len(duplicated_index.last_samples) <= len(single_index.last_samples) + 2


@settings(deadline=None, database=None)
@given(repetitive_texts(14), st.integers(1, 14), st.integers(1, 4))
def test_each_window_is_in_one_passage_and_equal_windows_share_a_key(
    texts, window, band_width
):
    texts = [*texts, b"x" + texts[0] + b"yz"]
    band_width = min(band_width, anchors.max_band_width(window))
    passages = anchors.extract_passages(
        *flat_bytes(pa.array(texts)), window, band_width
    )
    positions, keys_by_window = [], {}
    for text_index, start, length, key, _ in zip(*passages):
        for pos in range(start, start + length - window + 1):
            positions.append((text_index, pos))
            assert (
                keys_by_window.setdefault(texts[text_index][pos : pos + window], key)
                == key
            )
    assert positions == [
        (n, pos)
        for n, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]


def test_handles_duplicates_shared_passages_and_edge_cases(spark):
    passage = generate_text(110, 1)
    original = generate_text(900, 2)
    at_threshold = "".join(f"{n:04d}" for n in range(100))
    below_threshold = "".join(f"{n:03x}" for n in range(133))
    rows = [
        (1, f"{generate_text(80, 3)} {passage} {generate_text(70, 4)}"),
        (2, f"{passage}\n{generate_text(200, 5)}"),
        (3, original),
        (4, original),
        (5, original.replace(" ba ", " other ")),
        (6, f"{generate_text(100, 6)} and again {generate_text(100, 6)}"),
        (7, f"A{at_threshold}B"),
        (8, f"C{at_threshold}D"),
        (9, f"A{below_threshold}B"),
        (10, f"C{below_threshold}D"),
        (11, "z" * 401),
        (12, "y" * 400),
        (13, "ab" * 3_000),
        *make_edge_case_rows(),
    ]
    assert_matches_brute_force(spark, rows, 400)


def test_matches_span_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_CUT_BYTES", 333)
    passage = generate_text(300, 1)
    assert_matches_brute_force(
        spark,
        [(1, f"{generate_text(70, 2)} {passage} {passage[:500]}"), (2, passage[99:])],
        400,
    )


def test_matches_do_not_cross_documents(spark):
    assert_matches_brute_force(
        spark, [(1, "0123456789abc"), (2, "defghijklmnop"), (3, "789abcdefghi")], 10
    )


def test_splitting_oversized_group_preserves_matches(spark):
    long_passage = generate_text(14, 7)
    short_passage = generate_text(7, 8)
    rows = [
        (
            n,
            f"{generate_text(9, n)} {long_passage} {generate_text(9, -n - 999)} {short_passage} {n}",
        )
        for n in range(100, 260)
    ]
    assert_matches_brute_force(spark, rows, 50, max_group_bytes=600)


def test_stripping_keeps_valid_utf8_and_drops_emptied_documents(spark):
    shared = "0123456789"
    rows = [
        (1, f"aä{shared}öb"),
        (2, f"cĤ{shared}üd"),
        (3, shared),
        (4, None),
        (5, ""),
        (6, "own"),
    ]
    documents_df = create_documents_df(spark, rows)
    result_df = repeats.strip_repeated_text(documents_df, 10)
    assert result_df.columns == documents_df.columns
    assert collect_sorted_tuples(result_df, "doc_id", "text") == [
        (1, "ab"),
        (2, "cd"),
        *rows[3:],
    ]


def test_strips_both_word_level_and_byte_level_repeats(spark):
    shared = "0123456789ABCDEFGHIJ"
    cases = [
        ("eins ä b c d zwei", "eins  zwei"),
        (f"drei ä\tb\nc  d x{shared}y", "drei  xy"),
        (f"z{shared}", "z"),
        ("e f g h i", "e f g h i"),
        ("e f g, e f g", "e f g, e f g"),
        ("g h i", "g h i"),
        ("so la la la la la ti", "so  ti"),
        (None, None),
        ("ä b c d", ""),
    ]
    documents_df = create_documents_df(
        spark, [(n, text) for n, (text, _) in enumerate(cases)]
    )
    result_df = repeats.strip_repeated_text(documents_df, 20, min_words=4)
    assert result_df.dtypes == documents_df.dtypes
    expected = [
        (n, stripped) for n, (_, stripped) in enumerate(cases) if stripped != ""
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "text") == expected


def test_reports_passages_over_fifty_words_regardless_of_byte_length(spark, tmp_path):
    # Build synthetic passages from numbered words.
    word_counts = ("a", 50), ("b", 51), ("c", 120)
    at_threshold, above_threshold, long_passage = (
        " ".join(f"{prefix}{n}" for n in range(count)) for prefix, count in word_counts
    )
    assert len(above_threshold) < 400 < len(long_passage)
    texts = [
        template.format(text)
        for text in (at_threshold, above_threshold, long_passage)
        for template in ("x {} y", "z\t{}\tw")
    ]
    rows = [*enumerate(texts), (6, None), (7, generate_text(200, 7))]
    create_documents_df(spark, rows).select("doc_id", "text").write.save(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.repeated_passage_removal(spark, str(tmp_path))
    expected = (
        [(0, 0)] * 2 + [(0, 51)] * 2 + [(len(long_passage), 120)] * 2 + [(0, 0)] * 2
    )
    actual = collect_sorted_tuples(result_df, "doc_id", "n_removed", "n_passage_words")
    assert actual == [(doc_id, *counts) for doc_id, counts in enumerate(expected)]


def test_handles_empty_input_and_rejects_zero_window(spark):
    assert_matches_brute_force(spark, [], 400)
    with pytest.raises(ValueError):
        repeats.remove_repeats(create_documents_df(spark, []), 0)
