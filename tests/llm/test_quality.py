"""Tests for quality measures, quantile sketch accuracy and adaptive thresholds."""

import numpy as np
import pandas as pd
import pytest

from flowsentry.llm import quality, quantile_sketch
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def test_measures_match_hand_computed_values(spark):
    unique_words = [f"w{n:02d}" for n in range(40)]
    cases = {
        None: (0, 0, 0, 0, 0, True),
        " \n\n\x0b": (0, 0, 0, 0, 0, True),
        "a\xa0é #1 <b>\r\nx\n \n \nx\nx \nx": (7, 12, 3, 2, 0, True),
        "a " * 6: (6, 6, 0, 0, 6, True),
        " ".join(unique_words[:10]): (10, 30, 0, 0, 0, False),
        " ".join([*"abcde", *unique_words, *"abcde"]): (50, 130, 0, 0, 10, False),
        " ".join([*"abcde", *unique_words[1:], *"abcde"]): (49, 127, 0, 0, 10, True),
    }
    measures_df = quality.compute_measures(
        create_documents_df(spark, list(enumerate(cases)))
    )
    actual = collect_sorted_tuples(
        measures_df, "doc.doc_id", *quality.MEASURES, "base_failed"
    )
    assert actual == [(n, *expected) for n, expected in enumerate(cases.values())]


def test_merged_sketches_estimate_quantiles_within_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 4_000), np.zeros(1_000))
    values_df = spark.createDataFrame(
        pd.DataFrame({"value": values, "part": np.arange(5_000) % 7})
    )
    partial_sketches_df = quantile_sketch.build_sketch(values_df, ["part"], "value")
    global_sketch_df = quantile_sketch.build_sketch(values_df, [], "value")
    assert sorted(quantile_sketch.merge(partial_sketches_df, []).collect()) == sorted(
        global_sketch_df.collect()
    )
    probabilities = {"a": 0.1, "b": 0.25, "c": 0.5, "d": 0.99, "e": 1.0}
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    estimated = quantile_sketch.estimate_quantiles(
        partial_sketches_df, [], probabilities
    ).first()
    assert estimated == pytest.approx(
        (5_000, *exact), rel=quantile_sketch.RELATIVE_ERROR
    )


@pytest.fixture(scope="module")
def styled(spark):
    """Return three document groups with distinct text styles, plus a few outliers and inliers."""
    plain_texts = [generate_text(120, n) for n in range(300)]
    long_word_texts = [text.replace(" ", "donaudampfer ") for text in plain_texts]
    symbol_heavy_texts = [text.replace(" ", " |", 60) for text in plain_texts]
    rows = [(n, plain_texts[n], "en", "news") for n in range(60)]
    rows += [(n, long_word_texts[n], "de", "news") for n in range(60, 120)]
    rows += [(n, symbol_heavy_texts[n], None, None) for n in range(120, 180)]
    rows += [
        (200, long_word_texts[200], "en", "news"),
        (201, symbol_heavy_texts[201], "en", "news"),
        (202, plain_texts[202], "de", "news"),
        (203, symbol_heavy_texts[203], "en", "tiny source"),
        (204, plain_texts[204], "en", "tiny source"),
        (205, plain_texts[205], "lonely language", None),
        (206, "too short", "en", "news"),
    ]
    return with_conflicting_columns(
        spark.createDataFrame([(*row, 0) for row in rows], DOCUMENTS_SCHEMA)
    )


def test_thresholds_adapt_to_language_and_source(styled):
    rejected_df = quality.evaluate_quality(styled).where("NOT kept")
    assert collect_sorted_tuples(rejected_df, "doc.doc_id", "outliers") == [
        (200, ["word_length"]),
        (201, ["symbols"]),
        (202, ["word_length"]),
        (203, ["symbols"]),
        (206, []),
    ]
    filtered_df = quality.drop_low_quality(styled)
    assert filtered_df.columns == styled.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == sort_rows(
        (n,) for n in [*range(180), 204, 205]
    )


def test_thresholds_are_robust_to_twenty_percent_outliers(spark):
    rows = [
        (n, generate_text(120, n).replace(" ", " |", 0 if n % 5 else 60))
        for n in range(100)
    ]
    rejected_df = quality.evaluate_quality(create_documents_df(spark, rows)).where(
        "NOT kept"
    )
    assert collect_sorted_tuples(rejected_df, "doc.doc_id") == sort_rows(
        (n,) for n in range(0, 100, 5)
    )


def test_thresholds_scale_with_group_spread_and_tolerate_small_counts(spark):
    def build_text(num_words, mean_word_length, symbols=0):
        num_long_words = round(num_words * (mean_word_length - 5))
        return "#" * symbols + " ".join(
            f"{n:05d}" + "x" * (n < num_long_words) for n in range(num_words)
        )

    rows = [(n, build_text(200, 5), "en", "even") for n in range(60)]
    rows += [
        (100 + n, build_text(200, 5 + n % 3 / 5), "en", "varied") for n in range(60)
    ]
    rows += [
        (200, build_text(200, 5.9), "en", "even"),
        (201, build_text(200, 5.9), "en", "varied"),
        (202, build_text(20, 5.9), "en", "even"),
        (203, build_text(17, 5, symbols=2), "en", "even"),
        (204, build_text(17, 5, symbols=1), "en", "even"),
    ]
    evaluated_df = quality.evaluate_quality(
        spark.createDataFrame([(*row, 0) for row in rows], DOCUMENTS_SCHEMA)
    )
    rejected_rows = collect_sorted_tuples(
        evaluated_df.where("NOT kept"), "doc.doc_id", "outliers"
    )
    assert rejected_rows == [(200, ["word_length"]), (203, ["symbols"])]


def test_evaluates_new_batch_against_stored_sketches(styled):
    sketches_df = quality.sketch_signals(
        quality.compute_measures(styled.where("doc_id < 200"))
    )
    evaluated_df = quality.evaluate_quality(
        styled.where("doc_id IN (201, 204)"), earlier_sketches=sketches_df
    )
    assert collect_sorted_tuples(evaluated_df, "doc.doc_id", "kept") == [
        (201, False),
        (204, True),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = make_edge_case_rows()
    expected = sort_rows(
        (doc_id, len((text or "").split()) >= 10) for doc_id, text in rows
    )
    evaluated_df = quality.evaluate_quality(create_documents_df(spark, rows))
    assert collect_sorted_tuples(evaluated_df, "doc.doc_id", "kept") == expected
    assert quality.evaluate_quality(create_documents_df(spark, [])).count() == 0
