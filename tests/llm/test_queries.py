"""Tests for the built-in corpus queries on the sample tables."""

import pyarrow.parquet as pq
import pytest

from flowsentry.llm import queries, queries_sql
from tests.comparing import assert_matches_sql


def read_column_by_id(data_dir, table_name, column):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def url_rules(spark, data_dir):
    labelled_df = spark.createDataFrame([], "url string, blocked boolean")
    return queries.url_verdicts(
        queries.read_table(spark, data_dir, "pages"), labelled_df
    )


@pytest.mark.parametrize(
    "query, learned, sql",
    [
        (queries.quality_verdicts, ["kept", "outliers"], queries_sql.QUALITY_MEASURES),
        (queries.archived_pages, [], queries_sql.ARCHIVED_PAGES),
        (url_rules, ["verdict", "block_chance"], queries_sql.MATCHING_URL_RULES),
    ],
    ids=["quality", "archives", "urls"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, learned, sql):
    assert_matches_sql(query(spark, sample_dir).drop(*learned), sql, sample_dir)


def test_finds_all_verbatim_items_with_few_extra_matches(spark, sample_dir):
    items = read_column_by_id(sample_dir, "benchmark", "text").items()
    verbatim_matches = {
        (doc_id, item_id)
        for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items()
        for item_id, item in items
        if item in text
    }
    report_rows = queries.benchmark_contamination(spark, sample_dir).collect()
    actual = {
        (row.doc_id, match.item_id) for row in report_rows for match in row.matches
    }
    assert (
        verbatim_matches
        and verbatim_matches <= actual
        and len(actual) <= 1.1 * len(verbatim_matches)
    )


def test_toxicity_accuracy_on_held_out_labels(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert sum(row.predicted == labels[row.doc_id] for row in held_out) >= 0.95 * len(
        held_out
    )
