"""Tests for the corpus pipeline using injected cases. The toxic texts are synthetic."""

import string

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.llm.test_toxicity import make_text

PASSAGE = generate_text(120, 801)
ITEM = generate_text(30, 802)
ORIGINAL = generate_text(2_000, 803)
BEFORE = f"{generate_text(50, 804)} 1"
AFTER = f"2 {generate_text(50, 805)}"
INJECTED_DOCUMENTS = [
    (1_000, f"{generate_text(200, 806)} dunce and nitwit"),
    (1_001, ORIGINAL),
    (1_002, ORIGINAL),
    (1_003, f"{ORIGINAL} more"),
    (1_004, BEFORE + PASSAGE),
    (1_005, PASSAGE + AFTER),
    (1_006, f"{generate_text(90, 807)} {ITEM} {generate_text(10, 808)}"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *((n, make_text(n)) for n in range(300)),
        *INJECTED_DOCUMENTS,
        *make_edge_case_rows(),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    tables = {
        "documents": create_documents_df(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(0, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_packed_sequences_reflect_every_stage(spark, corpus_dir, plain_ids):
    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        ids = token_ids_by_doc.setdefault((piece.doc_id, piece.doc_tokens), [])
        ids += np.frombuffer(piece.ids, "<u4").tolist()
    edge_case_rows = make_edge_case_rows()
    expected = [(n, make_text(n)) for n in range(300) if n % 5]
    expected += [(1_001, ORIGINAL), (1_004, BEFORE), (1_005, AFTER)]
    expected += [
        edge_case_rows[0],
        edge_case_rows[3],
        edge_case_rows[5],
        *edge_case_rows[7:],
    ]
    actual = sort_rows((doc_id, ids) for (doc_id, _), ids in token_ids_by_doc.items())
    assert actual == sort_rows(
        (doc_id, [*plain_ids(text), 2]) for doc_id, text in expected
    )


def test_removing_repeated_passages_updates_n_chars(spark, corpus_dir):
    documents_df = create_documents_df(spark, INJECTED_DOCUMENTS[4:6])
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, documents_df, corpus_dir
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "n_chars") == [
        (1_004, len(BEFORE)),
        (1_005, len(AFTER)),
    ]


def test_removes_only_repeated_passages_over_fifty_words(spark, corpus_dir):
    long_passage = generate_text(51, 810)
    single_letter_passage = " ".join(string.ascii_letters[:51])
    short_passage = generate_text(50, 811)
    assert len(single_letter_passage) == 101 and all(
        len(passage.encode()) < 390 for passage in (long_passage, short_passage)
    )
    rows = [
        (n, f"{n} {passage} {n}")
        for n, passage in enumerate(
            [long_passage, single_letter_passage, short_passage] * 2
        )
    ]
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, create_documents_df(spark, rows), corpus_dir
    )
    expected = [(n, text if short_passage in text else f"{n}  {n}") for n, text in rows]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == expected


def test_stages_handle_empty_input_and_preserve_document_schema(spark, corpus_dir):
    empty_df = create_documents_df(spark, [])
    results = [
        stage(spark, empty_df, corpus_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert [result.count() for result in results] == [0] * 5
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
