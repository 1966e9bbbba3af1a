"""Tests for the toxicity model's gradients and held-out accuracy. All toxic texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from flowsentry.llm import gru, toxicity
from flowsentry.llm.toxicity_model import Settings, Windows, Words, toxic_affinity
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

INSULTS = ["nitwit", "blockhead", "dunce", "numbskull"]


def create_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


def make_text(seed):
    """Generate a text, inserting two insults if the seed is a multiple of five."""
    rng = random.Random(seed)
    words = generate_text(20 + seed % 150, seed).split()
    for _ in range(2 * (seed % 5 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: weight.astype(float)
        for name, weight in gru.initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    labels = np.array([1.0, 0, 0, 1])
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]

    def compute_loss():
        logits = gru.logits(weights, inputs, mask)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    d_weights, d_inputs = gru.gradients(weights, inputs, mask, labels)
    assert d_weights.keys() == weights.keys() and not d_inputs[3:, :, 1].any()
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], d_weights[name]) for name in d_weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-5
            )


@pytest.mark.parametrize("count", [0, 1, 32, 33, 56, 57, 1_000])
def test_windows_overlap_and_cover_every_word(count):
    _, starts, lengths = Windows.of(Words.of(pa.array(["word, " * count])), Settings())
    assert starts[0] == 0 and starts[-1] + lengths[-1] == max(count, 1)
    assert (starts[1:] < (starts + lengths)[:-1]).all()


def test_pooling_matches_pairwise_brute_force():
    word_counts = [200, 0, 33, 64, 1, 80, 57, 500, 32]
    windows = Windows.of(
        Words.of(pa.array(["word " * count for count in word_counts])), Settings()
    )
    logits = np.random.default_rng(0).normal(0, 5, len(windows.starts))
    for text_index, (max_logit, recurrence) in enumerate(
        zip(*windows.pooled(logits), strict=True)
    ):
        text_windows = list(
            zip(
                windows.starts[windows.owners == text_index],
                logits[windows.owners == text_index],
            )
        )
        disjoint_pair_mins = [
            min(a, b)
            for start_a, a in text_windows
            for start_b, b in text_windows
            if start_b >= start_a + 32
        ]
        assert max_logit == max(logit for _, logit in text_windows)
        assert recurrence == pytest.approx(
            np.log1p(np.exp(max(disjoint_pair_mins, default=-np.inf) + 3))
        )


def test_affinity_is_high_for_cooccurring_insults_and_low_for_near_duplicate_boilerplate():
    clean_texts = [generate_text(30, n) for n in range(200)]
    paired_insults = [
        f"{generate_text(15, 300 + n)} nitwit {generate_text(15, 400 + n)} dunce"
        for n in range(8)
    ]
    near_duplicates = [
        f"the lighthouse keeper dunce {generate_text(3, 500 + n)}" for n in range(20)
    ]
    words = Words.of(pa.array(clean_texts + paired_insults + near_duplicates))
    affinities = dict(
        zip(words.distinct.to_pylist(), toxic_affinity(words, np.arange(228) >= 200))
    )
    assert (
        affinities["nitwit"] > 0.9
        and affinities["dunce"] > 0.9
        and affinities["lighthouse"] < 0.1
    )


@pytest.fixture(scope="module")
def documents(spark):
    return create_documents_df(
        spark, [*((n, make_text(n)) for n in range(700)), *make_edge_case_rows()]
    )


@pytest.fixture(scope="module")
def model(spark, documents):
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (9_000, 0),
        (9_003, 0),
        (123_456, 1),
    ]
    return toxicity.fit_toxicity(
        documents, create_labels_df(spark, labels + edge_case_labels)
    )


def test_classifies_held_out_documents_accurately(documents, model):
    scores = toxicity.score_toxicity(
        documents.filter("doc_id BETWEEN 400 AND 699"), model
    ).collect()
    assert sum((score >= 0.5) != (doc_id % 5 == 0) for doc_id, score in scores) <= 3


def test_detects_insults_in_long_texts_and_unseen_spellings(model):
    long_text = generate_text(40_000, 1)
    texts = [
        long_text,
        f"{long_text} you DUNCE, you nitwit!",
        f"{generate_text(9, 2)} blockheads and numbskulls",
    ]
    assert (model.score(pa.array(texts)) >= 0.5).tolist() == [False, True, True]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    rows = make_edge_case_rows()
    documents_df = create_documents_df(spark, [*rows, (None, make_text(5))])
    filtered_df = toxicity.drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns and collect_sorted_tuples(
        filtered_df, "doc_id", "text"
    ) == sort_rows(rows)
    scores = dict(toxicity.score_toxicity(documents_df, model).collect())
    assert 0 <= scores[9_000] == scores[9_001] == scores[9_002] < 0.5
    assert toxicity.score_toxicity(create_documents_df(spark, []), model).count() == 0


def test_training_sample_is_bounded_and_independent_of_row_order(
    spark, documents, monkeypatch
):
    monkeypatch.setattr(
        toxicity, "_train_on_an_executor", lambda df, _: sorted(df.collect())
    )
    labels_df = create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(700)])
    sample = toxicity.fit_toxicity(documents, labels_df, max_per_label=30)
    assert sorted(row.toxic for row in sample) == [0] * 30 + [1] * 30
    assert (
        toxicity.fit_toxicity(documents.repartition(5), labels_df, max_per_label=30)
        == sample
    )
    sample = toxicity.fit_toxicity(documents, labels_df, max_bytes_per_label=5_000)
    assert 5_000 < sum(len(row.text.encode()) for row in sample) <= 10_000


def test_training_sample_deduplicates_texts(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "_train_on_an_executor", lambda df, _: sorted(df.collect())
    )
    rows = [(n, make_text(5 * n)) for n in range(40)]
    duplicates = [*rows, *((n, make_text(0)) for n in range(40, 1_000))]
    labels_df = create_labels_df(spark, [*((n, 1) for n in range(999)), (999, 0)])
    sample = toxicity.fit_toxicity(
        create_documents_df(spark, rows + duplicates), labels_df, max_per_label=30
    )
    assert (
        len({row.text for row in sample}) == 30
        and [row.toxic for row in sample] == [1] * 30
    )
    assert (
        toxicity.fit_toxicity(
            create_documents_df(spark, rows), labels_df, max_per_label=30
        )
        == sample
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_model_trained_without_toxic_examples_drops_no_documents(
    spark, documents, labels
):
    model = toxicity.fit_toxicity(documents, create_labels_df(spark, labels))
    assert toxicity.drop_toxic(documents, model).count() == documents.count()
