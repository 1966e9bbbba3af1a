"""Tests for cutting-stock plans against known optima and exact round trips of packed documents."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest

from flowsentry.llm import cutting_stock, packing
from tests.llm.corpora import make_edge_case_rows, create_documents_df, generate_text


def build_histogram(counts, capacity):
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    return histogram


def test_knapsack_finds_best_pattern_for_each_size():
    sizes, capacity = np.array([3, 5, 7, 11]), 23
    feasible_patterns = np.array(
        [p for p in product(range(8), repeat=4) if sizes @ p <= capacity]
    )
    for prices in np.random.default_rng(0).uniform(-0.2, 1, (30, 4)):
        patterns = cutting_stock.best_patterns(sizes, prices, capacity)
        assert (patterns @ sizes <= capacity).all() and patterns.diagonal().all()
        optimal_values = [
            (feasible_patterns[feasible_patterns[:, i] > 0] @ prices).max()
            for i in range(4)
        ]
        assert patterns @ prices == pytest.approx(optimal_values)


def test_lp_relaxation_reaches_textbook_optimum():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    _, usage = cutting_stock.solve_relaxation(sizes, demand, 100, gap=0)
    assert usage.sum() == pytest.approx(452.25, abs=1e-3)


def test_column_generation_beats_first_fit_decreasing():
    # First-fit decreasing needs 11,000 bins for these pieces; the optimum fills 9,000 exactly.
    histogram = build_histogram({51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}, 100)
    assert cutting_stock.plan_cutting(histogram).bins == 9_000


@pytest.mark.parametrize("scale", [1, 10**8])
def test_plan_has_one_slot_per_piece_at_any_scale(scale):
    lengths = (
        np.random.default_rng(1).lognormal(6.5, 0.9, 5_000).clip(1, 4_096).astype(int)
    )
    plan = cutting_stock.plan_cutting(
        build_histogram(Counter(lengths.tolist()), 4_096) * scale
    )
    assert (plan.patterns @ plan.sizes <= 4_096).all()
    demand = np.bincount(np.searchsorted(plan.sizes, lengths)) * scale
    assert np.array_equal(plan.repeats @ plan.patterns, demand)
    assert plan.bins <= 1.01 * scale * lengths.sum() / 4_096


def validate_and_group_sequences(pieces, rows, tokenize, capacity):
    """Assert each token is packed exactly once with no gaps; return pieces grouped by sequence."""
    expected = Counter()
    actual = Counter()
    sequences = defaultdict(list)
    for doc_id, text in rows:
        ids = [*tokenize(text), 2]
        expected.update((doc_id, len(ids), *entry) for entry in enumerate(ids))
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.length, piece.ids_crc32) == (len(ids), zlib.crc32(piece.ids))
        actual.update(
            (piece.doc_id, piece.doc_tokens, *entry)
            for entry in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id].append(piece)
    assert actual == expected
    for sequence_pieces in sequences.values():
        *offsets, end = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.02 * expected.total() / capacity + 2.1
    return sequences


def test_packs_each_token_once_regardless_of_row_order(
    spark, tokenizer_path, plain_ids
):
    rows = [
        (n, generate_text(n * 7 % 150, n) if n % 3 else "a hot copy")
        for n in range(300)
    ]
    rows += make_edge_case_rows()
    packed_df = packing.pack_documents(
        create_documents_df(spark, rows), tokenizer_path, 2, capacity=256
    )
    pieces = packed_df.collect()
    sequences = validate_and_group_sequences(pieces, rows, plain_ids, 256)
    assert all(
        piece.length == piece.doc_tokens for piece in pieces if piece.doc_tokens <= 256
    )

    repacked_df = packing.pack_documents(
        create_documents_df(spark, rows[::-1]), tokenizer_path, 2, capacity=256
    )
    assert Counter(repacked_df.drop("ids").collect()) == Counter(
        piece[:-1] for piece in pieces
    )

    for row in packing.assemble_sequences(packed_df, 256, pad_id=9).collect():
        content = b"".join(piece.ids for piece in sequences[row.sequence_id])
        padding = 0 if row.n_tokens.bit_count() == 1 else 256 - row.n_tokens
        assert row.ids == content + b"\x09\0\0\0" * padding


def test_splits_documents_just_over_half_capacity(spark, tokenizer_path, plain_ids):
    rows = [(n, "the " * 33) for n in range(200)]
    packed_df = packing.pack_documents(
        create_documents_df(spark, rows), tokenizer_path, 2, capacity=64
    )
    validate_and_group_sequences(packed_df.collect(), rows, plain_ids, 64)


def test_handles_empty_input(spark, tokenizer_path):
    assert (
        packing.pack_documents(
            create_documents_df(spark, []), tokenizer_path, 2
        ).count()
        == 0
    )
