"""Tests for tokenizer parity and lossless round trips of the range coder and token files."""

import io

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from flowsentry.llm import range_coder, token_files, tokens
from flowsentry.llm.token_files import (
    MAGIC,
    CorruptTokenFileError,
    decode_blocks,
    encode_block,
)
from flowsentry.llm.tokens import Tokenised
from tests.llm.corpora import (
    make_edge_case_rows,
    create_documents_df,
    sort_rows,
    generate_text,
)

FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\x00.,!'#<|>_09aZäÄßµªÿİΣǰ日😀",
    *["\u0301", "\u030c", "J", "'s", "'LL", "The", "word"],
    *["</w>", "<|endoftext|>", "<|ENDOFTEXT|>"],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(
    max_size=20
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_encoding_matches_reference_tokenizer(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(tokens, "_CACHED_PARTS", 50)
    tokenizer_json = (tokenizer_dir / name).read_bytes()
    tokenizer = Tokenizer.from_buffer(tokenizer_json)

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(TEXTS, min_size=1, max_size=8))
    def assert_token_ids_match(texts):
        batch = pa.record_batch(
            {"doc_id": range(len(texts) + 1), "text": ["skipped", *texts]}
        )
        (actual,) = tokens.encode_batches([batch.slice(1)], tokenizer_json, end_id=7)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [
            actual.slice(n, n + 1).ids.tolist() for n in range(len(texts))
        ] == expected

    assert_token_ids_match()


def measure_encoded_bits_per_id(ids, alphabet_size):
    payload = range_coder.encode(ids, alphabet_size)
    assert np.array_equal(range_coder.decode(payload, len(ids), alphabet_size), ids)
    return 8 * len(payload) / len(ids)


@pytest.mark.parametrize("count", [1, 2, 255, 513, 40_001])
@pytest.mark.parametrize("alphabet", [1, 2, 49_408, range_coder.MAX_ALPHABET])
def test_range_coder_round_trip(count, alphabet):
    samples = np.random.default_rng(count).zipf(1.2, count)
    measure_encoded_bits_per_id(
        (alphabet - 1 - samples % alphabet).astype(np.uint32), alphabet
    )


def test_each_context_order_improves_compression():
    rng, count = np.random.default_rng(0), 200_000
    low_cardinality_ids = rng.choice(rng.integers(1_000, size=8), count)
    assert measure_encoded_bits_per_id(low_cardinality_ids, 1_000) < 4
    first_order_ids = np.resize(rng.permutation(1_000), count)
    assert measure_encoded_bits_per_id(first_order_ids, 1_000) < 1
    second_order_ids = np.resize(rng.integers(250, size=3_001), count)
    assert measure_encoded_bits_per_id(second_order_ids, 1_000) < 2
    assert measure_encoded_bits_per_id(rng.integers(1_000, size=count), 1_000) < 10.5


def test_blocks_decode_independently_and_corruption_is_detected():
    ids = np.arange(600, dtype=np.uint32) % 50
    blocks = [Tokenised(pa.array([n]), ids + n, np.array([600])) for n in (1, 2)]
    first, second = map(encode_block, blocks)
    (decoded,) = decode_blocks(io.BytesIO(MAGIC + second))
    assert decoded.doc_ids.to_pylist() == [2] and np.array_equal(decoded.ids, ids + 2)

    # Simulate corruption with bit flips and truncation.
    content = MAGIC + first + second
    bit_flipped = [
        content[:n] + bytes([content[n] ^ 1]) + content[n + 1 :]
        for n in (0, 12, 40, 90)
    ]
    for corrupted in [*bit_flipped, content[:-1], content[:15]]:
        with pytest.raises(CorruptTokenFileError):
            list(decode_blocks(io.BytesIO(corrupted)))


def test_token_files_round_trip_in_doc_id_order(
    spark, tmp_path, tokenizer_path, plain_ids
):
    rows = [
        *((n * 37 % 101, generate_text(n, n)) for n in range(101)),
        *make_edge_case_rows(),
    ]
    output_dir = f"{tmp_path}/token files [1]"
    manifest = token_files.write_token_files(
        create_documents_df(spark, rows),
        output_dir,
        tokenizer_path,
        1,
        block_ids=1_000,
        blocks_per_file=2,
    ).collect()
    assert len(manifest) > 4 and sum(shard.documents for shard in manifest) == len(rows)

    stored_rows = (
        token_files.read_token_files(spark, output_dir).orderBy("start").collect()
    )
    doc_tokens = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sort_rows(doc_tokens) == sort_rows(
        (doc_id, [*plain_ids(text), 1]) for doc_id, text in rows
    )
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_doc_ids]
    end_offsets = np.cumsum([len(token_ids) for _, token_ids in doc_tokens]).tolist()
    assert [row.start + row.n_tokens for row in stored_rows] == end_offsets

    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            create_documents_df(spark, rows), output_dir, tokenizer_path, 1
        )
    (tmp_path / "token files [1]" / manifest[0].file).write_bytes(MAGIC)
    with pytest.raises(PythonException, match="does not hold the ids"):
        token_files.read_token_files(spark, output_dir).collect()


def test_empty_input_round_trip(spark, tmp_path, tokenizer_path):
    token_files.write_token_files(
        create_documents_df(spark, []), str(tmp_path), tokenizer_path, 1
    )
    assert token_files.read_token_files(spark, str(tmp_path)).count() == 0
