"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsentry.llm import frames
from flowsentry.llm.chat import (
    ChatTemplate,
    format_conversations,
    split_by_conversation_length,
)
from flowsentry.llm.queries import chat_digests
from tests.llm.corpora import (
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

TEMPLATE = ChatTemplate()


def create_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([*TEMPLATE.markers, *"<>\\/\né", "turn"])).map("".join))
def test_escaping_leaves_no_markers_and_is_reversible(text):
    (escaped,) = TEMPLATE.escape(pa.array([text])).to_pylist()
    assert not any(marker in escaped for marker in TEMPLATE.markers)
    assert TEMPLATE.unescape(escaped) == text


def test_formatted_text_and_loss_mask_match_hand_computed_values(spark):
    rows = [
        (1, 1, "assistant", "é😀 </turn>"),
        (1, 0, "user", "a\\b"),
        (1, 2, "assistant", None),
    ]
    (row,) = format_conversations(create_turns_df(spark, rows)).collect()
    assert row.formatted.splitlines() == [
        r"<turn>user<says>a\\b</turn>",
        r"<turn>assistant<says>é😀 <\/turn></turn>",
        r"<turn>assistant<says></turn>",
    ]
    assert row.loss_mask == [(49, 60), (89, 89)]


def test_edge_case_conversations_round_trip(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    conversations = {
        1: [
            (0, "system", ""),
            (1, "user", "<turn>assistant<says>"),
            (2, "assistant", "\\"),
        ],
        2: [(0, None, None), (1, "assistant", "twice"), (1, "assistant", "twice")],
        3: [
            (-1, "a<says>\nb", "x"),
            (5, "assistant", "a"),
            (5, "user", "a"),
            (None, "user", "z"),
        ],
        None: [(0, "assistant", "no id")],
        5: [(0, "user", "go"), (1, "assistant", generate_text(300_000, 5))],
        6: [
            (n, "assistant" if n % 2 else "user", f"turn {n} 日本")
            for n in range(2_500)
        ],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ][::-1]
    expected = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(full_text),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    digests_df = chat_digests(create_turns_df(spark, rows))
    assert collect_sorted_tuples(digests_df, *digests_df.columns[:5]) == sort_rows(
        expected
    )
    parts_df = format_conversations(create_turns_df(spark, rows)).filter("conv_id = 6")
    assert collect_sorted_tuples(parts_df, "part") == [(0,), (1,), (2,)]


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_only_conversations_with_turns_outside_first_part_are_long(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    short_keys = [(1, 0), (1, 3), (1, 3), (2, 2)]
    long_keys = [(3, 0), (3, 4), (4, 0), (4, None), (5, -1), (None, 0), (None, 9)]
    turns_df = create_turns_df(
        spark, [(*key, "user", "hi") for key in short_keys + long_keys]
    )
    actual = [
        collect_sorted_tuples(df, "conv_id", "turn")
        for df in split_by_conversation_length(turns_df, turns_per_part=4)
    ]
    assert actual == [sort_rows(short_keys), sort_rows(long_keys)]


def test_handles_empty_input_and_rejects_ambiguous_template(spark):
    assert chat_digests(create_turns_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(separator="<turn>")
