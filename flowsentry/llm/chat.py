"""Render conversations with a chat template, using columnar writes into a single buffer."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor

from flowsentry.llm import batches
from flowsentry.llm.frames import broadcast_if_small, coalesce_empty
from flowsentry.session import ship_package
from flowsentry.sources.scratch import stage

TURNS_PER_PART = 1_024
_PART_KEYS = ["conv_id", "part"]
_FORMATTED_SCHEMA = "conv_id long, part long, formatted string, loss_mask array<struct<start: long, end: long>>"
_COPY_BATCH_SIZE = 1 << 20
_TEXT_SEGMENT = 3


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``separator``, text, ``closing`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of each marker. This prevents content from being parsed as a marker, and removing
    the escape backslashes restores the original.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        # Markers of this form cannot overlap each other or be completed by adjacent content.
        if len({m for m in self.markers if re.fullmatch(r"<[^<>\\]+>", m)}) < len(
            self.markers
        ):
            raise ValueError(
                "Markers must differ and look like <name>, without a backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def escape(self, contents: pa.Array) -> pa.Array:
        """Escape backslashes and markers in an array of roles or texts."""
        contents = pc.replace_substring(contents, "\\", "\\\\")
        for marker in self.markers:
            contents = pc.replace_substring(contents, marker, f"<\\{marker[1:]}")
        return contents

    @staticmethod
    def unescape(escaped: str) -> str:
        """Restore the original role or text from its escaped form."""
        return re.sub(r"\\(.)", r"\1", escaped, flags=re.DOTALL)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a formatted conversation."""
        for turn in formatted.split(f"{self.closing}\n")[:-1]:
            role, text = turn.removeprefix(self.opening).split(self.separator)
            yield self.unescape(role), self.unescape(text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` in turn order.

    Returns ``conv_id``, ``part``, the ``formatted`` text and its ``loss_mask``: the ``start`` and
    ``end`` code point offsets of each text from a trained role. To bound task memory and row size,
    conversations are split into parts of ``turns_per_part`` turn numbers. Concatenating the parts
    in ascending order gives the full conversation. Most conversations only have part 0.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one
    conversation. Rows with a null turn number come last, in the null part. Ties on turn number are
    broken by role and text, and duplicate rows are rendered as duplicate turns.
    """
    ship_package(turns.sparkSession)
    df = turns.select(
        col("conv_id").cast("long"),
        _part_index(turns_per_part).alias("part"),
        "turn",
        coalesce_empty("role").alias("role"),
        coalesce_empty("text").alias("text"),
    )
    sorted_df = df.repartition(*_PART_KEYS).sortWithinPartitions(*df.columns)
    return sorted_df.mapInArrow(partial(_format, template=template), _FORMATTED_SCHEMA)


def split_by_conversation_length(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> tuple[DataFrame, DataFrame]:
    """Split turns into conversations that only have part 0 and all other conversations.

    Conversations in the first group format to a single row and can be read without a shuffle.
    Only the second group has parts to merge. The split reads IDs and turn numbers, but no text.
    """
    overflow_turns = turns.filter(~_part_index(turns_per_part).eqNullSafe(0))
    long_ids = stage(overflow_turns.select("conv_id").distinct())
    long_ids = broadcast_if_small(long_ids, long_ids.count()).alias("long")
    is_long = col("turns.conv_id").eqNullSafe(col("long.conv_id"))
    turns = turns.select("conv_id", "turn", "role", "text").alias("turns")
    return turns.join(long_ids, is_long, "left_anti"), turns.join(
        long_ids, is_long, "left_semi"
    )


def _part_index(turns_per_part: int) -> Column:
    return floor(col("turn") / turns_per_part)


def _format(
    turns: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    for batch in batches.align_batches_to_groups(turns, _PART_KEYS):
        segments = [
            pa.repeat(template.opening, batch.num_rows),
            template.escape(batch["role"]),
            pa.repeat(template.separator, batch.num_rows),
            template.escape(batch["text"]),
            pa.repeat(f"{template.closing}\n", batch.num_rows),
        ]
        bounds = np.append(batches.group_starts(batch, _PART_KEYS), batch.num_rows)
        is_trained = pc.is_in(
            batch["role"], pa.array(template.trained_roles, batch["role"].type)
        )
        yield pa.record_batch(
            {
                **{key: batch[key].take(bounds[:-1]) for key in _PART_KEYS},
                "formatted": _assemble(segments, bounds),
                "loss_mask": _loss_mask(
                    segments, bounds, pc.indices_nonzero(is_trained).to_numpy()
                ),
            }
        )


def _assemble(segments: list[pa.Array], bounds: np.ndarray) -> pa.Array:
    """Interleave the segment columns by turn, producing one string per range in ``bounds``."""
    sources = [batches.flat_bytes(segment) for segment in segments]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in sources])
    output_offsets = batches.lengths_to_offsets(lengths.ravel())
    buffer = pa.allocate_buffer(output_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    starts = output_offsets[:-1].reshape(lengths.shape)
    for (content, offsets), segment_starts, segment_lengths in zip(
        sources, starts.T, lengths.T
    ):
        for start, end in batches.bounded_ranges(segment_lengths, _COPY_BATCH_SIZE):
            indices = batches.ragged_range(
                segment_starts[start:end], segment_lengths[start:end]
            )
            output[indices] = content[offsets[start] : offsets[end]]
    string_offsets = pa.py_buffer(output_offsets[bounds * len(segments)])
    strings = pa.LargeStringArray.from_buffers(len(bounds) - 1, string_offsets, buffer)
    return strings.cast(pa.string())


def _loss_mask(
    segments: list[pa.Array], bounds: np.ndarray, trained_rows: np.ndarray
) -> pa.Array:
    lengths = np.column_stack(
        [pc.utf8_length(segment).to_numpy() for segment in segments]
    )
    starts = batches.lengths_to_offsets(lengths.ravel())[:-1].reshape(lengths.shape)
    string_starts = np.repeat(starts[bounds[:-1], 0], np.diff(bounds))
    text_starts = (starts[:, _TEXT_SEGMENT] - string_starts)[trained_rows]
    spans = pa.StructArray.from_arrays(
        [text_starts, text_starts + lengths[trained_rows, _TEXT_SEGMENT]],
        ["start", "end"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(trained_rows, bounds).astype(np.int32), spans
    )
