"""Tests for aligning Arrow batches to group boundaries."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from flowsentry.llm.batches import align_batches_to_groups


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.integers(0, 4), max_size=40), st.integers(1, 9))
def test_groups_are_not_split_and_batch_size_is_bounded(keys, batch_size):
    keys = sorted(keys, key=repr)
    table = pa.table({"key": pa.array(keys, pa.int64())})
    input_batches = [batch for batch in table.to_batches(batch_size) if len(batch)]
    actual = [
        batch["key"].to_pylist()
        for batch in align_batches_to_groups(input_batches, ["key"])
    ]
    assert sum(actual, []) == keys and sum(len(set(batch)) for batch in actual) == len(
        set(keys)
    )
    assert all(len(batch) <= batch.count(batch[0]) + batch_size for batch in actual)
