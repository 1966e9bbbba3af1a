"""Tests for atomic shard writes: a failed task leaves no partial file visible to readers."""

import pytest

from flowsentry.llm.shard_files import create_shard, open_shard


def test_shard_writes_are_atomic_and_retries_are_idempotent(tmp_path):
    output_uri = f"file:{tmp_path}"
    with pytest.raises(RuntimeError), create_shard(output_uri, "shard") as stream:
        stream.write(b"half")
        raise RuntimeError("made-up loss of an executor")
    assert not list(tmp_path.glob("[!.]*"))
    for _ in range(2):
        with create_shard(output_uri, "shard") as stream:
            stream.write(b"whole")
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["shard"]
    with open_shard(f"{output_uri}/shard") as stream:
        assert stream.read() == b"whole"
