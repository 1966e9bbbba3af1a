"""Read and write token files: range-coded token ids in independent, checksummed blocks.

A file is ``MAGIC`` followed by blocks, and all numbers are little-endian:

    header   document count, token count, alphabet size, directory bytes, payload bytes,
             CRC-32 of the token ids (uint32 each)
    body     directory (zlib: doc ids, lengths and null flags, int64 each), then encoded token ids
    trailer  CRC-32 of header and body (uint32)

Each block contains whole documents and can be decoded independently. Documents are sorted by
ascending id across blocks, and across files in file name order.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from flowsentry.llm import range_coder, shard_files, tokens
from flowsentry.llm.batches import bounded_ranges, lengths_to_offsets
from flowsentry.llm.frames import shuffle_partitions, prepare_udf_input
from flowsentry.llm.tokens import Tokenised

MAGIC = b"TOKRC\x00\x01\n"
_HEADER = struct.Struct("<6I")
_TRAILER = struct.Struct("<I")
_IDS_PER_BATCH = 1 << 20


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = 1 << 21,
    blocks_per_file: int = 64,
) -> DataFrame:
    """Tokenise ``doc_id, text`` rows, write them to a new folder, and return the file manifest.

    Each document ends with ``end_id``; null or empty text encodes to just that token. A block is
    flushed once it reaches ``block_ids`` tokens, so a very long document produces a large block.
    Every row is written: null doc ids sort first, and ties on doc id are broken by text hash.
    """
    spark = documents.sparkSession
    folder = shard_files.create_output_folder(spark, folder)
    tokenizer = tokens.broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _gathered(
            tokens.encode_batches(batches, tokenizer.value, end_id), block_ids
        )
        for file_index, first_block in enumerate(blocks):
            name = f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}.tok"
            file_blocks = chain([first_block], islice(blocks, blocks_per_file - 1))
            yield pa.RecordBatch.from_pylist([_write_file(folder, name, file_blocks)])

    sort_keys = [col("doc_id"), xxhash64("text")]
    partitioned = prepare_udf_input(documents).repartitionByRange(
        shuffle_partitions(spark), *sort_keys
    )
    schema = "file string, documents long, tokens long, bytes long"
    shards = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, schema
    )
    return shard_files.commit_manifest(shards, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, global token offset ``start``, ``n_tokens`` and uint32 ``ids`` per document.

    The job fails if a file is corrupt or its token count does not match the manifest.
    """
    token_offset = F.sum("tokens").over(Window.orderBy("file")) - col("tokens")
    manifest = shard_files.read_manifest(spark, folder).withColumn(
        "start", token_offset
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return shard_files.read_shards(manifest, _read_file, schema)


def encode_block(block: Tokenised) -> bytes:
    """Serialise one block as header, body and checksum trailer."""
    doc_ids, ids, lengths = block
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    columns = np.array([doc_ids.fill_null(0).to_numpy(), lengths, null_mask], "<i8")
    directory = zlib.compress(columns)
    alphabet_size = int(ids.max()) + 1
    payload = range_coder.encode(ids, alphabet_size)
    sizes = len(lengths), len(ids), alphabet_size, len(directory), len(payload)
    content = _HEADER.pack(*sizes, zlib.crc32(ids)) + directory + payload
    return content + _TRAILER.pack(zlib.crc32(content))


def decode_blocks(stream: BinaryIO) -> Iterator[Tokenised]:
    """Yield the blocks of one file, verifying checksums before and after decoding each."""
    if stream.read(len(MAGIC)) != MAGIC:
        raise CorruptTokenFileError("Not a token file")
    while header := stream.read(_HEADER.size):
        if len(header) < _HEADER.size:
            raise CorruptTokenFileError("A block header is cut short")
        _, n_tokens, alphabet_size, directory_bytes, payload_bytes, ids_crc = (
            _HEADER.unpack(header)
        )
        body = stream.read(directory_bytes + payload_bytes)
        if stream.read(_TRAILER.size) != _TRAILER.pack(
            zlib.crc32(body, zlib.crc32(header))
        ):
            raise CorruptTokenFileError("A block does not match its checksum")
        directory = np.frombuffer(zlib.decompress(body[:directory_bytes]), "<i8")
        doc_ids, lengths, null_mask = directory.reshape(3, -1)
        ids = range_coder.decode(body[directory_bytes:], n_tokens, alphabet_size)
        if zlib.crc32(ids) != ids_crc:
            raise CorruptTokenFileError("The decoded ids do not match their checksum")
        yield Tokenised(pa.array(doc_ids, mask=null_mask.astype(bool)), ids, lengths)


def _gathered(batches: Iterable[Tokenised], block_ids: int) -> Iterator[Tokenised]:
    buffer, n_tokens = [], 0
    for batch in batches:
        for first, end in bounded_ranges(batch.lengths, block_ids):
            buffer.append(batch.slice(first, end))
            n_tokens += len(buffer[-1].ids)
            if n_tokens >= block_ids:
                yield Tokenised.concat(buffer)
                buffer, n_tokens = [], 0
    if buffer:
        yield Tokenised.concat(buffer)


def _write_file(folder: str, name: str, blocks: Iterable[Tokenised]) -> dict:
    entry = {"file": name, "documents": 0, "tokens": 0, "bytes": 0}
    with shard_files.create_shard(folder, name) as stream:
        entry["bytes"] += stream.write(MAGIC)
        for block in blocks:
            entry["bytes"] += stream.write(encode_block(block))
            entry["documents"] += len(block.lengths)
            entry["tokens"] += len(block.ids)
    return entry


def _read_file(shard: dict) -> Iterator[pa.RecordBatch]:
    position = shard["start"]
    with shard_files.open_shard(shard["address"]) as stream:
        for block in decode_blocks(stream):
            for first, end in bounded_ranges(block.lengths, _IDS_PER_BATCH):
                doc_ids, ids, lengths = block.slice(first, end)
                offsets = lengths_to_offsets(lengths)
                columns = [
                    doc_ids,
                    position + offsets[:-1],
                    lengths,
                    tokens.ids_to_binary_array(ids, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                position += len(ids)
    if position != shard["start"] + shard["tokens"]:
        raise CorruptTokenFileError(
            f"{shard['address']} does not hold the ids that were written"
        )
