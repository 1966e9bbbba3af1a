"""Read and write WARC 1.1 records in Zstandard archives with an embedded dictionary.

An archive starts with a skippable frame containing the dictionary. Each record is then compressed
in a separate frame, which allows random access by offset.
"""

import struct
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Magic number of the skippable frame that the WARC Zstandard spec reserves for a dictionary.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_BLANK_LINE = b"\r\n\r\n"
_MIN_SAMPLES = 32
_READ_BYTES = 1 << 15


class Record(NamedTuple):
    """A WARC record's header fields (excluding ``Content-Length``) and content block."""

    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        lines = [f"{name}: {value}" for name, value in self.fields.items()]
        header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(self.block)}"])
        return b"".join([header.encode(), _BLANK_LINE, self.block, _BLANK_LINE])

    @classmethod
    def from_bytes(cls, data: bytes) -> "Record":
        header, _, body = data.partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields.pop("Content-Length"))
        if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
            raise ValueError("Not a whole WARC record")
        return cls(fields, body[:length])


def train_dictionary(records: Sequence[Record], size: int, level: int) -> bytes:
    """Train a dictionary of at most ``size`` bytes, repeating records if the trainer needs more."""
    samples = [record.to_bytes() for record in records] * -(
        -_MIN_SAMPLES // len(records)
    )
    return zstandard.train_dictionary(size, samples, k=512, d=8, level=level).as_bytes()


class ArchiveWriter:
    """Writes the dictionary frame to a stream, followed by one checksummed frame per record."""

    def __init__(self, stream: BinaryIO, dictionary: bytes, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        header = _FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(dictionary))
        self.size = stream.write(header + dictionary)
        self.records = 0

    def write(self, record: Record) -> None:
        self.size += self._stream.write(self._compressor.compress(record.to_bytes()))
        self.records += 1


def read_records(
    stream: BinaryIO, offset: int | None = None
) -> Iterator[tuple[int, Record]]:
    """Yield (offset, record) pairs from an archive, starting at ``offset`` if given."""
    magic, size = _FRAME_HEADER.unpack(stream.read(_FRAME_HEADER.size))
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("The archive does not begin with a dictionary")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(stream.read(size))
    )
    if offset is not None:
        stream.seek(offset)
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        offset = stream.tell() - len(buffer)
        frame = decompressor.decompressobj()
        parts = [frame.decompress(buffer)]
        while not frame.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise ValueError(f"The record at offset {offset} is cut short")
            parts.append(frame.decompress(chunk))
        buffer = frame.unused_data
        yield offset, Record.from_bytes(b"".join(parts))
