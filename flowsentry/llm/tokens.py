"""Encode text as little-endian uint32 token ids using a ``tokenizers`` file."""

import json
import os
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from flowsentry.llm.batches import bounded_batches, lengths_to_offsets
from flowsentry.sources import files

ID_BYTES = 4
MAX_TOKENIZER_BYTES = 64 << 20
_TEXT_BYTES_PER_BATCH = 5 << 20
_CACHED_PARTS = 250_000

# Normalizer and pre-tokenizer config of word-level BPE tokenizers. With this config, no token spans
# whitespace, and a run of letters is encoded independently of its trailing punctuation.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_SPLITS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_END = "</w>"
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))


class Tokenised(NamedTuple):
    """A batch of documents with their token ids concatenated into one flat array."""

    doc_ids: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    def slice(self, first: int, end: int) -> "Tokenised":
        """Return the documents in the index range ``[first, end)``."""
        start, stop = lengths_to_offsets(self.lengths)[[first, end]]
        return Tokenised(
            self.doc_ids[first:end], self.ids[start:stop], self.lengths[first:end]
        )

    @classmethod
    def concat(cls, batches: Iterable["Tokenised"]) -> "Tokenised":
        """Concatenate the batches in order."""
        doc_ids, ids, lengths = zip(*batches)
        return cls(
            pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(lengths)
        )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the URI of a tokenizer in ``folder``, defaulting to the local ``TOKENIZER_DIR``."""
    if folder is None and "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition so executors do not need a copy of the file."""
    if files.size_in_bytes(spark, path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return spark.sparkContext.broadcast(files.read(spark, path))


def encode_batches(
    batches: Iterable[pa.RecordBatch], definition: bytes, end_id: int
) -> Iterator[Tokenised]:
    """Encode ``doc_id, text`` without special tokens, and append ``end_id`` to each document."""
    for batch in bounded_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        encoded = _build_encoder(definition).encode(batch["text"].cast(pa.string()))
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        yield Tokenised(batch["doc_id"], ids, np.diff(offsets) + 1)


def ids_to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the token ids between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * ID_BYTES).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class _TextEncoder:
    """Encoder that passes full texts directly to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _encode_texts(self._tokenizer, texts.to_pylist())


class _WordEncoder:
    """Caching encoder for word-level tokenizers. Yields the same ids, tokenising only cache misses."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._merger = Tokenizer(tokenizer.model)
        self._merger.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        normalizer = tokenizer.normalizer
        self._spellings = list(map(chr, range(256)))
        for letter in _LATIN_LETTERS:
            self._spellings[ord(letter)] = pre_tokenize(
                normalizer.normalize_str(letter)
            )[0][0]
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [n for token, n in vocabulary.items() if token.endswith(_WORD_END)]
        ] = True
        self._parts = pa.array([""])
        self._ids = _encode_texts(tokenizer, [""])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(word_lists.offsets), encoded.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Look up Latin letters and trailing punctuation separately, and other words unsplit."""
        suffixes = pc.utf8_ltrim(words, _LATIN_LETTERS)
        is_latin = pc.equal(pc.ascii_ltrim(suffixes, string.punctuation), "")
        prefixes = pc.if_else(
            is_latin, pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation)), ""
        )
        # Frequent parts tend to be cached early, so evict the newest entries.
        cached = self._parts[:_CACHED_PARTS]
        cached_ids = self._ids[:_CACHED_PARTS]
        parts = pa.concat_arrays(
            [cached, prefixes, pc.if_else(is_latin, suffixes, words)]
        )
        parts = parts.dictionary_encode()
        part_indices = parts.indices.to_numpy()[len(cached) :].reshape(2, -1)
        letters_end = max(len(cached), part_indices[0].max() + 1)
        self._parts = parts.dictionary
        letter_ids = self._encode_letters(self._parts[len(cached) : letters_end])
        other_ids = _encode_texts(
            self._tokenizer, self._parts[letters_end:].to_pylist()
        )
        self._ids = pa.concat_arrays([cached_ids, letter_ids, other_ids])
        paired_ids = self._ids.take(part_indices.T.ravel())
        return pa.ListArray.from_arrays(
            paired_ids.offsets.to_numpy()[::2], paired_ids.values
        )

    def _encode_letters(self, runs: pa.Array) -> pa.ListArray:
        lines = map(" ".join, batched(runs.to_numpy(zero_copy_only=False), 64))
        ids = _encode_texts(
            self._merger, [line.translate(self._spellings) for line in lines]
        ).values
        ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)


@lru_cache(maxsize=1)
def _build_encoder(definition: bytes) -> _TextEncoder | _WordEncoder:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already uses every core.
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    settings = json.loads(definition)
    is_word_level = (
        (settings["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and (settings["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_LEVEL_SPLITS
        and settings["model"].get("end_of_word_suffix") == _WORD_END
        and not settings["model"].get("dropout")
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in settings["added_tokens"]
        )
        and all(
            symbol + _WORD_END in settings["model"]["vocab"]
            for symbol in pre_tokenizers.ByteLevel.alphabet()
        )
    )
    return _WordEncoder(tokenizer) if is_word_level else _TextEncoder(tokenizer)


def _encode_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> pa.ListArray:
    id_lists = [
        encoding.ids
        for batch in batched(texts, 32)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    offsets = lengths_to_offsets(list(map(len, id_lists))).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(id_lists), "<u4")
    )
